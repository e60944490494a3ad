"""Document quality by weak supervision.

No single rule tells good text from bad.  Each rule here votes for good,
votes for bad or abstains.  How far a vote can be trusted is learned without
labels: expectation-maximisation explains the votes of all documents by a
hidden quality and by how often each rule votes under it.  A document
stays if its votes make good quality the likelier one.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from varlake.llm.common import saved
from varlake.llm.measures import with_measures

ROUNDS = 100

# Where learning starts: the share of good documents, and how often a rule
# casts its vote over documents of the quality it names and of the other.
PRIOR = 0.8
RIGHT_VOTE = 0.4
WRONG_VOTE = 0.02

# Made-up documents that back each starting value.
SMOOTHING = 1.0


def share(part: str, whole: str = "n_words") -> Column:
    return F.col(part) / F.greatest(F.col(whole), F.lit(1))


def bad_signs() -> dict[str, tuple[Column, float]]:
    """Rules that vote for bad when their share is beyond the bound."""
    return {
        "symbols": (share("n_symbols"), 0.2),
        "few_letters": (1 - share("n_letters", "word_chars") - share("n_digits", "word_chars"), 0.2),
        "repeats": (share("n_repeat_words"), 0.1),
        "few_distinct_words": (1 - share("n_distinct"), 0.8),
        "duplicate_lines": (share("n_dup_lines"), 0.02),
        "capitals": (share("n_upper", "word_chars"), 0.3),
        "shouting": (share("n_shouts"), 0.1),
        "digits": (share("n_digits", "word_chars"), 0.6),
        "long_words": (share("word_chars"), 15.0),
    }


def votes() -> dict[str, Column]:
    """1 for good, -1 for bad and 0 for an abstention, by rule.

    One rule votes for good: most characters are letters, few are capitals,
    and sentences end at a usual rate.
    """
    bad = {name: F.when(value > bound, -1).otherwise(0) for name, (value, bound) in bad_signs().items()}
    prose = (
        (share("n_letters", "word_chars") > 0.9)
        & (share("n_upper", "word_chars") < 0.15)
        & share("n_ends").between(0.02, 0.5)
    )
    return bad | {"prose": F.when(prose, 1).otherwise(0)}


def base_failed() -> Column:
    """Too short, or mostly repeated: rejected whatever the rules say."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


@dataclass
class VoteModel:
    """Share of good documents, and how often each rule votes over good and over bad ones.

    An abstention says nothing: only votes that were cast are weighed.
    """

    good: float
    over_good: list[float]
    over_bad: list[float]

    def weights(self) -> list[float]:
        return [math.log(g / b) for g, b in zip(self.over_good, self.over_bad)]

    def chance(self, ballot: tuple[int, ...]) -> float:
        """Chance that a document with these votes is good."""
        total = math.log(self.good / (1 - self.good)) + sum(w for w, vote in zip(self.weights(), ballot) if vote)
        return 1 / (1 + math.exp(-total))

    def posterior(self) -> Column:
        """The same chance from the columns of measures."""
        total = F.lit(math.log(self.good / (1 - self.good)))
        for vote, weight in zip(votes().values(), self.weights()):
            total = total + F.when(vote != 0, weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def estimate(counts: dict[tuple[int, ...], int]) -> VoteModel:
    """Expectation-maximisation over how often each ballot was cast."""
    for_good = [name == "prose" for name in votes()]
    start_good = [RIGHT_VOTE if g else WRONG_VOTE for g in for_good]
    start_bad = [WRONG_VOTE if g else RIGHT_VOTE for g in for_good]
    model = VoteModel(PRIOR, start_good, start_bad)
    total = sum(counts.values())
    for _ in range(ROUNDS if total else 0):
        chance = {ballot: model.chance(ballot) for ballot in counts}
        good = sum(n * chance[b] for b, n in counts.items())
        cast_good = [sum(n * chance[b] for b, n in counts.items() if b[r]) for r in range(len(for_good))]
        cast_bad = [sum(n * (1 - chance[b]) for b, n in counts.items() if b[r]) for r in range(len(for_good))]
        model = VoteModel(
            (good + SMOOTHING * PRIOR) / (total + SMOOTHING),
            [(c + SMOOTHING * s) / (good + SMOOTHING) for c, s in zip(cast_good, start_good)],
            [(c + SMOOTHING * s) / (total - good + SMOOTHING) for c, s in zip(cast_bad, start_bad)],
        )
    return model


def fit(measured: DataFrame) -> VoteModel:
    """A model from all documents that pass the base rules.

    Only the number of documents with each ballot reaches the driver: at most
    two to the power of the number of rules, however large the corpus.
    """
    ballots = measured.where(~base_failed()).groupBy(*[v.alias(name) for name, v in votes().items()]).count()
    return estimate({tuple(r[:-1]): r[-1] for r in ballots.collect()})


def judged(docs: DataFrame) -> DataFrame:
    """Measures, ``base_failed``, ``quality`` (the posterior) and ``kept`` for each document.

    One row per row of ``docs``: ``doc_id`` and the measures.  Null and empty
    texts have no words and fail the base rules.  An empty table gives an
    empty result.
    """
    measured = saved(with_measures(docs.select("doc_id", "text")).drop("text"))
    return _verdict(measured, fit(measured))


def _verdict(measured: DataFrame, model: VoteModel) -> DataFrame:
    return (
        measured.withColumn("base_failed", base_failed())
        .withColumn("quality", model.posterior())
        .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= 0.5))
    )


def good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are kept, with their own columns."""
    model = fit(saved(with_measures(docs.select("doc_id", "text")).drop("doc_id", "text")))
    row = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), "doc_id", "text")
    judged = _verdict(with_measures(row), model)
    # A filter would be moved below the measures and repeat them for every
    # mention; a generator of no or one row stays where it is.
    none = F.array().cast(T.ArrayType(row.schema["row"].dataType))
    return judged.select(F.inline(F.when(F.col("kept"), F.array("row")).otherwise(none)))
