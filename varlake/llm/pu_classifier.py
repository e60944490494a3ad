"""A quality classifier learned from trusted good texts and unlabelled ones.

Web text is a mix of good and bad in unknown shares, so it can't stand for
bad text in training.  The class prior, the share of good text in the mix, is
estimated first.  The loss over bad text is then the loss over the mix less
the part that good text accounts for; it can't be negative, and is held at
zero where the sample says otherwise (non-negative unbiased risk).  A last
step turns the output into a probability.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from varlake.llm.common import saved
from varlake.llm.measures import with_measures
from varlake.llm.weak_supervision import share

# The classifier is fitted on at most this many rows of each kind: trusted
# good texts, unlabelled texts and labelled texts for the last step.
SAMPLE = 20_000

STEPS = 600
RATE = 0.05
PENALTY = 1e-4

def shares() -> dict[str, tuple[Column, float]]:
    """Shares of a text's form, each with the value from which more makes no difference."""
    return {
        "symbols": (share("n_symbols"), 0.5),
        "other_than_letters": (1 - share("n_letters", "word_chars"), 0.5),
        "repeats": (share("n_repeat_words"), 0.5),
        "same_words": (1 - share("n_distinct"), 1.0),
        "duplicate_lines": (share("n_dup_lines"), 0.1),
        "capitals": (share("n_upper", "word_chars"), 0.5),
        "shouting": (share("n_shouts"), 0.5),
        "digits": (share("n_digits", "word_chars"), 0.5),
        "sentence_ends": (share("n_ends"), 0.5),
        "word_length": (share("word_chars"), 20.0),
    }


def features() -> list[Column]:
    """Each share and its square, between 0 and 1, so that an excess counts more than a trace."""
    scaled = [F.least(F.greatest(value / top, F.lit(0.0)), F.lit(1.0)) for value, top in shares().values()]
    return scaled + [x * x for x in scaled]


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def descend(gradient, size: int) -> np.ndarray:
    """Weights after a fixed number of Adam steps."""
    w, mean, square = np.zeros(size), np.zeros(size), np.zeros(size)
    for step in range(1, STEPS + 1):
        g = gradient(w) + PENALTY * w
        mean, square = 0.9 * mean + 0.1 * g, 0.999 * square + 0.001 * g * g
        w = w - RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return w


def class_prior(good: np.ndarray, mixed: np.ndarray) -> float:
    """Share of good text in the mix.

    A classifier tells trusted good texts from the mix.  Among the texts it
    finds most like the good ones, the mix holds few bad ones, so the share of
    the mix beyond a threshold over that of the good texts bounds the prior;
    the smallest such ratio is the estimate.
    """

    def gradient(w: np.ndarray) -> np.ndarray:
        return -good.T @ (1 - sigmoid(good @ w)) / len(good) + mixed.T @ sigmoid(mixed @ w) / len(mixed)

    w = descend(gradient, good.shape[1])
    near, far = good @ w, np.sort(mixed @ w)
    bounds = np.quantile(near, np.linspace(0.0, 0.8, 33))
    ratios = [(1 - np.searchsorted(far, b) / len(far)) / max(np.mean(near >= b), 1e-9) for b in bounds]
    return float(np.clip(min(ratios), 0.05, 0.99))


def nonnegative_risk(good: np.ndarray, mixed: np.ndarray, prior: float) -> np.ndarray:
    """Weights that minimise the non-negative unbiased risk under the logistic loss."""

    def gradient(w: np.ndarray) -> np.ndarray:
        at_good, at_mixed = sigmoid(good @ w), sigmoid(mixed @ w)
        as_good = -prior * good.T @ (1 - at_good) / len(good)
        as_bad = mixed.T @ at_mixed / len(mixed) - prior * good.T @ at_good / len(good)
        risk = -np.mean(np.log(1 - at_mixed + 1e-12)) + prior * np.mean(np.log(1 - at_good + 1e-12))
        return as_good + as_bad if risk >= 0 else -as_bad  # below zero, step back from the overfit

    return descend(gradient, good.shape[1])


@dataclass
class QualityModel:
    prior: float
    weights: list[float]
    slope: float
    offset: float

    def score(self) -> Column:
        """Probability of good quality from the columns of measures."""
        total = F.lit(self.weights[-1])
        for x, w in zip(features(), self.weights):
            total = total + x * F.lit(w)
        return 1 / (1 + F.exp(-(total * F.lit(self.slope) + F.lit(self.offset))))


def fit(measured: DataFrame, labels: DataFrame) -> QualityModel:
    """Learn from ``labels`` (``doc_id``, ``quality``) and unlabelled ``measured`` texts.

    Without any trusted good text there is nothing to learn, and every score is 0.5.
    """
    columns = [x.cast("double").alias(f"x{i}") for i, x in enumerate(features())]
    order = F.xxhash64("doc_id")

    def matrix(rows: DataFrame) -> np.ndarray:
        found = np.array(rows.collect(), dtype=float).reshape(-1, len(columns))
        return np.hstack([found, np.ones((len(found), 1))])

    labelled = measured.join(labels.where("quality is not null").select("doc_id", "quality").dropDuplicates(["doc_id"]), "doc_id")
    good = matrix(labelled.where("quality = 1").orderBy(order).limit(SAMPLE).select(*columns))
    mixed = matrix(measured.orderBy(order).limit(SAMPLE).select(*columns))
    if not len(good):
        return QualityModel(0.5, [0.0] * mixed.shape[1], 1.0, 0.0)
    prior = class_prior(good, mixed)
    weights = nonnegative_risk(good, mixed, prior)

    # Two numbers turn the output into a probability, from labelled texts of both kinds.
    bad = matrix(labelled.where("quality = 0").orderBy(order).limit(SAMPLE).select(*columns))
    slope, offset = 1.0, 0.0
    if len(bad):
        out = np.concatenate([good @ weights, bad @ weights])
        scale = max(float(np.std(out)), 1e-6)
        x = np.column_stack([out / scale, np.ones(len(out))])
        y = np.concatenate([np.ones(len(good)), np.zeros(len(bad))])
        a, offset = descend(lambda w: x.T @ (sigmoid(x @ w) - y) / len(y), 2).tolist()
        slope = a / scale
    return QualityModel(prior, weights.tolist(), slope, offset)


def held_out() -> Column:
    """A fixed quarter of all documents, whose labels are never learned from."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 4 == 2


def scored(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` for every row of ``docs``.

    ``score`` is the probability of good quality and ``predicted`` is 1 from
    ``threshold`` on.  It depends on the text alone; null and empty texts have
    one too.
    """
    measured = saved(with_measures(docs.select("doc_id", "text")).drop("text"))
    model = fit(measured, labels.where(~held_out()))
    return measured.select("doc_id", held_out().alias("held_out"), model.score().alias("score")).withColumn(
        "predicted", F.when(F.col("score") >= threshold, 1).otherwise(0)
    )
