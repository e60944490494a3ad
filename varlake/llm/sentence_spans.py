"""Passages repeated between documents, removed sentence by sentence.

Every run of consecutive sentences is hashed and the hashes are joined over
the whole corpus.  Each run belongs to the first place it occurs at.  At all
other places its sentences are covered, and covered sentences are removed
where they add up to a passage; a stock phrase that many texts share is too
short to be one.  A sentence that is as long as a passage makes a run alone,
so texts without full stops are compared as well.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from varlake.llm.common import join_counted, saved

RUN_SENTENCES = 2

# Covered sentences in a row are removed from this many words on.
PASSAGE_WORDS = 20

# A sentence ends at a full stop, question or exclamation mark followed by
# white space, or at a line break; the white space stays with it.  Full-width
# marks need no white space after them, only the quotes and brackets they
# close, and Thai and Lao end sentences with a blank alone.
SENTENCE_END = (
    r"(?<=[.!?…。！？｡]\s)(?=\S)|(?<=\n)(?=[^\n])|(?<=[。！？｡])(?=[^\s。！？｡」』”’）])|(?<=[。！？｡][」』”’）])(?=[^\s。！？｡」』”’）])"
    r"|(?<=[\x{0E00}-\x{0EFF}] )(?=[\x{0E00}-\x{0EFF}])"
)

# Without blanks between words, two Chinese or Japanese characters count as a
# word, and four of the alphabets of South-East Asia.
WORD = (
    r"[\x{3040}-\x{30FF}\x{3400}-\x{9FFF}\x{F900}-\x{FAFF}\x{20000}-\x{3FFFF}]{1,2}"
    r"|[\x{0E00}-\x{0EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}]{1,4}"
    r"|[^\s\x{3040}-\x{30FF}\x{3400}-\x{9FFF}\x{F900}-\x{FAFF}\x{20000}-\x{3FFFF}\x{0E00}-\x{0EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}]+"
)


def sentences(text: Column) -> Column:
    return F.split(text, SENTENCE_END)


def run_hashes(parts: Column) -> tuple[Column, Column]:
    """Hashes of a text's runs: of those of several sentences, by their first, and of long sentences alone."""

    def run(i: Column, n: int) -> Column:
        return F.xxhash64(*[F.trim(F.get(parts, i + k)) for k in range(n)])

    several = F.transform(F.sequence(F.lit(0), F.size(parts) - RUN_SENTENCES), lambda i: run(i, RUN_SENTENCES))

    def long(p: Column) -> Column:
        blanks = F.length(p) - F.length(F.replace(p, F.lit(" "), F.lit("")))
        # Only texts with other than ASCII characters can have words without blanks.
        return (blanks >= PASSAGE_WORDS - 1) | ((F.octet_length(p) > F.length(p)) & (F.regexp_count(p, F.lit(WORD)) >= PASSAGE_WORDS))

    places = F.array_compact(F.transform(parts, lambda p, i: F.when(long(p), i)))
    alone = F.transform(places, lambda i: F.struct(i.alias("at"), run(i, 1).alias("hash")))
    return F.when(F.size(parts) >= RUN_SENTENCES, several).otherwise(F.array().cast("array<bigint>")), alone


def run_rows(several: Column, alone: Column) -> Column:
    """The runs of a text: ``at``, their first sentence, ``n`` sentences and ``hash``."""

    def row(at: Column, n: int, run: Column) -> Column:
        return F.struct(at.alias("at"), F.lit(n).alias("n"), run.alias("hash"))

    return F.concat(F.transform(several, lambda h, i: row(i, RUN_SENTENCES, h)), F.transform(alone, lambda r: row(r["at"], 1, r["hash"])))


def passages(parts: Column, repeated: Column) -> Column:
    """Numbers of the covered sentences that lie in passages long enough to remove."""
    covered = F.array_sort(
        F.array_distinct(F.flatten(F.transform(repeated, lambda r: F.sequence(r["at"], r["at"] + r["n"] - 1))))
    )

    def words(i: Column) -> Column:
        return F.regexp_count(F.get(parts, i), F.lit(WORD))

    def add(seen: Column, i: Column) -> Column:
        follows = i == seen["last"] + 1
        current = F.when(follows, F.concat(seen["current"], F.array(i))).otherwise(F.array(i))
        size = F.when(follows, seen["size"] + words(i)).otherwise(words(i))
        return F.struct(i.alias("last"), size.alias("size"), current.alias("current"), closed(seen, ~follows).alias("out"))

    def closed(seen: Column, ended: Column) -> Column:
        return F.when(ended & (seen["size"] >= PASSAGE_WORDS), F.concat(seen["out"], seen["current"])).otherwise(seen["out"])

    none = F.array().cast("array<int>")
    start = F.struct(F.lit(-2).alias("last"), F.lit(0).alias("size"), none.alias("current"), none.alias("out"))
    return F.aggregate(covered, start, add, lambda seen: closed(seen, F.lit(True)))


def without_repeats(docs: DataFrame) -> DataFrame:
    """Every document with the passages removed that stand in an earlier place.

    One row per row of ``docs``: its columns, with ``text`` less the removed
    sentences, and ``n_sentences`` and ``n_removed``, which replace columns of
    these names.  Earlier means a smaller
    ``doc_id``, then an earlier place in the text; of texts that are repeated
    whole, the first stays.  Rows without ``doc_id`` are left alone, and so
    are null and empty texts.  Rows that share ``doc_id`` and text count as
    one document.
    """
    key = F.xxhash64(F.col("doc_id"), F.col("text"))
    parts = F.col("parts")
    split = docs.where("doc_id is not null and text is not null").select("doc_id", key.alias("key"), sentences(F.col("text")).alias("parts"))
    several, alone = run_hashes(parts)
    # Eight bytes for each sentence are kept, so that texts are split once to find repeats.
    hashed = saved(split.select("doc_id", "key", several.alias("several"), alone.alias("alone")))
    runs = hashed.select("doc_id", "key", F.inline(run_rows(F.col("several"), F.col("alone"))))
    total = hashed.agg(F.sum(F.size("several") + F.size("alone"))).first()[0] or 0
    first = saved(runs.groupBy("hash").agg(F.min(F.struct("doc_id", "key", "at")).alias("first"), F.count("*").alias("places")).where("places > 1"))
    again = (
        join_counted(runs, first, "hash", "places", total)
        .where(F.struct("doc_id", "key", "at") != F.col("first"))
        .groupBy("doc_id", "key")
        .agg(F.collect_set(F.struct("at", "n")).alias("repeated"))
    )
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), "doc_id", key.alias("key"))
    found = (
        rows.join(saved(again), ["doc_id", "key"], "left")
        .withColumn("parts", sentences(F.coalesce("row.text", F.lit(""))))
        .withColumn("gone", F.when(F.col("repeated").isNull(), F.array().cast("array<int>")).otherwise(passages(parts, F.col("repeated"))))
    )
    rest = F.array_join(F.filter("parts", lambda _, i: ~F.array_contains("gone", i)), "")
    text = F.when(F.size("gone") > 0, rest).otherwise(F.col("row.text"))
    return found.select(
        *[(text if c == "text" else F.col("row")[c]).alias(c) for c in docs.columns if c not in ("n_sentences", "n_removed")],
        F.when(F.col("row.text") != "", F.size("parts")).otherwise(0).alias("n_sentences"),
        F.size("gone").alias("n_removed"),
    )
