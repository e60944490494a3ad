"""Measures of a text's form, from built-in functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from varlake.llm.common import NOT_SPACE, SPACE, text_of

WINDOW = 5


def count_of(text: Column, characters: str) -> Column:
    """How many characters of a regex class a text has."""
    return F.length(F.regexp_replace(text, f"[^{characters}]+", F.lit("")))


def repeated_words(windows: Column) -> Column:
    """Words covered by the windows that occur more than once.

    ``windows`` has the hash of the window starting at each word.  Sorted by
    hash, repeated windows are neighbours; back in text order, each covers
    the words up to the next one's start, ``WINDOW`` at most.
    """
    placed = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def starts(rows: Column) -> Column:
        def again(row: Column, at: Column) -> Column:
            before = F.get(rows, at - 1)["h"] == row["h"]
            after = F.get(rows, at + 1)["h"] == row["h"]
            return F.coalesce(before, F.lit(False)) | F.coalesce(after, F.lit(False))

        return F.array_sort(F.transform(F.filter(rows, again), lambda r: r["i"]))

    def covered(at: Column) -> Column:
        def add(total: Column, start: Column) -> Column:
            words = F.least(F.lit(WINDOW), start - total["last"])
            return F.struct((total["n"] + words).alias("n"), start.alias("last"))

        zero = F.struct(F.lit(0).alias("n"), F.get(at, F.lit(0)).alias("last"))
        # Each start adds the words since the one before it, the last one a whole window.
        return F.when(F.size(at) == 0, F.lit(0)).otherwise(F.aggregate(at, zero, add)["n"] + WINDOW)

    # A one-element array names a value that is used more than once.
    at = F.transform(F.array(placed), starts)
    return F.get(F.transform(at, covered), F.lit(0))


def with_measures(docs: DataFrame) -> DataFrame:
    """``docs`` with measures of each text's form; a null text is read as empty.

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols`` (of
    ``#*$%&|<>``), ``n_dup_lines`` (lines with a word that equal an earlier
    line), ``n_repeat_words`` (words in five-word windows found twice or more
    in the text), ``n_distinct`` words, and the counts of letters, upper-case
    letters, digits, sentence ends and exclamation marks.
    """
    kept = docs.columns
    worded = docs.withColumn("_text", text_of()).withColumn(
        "_words", F.filter(F.split("_text", f"{SPACE}+"), lambda w: w != "")
    )
    hashes = F.transform(
        F.sequence(F.lit(0), F.size("_words") - WINDOW),
        lambda i: F.xxhash64(*[F.get("_words", i + k) for k in range(WINDOW)]),
    )
    windows = worded.withColumn("_windows", F.when(F.size("_words") > WINDOW, hashes).otherwise(F.array().cast("array<bigint>")))
    lines = F.filter(F.split("_text", "\n"), lambda x: x.rlike(NOT_SPACE))
    rows = windows.withColumn("_lines", lines).withColumn("_letters", F.array_join("_words", ""))
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    return rows.select(
        *kept,
        F.size("_words").cast("bigint").alias("n_words"),
        F.length("_letters").cast("bigint").alias("word_chars"),
        count_of(F.col("_letters"), "#*$%&|<>").cast("bigint").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint").alias("n_dup_lines"),
        F.when(repeats, repeated_words(F.col("_windows"))).otherwise(0).cast("bigint").alias("n_repeat_words"),
        F.size(F.array_distinct("_words")).cast("bigint").alias("n_distinct"),
        count_of(F.col("_letters"), r"\p{L}").cast("bigint").alias("n_letters"),
        count_of(F.col("_letters"), r"\p{Lu}").cast("bigint").alias("n_upper"),
        count_of(F.col("_letters"), "0-9").cast("bigint").alias("n_digits"),
        count_of(F.col("_letters"), ".?…。").cast("bigint").alias("n_ends"),
        count_of(F.col("_letters"), "!").cast("bigint").alias("n_shouts"),
    )
