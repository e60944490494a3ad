"""Helpers shared by the training-data operators."""

from __future__ import annotations

import sys
import types
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varlake.sources.fs import ensure_checkpoint_dir, join

# White space between words: blank and the ASCII controls tab to carriage return.
SPACE = r"[\x20\x09-\x0D]"
NOT_SPACE = r"[^\x20\x09-\x0D]"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a tables folder."""
    return spark.read.parquet(join(folder, f"{name}.parquet"))


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the cluster's shared checkpoint folder.

    The copy outlives lost executors, and later steps neither repeat the work
    nor carry its plan.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


# A key is heavy from this share of all rows on, so there are at most 1 / HEAVY such keys.
HEAVY = 0.001


def join_counted(rows: DataFrame, facts: DataFrame, key: str, places: str, total: int) -> DataFrame:
    """``rows`` joined with ``facts``, which has one row per ``key`` and its number of ``places`` in ``rows``.

    Rows of heavy keys stay where they are and get their facts by broadcast,
    so no task receives all rows of one key.  ``rows`` is read twice.
    """
    heavy = facts.where(F.col(places) > total * HEAVY)
    light = facts.where(F.col(places) <= total * HEAVY)
    others = rows.join(F.broadcast(heavy.select(key)), key, "left_anti")
    return rows.join(F.broadcast(heavy), key).unionByName(others.join(light, key))


def text_of(column: str = "text"):
    """The text with null read as the empty string."""
    return F.coalesce(F.col(column), F.lit(""))


def worker_memory() -> dict:
    """Objects this Python process keeps from one task to the next.

    Functions sent with a job bring fresh globals each time, so caches worth
    keeping (a loaded tokenizer, word hashes) live in a module of their own.
    """
    name = "_text_worker_memory"
    return sys.modules.setdefault(name, types.ModuleType(name)).__dict__


def runs(lengths: list[int], budget: int) -> Iterator[tuple[int, int]]:
    """Cut a batch into runs of rows whose lengths add up to about ``budget``.

    Bounds the working memory of array code however long the texts are; a
    longer single row makes a run of its own.
    """
    start = total = 0
    for i, n in enumerate(lengths):
        if i > start and total + n > budget:
            yield start, i
            start, total = i, 0
        total += n
    if start < len(lengths):
        yield start, len(lengths)


def texts(batch: pa.RecordBatch, column: str = "text") -> list[str]:
    """A text column as strings, null as empty."""
    return [t or "" for t in batch.column(batch.schema.get_field_index(column)).to_pylist()]
