"""Import status: how many positions, mutations and files an import read.

Counts use the raw text of the contig and POS fields and the full file path,
never the folded chromosome or the cast position, so ``coordinates_num`` can
exceed a lake's row count.  A tuple with any null member is not counted, and
only files with at least one data line count as samples.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varlake.operators.layout import sketched

_COORD = ["contig", "pos_text"]
_MUTATION = ["contig", "pos_text", "ref", "alt"]


def _hash_or_null(cols: list[str]) -> F.Column:
    """A hash of the tuple, or null when any member is null."""
    present = F.lit(True)
    for c in cols:
        present = present & F.col(c).isNotNull()
    return F.when(present, F.xxhash64(*cols))


def import_counts(raw: DataFrame, assemblies: DataFrame) -> DataFrame:
    """Exact counts per catalog assembly over raw data lines with ``assembly``.

    ``raw`` holds the VCF text columns plus ``assembly``; every assembly of
    ``assemblies`` gets a row, zeros when it had no data line.
    """
    counts = raw.groupBy("assembly").agg(
        F.count_distinct(*[F.col(c) for c in _COORD]).alias("coordinates_num"),
        F.count_distinct(*[F.col(c) for c in _MUTATION]).alias("mutations_num"),
        F.count_distinct("file_path").alias("samples_num"),
    )
    return _with_catalog(counts, assemblies)


def approx_import_counts(raw: DataFrame, assemblies: DataFrame) -> DataFrame:
    """Estimates of ``import_counts`` from one pass with a fixed-size sketch per count."""
    counts = raw.groupBy("assembly").agg(
        sketched(_hash_or_null(_COORD)).alias("coordinates_num"),
        sketched(_hash_or_null(_MUTATION)).alias("mutations_num"),
        sketched(F.col("file_path")).alias("samples_num"),
    )
    out = _with_catalog(counts, assemblies)
    return out.select(
        "assembly",
        *[F.col(c).cast("double").alias(c) for c in ["coordinates_num", "mutations_num", "samples_num"]],
    )


def _with_catalog(counts: DataFrame, assemblies: DataFrame) -> DataFrame:
    cat = assemblies.select("assembly").distinct()
    return cat.join(counts, "assembly", "left").select(
        "assembly",
        *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in ["coordinates_num", "mutations_num", "samples_num"]],
    )


def run_timestamp() -> str:
    """The current UTC time as status text, fixed once per run."""
    return datetime.now(timezone.utc).strftime("%Y-%m-%d %H:%M:%S.%f")


def stamp(counts: DataFrame, now: str | None = None) -> DataFrame:
    """Add ``update_date``: the run's timestamp as text, one value per run."""
    return counts.withColumn("update_date", F.lit(now or run_timestamp()))
