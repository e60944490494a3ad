"""From raw VCF columns to typed calls, the rows every lake is built from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varlake.functions.columns import (
    assembly_of,
    fold_contig,
    is_hom,
    pos_bucket,
    sample_id,
    to_position,
)

CALL_COLUMNS = [
    "file_path",
    "sample_id",
    "assembly",
    "contig",
    "chrom",
    "pos",
    "pos_bucket",
    "ref",
    "alt",
    "sample_field",
    "is_hom",
]


def to_calls(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One typed call per raw data line (repeats kept).

    The sample comes from the file name and the assembly from its folder;
    the contig is folded at its first '_'; POS becomes a 32-bit int or null;
    REF and ALT are kept exactly (``A,C`` is one allele); a call is hom only
    when its sample field starts with ``1/1``.  ``keep`` names further columns to pass on.
    """
    return raw.select(
        "file_path",
        *keep,
        sample_id("file_path").alias("sample_id"),
        assembly_of("file_path").alias("assembly"),
        "contig",
        fold_contig("contig").alias("chrom"),
        to_position("pos_text").alias("pos"),
        "ref",
        "alt",
        "sample_field",
    ).select(
        "file_path",
        *keep,
        "sample_id",
        "assembly",
        "contig",
        "chrom",
        "pos",
        pos_bucket("pos").alias("pos_bucket"),
        "ref",
        "alt",
        "sample_field",
        is_hom("sample_field").alias("is_hom"),
    )


def in_catalog(df: DataFrame, assemblies: list[str]) -> DataFrame:
    """Rows whose ``assembly`` is one of the catalog's assemblies."""
    return df.where(F.col("assembly").isin(list(assemblies)))
