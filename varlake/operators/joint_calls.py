"""Alleles from joint-called VCF lines, which hold many samples side by side."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varlake.functions.columns import assembly_of, fold_contig, genotype, is_data_line, is_hom, pos_bucket, tab_field, to_position
from varlake.operators.alleles import merge_alleles

FIXED_COLUMNS = 9


def joint_alleles(lines: DataFrame) -> DataFrame:
    """One row per allele with its carriers, from ``(file_path, columns, line)``.

    ``columns`` is the file's #CHROM line, whose names after the ninth are the
    samples.  A sample carries the line's allele if its genotype has a digit
    from 1 to 9; alleles that nobody carries are left out.  Carriers stay in
    lists from the start, so no row per sample is ever shuffled.
    """
    fields, names = F.split("line", "\t"), F.split("columns", "\t")
    after = F.lit(FIXED_COLUMNS + 1)
    count = F.greatest(F.size(names) - FIXED_COLUMNS, F.lit(0))
    calls = F.zip_with(F.slice(names, after, count), F.slice(fields, after, count), lambda s, f: F.struct(s.alias("sample"), f.alias("field")))
    carried = F.filter(calls, lambda c: F.coalesce(genotype(c["field"]).rlike("[1-9]"), F.lit(False)))
    rows = lines.where(is_data_line("line")).select(
        assembly_of("file_path").alias("assembly"),
        fold_contig(tab_field(fields, 0)).alias("chrom"),
        to_position(tab_field(fields, 1)).alias("pos"),
        tab_field(fields, 3).alias("ref"),
        tab_field(fields, 4).alias("alt"),
        carried.alias("carried"),
    )
    alleles = rows.where(F.size("carried") > 0).select(
        "assembly", "chrom", pos_bucket("pos").alias("pos_bucket"), "pos", "ref", "alt",
        F.filter("carried", lambda c: is_hom(c["field"]))["sample"].alias("hom"),
        F.filter("carried", lambda c: ~is_hom(c["field"]))["sample"].alias("het"),
    )
    return merge_alleles(alleles)
