"""Allele counts of a cohort as VCF records that name no sample."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from varlake.functions.columns import genotype

SITE = ["assembly", "chrom", "pos", "ref", "allele"]

# Positions numbered by one task at a time.
CELL = 100_000


def allele_copies(calls: DataFrame) -> DataFrame:
    """``copies`` of each single allele in the cohort, one row per allele that has any.

    A comma-joined ALT is taken apart; a genotype refers to its alleles by
    number.  Where a sample has several calls for an allele, the one with most
    copies counts.  Calls without chromosome, position, REF or ALT are left out.
    """
    alleles = F.split("alt", ",")
    parts = F.split(F.replace(genotype("sample_field"), F.lit("\r"), F.lit("")), "[/|]")
    named = F.filter(parts, lambda p: p.rlike(r"^[1-9][0-9]*\z"))
    carried = F.transform(named, lambda p: F.get(alleles, p.try_cast("int") - 1))
    whole = (F.col("chrom") != "") & F.col("pos").isNotNull() & (F.col("ref") != "") & (F.col("alt") != "")
    return (
        calls.where(whole)
        .select("assembly", "chrom", "pos", "ref", "sample_id", carried.alias("carried"))
        .select("*", F.explode(F.array_distinct("carried")).alias("allele"))
        .where("allele != ''")
        .withColumn("n", F.size(F.filter("carried", lambda a: a == F.col("allele"))))
        .groupBy(*SITE, "sample_id")
        .agg(F.max("n").alias("n"))
        .groupBy(*SITE)
        .agg(F.sum("n").alias("copies"))
    )


def frequency_records(calls: DataFrame) -> DataFrame:
    """``assembly``, ``line_no`` and ``line``: a VCF record for each allele of the cohort.

    Records are numbered by chromosome, position, REF and allele.  They are
    ranked in cells of ``CELL`` positions, and the cells' totals added up, so
    no task sorts a whole assembly.
    """
    # One row per assembly of the catalog.
    cohort = calls.groupBy("assembly").agg((2 * F.count_distinct("sample_id")).alias("total"))
    line = F.concat_ws(
        "\t", "chrom", F.col("pos").cast("string"), F.lit("."), "ref", "allele", F.lit("."), F.lit("."),
        F.concat(F.lit("AC="), F.col("copies"), F.lit(";AN="), F.col("total")),
    )
    cell = ["assembly", "chrom", "cell"]
    placed = (
        allele_copies(calls)
        .join(F.broadcast(cohort), "assembly")
        .withColumn("cell", F.floor(F.col("pos") / CELL))
        .select(*cell, line.alias("line"), F.row_number().over(Window.partitionBy(*cell).orderBy("pos", "ref", "allele")).alias("inside"))
    )
    earlier = Window.partitionBy("assembly").orderBy("chrom", "cell").rowsBetween(Window.unboundedPreceding, -1)
    totals = placed.groupBy(*cell).agg(F.count("*").alias("n")).select(
        *cell, F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")
    )
    return placed.join(totals, cell).select("assembly", (F.col("before") + F.col("inside")).alias("line_no"), "line")
