"""Inverting calls: alleles with their carriers, then loci with their alleles.

Two aggregations build a lake:

1. ``to_alleles`` groups calls by allele ``(assembly, chrom, pos, ref, alt)``
   and collects the distinct hom and het samples.  Spark combines map-side
   first, so a very common allele reaches its reducer as one partial set per
   map task, never as one row per call; a set is bounded by the cohort size.
2. ``to_loci`` nests the alleles of a position into sorted ``entries``.

Nulls group together (a null chrom or pos forms its own locus), sample lists
and entries are sorted in code-point order, and an empty side is ``[]``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ALLELE_KEY = ["assembly", "chrom", "pos", "ref", "alt"]
LOCUS_KEY = ["assembly", "chrom", "pos_bucket", "pos"]


def to_alleles(calls: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """One row per allele with sorted distinct ``hom`` and ``het`` samples.

    ``pos_bucket`` is a function of ``pos`` and rides along in the key.  A
    sample whose calls disagree (say, through a folded contig) is on both
    sides.  ``by`` names further columns to keep apart.
    """
    return calls.groupBy(*by, "assembly", "chrom", "pos_bucket", "pos", "ref", "alt").agg(
        F.sort_array(F.collect_set(F.when(F.col("is_hom"), F.col("sample_id")))).alias("hom"),
        F.sort_array(F.collect_set(F.when(~F.col("is_hom"), F.col("sample_id")))).alias("het"),
    )


def entry(prefix: str = "") -> F.Column:
    """The lake's allele entry struct (ref, alt, hom, het)."""
    return F.struct(
        F.col(prefix + "ref").alias("ref"),
        F.col(prefix + "alt").alias("alt"),
        F.col(prefix + "hom").alias("hom"),
        F.col(prefix + "het").alias("het"),
    )


def to_loci(alleles: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """One lake row per locus (and value of ``by``), entries sorted by (ref, alt) with null first."""
    return alleles.groupBy(*by, *LOCUS_KEY).agg(
        F.sort_array(F.collect_list(entry())).alias("entries")
    )


def explode_entries(loci: DataFrame) -> DataFrame:
    """Back from loci to one row per allele: the inverse of ``to_loci``."""
    return loci.select(*LOCUS_KEY, F.explode("entries").alias("e")).select(
        *LOCUS_KEY, "e.ref", "e.alt", "e.hom", "e.het"
    )


def merge_alleles(alleles: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Union the sample sets of repeated allele rows into one row per allele.

    Used when a lake absorbs a new batch: existing and new allele rows are
    stacked and merged here.  Applying the same rows twice changes nothing.
    ``by`` names further columns to keep apart.
    """
    return alleles.groupBy(*by, "assembly", "chrom", "pos_bucket", "pos", "ref", "alt").agg(
        F.sort_array(F.array_distinct(F.flatten(F.collect_list("hom")))).alias("hom"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_list("het")))).alias("het"),
    )
