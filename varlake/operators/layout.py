"""Lake partition statistics and layout verification."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varlake.functions.columns import pos_bucket

BUCKET_KEY = ["assembly", "chrom", "pos_bucket"]


def _null_safe_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    joined = left.join(right, cond, "left")
    return joined.select(*[left[k] for k in keys], *[c for c in left.columns if c not in keys],
                         *[right[c] for c in right.columns if c not in keys])


def partition_stats(lakes: DataFrame) -> DataFrame:
    """Loci and least and greatest position of every partition that holds a lake row."""
    return lakes.groupBy(*BUCKET_KEY).agg(F.count("*").alias("loci"), F.min("pos").alias("min_pos"), F.max("pos").alias("max_pos"))


def bucket_density(calls: DataFrame) -> DataFrame:
    """How much each lake partition holds: loci, alleles, calls, samples, max carriers.

    A null position counts as one locus, and nulls count as values in
    alleles, matching how the lake groups them.  ``max_carriers`` comes from
    a per-allele aggregation; the rest from one aggregation per bucket.
    """
    per_bucket = calls.groupBy(*BUCKET_KEY).agg(
        (F.count_distinct("pos") + F.max(F.when(F.col("pos").isNull(), 1).otherwise(0))).cast("long").alias("loci"),
        F.count_distinct(F.struct("pos", "ref", "alt")).alias("alleles"),
        F.count("*").alias("calls"),
        F.count_distinct("sample_id").alias("samples"),
    )
    per_allele = calls.groupBy(*BUCKET_KEY, "pos", "ref", "alt").agg(
        F.count_distinct("sample_id").alias("_carriers")
    )
    widest = per_allele.groupBy(*BUCKET_KEY).agg(F.max("_carriers").cast("long").alias("max_carriers"))
    out = _null_safe_join(per_bucket, widest, BUCKET_KEY)
    return out.select(*BUCKET_KEY, "loci", "alleles", "calls", "samples", "max_carriers")



# Sketch size, as a power of two: exact for small groups, and within about 2%
# for any other.
SKETCH_BITS = 14


def sketched(value: F.Column) -> F.Column:
    """Estimated number of distinct values, nulls left out."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(value, SKETCH_BITS)).cast("double")


def approx_bucket_density(calls: DataFrame) -> DataFrame:
    """Estimates of loci, alleles and samples per partition; exact calls.

    One aggregation keeps a sketch of fixed size for each count and bucket,
    whatever the bucket holds, so no distinct values are shuffled.
    """
    allele = ("pos", "ref", "alt")
    return calls.groupBy(*BUCKET_KEY).agg(
        (sketched(F.col("pos")) + F.max(F.when(F.col("pos").isNull(), 1).otherwise(0))).alias("loci"),
        sketched(F.xxhash64(*allele, *[F.col(c).isNull() for c in allele])).alias("alleles"),
        sketched(F.col("sample_id")).alias("samples"),
        F.count("*").alias("calls"),
    )


def _strictly_ascending(arr: F.Column) -> F.Column:
    return F.coalesce(arr.eqNullSafe(F.sort_array(F.array_distinct(arr))), F.lit(False))


def layout_check(lakes: DataFrame, assemblies: DataFrame) -> DataFrame:
    """Per assembly: rows, partitions and rows breaking each layout rule.

    ``misplaced``: bucket is not floor(pos / width) (null pos needs a null
    bucket); ``duplicate_loci``: extra rows of a repeated (chrom, pos);
    ``unsorted``: entries not strictly ascending by (ref, alt), or a hom or
    het list not strictly ascending.  For a sound lake the last three are 0.
    """
    keys = F.transform("entries", lambda e: F.struct(e["ref"].alias("ref"), e["alt"].alias("alt")))
    lists_ok = F.forall(
        "entries", lambda e: _strictly_ascending(e["hom"]) & _strictly_ascending(e["het"])
    )
    unsorted = ~(_strictly_ascending(keys) & F.coalesce(lists_ok, F.lit(False)))
    misplaced = ~F.coalesce(F.col("pos_bucket").eqNullSafe(pos_bucket("pos")), F.lit(False))
    rows = lakes.select(
        "assembly", "chrom", "pos_bucket", "pos",
        misplaced.alias("_misplaced"), unsorted.alias("_unsorted"),
    )
    # One scan of the lakes: opening their many files costs more than counting.
    counts = rows.groupBy("assembly").agg(
        F.count("*").alias("loci"),
        F.count_distinct(F.struct("chrom", "pos_bucket")).alias("partitions"),
        F.sum(F.when(F.col("_misplaced"), 1).otherwise(0)).cast("long").alias("misplaced"),
        (F.count("*") - F.count_distinct(F.struct("chrom", "pos"))).alias("duplicate_loci"),
        F.sum(F.when(F.col("_unsorted"), 1).otherwise(0)).cast("long").alias("unsorted"),
    )
    out = assemblies.select("assembly").distinct().join(counts, "assembly", "left")
    return out.select(
        "assembly",
        *[
            F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
            for c in ["loci", "partitions", "misplaced", "duplicate_loci", "unsorted"]
        ],
    )


def assert_layout(check: DataFrame) -> None:
    """Raise when any assembly's lake breaks a layout rule."""
    bad = check.where(
        (F.col("misplaced") > 0) | (F.col("duplicate_loci") > 0) | (F.col("unsorted") > 0)
    ).limit(10).collect()
    if bad:
        raise RuntimeError(f"lake layout check failed: {[r.asDict() for r in bad]}")
