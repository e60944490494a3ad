"""Long stretches of a sample's genome without a heterozygous call."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from varlake.functions.columns import pos_bucket
from varlake.schema import BUCKET_WIDTH

# Shortest stretch reported, from its first to its last position.
LEAST_SPAN = 1_000_000

_GENOME = ["assembly", "sample_id", "chrom"]


def homozygous_runs(calls: DataFrame, least_span: int = LEAST_SPAN) -> DataFrame:
    """Runs of neighbouring positions where every call of a sample is hom.

    A run's number is how many het positions come before it.  Hets are counted
    inside each million-base bucket first and the buckets' totals are added up
    after that, so a deeply sequenced sample is spread over many tasks.  Calls
    are dealt by bucket once and sorted once there.  Of a bucket only its first
    and last run go on, which may continue beside it, and those long enough
    already.  Calls without a position are ignored; a null chromosome is a
    value of its own.
    """
    bucket = [*_GENOME, "bucket"]
    # A position's het calls come first, so its first call tells what it is.
    calls_in_order = Window.partitionBy(*bucket).orderBy("pos", "is_hom")
    sites = (
        calls.where(F.col("pos").isNotNull())
        .select(*_GENOME, pos_bucket("pos").alias("bucket"), "pos", "is_hom")
        .withColumn("previous", F.lag("pos").over(calls_in_order))
        .where(~F.col("pos").eqNullSafe(F.col("previous")))
        .withColumn("het", F.when(F.col("is_hom"), 0).otherwise(1))
    )
    in_order = Window.partitionBy(*bucket).orderBy("pos")
    # A run between two hets of one bucket is shorter than the bucket, so it may be told too short from the start.
    span = F.col("end_pos").cast("bigint") - F.col("start_pos")
    pieces = (
        sites.withColumn("hets", F.sum("het").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .withColumn("total", F.sum("het").over(in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
        .where("hets = total OR het = 0" if least_span < BUCKET_WIDTH else "hets = total OR (het = 0 AND hets = 0)")
        .groupBy(*bucket, "hets", "total")
        .agg(
            F.min(F.when(F.col("het") == 0, F.col("pos"))).alias("start_pos"),
            F.max(F.when(F.col("het") == 0, F.col("pos"))).alias("end_pos"),
            F.count_if(F.col("het") == 0).alias("positions"),
        )
        .where((F.col("hets") == 0) | (F.col("hets") == F.col("total")) | (span >= least_span))
    )
    # One piece of each bucket comes after all its hets, and stands for its total.
    earlier = Window.partitionBy(*_GENOME).orderBy("bucket").rangeBetween(Window.unboundedPreceding, -1)
    before = F.sum(F.when(F.col("hets") == F.col("total"), F.col("total"))).over(earlier)
    return (
        pieces.withColumn("run", F.coalesce(before, F.lit(0)) + F.col("hets"))
        .where("positions > 0")
        .groupBy(*_GENOME, "run")
        .agg(F.min("start_pos").alias("start_pos"), F.max("end_pos").alias("end_pos"), F.sum("positions").alias("positions"))
        .where(span >= least_span)
        .drop("run")
    )
