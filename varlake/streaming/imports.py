"""Importing VCF files continuously as they land.

The arrival log is read as a stream.  Each micro-batch adds its file paths to
a list of arrived files and merges those that have lines and aren't merged yet
(the same merge as the weekly batches, see ``varlake.plans.merging``).  A file
delivered again brings nothing new, and one whose lines come after its arrival
stays on the list until they do.  A merge that a stop interrupted is completed
from its staged copy before the next one begins, so a replayed micro-batch
neither loses nor repeats a file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varlake.plans.merging import complete_open_merges, merge_files, waiting_files
from varlake.sources import fs

ARRIVED = "arrived"


def merge_arrived(spark: SparkSession, lines: DataFrame, roots: dict[str, str], work_dir: str) -> None:
    """Merge all files that have arrived, have lines and aren't in the lakes ``roots`` yet."""
    complete_open_merges(spark, work_dir, roots)
    path = fs.join(work_dir, ARRIVED)
    if not fs.exists(spark, path):
        return
    arrived = spark.read.schema("file_path string").parquet(path).distinct()
    fs.ensure_checkpoint_dir(spark)
    waiting = waiting_files(spark, work_dir, arrived, lines).checkpoint()
    if not waiting.isEmpty():
        merge_files(spark, work_dir, roots, waiting, lines)


def start_file_import(
    spark: SparkSession,
    arrivals: DataFrame,
    lines: DataFrame,
    roots: dict[str, str],
    checkpoint: str,
    work_dir: str,
    available_now: bool = True,
):
    """Start the streaming import; returns the running query.

    ``arrivals`` is a streaming frame with ``file_path``; ``lines`` is the
    static ``(file_path, line)`` store the files' lines are read from.
    """
    paths = arrivals.select("file_path").where(F.col("file_path").isNotNull())

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch.distinct().write.mode("overwrite").parquet(fs.join(work_dir, ARRIVED, f"batch={batch_id}"))
        merge_arrived(spark, lines, roots, work_dir)

    writer = paths.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint).outputMode("append")
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
