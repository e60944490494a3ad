"""Merging files into lakes, each exactly once, whenever their lines come.

A merge takes every wanted file that has lines and isn't yet in the record of
merged files.  A file that arrives late, or whose lines do, is therefore
merged by the next run, whatever its batch number.  Each merge is a step of
the lakes' journal (see ``varlake.sources.journal``) and keeps the list of its
files there, so a run that stops is completed by the next one.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varlake.operators.layout import partition_stats
from varlake.operators.merge import alleles_of_lines, merged_partitions
from varlake.sources import fs, journal
from varlake.sources.lake import read_lakes, read_staged, write_stats

MERGED = "_merged"
JOURNAL = "_journal"
FILES = "files"
STATS_FOLDER = "bucket_stats"


def merged_files(spark: SparkSession, base: str) -> DataFrame:
    """The record of merged files: one ``file_path`` a row."""
    path = fs.join(base, MERGED)
    if not fs.exists(spark, path):
        return spark.createDataFrame([], "file_path string")
    return spark.read.schema("file_path string").parquet(path).distinct()


def waiting_files(spark: SparkSession, base: str, files: DataFrame, lines: DataFrame) -> DataFrame:
    """Those of ``files`` that have lines and aren't merged yet."""
    present = lines.select("file_path").distinct()
    return files.join(merged_files(spark, base), "file_path", "left_anti").join(present, "file_path", "left_semi")


def _complete(spark: SparkSession, base: str, step: str, roots: dict[str, str]) -> None:
    """Publish a staged step, keep its statistics and record its files."""
    steps = fs.join(base, JOURNAL)
    journal.publish(spark, steps, step, roots)

    def keep_stats() -> None:
        stats = partition_stats(read_staged(spark, fs.join(steps, step, journal.ROWS)))
        write_stats(stats, fs.join(base, STATS_FOLDER), int(step))

    def record_files() -> None:
        # A folder for each step: a repeated step replaces its own.
        files = spark.read.schema("file_path string").parquet(fs.join(steps, step, FILES))
        files.write.mode("overwrite").parquet(fs.join(base, MERGED, f"step={step}"))

    with ThreadPoolExecutor(max_workers=2) as pool:
        for written in [pool.submit(keep_stats), pool.submit(record_files)]:
            written.result()
    journal.finish(spark, steps, step)


def complete_open_merges(spark: SparkSession, base: str, roots: dict[str, str]) -> None:
    """Finish what a stopped run has staged, before anything reads the lakes."""
    for step in journal.open_steps(spark, fs.join(base, JOURNAL)):
        _complete(spark, base, step, roots)


def merge_files(spark: SparkSession, base: str, roots: dict[str, str], files: DataFrame, lines: DataFrame) -> None:
    """Merge the lines of ``files`` into the lakes ``roots`` and record the files as merged.

    ``files`` are taken from ``waiting_files``; merges that an earlier run left
    open must be completed first.
    """
    steps = fs.join(base, JOURNAL)
    # Steps are numbered in the order in which they change the lakes.
    step = f"{max((int(s) for s in fs.children(spark, steps)), default=0) + 1:09d}"
    path = fs.join(steps, step, FILES)
    files.select("file_path").distinct().write.parquet(path)
    chosen = spark.read.schema("file_path string").parquet(path)
    new = alleles_of_lines(lines.join(chosen, "file_path", "left_semi"), sorted(roots))
    journal.stage(spark, steps, step, merged_partitions(read_lakes(spark, roots, with_region=True), new))
    _complete(spark, base, step, roots)
    fs.delete_own(spark, fs.join(steps, step, journal.ROWS))
