"""Removing samples from written lakes when their consent is withdrawn.

Beside the lakes stands an index of which partition names which sample.  A
withdrawal reads and rewrites only the partitions that name one of its
samples; all others keep their files.  The new content is staged first (see
``varlake.sources.journal``), so a run that stops at any moment is completed
by the next one, and no other sample's data is lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varlake.operators.withdrawal import samples_by_folder, without_samples
from varlake.sources import fs, journal
from varlake.sources.lake import read_lake, write_lake

INDEX = "sample_index"
JOURNAL = "_withdrawals"


def _lakes(spark: SparkSession, roots: dict[str, str], folders: dict[str, list[str]] | None = None) -> DataFrame:
    """The lakes with the ``folder`` of each row; only ``folders`` of each assembly if given."""
    names = sorted(roots if folders is None else folders)
    parts = [
        read_lake(spark, roots[a], folders and folders[a], with_folder=True).select(F.lit(a).alias("assembly"), "*") for a in names
    ]
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    return rows


def index_samples(spark: SparkSession, roots: dict[str, str], base: str) -> None:
    """Write the index of the lakes ``roots`` into ``base``; to be repeated after each import or merge."""
    found = samples_by_folder(_lakes(spark, roots))
    # In order of samples, so that looking one up reads few row groups.
    found.repartitionByRange("sample_id").sortWithinPartitions("sample_id").write.mode("overwrite").parquet(fs.join(base, INDEX))


def withdraw(spark: SparkSession, roots: dict[str, str], base: str, sample_ids: list[str]) -> None:
    """Remove ``sample_ids`` from every lake of ``roots``, whose index is in ``base``.

    Ids that no lake names change nothing, and neither does withdrawing the
    same ids again.
    """
    steps = fs.join(base, JOURNAL)
    for step in journal.open_steps(spark, steps):
        journal.publish(spark, steps, step, roots)
        journal.finish(spark, steps, step)
    if not sample_ids:
        return
    index = spark.read.schema("assembly string, folder string, sample_id string").parquet(fs.join(base, INDEX))
    named = index.where(F.col("sample_id").isin(list(sample_ids))).select("assembly", "folder").distinct()
    # At most one row per partition of a lake.
    folders: dict[str, list[str]] = {}
    for assembly, folder in named.collect():
        folders.setdefault(assembly, []).append(folder)
    if not folders:
        return
    # The index still lists ids that left earlier; their partitions have nothing to change.
    carried = samples_by_folder(_lakes(spark, roots, folders)).where(F.col("sample_id").isin(list(sample_ids)))
    still: dict[str, list[str]] = {}
    for assembly, folder in carried.select("assembly", "folder").distinct().collect():
        still.setdefault(assembly, []).append(folder)
    if not still:
        return
    step = f"{len(fs.children(spark, steps)) + 1:09d}"
    replaced = spark.createDataFrame([(f,) for names in still.values() for f in names], "folder string")
    journal.stage(spark, steps, step, without_samples(_lakes(spark, roots, still), sample_ids), replaced)
    journal.publish(spark, steps, step, roots)
    journal.finish(spark, steps, step)
    fs.delete_own(spark, fs.join(steps, step, journal.ROWS))


def copy_lakes(spark: SparkSession, source: dict[str, str], roots: dict[str, str], base: str) -> None:
    """Copy the lakes ``source`` to ``roots`` and index them, unless an earlier run has done so."""
    if fs.exists(spark, fs.join(base, INDEX, "_SUCCESS")):
        return
    for assembly, root in roots.items():
        write_lake(read_lake(spark, source[assembly]), root)
    index_samples(spark, roots, base)
