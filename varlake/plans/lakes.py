"""Where a folder of input tables keeps its derived lakes, and building them.

Each input folder gets a dataset folder inside the session's shared
workspace (``spark.checkpoint.dir``).  Its name carries a digest of the
input files' names, sizes and times, so changed inputs get fresh lakes and
unchanged inputs reuse the lakes an earlier job built.  Relative
``lake_root`` values of the catalog are resolved inside it.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from varlake.operators.layout import assert_layout, layout_check, partition_stats
from varlake.plans.imports import ImportResult, import_vcfs
from varlake.plans.merging import STATS_FOLDER
from varlake.sources import fs
from varlake.sources.lake import read_lakes, read_staged, read_stats, write_stats
from varlake.sources.tables import load_catalog, read_table, table_path

_IMPORTED = "_IMPORTED"
UNFINISHED = "unfinished"


def dataset_dir(spark: SparkSession, tables_dir: str) -> str:
    """The workspace folder of the lakes derived from ``tables_dir``."""
    key = hashlib.sha1(fs.qualify(spark, tables_dir).encode()).hexdigest()[:12]
    sig = fs.signature(spark, [table_path(tables_dir, "vcf_lines"), table_path(tables_dir, "assemblies")])
    return fs.join(fs.workspace(spark), "varlake", f"{key}-{sig}")


def catalog_roots(spark: SparkSession, tables_dir: str, base: str | None = None) -> dict[str, str]:
    """``{assembly: lake folder}`` with relative roots resolved under ``base``."""
    catalog = load_catalog(read_table(spark, tables_dir, "assemblies"))
    base = base or dataset_dir(spark, tables_dir)
    return {a: fs.resolve(base, root) for a, root in catalog.items()}


def status_path(spark: SparkSession, tables_dir: str) -> str:
    return fs.join(dataset_dir(spark, tables_dir), "status")


def mark_import(spark: SparkSession, base: str, state: str) -> None:
    """Record the date of a complete import, or that one is under way."""
    spark.createDataFrame([(state,)], "state string").coalesce(1).write.mode("overwrite").text(fs.join(base, _IMPORTED))


def import_finished(spark: SparkSession, base: str) -> bool:
    marker = fs.join(base, _IMPORTED)
    if not fs.exists(spark, fs.join(marker, "_SUCCESS")):
        return False
    row = spark.read.text(marker).first()
    return row is not None and row[0] != UNFINISHED


def continuing_dir(spark: SparkSession, tables_dir: str, job: str, tables: list[str]) -> str:
    """The folder in which ``job`` goes on from its earlier runs over ``tables_dir``.

    The folder keeps a list of the input files seen.  While all of them are
    still there unchanged, new files continue the old state; if one was
    replaced or removed, the state no longer fits and a new folder is begun.
    """
    key = hashlib.sha1(fs.qualify(spark, tables_dir).encode()).hexdigest()[:12]
    root = fs.join(fs.workspace(spark), "varlake", f"{key}-{job}")
    files = set(fs.listing(spark, [table_path(tables_dir, t) for t in tables]))
    number = 0
    while fs.exists(spark, fs.join(root, str(number + 1), "_inputs")):
        number += 1
    seen: set[str] = set()
    if number:
        seen = {r[0] for r in spark.read.text(fs.join(root, str(number), "_inputs")).collect()}
    if not number or not seen <= files:
        number, seen = number + 1, set()
    base = fs.join(root, str(number))
    if files - seen:
        new = spark.createDataFrame([(f,) for f in sorted(files - seen)], "file string")
        new.coalesce(1).write.mode("append").text(fs.join(base, "_inputs"))
    return base


def own_roots(spark: SparkSession, tables_dir: str, base: str) -> dict[str, str]:
    """Lake folders under ``base`` for a job that must not touch the imported lakes."""
    catalog = load_catalog(read_table(spark, tables_dir, "assemblies"))
    return {a: fs.join(base, "lakes", hashlib.sha1(a.encode()).hexdigest()[:12]) for a in catalog}


def run_import(spark: SparkSession, tables_dir: str, now: str | None = None, verify: bool = True) -> ImportResult:
    """Import all VCF lines of ``tables_dir`` into its lakes (replacing them).

    With ``verify`` the written lakes are checked against their layout rules
    and the run fails if any row is misplaced, duplicated or unsorted.
    """
    base = dataset_dir(spark, tables_dir)
    roots = catalog_roots(spark, tables_dir, base)
    staging = fs.join(base, "_staging", fs.run_id())
    lines = read_table(spark, tables_dir, "vcf_lines")
    # Until the marker is written again, lookups import anew instead of using
    # lakes that a stopped run left half replaced.
    mark_import(spark, base, UNFINISHED)
    result = import_vcfs(spark, lines, roots, fs.join(base, "status"), staging, now)
    write_stats(partition_stats(read_staged(spark, staging)), fs.join(base, STATS_FOLDER))
    fs.delete_own(spark, staging)
    if verify:
        assert_layout(layout_check(read_lakes(spark, roots), read_table(spark, tables_dir, "assemblies")))
    mark_import(spark, base, result.update_date)
    return result


def ensure_lakes(spark: SparkSession, tables_dir: str) -> dict[str, str]:
    """The lake folders of ``tables_dir``, importing first if they are not built."""
    base = dataset_dir(spark, tables_dir)
    roots = catalog_roots(spark, tables_dir, base)
    if not import_finished(spark, base):
        run_import(spark, tables_dir)
    return roots


def lakes_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All lakes of ``tables_dir`` as one frame with an ``assembly`` column."""
    return read_lakes(spark, ensure_lakes(spark, tables_dir))


def lake_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of loci and span of positions of every partition of the imported lakes."""
    ensure_lakes(spark, tables_dir)
    return read_stats(spark, fs.join(dataset_dir(spark, tables_dir), STATS_FOLDER))


def quarantine_path(spark: SparkSession, tables_dir: str) -> str:
    """The quarantine table of ``tables_dir``, beside its lakes."""
    return fs.join(dataset_dir(spark, tables_dir), "quarantine")


def write_quarantine(lines: DataFrame, path: str) -> None:
    """Replace the quarantine table with ``lines``."""
    lines.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(path)
