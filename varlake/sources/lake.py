"""Reading and writing assembly lakes.

A lake is a Parquet folder partitioned by ``chrom`` and ``pos_bucket``; each
file holds ``(pos, entries)`` rows sorted by ``pos`` so that Parquet
statistics skip row groups on position filters.  Readers always pass the
fixed ``LOCUS`` schema, which also lets an empty lake be read.

A folder name can't tell an empty chromosome from a missing one, so files
also say whether the chromosome is ``nameless``.

Lakes that merges build are rewritten again and again.  A file costs the same however little it holds, so in those a
folder is a ``region`` of ``REGION`` buckets; readers tell the two apart.

Beside the lakes stands a small table with the number of loci in every
partition.  Each import or merge adds the counts of the partitions it wrote.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from varlake.functions.columns import canonical_chrom, pos_bucket
from varlake.schema import LOCUS
from varlake.sources import fs

LOCUS_SQL = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in LOCUS)
STATS = "assembly string, chrom string, pos_bucket int, loci bigint, min_pos int, max_pos int, batch int"
# Buckets that share a folder in a lake laid out by region.
REGION = 50
LAKE_COLUMNS = ["assembly", "chrom", "pos_bucket", "pos", "entries"]


def _writers(df: DataFrame) -> int:
    """Number of write tasks: the session's shuffle partition count.

    Given explicitly so that adaptive execution does not merge a small
    shuffle into one task, which would then create every bucket's file on
    its own.
    """
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def region_of(bucket: Column | str) -> Column:
    """Region of a partition: null with it, below zero for negative positions."""
    return F.floor((F.col(bucket) if isinstance(bucket, str) else bucket) / F.lit(REGION)).cast("int")


def _has_folders(spark: SparkSession, root: str, column: str) -> bool:
    return fs.matches(spark, fs.join(root, "chrom=*", f"{column}=*"))


def _laid_out(loci: DataFrame, folder: str) -> DataFrame:
    """Rows in the order and with the columns in which they are written.

    Every folder costs a file, however few rows it holds.  Tasks therefore get
    folders in an order that mixes them: contigs with a few loci in thousands
    of folders would otherwise follow each other and land in one task.
    """
    return (
        loci.withColumn("region", region_of("pos_bucket"))
        .select("chrom", folder, "pos", "entries", (F.col("chrom") == "").alias("nameless"))
        .repartitionByRange(_writers(loci), F.xxhash64("chrom", folder), "chrom", folder, "pos")
        .sortWithinPartitions("chrom", folder, "pos")
    )


def write_lake(loci: DataFrame, root: str) -> None:
    """Replace the lake at ``root`` with ``loci`` (chrom, pos_bucket, pos, entries).

    The whole previous lake is replaced, so no stale bucket survives; the
    writer forces static overwrite whatever the session default is.  Rows are
    range-partitioned by folder and position first: every task writes whole
    folders or position-sorted slices of them, so a dense bucket is split over
    several tasks and files instead of landing in one.
    """
    (
        _laid_out(loci, "pos_bucket")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy("chrom", "pos_bucket")
        .parquet(root)
    )


def merge_partitions(loci: DataFrame, root: str) -> None:
    """Overwrite only the folders of ``root`` that ``loci`` holds rows for.

    ``loci`` must carry the complete new content of each folder it touches;
    others keep their files.  A lake keeps its layout, and a new one is laid out
    by region.
    """
    folder = "pos_bucket" if _has_folders(loci.sparkSession, root, "pos_bucket") else "region"
    (
        _laid_out(loci, folder)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("chrom", folder)
        .parquet(root)
    )


def read_lake(
    spark: SparkSession, root: str, folders: list[str] | None = None, with_folder: bool = False, with_region: bool = False
) -> DataFrame:
    """One lake as (chrom, pos_bucket, pos, entries); empty if nothing is there.

    ``folders`` reads only these partition folders.  ``with_folder`` adds the
    ``folder`` each row lies in, ``with_region`` its ``region``.
    """
    columns = ["chrom", "pos_bucket", "pos", "entries", *(["region"] if with_region else [])]
    if not fs.exists(spark, root) or folders == []:
        empty = spark.createDataFrame([], LOCUS).withColumn("region", region_of("pos_bucket")).select(*columns)
        return empty.withColumn("folder", F.lit(None).cast("string")) if with_folder else empty
    by_region = _has_folders(spark, root, "region")
    reader = spark.read.schema(f"{LOCUS_SQL}, nameless boolean" + (", region int" if by_region else ""))
    rows = reader.option("basePath", root).parquet(*folders) if folders else reader.parquet(root)
    if by_region:
        rows = rows.withColumn("pos_bucket", pos_bucket("pos"))
    elif with_region:
        rows = rows.withColumn("region", region_of("pos_bucket"))
    if with_folder:
        # File addresses are encoded, and so are names inside them.
        address = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
        rows = rows.select("*", F.regexp_extract(address, "^(.*)/[^/]*$", 1).alias("folder"))
        columns.append("folder")
    # Two branches, so that filters on named chromosomes still choose folders.
    unnamed = rows.where("chrom IS NULL").withColumn("chrom", F.when(F.col("nameless"), F.lit("")))
    return rows.where("chrom IS NOT NULL").select(*columns).unionByName(unnamed.select(*columns))


def read_lakes(spark: SparkSession, roots: dict[str, str], with_region: bool = False) -> DataFrame:
    """All lakes of a catalog ``{assembly: root}`` as one frame with ``assembly``.

    Filters on ``assembly``, ``chrom`` and ``pos_bucket`` (or ``region``, as the
    lakes are laid out) prune whole folders.
    """
    columns = [*LAKE_COLUMNS, *(["region"] if with_region else [])]
    frames = [
        read_lake(spark, root, with_region=with_region).select(F.lit(name).alias("assembly"), "*")
        for name, root in sorted(roots.items())
    ]
    if not frames:
        empty = spark.createDataFrame([], LOCUS).withColumn("region", region_of("pos_bucket"))
        return empty.withColumn("assembly", F.lit(None).cast("string")).select(*columns)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.select(*columns)


def bucket_filter(chrom_token: str, lo: int, hi: int | None = None) -> Column:
    """Predicate on the partition columns for a chromosome token and positions.

    Catalyst does not derive a bucket filter from a ``pos`` filter, so every
    lookup adds this one to read only the buckets that can match.
    """
    hi = lo if hi is None else hi
    return (F.col("chrom") == canonical_chrom(F.lit(chrom_token))) & F.col("pos_bucket").between(
        pos_bucket(F.lit(lo)), pos_bucket(F.lit(hi))
    )


def read_staged(spark: SparkSession, staging_dir: str) -> DataFrame:
    """A staging table of lake rows, partitioned by assembly."""
    return spark.read.schema(f"assembly string, {LOCUS_SQL}").parquet(staging_dir)


def write_stats(stats: DataFrame, path: str, batch: int = 0) -> None:
    """Keep the statistics of the partitions that ``batch`` wrote; a repeated batch replaces its own."""
    stats.coalesce(1).write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(fs.join(path, f"batch={batch}"))


def read_stats(spark: SparkSession, path: str) -> DataFrame:
    """The current statistics of every partition: those of the latest batch that wrote it."""
    if not fs.exists(spark, path):
        return spark.createDataFrame([], STATS).drop("batch")
    written = spark.read.schema(STATS).parquet(path)
    latest = F.max_by(F.struct("loci", "min_pos", "max_pos"), "batch").alias("s")
    return written.groupBy("assembly", "chrom", "pos_bucket").agg(latest).select("assembly", "chrom", "pos_bucket", "s.*")


def publish_staged(spark: SparkSession, staging_dir: str, roots: dict[str, str], whole: bool) -> None:
    """Write each assembly's rows of a staging table (partitioned by assembly) to its lake.

    ``whole`` replaces each lake entirely; otherwise only the partitions
    present in the staging table are replaced.  The lakes are independent
    outputs, so their write jobs run side by side.
    """
    from concurrent.futures import ThreadPoolExecutor

    staged = read_staged(spark, staging_dir)

    def publish(name: str) -> None:
        # By value, not by folder: names are escaped in folder names.
        rows = staged.where(F.col("assembly") == name).drop("assembly")
        if whole:
            write_lake(rows, roots[name])
        elif not rows.isEmpty():
            merge_partitions(rows, roots[name])

    names = sorted(roots)
    with ThreadPoolExecutor(max_workers=max(1, min(len(names), 8))) as pool:
        list(pool.map(publish, names))
