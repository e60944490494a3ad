"""VCF text as DataFrames.

Two entry points produce the same ``(file_path, line)`` shape:

* ``read_vcf_text`` reads VCF files (a file, a folder or a glob; plain or
  gzip) with Spark's text reader and tags every line with its file.
* a ``vcf_lines`` table already holds that shape.

``scan_vcf`` then turns lines into the ten named text columns of a VCF data
line.  Nothing is inferred: the column set is fixed, quoting has no meaning,
and text is kept exactly as written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varlake.functions.columns import is_data_line, tab_field
from varlake.schema import VCF_FIELDS, VCF_LINES


def read_vcf_text(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Lines of VCF files under ``path`` as ``(file_path, line)``.

    ``path`` is a file, a folder or a glob, or a list of these.  A line feed, a
    carriage return or both together end a line.  A gzip file is read by one
    task, to the end of its last member.  BGZF files named ``.bgz`` would be
    read as raw bytes without error, so they are refused.
    """
    paths = [path] if isinstance(path, str) else path
    if not paths:
        return spark.createDataFrame([], VCF_LINES)
    if any(p.endswith(".bgz") for p in paths):
        raise ValueError("BGZF files (.bgz) are not supported; rename to .gz")
    df = spark.read.text(paths)
    if any(f.endswith(".bgz") for f in df.inputFiles()):
        raise ValueError("BGZF files (.bgz) are not supported; rename to .gz")
    # File addresses are encoded; sample ids come from the names as they are.
    address = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    return df.select(address.alias("file_path"), F.col("value").alias("line"))


def scan_vcf(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Data lines split into ``file_path`` plus the ten VCF text columns.

    Header lines (``#`` anywhere in a file) and blank or white-space-only
    lines are dropped; repeats are kept.  Fields beyond the tenth are
    ignored, and a missing or empty field is null.  A trailing carriage
    return stays in the last kept field.  ``keep`` names further columns to pass on.
    """
    fields = F.split(F.col("line"), "\t")
    return lines.where(is_data_line("line")).select(
        "file_path",
        *keep,
        *[tab_field(fields, i).alias(name) for i, name in enumerate(VCF_FIELDS)],
    )
