"""Batch merges and streams: resume, replay and re-delivery change nothing.

Samples and positions are invented for the test.
"""

from __future__ import annotations

import datetime as dt
import os
import shutil

import pytest

from tests.compare import rows_of_spark
from tests.tables import T0, vcf_text, write_tables
from varlake import schema as S
from varlake.operators.alleles import to_alleles, to_loci
from varlake.operators.calls import to_calls
from varlake.sources.lake import read_lakes
from varlake.sources.vcf import scan_vcf
from varlake.streaming.imports import merge_arrived, start_file_import


def _r(chrom, pos, ref, alt, gt):
    return (chrom, str(pos), ".", ref, alt, ".", ".", ".", "GT", gt)


FILES = {
    "input/P1/hg38/P1.vcf": vcf_text(_r("chr6", 32417223, "A", "G", "1/1"), _r("chr1", 10, "C", "T", "0/1")),
    "input/P2/hg38/P2.vcf": vcf_text(_r("chr6", 32417223, "A", "G", "0/1"), _r("chr1", 1000010, "C", "T", "0/1")),
    "input/P3/hg38/P3.vcf": vcf_text(_r("chr6", 32417223, "A", "T", "1/1"), _r("chr1", 10, "C", "T", "1/1")),
    "input/P4/hg38/P4.vcf": vcf_text(_r("chr2", 5, "G", "C", "0/1")),
    "input/P9/hg38/P9.vcf": vcf_text(_r("chr3", 7, "G", "C", "0/1")),
}
ARRIVALS = [
    ("input/P1/hg38/P1.vcf", T0, 1),
    ("input/P2/hg38/P2.vcf", T0 + dt.timedelta(days=8), 2),
    ("input/P3/hg38/P3.vcf", T0 + dt.timedelta(days=9), 3),
    ("input/P3/hg38/P3.vcf", T0 + dt.timedelta(days=20), 4),
    ("input/P4/hg38/P4.vcf", None, 4),
]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("incr") / "tables")
    return write_tables(spark, folder, FILES, arrivals=ARRIVALS, assemblies={"hg38": "lake/hg38"})


def _logged_lake(spark, tables):
    lines = spark.read.parquet(os.path.join(tables, "vcf_lines.parquet"))
    logged = lines.where(~lines.file_path.endswith("P9.vcf"))
    return to_loci(to_alleles(to_calls(scan_vcf(logged)))).select("assembly", "chrom", "pos_bucket", "pos", "entries")


def test_stream_import_restarts_without_loss_or_repeat(spark, tables, tmp_path):
    landing = str(tmp_path / "landing")
    lines = spark.read.parquet(os.path.join(tables, "vcf_lines.parquet"))
    roots = {"hg38": str(tmp_path / "lake" / "hg38")}
    ckpt = str(tmp_path / "ckpt")

    def land(i, rows):
        spark.createDataFrame(rows, S.VCF_FILES).coalesce(1).write.parquet(os.path.join(landing, f"part{i}"))

    def run():
        stream = spark.readStream.schema(S.VCF_FILES).option("recursiveFileLookup", "true").parquet(landing)
        q = start_file_import(spark, stream, lines, roots, ckpt, str(tmp_path / "work"))
        q.awaitTermination()

    land(0, ARRIVALS[:2])
    run()
    land(1, ARRIVALS[2:])
    land(2, ARRIVALS[:1])  # the same file delivered again
    run()
    run()
    assert rows_of_spark(read_lakes(spark, roots)) == rows_of_spark(_logged_lake(spark, tables))


def _lake_of(spark, paths):
    lines = spark.createDataFrame([(p, x) for p in paths for x in FILES[p]], S.VCF_LINES)
    return to_loci(to_alleles(to_calls(scan_vcf(lines)))).select("assembly", "chrom", "pos_bucket", "pos", "entries")


def _tables(spark, paths, log):
    lines = spark.createDataFrame([(p, x) for p in paths for x in FILES[p]], S.VCF_LINES)
    return lines, spark.createDataFrame(log, S.VCF_FILES)


def merge_arrived_of(spark, names, base, roots):
    spark.createDataFrame([(n,) for n in names], "file_path string").write.mode("overwrite").parquet(f"{base}/arrived/batch=0")
    merge_arrived(spark, _tables(spark, names, [(names[0], T0, 1)])[0], roots, base)
