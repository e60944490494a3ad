"""Withdrawing samples from written lakes.  Samples and positions are invented for the test."""

from __future__ import annotations

import os
import shutil

import pytest

from tests.compare import rows_of_spark
from tests.tables import vcf_text
from varlake import schema as S
from varlake.operators.alleles import to_alleles, to_loci
from varlake.operators.calls import to_calls
from varlake.plans.withdrawal import index_samples, withdraw
from varlake.sources.lake import read_lakes, write_lake
from varlake.sources.vcf import scan_vcf


def _call(chrom, pos, alt, gt):
    return (chrom, str(pos), ".", "A", alt, ".", ".", ".", "GT", gt)


FILES = {
    "input/P1/hg38/P1.vcf": vcf_text(_call("chr1", 5, "G", "1/1"), _call("chr2", 5, "G", "0/1"), _call("HLA-A*01:01", 7, "C", "0/1")),
    "input/P2/hg38/P2.vcf": vcf_text(_call("chr1", 5, "G", "0/1"), _call("chr1", 5, "T", "0/1"), _call("chr3", 9, "G", "1/1")),
    "input/P2/hg19/P2.vcf": vcf_text(_call("chr1", 5, "G", "0/1"), _call("", 5, "G", "0/1")),
    "input/p2/hg38/p2.vcf": vcf_text(_call("chr1", 6, "G", "0/1"), _call("chr4", 6, "G", "0/1")),
}


def lake_rows(spark, without=()):
    rows = [(p, x) for p, lines in FILES.items() for x in lines if p.split("/")[1] not in without]
    loci = to_loci(to_alleles(to_calls(scan_vcf(spark.createDataFrame(rows, S.VCF_LINES)))))
    return loci.select("assembly", "chrom", "pos_bucket", "pos", "entries")


@pytest.fixture()
def lakes(spark, tmp_path):
    roots = {a: str(tmp_path / "lakes" / a) for a in ("hg19", "hg38")}
    for a, root in roots.items():
        write_lake(lake_rows(spark).where(f"assembly = '{a}'").drop("assembly"), root)
    index_samples(spark, roots, str(tmp_path))
    return roots


def files_of(roots):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for r in roots.values() for d, _, fs in os.walk(r) for f in fs if f.endswith(".parquet")}


def same(spark, roots, without):
    assert rows_of_spark(read_lakes(spark, roots)) == rows_of_spark(lake_rows(spark, without))


def test_withdrawn_samples_leave_and_other_partitions_keep_their_files(spark, lakes, tmp_path):
    before = files_of(lakes)
    withdraw(spark, lakes, str(tmp_path), ["P2", "nobody"])
    same(spark, lakes, {"P2"})
    after = files_of(lakes)
    kept = {f for f in before if before[f] == after.get(f)}
    assert {f.split("/lakes/")[1].split("/pos_bucket")[0] for f in kept} == {"hg38/chrom=chr2", "hg38/chrom=chr4", "hg38/chrom=HLA-A%2A01%3A01"}
    # No file of the lakes names the sample any more.
    for path in after:
        rows = spark.read.parquet(path).selectExpr("to_json(entries) AS e").collect()
        assert not any('"P2"' in (r.e or "") for r in rows)
    withdraw(spark, lakes, str(tmp_path), ["P2"])
    assert files_of(lakes) == after


def test_withdrawing_one_after_another_equals_together(spark, lakes, tmp_path):
    withdraw(spark, lakes, str(tmp_path), ["P1"])
    withdraw(spark, lakes, str(tmp_path), ["p2"])
    same(spark, lakes, {"P1", "p2"})
    withdraw(spark, lakes, str(tmp_path), ["P2"])
    assert read_lakes(spark, lakes).count() == 0
