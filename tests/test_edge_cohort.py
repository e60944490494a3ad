"""Hand-built VCF files covering the import's odd cases, end to end.

All samples, positions and alleles here are invented for the test.
"""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from tests.tables import vcf_text, write_tables
from varlake.plans import queries as Q

A = "input/A/hg19/A.vcf"
B = "input/B/hg19/B.filtered.vcf.gz"
C = "input/C/hg19/C.vcf"


def _row(contig, pos, ref, alt, sample):
    return (contig, pos, ".", ref, alt, ".", ".", ".", ".", sample)


FILES = {
    A: vcf_text(
        _row("chr1", "100", "A", "T", "1/1:30"),
        _row("chr1", "100", "A", "T", "1/1:30"),
        _row("chr1", "100", "A", "G", "0/1"),
        _row("chr1_gl000191_random", "100", "A", "T", "0/1"),
        _row("chr1", "200", "C", "T", "1|1"),
        _row("chr1", "300", "G", "A,C", "1/2"),
        _row("chr1", "400", "T", "C", "0/0"),
        _row("chr1", "999999", "A", "C", "0/1"),
        _row("chr1", "1000000", "A", "C", "0/1"),
        _row("chr1", "2000000", "A", "C", "0/1"),
        _row("chrUn_gl000220", "7", "C", "G", "1/1"),
        _row("chr1", "abc", "A", "T", "0/1"),
    ),
    B: vcf_text(
        _row("chr1", "100", "A", "T", "./."),
        ("chr1", "500", ".", "G", "T", ".", ".", "."),
    ),
    C: vcf_text(),
}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("edge") / "tables")
    requests = [("hg19", "1:100"), ("hg19", "1:999999-2000000"), ("hg19", "1:2000000-9000000"), ("hg19", "1:400-100")]
    return write_tables(spark, folder, FILES, requests)


def test_calls_alleles_loci(spark, tables):
    assert Q.call_table(spark, tables).count() == 14
    assert Q.allele_carriers(spark, tables).count() == 11
    lake = Q.import_vcf_lake(spark, tables)
    rows = lake.collect()
    assert len(rows) == 10
    assert sum(1 for r in rows if r.pos is None) == 1
    assert lake.select("chrom", "pos_bucket").distinct().count() == 5


def test_status(spark, tables):
    row = Q.import_status(spark, tables).where(F.col("assembly") == "hg19").first()
    assert (row.coordinates_num, row.mutations_num, row.samples_num) == (11, 12, 2)
    assert row.update_date
    empty = Q.import_status(spark, tables).where(F.col("assembly") == "hg38").first()
    assert (empty.coordinates_num, empty.mutations_num, empty.samples_num) == (0, 0, 0)


def test_quarantine_reasons(spark, tables):
    reasons = {(r.pos_text, r.reason) for r in Q.line_quarantine(spark, tables).collect()}
    assert ("abc", "bad_position") in reasons
    assert ("500", "short") in reasons
    assert ("7", "unqueryable_chrom") in reasons


def test_layout_check_clean(spark, tables):
    rows = {r.assembly: r for r in Q.lake_layout_check(spark, tables).collect()}
    assert rows["hg19"].loci == 10 and rows["hg19"].partitions == 5
    assert rows["hg19"].misplaced == rows["hg19"].duplicate_loci == rows["hg19"].unsorted == 0
    assert rows["hg38"].loci == 0


def test_status_folder_inside_lake_is_refused(spark, tables, tmp_path):
    from varlake.plans.imports import import_vcfs
    from varlake.sources.tables import read_table

    root = str(tmp_path / "lake")
    with pytest.raises(ValueError):
        import_vcfs(
            spark, read_table(spark, tables, "vcf_lines"), {"hg19": root}, os.path.join(root, "status"),
            str(tmp_path / "stage"),
        )
