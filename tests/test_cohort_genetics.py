"""Homozygous runs, case-control tests and frequency files on small rows with known answers."""

from __future__ import annotations

import glob
import math
import os

import pytest

from tests.tables import vcf_text, write_tables
from varlake.operators.association import exact_tests
from varlake.plans import lakes as L
from varlake.plans import queries as Q


def _call(chrom: str, pos: int, genotype: str, alt: str = "C") -> tuple:
    return (chrom, str(pos), ".", "A", alt, ".", ".", ".", "GT", genotype)


def test_runs_cross_buckets_and_end_at_het_positions(spark, scratch):
    one = [_call("chr1", p, "1/1") for p in (5, 900_000, 3_500_000)] + [_call("chr1", 3_600_000, "0/1")]
    one += [_call("chr1", 3_700_000, "1/1"), _call("chr1", 4_699_999, "1/1"), _call("chr1", 4_700_000, "1/1")]
    again = [_call("chr1", 3_500_000, "1/1"), _call("chr1", 4_700_000, "0/1")]
    tables = write_tables(
        spark, os.path.join(scratch, "t"), {"input/S1/hg38/S1.vcf": vcf_text(*one), "input/S1/hg38/S1.rerun.vcf": vcf_text(*again)}
    )
    found = Q.homozygous_runs(spark, tables)
    assert [(r.start_pos, r.end_pos, r.positions) for r in found.collect()] == [(5, 3_500_000, 3)]
    shorter = Q.homozygous_runs(spark, tables, least_span=999_999).collect()
    assert sorted((r.start_pos, r.end_pos, r.positions) for r in shorter) == [(5, 3_500_000, 3), (3_700_000, 4_699_999, 2)]


def test_runs_need_two_shuffles_and_no_join(spark, scratch):
    tables = write_tables(spark, os.path.join(scratch, "t"), {"input/S1/hg38/S1.vcf": vcf_text(_call("chr1", 5, "1/1"))})
    plan = Q.homozygous_runs(spark, tables)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2 and "Join" not in plan


@pytest.mark.parametrize("cases,controls", [(0, 5), (5, 0), (3, 4), (12, 30), (40, 40)])
def test_exact_tests_equal_sums_over_all_tables(cases, controls):
    for carriers in range(cases + controls + 1):
        low, got = exact_tests(cases, controls, carriers)
        ways = [math.comb(cases, x) * math.comb(controls, carriers - x) for x in range(low, min(carriers, cases) + 1)]
        want = [sum(w for w in ways if w <= own) / math.comb(cases + controls, carriers) for own in ways]
        assert got.tolist() == pytest.approx(want, rel=1e-9)


def test_exact_tests_of_a_large_cohort_swap_sides():
    low, p = exact_tests(300_000, 700_000, 5_000)
    other, q = exact_tests(700_000, 300_000, 5_000)
    assert low == other == 0 and p.max() == 1.0
    assert p[1_300:1_700].tolist() == pytest.approx(q[::-1][1_300:1_700].tolist(), rel=1e-6)


def test_an_allele_of_all_cases_stands_out(spark, scratch):
    rows = {f"input/S{i}/hg38/S{i}.vcf": vcf_text(_call("chr1", 9, "0/1"), *[_call("chr2", 7, "1/1")] * (i % 2)) for i in range(10)}
    tables = write_tables(spark, os.path.join(scratch, "t"), rows)
    found = {r.chrom: r for r in Q.case_control_alleles(spark, tables).collect()}
    assert (found["chr2"].case_carriers, found["chr2"].control_carriers) == (5, 0)
    assert found["chr2"].p_value == pytest.approx(2 / math.comb(10, 5)) and found["chr2"].q_value == pytest.approx(4 / math.comb(10, 5))
    assert found["chr1"].p_value == found["chr1"].q_value == 1.0


def test_frequency_files_hold_header_and_records_in_order(spark, scratch):
    files = {
        "input/S1/hg38/S1.vcf": vcf_text(_call("chr2", 10, "1/2", "C,G"), _call("chr2", 9, "1|1:7")),
        "input/S2/hg38/S2.vcf": vcf_text(_call("chr2", 10, "0/1"), _call("chr2", 10, "1/1"), _call("chr2", 11, "./.")),
        "input/S3/hg38/S3.vcf": vcf_text(_call("chr10", 500_000, "2", "T,,")),
    }
    tables = write_tables(spark, os.path.join(scratch, "t"), files)
    records = [r.line for r in Q.export_frequency_vcf(spark, tables).orderBy("assembly", "line_no").collect()]
    assert [tuple(line.split("\t")[i] for i in (0, 1, 4, 7)) for line in records] == [
        ("chr2", "9", "C", "AC=2;AN=6"),
        ("chr2", "10", "C", "AC=3;AN=6"),
        ("chr2", "10", "G", "AC=1;AN=6"),
    ]
    folder = L.dataset_dir(spark, tables).removeprefix("file:")
    names = glob.glob(os.path.join(folder, "frequencies-*", "*.vcf"))
    texts = {os.path.basename(n): open(n).read().splitlines() for n in names}
    assert texts["hg38.vcf"][0] == "##fileformat=VCFv4.2" and texts["hg38.vcf"][3].startswith("#CHROM")
    assert texts["hg38.vcf"][4:] == records and len(texts["hg19.vcf"]) == 4
