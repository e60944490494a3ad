"""Jobs without a SQL statement, checked against plain Python over the same rows."""

from __future__ import annotations

import math
import os
import re

import pyarrow.parquet as pq
import pytest

from tests.compare import duck, rows_of_duck
from varlake.plans import queries as Q
from varlake.plans import reference_sql as R

BLANK = re.compile(r"[ \t\n\x0b\f\r]*\Z")


def _inventory(path: str) -> dict:
    t = pq.read_table(path, columns=["file_path", "line"]).to_pylist()
    out: dict[str, dict] = {}
    for row in t:
        f, line = row["file_path"], row["line"]
        d = out.setdefault(f, {"h": 0, "b": 0, "d": 0, "hs": None, "seen": False, "alleles": set()})
        if line.startswith("#"):
            d["h"] += 1
            if line.startswith("#CHROM") and not d["seen"]:
                d["seen"] = True
                parts = line.split("\t")
                d["hs"] = parts[9] if len(parts) >= 10 else None
        elif BLANK.match(line):
            d["b"] += 1
        else:
            d["d"] += 1
            x = [p if p != "" else None for p in line.split("\t")]
            x += [None] * (10 - len(x))
            contig, pos_text, ref, alt = x[0], x[1], x[3], x[4]
            chrom = contig.split("_")[0] if contig is not None else None
            pos = None
            if pos_text is not None:
                m = re.fullmatch(r"[ \t\n\x0b\f\r]*([+-]?[0-9]+)[ \t\n\x0b\f\r]*", pos_text)
                if m and -(2**31) <= int(m.group(1)) < 2**31:
                    pos = int(m.group(1))
            if None not in (chrom, pos, ref, alt):
                d["alleles"].add((chrom, pos, ref, alt))
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_file_inventory(spark, data_dir, folder):
    tables = os.path.join(data_dir, folder)
    want = _inventory(os.path.join(tables, "vcf_lines.parquet"))
    got = {r.file_path: r for r in Q.file_inventory(spark, tables).collect()}
    assert set(got) == set(want)
    for f, d in want.items():
        r = got[f]
        sample = f.rsplit("/", 1)[-1].split(".", 1)[0]
        assert (r.header_lines, r.blank_lines, r.data_lines) == (d["h"], d["b"], d["d"]), f
        assert r.header_sample == d["hs"], f
        assert r.sample_mismatch == (d["hs"] is not None and d["hs"] != sample), f
        assert r.distinct_alleles == len(d["alleles"]), f
        assert r.sample_id == sample


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_import_status_approx_within_three_percent(spark, data_dir, folder):
    tables = os.path.join(data_dir, folder)
    exact = {r[0]: r[1:] for r in rows_of_duck(duck(tables), R.IMPORT_STATUS_COUNTS_SQL)}
    for r in Q.import_status_approx(spark, tables).collect():
        for est, true in zip((r.coordinates_num, r.mutations_num, r.samples_num), exact[r.assembly]):
            assert est >= 0 and abs(est - true) <= 0.03 * true, (r, exact[r.assembly])


def test_bucket_cardinality_within_five_percent(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.01")
    exact = {(r.assembly, r.chrom, r.pos_bucket): r for r in Q.bucket_density(spark, tables).collect()}
    got = Q.approx_bucket_cardinality(spark, tables).collect()
    assert len(got) == len(exact)
    for r in got:
        e = exact[(r.assembly, r.chrom, r.pos_bucket)]
        assert r.calls == e.calls
        for est, true in ((r.loci, e.loci), (r.alleles, e.alleles), (r.samples, e.samples)):
            assert abs(est - true) <= 0.05 * true, (r, e)
