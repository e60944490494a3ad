"""Importing VCF files from a landing folder.  Samples and positions are invented for the test."""

from __future__ import annotations

import gzip

import pytest

from varlake.plans.imports import import_files, import_landing
from varlake.sources.lake import read_lakes
from varlake.sources.status import read_status


def _line(pos, gt="0/1"):
    return f"chr1\t{pos}\t.\tA\tG\t.\t.\t.\tGT\t{gt}"


@pytest.fixture()
def landing(tmp_path):
    def put(name, content):
        path = tmp_path / "input" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)

    # Two gzip members, as block-compressed files have; the last line has no end.
    put("S 1/hg38/S 1+a.vcf.gz", gzip.compress(f"#CHROM\n{_line(1)}\r\n".encode()) + gzip.compress(_line(2).encode()))
    put("S2/hg38/S2.vcf", f'{_line(1)}\r{_line(3, "1/1")}\n"\n'.encode())
    put("S2/hg38/deeper/S9.vcf", _line(9).encode())
    put("S2/hg18/S2.vcf", _line(4).encode())
    return str(tmp_path / "input")


def carriers(spark, roots):
    return {(r.assembly, r.pos): (r.entries[0].hom, r.entries[0].het) for r in read_lakes(spark, roots).where("chrom = 'chr1'").collect()}


def test_landing_folder(spark, landing, tmp_path):
    roots = {a: str(tmp_path / "lakes" / a) for a in ("hg19", "hg38")}
    for run in (1, 2):
        import_landing(spark, landing, roots, str(tmp_path / "status"), str(tmp_path / f"staging{run}"))
        assert carriers(spark, roots) == {("hg38", 1): ([], ["S 1+a", "S2"]), ("hg38", 2): ([], ["S 1+a"]), ("hg38", 3): (["S2"], [])}
        rows = read_status(spark, str(tmp_path / "status")).collect()
        assert sorted((r.assembly, r.samples_num) for r in rows) == sorted([("hg19", 0), ("hg38", 2)] * run)


def test_single_file_replaces_the_lake(spark, landing, tmp_path):
    roots = {"hg38": str(tmp_path / "lake")}
    import_landing(spark, landing, roots, str(tmp_path / "status"), str(tmp_path / "one"))
    import_files(spark, f"{landing}/S2/hg38/S2.vcf", roots, str(tmp_path / "status"), str(tmp_path / "two"))
    assert carriers(spark, roots) == {("hg38", 1): ([], ["S2"]), ("hg38", 3): (["S2"], [])}


def test_bgz_names_are_refused(spark, landing, tmp_path):
    (tmp_path / "input" / "S2" / "hg38" / "S3.vcf.bgz").write_bytes(b"")
    with pytest.raises(ValueError, match="bgz"):
        import_landing(spark, landing, {"hg38": str(tmp_path / "lake")}, str(tmp_path / "status"), str(tmp_path / "staging"))
