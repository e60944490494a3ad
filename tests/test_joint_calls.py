"""Block-compressed files of many samples.  Samples and calls are invented for the test."""

from __future__ import annotations

import os

import pytest

from varlake.operators.joint_calls import joint_alleles
from varlake.sources.block_gzip import pack, read_block_gzip

HEAD = "##fileformat=VCFv4.2\n#CHROM\tPOS\tID\tREF\tALT\tQUAL\tFILTER\tINFO\tFORMAT\tS1\tS2\tS3\n"
CALLS = [f"chr1\t{pos}\t.\tA\t{'G' * (pos % 7 + 1)}\t.\t.\t.\tGT\t0/1\t{'1/1' if pos % 3 else '0/0'}\t./." for pos in range(1, 400)]


def _write(folder: str, text: str, block: int) -> str:
    path = os.path.join(folder, "joint", "hg38", "cohort.vcf.gz")
    os.makedirs(os.path.dirname(path))
    data = text.encode()
    with open(path, "wb") as out:
        out.write(b"".join(pack(data[i : i + block]) for i in range(0, len(data), block)) + pack(b""))
    return path


# Pieces smaller than a block, of many blocks, and one for the whole file; blocks that end within and between lines.
@pytest.mark.parametrize("block,piece", [(100, 40), (1000, 700), (31, 999), (60_000, 1 << 20)])
def test_every_line_is_read_once(spark, scratch, block, piece):
    path = _write(scratch, HEAD + "\n".join(CALLS) + ("\n" if block > 50 else ""), block)
    rows = read_block_gzip(spark, [path], piece).collect()
    assert sorted(r.line for r in rows) == sorted(CALLS)
    assert {r["columns"].split("\t")[9:] == ["S1", "S2", "S3"] for r in rows} == {True}


def test_damaged_and_cut_off_files_are_named(spark, scratch):
    path = _write(scratch, HEAD + "\n".join(CALLS), 500)
    data = open(path, "rb").read()
    for bad in (data[:-28], data[: len(data) // 2], data[:900] + b"\0\0\0\0" + data[904:]):
        with open(path, "wb") as out:
            out.write(bad)
        with pytest.raises(Exception, match="cohort.vcf.gz is damaged or cut off"):
            read_block_gzip(spark, [path], 300).collect()


def test_carriers_have_the_allele(spark):
    columns = HEAD.splitlines()[1]
    line = "chr1_alt\t5\t.\tA\tG\t.\t.\t.\tGT\t"
    rows = [("c/hg38/f.gz", columns, line + g) for g in ("1/1:3\t0/1\t0/0:1", "0/1\t.\t./.", "0/0\t0/0\t.", "2|0")]
    found = joint_alleles(spark.createDataFrame(rows, "file_path string, columns string, line string")).collect()
    assert [(r.assembly, r.chrom, r.pos, r.hom, r.het) for r in found] == [("hg38", "chr1", 5, ["S1"], ["S1", "S2"])]
