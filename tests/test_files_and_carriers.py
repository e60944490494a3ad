"""Importing VCF files, and carriers counted per line and per partition."""

from __future__ import annotations

import gzip
import os

import pytest
from varlake.plans.imports import build_loci, import_files
from varlake.sources.lake import read_lakes
from varlake.sources.vcf import read_vcf_text


def test_files_by_glob_give_the_same_lake(spark, scratch):
    rows = {"ONE.vcf": "chr1\t5\t.\tA\tC\t.\t.\t.\tGT\t1/1\n", "TWO.x.vcf.gz": "chr1\t5\t.\tA\tC\t.\t.\t.\tGT\t0/1\n"}
    for name, text in rows.items():
        folder = os.path.join(scratch, "input", name.split(".")[0], "hg38")
        os.makedirs(folder)
        with (gzip.open if name.endswith("gz") else open)(os.path.join(folder, name), "wt") as f:
            f.write("##x\n" + text)
    path = os.path.join(scratch, "input", "*", "hg38")
    roots = {"hg38": os.path.join(scratch, "lake")}
    import_files(spark, path, roots, os.path.join(scratch, "status"), os.path.join(scratch, "staging"))
    lake = read_lakes(spark, roots)
    assert [(e.hom, e.het) for e in lake.first().entries] == [(["ONE"], ["TWO"])]
    table = [(f"input/s/hg38/{name}", text.strip()) for name, text in rows.items()]
    same = build_loci(spark.createDataFrame(table, "file_path string, line string"), ["hg38"])
    assert lake.collect() == same.select(*lake.columns).collect()
    open(os.path.join(scratch, "a.bgz"), "w").close()
    with pytest.raises(ValueError):
        read_vcf_text(spark, os.path.join(scratch, "*.bgz"))
