"""Partition statistics follow imports and merges, and odd chromosomes keep their names."""

from __future__ import annotations

import datetime as dt
import os
from varlake.sources.lake import merge_partitions, read_lakes, write_lake


def call(contig: str, pos: int | str, genotype: str = "0/1") -> tuple:
    return (contig, str(pos), ".", "A", "C", ".", "PASS", ".", "GT", genotype)


def rows(df) -> list[str]:
    return sorted(str(r) for r in df.collect())


def test_folders_with_few_loci_are_shared_among_writers(spark, scratch):
    # Made-up loci: twenty full buckets, then a contig with one locus in each of forty.
    dense = spark.range(2000).selectExpr("'chr1' AS chrom", "int(id % 20) AS pos_bucket", "int(id % 20 * 1000000 + id) AS pos")
    sparse = spark.range(40).selectExpr("'odd' AS chrom", "int(id) AS pos_bucket", "int(id * 1000000) AS pos")
    entries = "array(named_struct('ref', 'A', 'alt', 'C', 'hom', array('Q1'), 'het', array('Q2'))) AS entries"
    write_lake(dense.unionByName(sparse).selectExpr("*", entries), scratch)
    writers = [name.split("-")[1] for _, _, names in os.walk(os.path.join(scratch, "chrom=odd")) for name in names if name.startswith("part-")]
    assert len(writers) == 40
    assert max(writers.count(w) for w in writers) <= 30


def test_merged_lakes_have_few_folders(spark, scratch):
    # Made-up loci, one in each of forty buckets.
    entries = "array(named_struct('ref', 'A', 'alt', 'C', 'hom', array('Q1'), 'het', array('Q2'))) AS entries"
    loci = spark.range(40).selectExpr("'chr1' AS chrom", "int(id) AS pos_bucket", "int(id * 1000000) AS pos", entries)
    merge_partitions(loci, scratch)
    assert len(os.listdir(os.path.join(scratch, "chrom=chr1"))) == 1
    assert rows(read_lakes(spark, {"hg38": scratch}).drop("assembly")) == rows(loci)
