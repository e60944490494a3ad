"""Jobs that go on when data arrives, and estimates that hold for groups of any size."""

from __future__ import annotations

import os
import shutil

import pyarrow.parquet as pq

from varlake.operators.layout import approx_bucket_density
from varlake.plans import lakes as L


def test_replaced_input_begins_a_new_state(spark, sf_small, scratch):
    tables = os.path.join(scratch, "tables")
    os.makedirs(tables)
    path = shutil.copyfile(os.path.join(sf_small, "requests.parquet"), os.path.join(tables, "requests.parquet"))
    first = L.continuing_dir(spark, tables, "job", ["requests"])
    assert L.continuing_dir(spark, tables, "job", ["requests"]) == first
    pq.write_table(pq.read_table(path).slice(1), path)
    assert L.continuing_dir(spark, tables, "job", ["requests"]) != first


def test_large_bucket_with_few_samples(spark):
    rows = spark.range(6000).selectExpr(
        "'hg38' AS assembly", "'chr1' AS chrom", "3 AS pos_bucket", "int(3000000 + id) AS pos", "'A' AS ref", "'C' AS alt",
        "if(id % 2 = 0, 'VX0000128', 'VX0000172') AS sample_id",
    )
    row = approx_bucket_density(rows).first()
    assert row.samples == 2 and row.calls == 6000
    assert abs(row.loci - 6000) <= 300 and abs(row.alleles - 6000) <= 300


def test_unfinished_import_is_not_served(spark, scratch):
    L.mark_import(spark, scratch, L.UNFINISHED)
    assert not L.import_finished(spark, scratch)
    L.mark_import(spark, scratch, "2026-01-05 00:00:00")
    assert L.import_finished(spark, scratch)
