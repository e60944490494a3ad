"""Small input tables written by tests, in the layout the jobs read."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import SparkSession

from varlake import schema as S

T0 = dt.datetime(2026, 1, 5, 0, 0, 0)


def vcf_text(*rows: tuple) -> list[str]:
    """Header lines plus tab-joined data lines (each row is its fields)."""
    head = ["##fileformat=VCFv4.2", "#CHROM\tPOS\tID\tREF\tALT\tQUAL\tFILTER\tINFO\tFORMAT\tS"]
    return head + ["\t".join(r) for r in rows]


def write_tables(
    spark: SparkSession,
    folder: str,
    files: dict[str, list[str]],
    requests: list[tuple[str | None, str | None]] = (),
    arrivals: list[tuple[str, dt.datetime | None, int]] | None = None,
    assemblies: dict[str, str] | None = None,
) -> str:
    """Write the four tables into ``folder`` and return it.

    ``files`` maps a path to its lines; ``requests`` are (assembly, query)
    pairs given ids in order; ``arrivals`` default to one per file, batch 1.
    """
    os.makedirs(folder, exist_ok=True)
    lines = [(path, line) for path, body in files.items() for line in body]
    spark.createDataFrame(lines, S.VCF_LINES).coalesce(1).write.parquet(os.path.join(folder, "vcf_lines.parquet"))
    if arrivals is None:
        arrivals = [(p, T0, 1) for p in files]
    spark.createDataFrame(arrivals, S.VCF_FILES).coalesce(1).write.parquet(os.path.join(folder, "vcf_files.parquet"))
    reqs = [(i + 1, T0 + dt.timedelta(minutes=i), a, q) for i, (a, q) in enumerate(requests)]
    spark.createDataFrame(reqs, S.REQUESTS).coalesce(1).write.parquet(os.path.join(folder, "requests.parquet"))
    cat = assemblies or {"hg19": "lake/hg19", "hg38": "lake/hg38"}
    spark.createDataFrame(sorted(cat.items()), S.ASSEMBLIES).coalesce(1).write.parquet(
        os.path.join(folder, "assemblies.parquet")
    )
    return folder
