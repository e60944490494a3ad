"""Readers for the input tables, each with its fixed schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varlake import schema as S
from varlake.sources import fs

TABLE_SCHEMAS = {
    "vcf_lines": S.VCF_LINES,
    "vcf_files": S.VCF_FILES,
    "requests": S.REQUESTS,
    "assemblies": S.ASSEMBLIES,
}


def table_path(tables_dir: str, name: str) -> str:
    return fs.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read input table ``name`` from ``tables_dir`` with its fixed schema."""
    schema = TABLE_SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(tables_dir, name))


def load_catalog(assemblies: DataFrame) -> dict[str, str]:
    """The assembly catalog as ``{assembly: lake_root}``, read on the driver."""
    rows = (
        assemblies.where(F.col("assembly").isNotNull() & F.col("lake_root").isNotNull())
        .select("assembly", "lake_root")
        .collect()
    )
    catalog: dict[str, str] = {}
    for r in rows:
        if r.assembly in catalog and catalog[r.assembly] != r.lake_root:
            raise ValueError(f"assembly {r.assembly!r} names two lake roots")
        catalog[r.assembly] = r.lake_root
    return catalog


def catalog_frame(spark: SparkSession, catalog: dict[str, str]) -> DataFrame:
    """The catalog back as a small DataFrame of (assembly, lake_root)."""
    return spark.createDataFrame(sorted(catalog.items()), S.ASSEMBLIES)
