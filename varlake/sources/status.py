"""The import status log: one JSON-lines row per assembly per import run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from varlake.schema import STATUS
from varlake.sources import fs


def check_status_path(spark: SparkSession, status_path: str, lake_roots: list[str]) -> None:
    """Refuse a status folder inside a lake, where the next import would erase it."""
    for root in lake_roots:
        if fs.is_within(spark, status_path, root):
            raise ValueError(f"status folder {status_path!r} lies inside lake {root!r}")


def write_status(status: DataFrame, status_path: str) -> None:
    """Append status rows as one JSON-lines file; earlier rows stay."""
    status.select(*STATUS.fieldNames()).coalesce(1).write.mode("append").json(status_path)


def read_status(spark: SparkSession, status_path: str) -> DataFrame:
    """Every status row logged so far."""
    if not fs.exists(spark, status_path):
        return spark.createDataFrame([], STATUS)
    return spark.read.schema(STATUS).json(status_path)
