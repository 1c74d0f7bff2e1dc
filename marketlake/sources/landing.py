"""Readers for the landed raw tables.

Each landed table is a Parquet dataset named after the table below a landing folder.
Readers only declare the scan; column pruning and filter pushdown happen when later
steps select and filter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_landed(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Scan one landed table."""
    return spark.read.parquet(table_path(base, name))
