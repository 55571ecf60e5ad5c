"""Parquet table access with declared schemas.

Tables live as ``<data_dir>/<name>.parquet``.  Reading with the declared
schema keeps the scan's ``ReadSchema`` exact and lets Catalyst prune columns
and push filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loyalspark import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one ledger table or message log with its declared schema."""
    schema = schemas.TABLES.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def read_any(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table whose schema the engine does not own (shared tables)."""
    return spark.read.parquet(table_path(data_dir, name))
