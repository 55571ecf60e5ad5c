"""Versioned views and append-only logs on shared storage.

A view is never overwritten in place: each write goes to a new version
folder and readers switch to it afterwards, so a job can read the current
version while writing the next one.  Logs are appended, partitioned by year
and month, leaving existing files untouched.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def new_version_path(root: str, name: str) -> str:
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{root.rstrip('/')}/{name}/v-{stamp}-{uuid.uuid4().hex[:8]}"


def write_version(df: DataFrame, root: str, name: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new version of view ``name`` under ``root``; returns its path."""
    path = new_version_path(root, name)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_version(spark: SparkSession, path: str, schema=None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def append_log(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Append rows to a log; existing files are not touched."""
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
