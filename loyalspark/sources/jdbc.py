"""Ledger database scans over JDBC.

The ledger's purchase table is read in parallel ranges of ``id`` (one query
per range) with the declared schema; ``preferTimestampNTZ`` keeps purchase
times zone-free.  A JDBC driver for the database must be on the classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loyalspark import schemas


def jdbc_scan(spark: SparkSession, url: str, table: str, schema=None, partition_column: str = "id",
              lower_bound: int | None = None, upper_bound: int | None = None,
              num_partitions: int = 8, properties: dict | None = None) -> DataFrame:
    reader = (spark.read.format("jdbc").option("url", url).option("dbtable", table)
              .option("preferTimestampNTZ", "true"))
    if lower_bound is not None and upper_bound is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound)).option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions)))
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    df = reader.load()
    if schema is not None:
        df = df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
    return df


def jdbc_purchase_scan(spark: SparkSession, url: str, table: str = "purchase", **kwargs) -> DataFrame:
    """The whole purchase table with its declared schema, read in parallel id ranges."""
    return jdbc_scan(spark, url, table, schemas.PURCHASES, **kwargs)
