"""Numbering the rows of groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loyalspark.llm.components import stored
from loyalspark.llm.places import partitions


def numbered(rows: DataFrame, group: str, keys: list[str], name: str = "number") -> DataFrame:
    """Number the rows of each ``group`` from 0 in an order shuffled by a hash of ``keys``.

    Groups are cut into hash buckets that are numbered apart and then shifted by the sizes of the
    buckets before, so no task gets a whole group.  Null groups form one group.
    """
    count = partitions(rows.sparkSession)
    rows = rows.withColumn("_hash", F.xxhash64(*keys)).withColumn("_bucket", F.pmod("_hash", F.lit(count)))
    before = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    sizes = rows.groupBy(group, "_bucket").agg(F.count("*").alias("_size"))
    shifts = sizes.select(F.col(group).alias("_group"), F.col("_bucket").alias("_part"),
                          F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_shift"))
    own = Window.partitionBy(group, "_bucket").orderBy("_hash", *keys)
    return (rows.withColumn("_own", F.row_number().over(own) - 1)
            .join(shifts, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_bucket") == F.col("_part")))
            .withColumn(name, F.col("_own") + F.col("_shift"))
            .drop("_hash", "_bucket", "_own", "_group", "_part", "_shift"))


def placed(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """Number the rows of each ``group`` from 0 in the given order (``place``), with its ``size``.

    Rows are dealt by ranges of group and order, numbered within each range and then shifted by
    the sizes of the ranges before.  Null groups form one group.
    """
    rows = stored(rows.repartitionByRange(partitions(rows.sparkSession), group, *order)
                  .withColumn("_range", F.spark_partition_id()), "ordered")
    whole = Window.partitionBy("_group")
    shifts = (rows.groupBy(F.col(group).alias("_group"), F.col("_range").alias("_part")).agg(F.count("*").alias("_rows"))
              .withColumn("size", F.sum("_rows").over(whole))
              .withColumn("_shift", F.sum("_rows").over(whole.orderBy("_part")) - F.col("_rows")).drop("_rows"))
    own = Window.partitionBy(group, "_range").orderBy(*order)
    return (rows.withColumn("_own", F.row_number().over(own) - 1)
            .join(shifts, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_range") == F.col("_part")))
            .withColumn("place", F.col("_own") + F.col("_shift")).drop("_own", "_shift", "_range", "_group", "_part"))
