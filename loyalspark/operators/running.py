"""Running totals of keys of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 1_000_000
CELLS = 100_000


def seq_blocks(rows: DataFrame, block_rows: int) -> DataFrame:
    """Add ``_block``, which cuts ``seq`` into ranges of about ``block_rows`` rows, whatever its values are.

    Rows are counted in ``CELLS`` equal ranges of ``seq``, and neighbouring ones are joined to blocks;
    only a burst within one of them stays together.  The table of cells is small enough to broadcast.
    """
    count, low, high = rows.agg(F.count("seq"), F.min("seq"), F.max("seq")).first()
    if count <= block_rows:
        return rows.withColumn("_block", F.lit(0).cast("bigint"))
    width = (high - low) // CELLS + 1
    cell = F.expr(f"(seq - {low}) div {width}")
    upto = Window.orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    blocks = rows.groupBy(cell.alias("_cell")).agg(F.count("*").alias("_rows")).select(
        "_cell", F.floor(F.coalesce(F.sum("_rows").over(upto), F.lit(0)) / block_rows).alias("_block"))
    return rows.withColumn("_cell", cell).join(F.broadcast(blocks), "_cell").drop("_cell")


def running_total(rows: DataFrame, keys: list[str], value: Column, name: str) -> DataFrame:
    """Add the sum of ``value`` over each key's rows up to the current one in ``seq`` order.

    Keys are cut into blocks by ``seq_blocks`` that are summed apart and then shifted by the totals
    of the blocks before, so no task gets all rows of a busy key.
    """
    rows = seq_blocks(rows.withColumn("_value", value), BLOCK_ROWS)
    blocks = [*keys, "_block"]
    earlier = Window.partitionBy(*keys).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    shifts = rows.groupBy(*blocks).agg(F.sum("_value").alias("_total")).select(
        *blocks, F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_shift"))
    upto = Window.partitionBy(*blocks).orderBy("seq").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (rows.withColumn("_own", F.sum("_value").over(upto)).join(shifts, blocks)
            .withColumn(name, (F.col("_own") + F.col("_shift")).cast("bigint"))
            .drop("_value", "_block", "_own", "_shift"))
