"""Nightly upkeep: the balance view brought up to date from new bookings, and a tidy purchase log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, LongType, StructField, StructType, TimestampNTZType

from loyalspark import schemas
from loyalspark.functions.points import month_of, points, year_of
from loyalspark.operators import balances as BAL
from loyalspark.schemas import K
from loyalspark.sources.month_table import MONTH, MonthTable

CHANGE_COLUMNS = BAL.BALANCE_COLUMNS + ["old_amount", "old_maxdate"]
VIEW_SCHEMA = StructType([*schemas.MONTHLY_BALANCES.fields, StructField("old_amount", LongType()),
                          StructField("old_maxdate", TimestampNTZType()), StructField("changed", BooleanType())])
LOG_SCHEMA = StructType([*schemas.PURCHASES.fields, *(StructField(name, IntegerType()) for name in MONTH)])


def create_balance_view(spark: SparkSession, root: str) -> MonthTable:
    """An empty monthly balance view for ``update_balances`` to keep."""
    return MonthTable.create(spark, root, VIEW_SCHEMA)


def open_balance_view(spark: SparkSession, root: str) -> MonthTable:
    return MonthTable(spark, root, VIEW_SCHEMA)


def update_balances(view: MonthTable, purchases: DataFrame) -> DataFrame:
    """Bring the view up to date with the purchases booked since its last update; returns what changed.

    New are purchases with a ``seq`` above the position the view has recorded.  Only months that they
    are dated in are read and written again, late bookings into old months included; the other months
    belong to the new version as they are.  A changed row carries the balance that it replaces
    (``old_amount``, ``old_maxdate``), null for a new key.  Rows of a key are added up, so a balance
    equals ``monthly_balance`` over all purchases.  Purchases without a ``seq`` are never new; those
    without a date or member form keys with nulls.  A run without new purchases writes nothing.
    """
    last = view.position()
    new = purchases.where(F.col("seq").isNotNull() if last is None else F.col("seq") > last)
    position = new.agg(F.max("seq")).first()[0]
    if position is None:
        return view.spark.createDataFrame([], view.schema).select(*CHANGE_COLUMNS)
    new = new.where(F.col("seq") <= position)  # bookings that arrive meanwhile wait for the next run
    months = new.select(year_of("date").alias("year"), month_of("date").alias("month"))
    stored = view.read(months).select(*BAL.BALANCE_COLUMNS, F.lit(False).alias("changed"))
    both = stored.unionByName(BAL.monthly_balance(new).withColumn("changed", F.lit(True)))
    old = ~F.col("changed")
    merged = both.groupBy(*K).agg(
        F.sum("amount").alias("amount"), F.max("maxdate").alias("maxdate"),
        F.max(F.when(old, F.col("amount"))).alias("old_amount"),
        F.max(F.when(old, F.col("maxdate"))).alias("old_maxdate"), F.max("changed").alias("changed"))
    run = view.replace(merged, position)
    return view.read_run(run).where("changed").select(*CHANGE_COLUMNS)


def create_purchase_log(spark: SparkSession, root: str) -> MonthTable:
    """An empty purchase log, kept by month."""
    return MonthTable.create(spark, root, LOG_SCHEMA)


def append_purchases(log: MonthTable, purchases: DataFrame) -> None:
    """Add purchases to the months that they are dated in."""
    log.append(purchases.withColumn("year", year_of("date")).withColumn("month", month_of("date")))


def compact_purchase_log(log: MonthTable) -> DataFrame:
    """Give each month few files; returns its purchases, points and files before and after."""
    before = log.month_files(log.version())
    log.compact()
    after = log.month_files(log.version())
    totals = log.read().groupBy(*MONTH).agg(
        F.count("*").alias("purchases"), F.sum(points()).cast("bigint").alias("points"))

    def files(months: DataFrame, name: str) -> DataFrame:
        return months.select(*MONTH, F.lit(None).cast("bigint").alias("purchases"),
                             F.lit(None).cast("bigint").alias("points"), F.col("files").alias(name))

    parts = (totals.unionByName(files(before, "files_before"), allowMissingColumns=True)
             .unionByName(files(after, "files"), allowMissingColumns=True))
    return parts.groupBy(*MONTH).agg(
        *(F.max(name).alias(name) for name in ["purchases", "points", "files_before", "files"]))
