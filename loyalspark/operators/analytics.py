"""Reporting over the purchase log: per partner and month, top earners, sketches.

Monthly sketches use Spark's mergeable aggregates (HyperLogLog++ for
distinct members, a quantile summary for percentiles), so each month is
reduced map-side and a busy month never lands whole on one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loyalspark.functions.points import month_of, points, year_of
from loyalspark.operators.balances import monthly_balance
from loyalspark.operators.running import running_total


def partner_monthly_points(purchases: DataFrame) -> DataFrame:
    return (purchases.select("partner", year_of("date").alias("year"), month_of("date").alias("month"),
                             "member", points().alias("points"))
            .groupBy("partner", "year", "month")
            .agg(F.count(F.lit(1)).alias("purchases"),
                 F.count_distinct("member").alias("members"),
                 F.sum("points").cast("bigint").alias("points")))


def top_earners_by_month(purchases: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` members with the most points per calendar month.

    Ranking runs on the monthly balances (one row per member and month), so
    each month's window holds its members, not its purchases.  Each month
    is first cut to its per-task top ``n`` by a group-limit, which Spark
    applies before the shuffle.
    """
    balances = monthly_balance(purchases).select("year", "month", "member", "amount")
    w = Window.partitionBy("year", "month").orderBy(F.col("amount").desc(), F.col("member").asc())
    ranked = balances.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= n).select("year", "month", F.col("rank").cast("int"),
                                                   "member", "amount")


def active_members_approx(purchases: DataFrame, rsd: float = 0.01) -> DataFrame:
    return (purchases.select(year_of("date").alias("year"), month_of("date").alias("month"), "member")
            .groupBy("year", "month")
            .agg(F.approx_count_distinct("member", rsd).cast("double").alias("members_approx"),
                 F.count(F.lit(1)).alias("purchases")))


def monthly_balance_quantiles(purchases: DataFrame, accuracy: int = 10_000) -> DataFrame:
    balances = monthly_balance(purchases)
    return (balances.groupBy("year", "month")
            .agg(F.count(F.lit(1)).alias("members"),
                 F.percentile_approx("amount", [0.5, 0.9], accuracy).alias("_q"))
            .select("year", "month", "members", F.col("_q")[0].cast("bigint").alias("p50"),
                    F.col("_q")[1].cast("bigint").alias("p90")))


def purchase_replays(messages: DataFrame) -> DataFrame:
    """Messages whose value repeats an earlier message's value exactly (case, spaces, Unicode).

    Counts of value hashes leave out nearly all messages before any text is shuffled.
    """
    hashed = messages.where(F.col("value").isNotNull()).select("seq", "value", F.xxhash64("value").alias("_hash"))
    often = hashed.groupBy("_hash").count().where(F.col("count") > 1)
    repeated = hashed.join(often, "_hash", "left_semi").drop("_hash")
    first = repeated.groupBy("value").agg(F.min("seq").alias("first_seq"))
    return (running_total(repeated, ["value"], F.lit(1), "copy").join(first, "value")
            .where(F.col("copy") > 1).select("seq", "first_seq", "copy"))
