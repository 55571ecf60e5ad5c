"""Batch and serving layers: monthly balances, upserts and precomputed + increment.

All keyed by ``K = (member, year, month)``.  Aggregations use Spark's
partial (map-side) aggregation, so a member with a large share of the
purchases is summed in parallel before the shuffle; joins between the two
views are equi-joins on the full key, which adaptive execution turns into
broadcast joins when one side turns out small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loyalspark.functions.points import month_of, points, year_of
from loyalspark.schemas import K

BALANCE_COLUMNS = K + ["amount", "maxdate"]
DELTA_COLUMNS = K + ["amount", "maxdate", "written_at"]


def keyed_view(view: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """A balance view with one row per key.

    Stored views hold at most one row per key; rows repeated by a faulty
    writer are exact copies, so keeping any one of them is lossless.
    """
    cols = columns or view.columns
    return view.select(*cols).dropDuplicates(K)


def monthly_balance(purchases: DataFrame) -> DataFrame:
    """Points and latest purchase time per member and calendar month, with no filter."""
    return (purchases
            .select("member", year_of("date").alias("year"), month_of("date").alias("month"),
                    points().alias("points"), "date")
            .groupBy(*K)
            .agg(F.sum("points").cast("bigint").alias("amount"), F.max("date").alias("maxdate")))


def upsert_balances(old: DataFrame, new: DataFrame) -> DataFrame:
    """New rows replace old rows of their key; old keys not recomputed survive unchanged."""
    old_rows = keyed_view(old, BALANCE_COLUMNS)
    new_rows = new.select(*BALANCE_COLUMNS)
    return old_rows.join(new_rows.select(*K), K, "left_anti").unionByName(new_rows)


def serving_balance(balances: DataFrame, deltas: DataFrame) -> DataFrame:
    """Precomputed plus increment for every key in either view."""
    b = keyed_view(balances, K + ["amount"]).withColumnRenamed("amount", "b_amount")
    d = keyed_view(deltas, K + ["amount"]).withColumnRenamed("amount", "d_amount")
    joined = b.join(d, K, "full")
    balance = F.coalesce(F.col("b_amount"), F.lit(0)).cast("bigint")
    delta = F.coalesce(F.col("d_amount"), F.lit(0)).cast("bigint")
    return joined.select(*K, balance.alias("balance"), delta.alias("delta"),
                         (balance + delta).alias("total"))


def monthly_qualifiers(serving: DataFrame, threshold: int = 199, min_year: int = 2015) -> DataFrame:
    """Keys whose balance plus delta already exceeds the campaign threshold."""
    return serving.where((F.col("total") > threshold) & (F.col("year") >= min_year))


def serving_balance_audit(serving: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Keys where precomputed plus increment disagrees with a full recompute."""
    s = serving.select(*K, F.col("total").alias("serving_total"))
    r = recomputed.select(*K, F.col("amount").alias("recomputed"))
    joined = s.join(r, K, "full")
    serving_total = F.coalesce(F.col("serving_total"), F.lit(0)).cast("bigint")
    recomputed_total = F.coalesce(F.col("recomputed"), F.lit(0)).cast("bigint")
    return (joined.select(*K, serving_total.alias("serving_total"),
                          recomputed_total.alias("recomputed"),
                          (serving_total - recomputed_total).alias("diff"))
            .where(F.col("diff") != 0))


def expire_deltas(deltas: DataFrame, as_of, ttl_seconds: int = 172_800) -> DataFrame:
    """Stored deltas still alive at ``as_of``: written less than ``ttl_seconds`` before it."""
    alive = (F.col("written_at") + F.make_dt_interval(secs=F.lit(ttl_seconds))) > F.lit(as_of).cast("timestamp_ntz")
    return deltas.where(alive)


def balance_preview(view: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` rows in key order (a top-n sort, no full sort)."""
    return view.orderBy(*K).limit(n)


def member_balance_history(view: DataFrame, members: DataFrame) -> DataFrame:
    """All view rows of the given members, in member and month order."""
    return view.join(members.select(F.col("member")).distinct(), "member", "left_semi").orderBy(*K)
