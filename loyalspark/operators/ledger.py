"""The ledger: enrolment, accounts and booking.

Reference-style single-row service calls become bulk operators over
DataFrames of requests.  Arrival order is ``seq``; every per-key "first"
or "last" is an aggregate (``min_by`` / ``max_by``), never a global sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loyalspark.functions.points import points

MEMBER_COLUMNS = ["id", "lastname", "firstname", "cardnumber", "partner", "enrolment_date"]
ACCOUNT_COLUMNS = ["member", "base_points", "status_points", "last_update"]


def first_request_per_card(requests: DataFrame, stored_members: DataFrame) -> DataFrame:
    """Requests that win their card: the earliest per card, and only for cards not in use.

    Returns the winning request rows (all their columns).
    """
    winners = (requests.groupBy("cardnumber")
               .agg(F.min("seq").alias("seq")))
    fresh = winners.join(stored_members.select("cardnumber"), "cardnumber", "left_anti")
    return requests.join(fresh, ["cardnumber", "seq"], "left_semi")


def assign_ids(rows: DataFrame, base: int) -> DataFrame:
    """Give each row an ``id`` above ``base`` that no other row has, in ``seq`` order.

    Ids are as far apart as the rows' unique ``seq`` values, so no row needs to know of the others.
    """
    first = rows.agg(F.min("seq")).first()[0] or 0
    return rows.withColumn("id", F.col("seq") - F.lit(first) + F.lit(base + 1))


def max_id(df: DataFrame, column: str) -> int:
    """The largest value of an id column (0 for an empty table): one scalar to the driver."""
    return df.agg(F.max(column)).first()[0] or 0


def enrol_members(stored: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Enrol decoded requests; a card already in use (stored or earlier request) is refused.

    Returns ``(all_members, new_members, refused)`` where ``refused`` holds
    the refused request rows.
    """
    accepted = first_request_per_card(requests, stored)
    refused = requests.join(accepted.select("seq"), "seq", "left_anti")
    new = assign_ids(accepted, max_id(stored, "id")).select(*MEMBER_COLUMNS)
    return stored.select(*MEMBER_COLUMNS).unionByName(new), new, refused


def open_accounts(accounts: DataFrame, members: DataFrame) -> DataFrame:
    """Give each member without an account a zero account dated at enrolment."""
    missing = members.join(accounts.select(F.col("member").alias("id")), "id", "left_anti")
    new = missing.select(F.col("id").alias("member"), F.lit(0).cast("bigint").alias("base_points"),
                         F.lit(0).cast("bigint").alias("status_points"),
                         F.col("enrolment_date").alias("last_update"))
    return accounts.select(*ACCOUNT_COLUMNS).unionByName(new)


def book_purchases(accounts: DataFrame, purchases: DataFrame) -> DataFrame:
    """Add purchases to lifetime accounts.

    Base and status points are summed separately (a null status counts 0);
    ``last_update`` is the date of the purchase with the largest ``seq`` --
    the last booked, not the latest dated.  Purchases without an account are
    not booked.
    """
    totals = (purchases.groupBy("member")
              .agg(F.sum("base_points").alias("_base"),
                   F.sum(F.coalesce(F.col("status_points"), F.lit(0))).alias("_status"),
                   F.max_by("date", "seq").alias("_last")))
    joined = accounts.join(totals, "member", "left")
    return joined.select(
        "member",
        (F.col("base_points") + F.coalesce(F.col("_base"), F.lit(0))).cast("bigint").alias("base_points"),
        (F.col("status_points") + F.coalesce(F.col("_status"), F.lit(0))).cast("bigint").alias("status_points"),
        F.coalesce(F.col("_last"), F.col("last_update")).alias("last_update"))


def account_reconciliation(accounts: DataFrame, purchases: DataFrame) -> DataFrame:
    """Members whose lifetime account points differ from their booked purchases' points."""
    acc = accounts.select("member", (F.col("base_points") + F.col("status_points")).alias("account_points"))
    pur = purchases.groupBy("member").agg(F.sum(points()).alias("purchase_points"))
    joined = acc.join(pur, "member", "full")
    purchase_points = F.coalesce(F.col("purchase_points"), F.lit(0)).cast("bigint")
    diff = (F.col("account_points") - purchase_points).cast("bigint")
    return (joined.select("member", F.col("account_points").cast("bigint").alias("account_points"),
                          purchase_points.alias("purchase_points"), diff.alias("diff"))
            .where(F.col("diff").isNull() | (F.col("diff") != 0)))


def ledger_orphans(members: DataFrame, accounts: DataFrame, purchases: DataFrame,
                   treatments: DataFrame) -> DataFrame:
    """Member ids referred to by the ledger that lack a member row or an account."""
    refs = (members.select(F.col("id").alias("member"), F.lit(1).alias("m"), F.lit(0).alias("a"),
                           F.lit(0).alias("p"), F.lit(0).alias("t"))
            .unionByName(accounts.select("member", F.lit(0).alias("m"), F.lit(1).alias("a"),
                                         F.lit(0).alias("p"), F.lit(0).alias("t")))
            .unionByName(purchases.select("member", F.lit(0).alias("m"), F.lit(0).alias("a"),
                                          F.lit(1).alias("p"), F.lit(0).alias("t")))
            .unionByName(treatments.select("member", F.lit(0).alias("m"), F.lit(0).alias("a"),
                                           F.lit(0).alias("p"), F.lit(1).alias("t"))))
    per_member = refs.where(F.col("member").isNotNull()).groupBy("member").agg(
        (F.max("m") > 0).alias("has_member"), (F.max("a") > 0).alias("has_account"),
        F.sum("p").cast("bigint").alias("purchases"), F.sum("t").cast("bigint").alias("treatments"))
    return per_member.where(~F.col("has_member") | ~F.col("has_account"))
