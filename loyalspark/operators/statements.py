"""Monthly points statements of members."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loyalspark.functions.points import month_of, points, year_of
from loyalspark.schemas import K

STATEMENT_COLUMNS = K + ["opening", "collected", "refunded", "closing", "partners", "offers"]


def _dated(rows: DataFrame, time: str) -> DataFrame:
    return (rows.withColumn("year", year_of(time)).withColumn("month", month_of(time))
            .where(F.col("member").isNotNull() & F.col("year").isNotNull()))


def member_statements(purchases: DataFrame, treatments: DataFrame) -> DataFrame:
    """One statement for each member and month with a purchase or an offer.

    ``opening`` and ``closing`` are the member's points before and after the month; ``refunded`` sums
    purchases with a negative amount, ``collected`` all others.  ``partners`` lists points by partner,
    refunds included, and ``offers`` the month's offers by time.  Repeated bookings count each time.
    Rows without a member or time belong to no month and are left out; a missing partner comes first.

    Purchases are added up by partner before anything is gathered, so a busy member's lists and its
    running total hold only partners and months.
    """
    refund = F.coalesce(F.col("amount") < 0, F.lit(False))
    by_partner = (_dated(purchases, "date").withColumn("points", F.coalesce(points(), F.lit(0)))
                  .groupBy(*K, "partner").agg(
                      F.sum("points").alias("points"),
                      F.sum(F.when(refund, F.col("points")).otherwise(0)).alias("refunded")))
    earned = by_partner.groupBy(*K).agg(
        F.sum("points").alias("points"), F.sum("refunded").alias("refunded"),
        F.sort_array(F.collect_list(F.struct("partner", "points"))).alias("partners"))
    offered = _dated(treatments, "assigned").groupBy(*K).agg(
        F.sort_array(F.collect_list(F.struct("assigned", "partner", "headline"))).alias("offers"))
    offered = offered.withColumn("offers", F.transform("offers", lambda offer: F.struct(
        offer["partner"].alias("partner"), offer["headline"].alias("headline"), offer["assigned"].alias("assigned"))))
    months = earned.join(offered, K, "full").withColumns({
        "points": F.coalesce("points", F.lit(0)), "refunded": F.coalesce("refunded", F.lit(0)),
        "partners": F.coalesce("partners", F.array().cast(earned.schema["partners"].dataType)),
        "offers": F.coalesce("offers", F.array().cast(offered.schema["offers"].dataType))})
    upto = Window.partitionBy("member").orderBy("year", "month").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    closing = F.sum("points").over(upto)
    return (months.withColumn("closing", closing).withColumn("opening", F.col("closing") - F.col("points"))
            .withColumn("collected", F.col("points") - F.col("refunded")).select(*STATEMENT_COLUMNS))
