"""Audits and reports that follow offers and speed-layer states over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loyalspark.functions.points import month_of, points, year_of
from loyalspark.operators import speed_layer as SL
from loyalspark.operators.balances import keyed_view
from loyalspark.operators.messages import TREATMENT_HEADLINE
from loyalspark.operators.running import running_total
from loyalspark.schemas import K

WINDOW_DAYS = 30


def delta_timeline(folded: DataFrame, deltas: DataFrame) -> DataFrame:
    """Every delta state a month went through: the stored one as step 0, then one for each change.

    ``folded`` is the result of ``delta_fold`` with ``received_at``.  Each change adds a positive
    increment, so a key's states differ in their amount: purchases that rewrote a state unchanged
    are found by it, without another pass in ``seq`` order.
    """
    states = folded.where(F.col("delta") > 0).groupBy(*K, F.col("delta").alias("amount")).agg(
        F.min(F.when(F.col("accepted"), F.col("seq"))).alias("seq"),
        F.min_by("maxdate", "seq").alias("maxdate"), F.max_by("received_at", "seq").alias("written_at"))
    changes = running_total(states.where(F.col("seq").isNotNull()), K, F.lit(1), "step")
    rewritten = states.where(F.col("seq").isNull()).select(
        *K, F.lit(True).alias("_again"), F.col("written_at").alias("_rewritten_at"))
    first = keyed_view(deltas, [*K, "amount", "maxdate", "written_at"]).join(rewritten, K, "left").select(
        *K, F.lit(0).cast("bigint").alias("step"), F.lit(None).cast("bigint").alias("seq"), "amount", "maxdate",
        F.when(F.col("_again"), F.col("_rewritten_at")).otherwise(F.col("written_at")).alias("written_at"))
    return first.unionByName(changes)


def fold_by_day(keyed: DataFrame, hot_rows: int = SL.DEFAULT_HOT_ROWS) -> DataFrame:
    """Keyed purchases with their ``day`` of arrival, folded as under a batch run every midnight.

    Each day starts without stored deltas, against the totals of all earlier days.
    """
    keyed = SL.materialize(keyed)
    by_day = [*K, "day"]
    earlier = Window.partitionBy(*K).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    views = keyed.groupBy(*by_day).agg(F.sum("points").alias("_sum"), F.max("date").alias("_last")).select(
        *by_day, F.count("*").over(earlier).alias("_days"), F.sum("_sum").over(earlier).alias("_b_amount"),
        F.max("_last").over(earlier).alias("_b_maxdate"))
    hot = SL.find_hot_keys(keyed, hot_rows)
    gate = SL.gate_columns(F.col("_days") > 0, F.col("_b_amount"), F.col("_b_maxdate"))
    rows = SL.gated_rows(keyed, None, None, hot).drop("balance", "increment", "mark").join(views, by_day).select("*", *gate)
    return SL.fold_deltas(rows.drop("_days", "_b_amount", "_b_maxdate"), keys=by_day,
                          checkpoint=hot is not None, chunked=hot is not None)


def daily_replay(purchases: DataFrame, threshold: int = 199, min_year: int = 2015,
                 hot_rows: int = SL.DEFAULT_HOT_ROWS) -> DataFrame:
    """Campaign decisions under a batch run every midnight, beside those that exact points would give.

    A purchase belongs to the day of its ``received_at``; without one, to a last day of its own.
    """
    arrived = F.coalesce(F.to_date("received_at"), F.lit("9999-12-31").cast("date"))
    keyed = SL.materialize(SL.keyed_purchases(purchases).withColumn("day", arrived).select(
        "seq", *K, "day", "date", "points"))  # decoded once, for all passes of the running total
    folded = fold_by_day(running_total(keyed, [*K, "day"], F.col("points"), "today"), hot_rows)
    exact = F.col("balance") + F.col("today")
    fires = lambda total: (total > threshold) & (F.col("year") >= min_year)
    return folded.select("seq", *K, "balance", "delta", exact.alias("exact"),
                         fires(F.col("balance") + F.col("delta")).alias("offered"), fires(exact).alias("due"))


def lookup_answers(lookups: DataFrame, members: DataFrame, purchases: DataFrame,
                   hot_rows: int = SL.DEFAULT_HOT_ROWS) -> DataFrame:
    """The points of the current month that each card lookup showed, beside the exact ones at that moment.

    Shown were the nightly batch ``balance`` and the speed layer's ``delta`` of the day.  Lookups of
    cards without a member are left out.  ``seq`` follows ``received_at``, as both tell the arrival order.

    Within a day a delta only grows, so the one at a given time is the largest so far.  Points and
    deltas are summed up by minute first: a task sees one minute's purchases of a month, or its minutes.
    """
    holder = members.groupBy("cardnumber").agg(F.min("id").alias("member"))
    asked = lookups.join(holder, "cardnumber").select(
        "lookup_id", "member", year_of("asked_at").alias("year"), month_of("asked_at").alias("month"),
        F.col("asked_at").alias("at"))
    keyed = SL.keyed_purchases(purchases).where(F.col("received_at").isNotNull()).join(
        asked.select(*K).distinct(), K, "left_semi").withColumn("day", F.to_date("received_at"))
    seen = fold_by_day(keyed, hot_rows).select(
        *K, F.col("received_at").alias("at"), "points", F.when(F.col("delta") > 0, F.col("delta")).alias("delta"))
    rows = seen.unionByName(asked, allowMissingColumns=True).withColumn("day", F.to_date("at")).withColumn(
        "minute", F.hour("at") * 60 + F.minute("at"))

    cell = [*K, "day", "minute"]
    before = lambda keys, order: Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    today = before([*K, "day"], ["minute"])
    total = lambda column, window: F.coalesce(F.sum(column).over(window), F.lit(0))
    carried = rows.groupBy(*cell).agg(F.sum("points").alias("_points"), F.max("delta").alias("_delta")).select(
        *cell, total("_points", before(K, ["day", "minute"])).alias("_all"), total("_points", today).alias("_today"),
        F.max("_delta").over(today).alias("_held"))
    upto = Window.partitionBy(*cell).orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    own = rows.select(*cell, "lookup_id", total("points", upto).alias("_points"), F.max("delta").over(upto).alias("_delta"))
    return own.where(F.col("lookup_id").isNotNull()).join(carried, cell).select(
        "lookup_id", *K, (F.col("_all") - F.col("_today")).alias("balance"),
        F.coalesce(F.greatest("_held", "_delta"), F.lit(0)).alias("delta"), (F.col("_all") + F.col("_points")).alias("exact"))


def offer_delivery(fired: DataFrame, published: DataFrame, stored: DataFrame,
                   headline: str = TREATMENT_HEADLINE) -> DataFrame:
    """Members and partners whose offers were not published as often as fired, or never stored."""
    def tagged(offers: DataFrame, *flags: int) -> DataFrame:
        return offers.where(F.col("headline") == headline).select(
            "member", "partner", *[F.lit(f).cast("bigint").alias(n)
                                   for f, n in zip(flags, ("fired", "published", "stored"), strict=True)])

    seen = tagged(fired, 1, 0, 0).union(tagged(published, 0, 1, 0)).union(tagged(stored, 0, 0, 1))
    return (seen.groupBy("member", "partner")
            .agg(F.sum("fired").alias("fired"), F.sum("published").alias("published"),
                 (F.max("stored") > 0).alias("stored"))
            .where((F.col("fired") != F.col("published")) | ~F.col("stored")))


def offer_response(treatments: DataFrame, purchases: DataFrame) -> DataFrame:
    """Purchases at an offer's partner in the 30 days before and after it, per partner, headline and month.

    Both sides meet on member, partner and a block of 30 days, so a busy member's purchases are spread
    over blocks and only meet offers of that time.
    """
    offer = ["member", "partner", "headline", "assigned"]
    span = F.expr(f"INTERVAL '{WINDOW_DAYS}' DAY")
    block = lambda ts: F.floor(F.datediff(ts, F.lit("1970-01-01").cast("date")) / WINDOW_DAYS)
    offers = treatments.groupBy(*offer).agg(F.count("*").alias("copies")).withColumn(
        "block", F.explode_outer(F.sequence(block(F.col("assigned") - span), block(F.col("assigned") + span))))
    bought = purchases.select(
        F.col("member").alias("_member"), F.col("partner").alias("_partner"), block(F.col("date")).alias("_block"),
        "date", points().alias("points"), (F.coalesce("amount", F.lit(0)) >= 0).cast("int").alias("purchase"))
    near = ((F.col("member") == F.col("_member")) & (F.col("partner") == F.col("_partner"))
            & (F.col("block") == F.col("_block")) & (F.col("date") > F.col("assigned") - span)
            & (F.col("date") <= F.col("assigned") + span))
    after = F.col("date") > F.col("assigned")
    total = lambda when, what: F.coalesce(F.sum(F.when(when, F.col(what))), F.lit(0))
    each = offers.join(bought, near, "left").groupBy(*offer, "copies").agg(
        total(~after, "purchase").alias("purchases_before"), total(after, "purchase").alias("purchases_after"),
        total(~after, "points").alias("points_before"), total(after, "points").alias("points_after"))
    times = lambda column: F.sum(F.col("copies") * column).cast("bigint")
    measures = ["purchases_before", "purchases_after", "points_before", "points_after"]
    return each.groupBy("partner", "headline", F.year("assigned").alias("year"), F.month("assigned").alias("month")).agg(
        times(F.lit(1)).alias("offers"), times((F.col("purchases_after") > 0).cast("int")).alias("responded"),
        *[times(F.col(m)).alias(m) for m in measures])


def member_profiles(members: DataFrame, accounts: DataFrame, serving: DataFrame, treatments: DataFrame) -> DataFrame:
    """One nested profile per member: card, account, monthly points and stored offers."""
    account = accounts.dropDuplicates(["member"]).select(
        "member", F.struct("base_points", "status_points", "last_update").alias("account"))
    balances = serving.groupBy("member").agg(
        F.sort_array(F.collect_list(F.struct("year", "month", "total"))).alias("balances"))
    by_time = treatments.groupBy("member").agg(
        F.sort_array(F.collect_list(F.struct("assigned", "partner", "headline"))).alias("_offers"))
    offers = by_time.select("member", F.transform(
        "_offers", lambda o: F.struct(o.partner.alias("partner"), o.headline.alias("headline"),
                                      o.assigned.alias("assigned"))).alias("offers"))
    profile = members.select(
        F.col("id").alias("member"), "lastname", "firstname",
        F.struct(F.col("cardnumber").alias("number"), "partner").alias("card"), "enrolment_date")
    return (profile.join(account, "member", "left").join(balances, "member", "left").join(offers, "member", "left")
            .select(*profile.columns, "account", F.coalesce("balances", F.array()).alias("balances"),
                    F.coalesce("offers", F.array()).alias("offers")))
