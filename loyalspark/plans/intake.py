"""Taking in the service's raw requests in one run, from enrolment to the offers that purchases earn."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loyalspark import schemas
from loyalspark.operators import campaigns as C
from loyalspark.operators import ledger as L
from loyalspark.operators import messages as M
from loyalspark.operators import speed_layer as SL
from loyalspark.plans.ledger import evaluate_enrolment_requests, evaluate_purchase_requests
from loyalspark.session import new_work_dir
from loyalspark.sources import views
from loyalspark.sources.tables import read_table


def programme_intake_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Enrol members, book purchases on their cards, run the campaign and store each new offer once.

    A purchase can be booked on a new card once its enrolment has arrived.  Writes ``new_members``,
    ``new_accounts``, ``purchase_log``, ``accounts``, ``deltas``, ``new_treatments`` and ``rejects``
    under ``out_dir``.  Returns what happened to every card enrolled or used: whether it is new, its
    purchases, its account afterwards and the partners of its new offers.
    """
    out = out_dir or new_work_dir(spark, "intake")
    table = lambda name: read_table(spark, data_dir, name)
    kept = lambda df, name, schema=None: views.read_version(spark, views.write_version(df, out, name), schema)
    members, accounts, purchases, treatments = map(table, ("members", "accounts", "purchases", "treatments"))
    balances, deltas = table("monthly_balances"), table("delta_balances")

    # New ids lie above all ids in use, so that no left-over row of another table falls to a new member.
    used = max(L.max_id(df, "member") for df in (accounts, purchases, treatments, balances, deltas))
    shift = max(used - L.max_id(members, "id"), 0)
    _, new, refused_enrolments = evaluate_enrolment_requests(table("enrolment_messages"), members)
    new = kept(new.withColumn("id", F.col("id") + shift), "new_members", schemas.MEMBERS)
    opened = kept(L.open_accounts(accounts.limit(0), new), "new_accounts", schemas.ACCOUNTS)
    accounts = accounts.unionByName(opened)

    arrived = M.decode_enrolments(table("enrolment_messages"), ("received_at",)).groupBy("cardnumber").agg(
        F.min_by("received_at", "seq").alias("known_from")).join(new.select("cardnumber"), "cardnumber", "left_semi")
    holders = members.unionByName(new).groupBy("cardnumber").agg(F.min("id").alias("id"))
    bookable, refused = evaluate_purchase_requests(table("purchase_requests"), holders, accounts)
    checked = kept(bookable.join(arrived, "cardnumber", "left").withColumn(
        "early", F.coalesce(F.col("received_at") < F.col("known_from"), F.lit(False))), "checked_requests")
    early = checked.where("early").select("seq", "value", F.lit("unknown_card").alias("reason"))
    kept(refused_enrolments.withColumn("request", F.lit("enrolment")).unionByName(
        refused.unionByName(early).withColumn("request", F.lit("purchase"))), "rejects")

    booked = checked.where(~F.col("early"))
    log = L.assign_ids(booked, L.max_id(purchases, "id")).select(*schemas.PURCHASES.fieldNames())
    views.append_log(log.withColumn("year", F.year("date")).withColumn("month", F.month("date")).repartition("year", "month"),
                     f"{out}/purchase_log", ["year", "month"])
    accounts = kept(L.book_purchases(accounts, booked), "accounts", schemas.ACCOUNTS)

    folded = kept(SL.delta_fold(booked, balances, deltas, keep=("partner", "date", "received_at")), "evaluated_purchases")
    kept(SL.final_deltas(folded, written_at=F.col("received_at")), "deltas")
    offers = kept(C.new_treatments(treatments, C.campaign_rule(folded, keep=("date",)), "date"), "new_treatments", schemas.TREATMENTS)

    cards = new.select("cardnumber", F.col("id").alias("member"), F.lit(True).alias("enrolled"), F.lit(0).alias("purchase"))
    cards = cards.unionByName(booked.select("cardnumber", "member", F.lit(False).alias("enrolled"), F.lit(1).alias("purchase")))
    cards = cards.groupBy("cardnumber", "member").agg(F.max("enrolled").alias("enrolled"), F.sum("purchase").alias("purchases"))
    earned = offers.groupBy("member").agg(F.sort_array(F.collect_set("partner")).alias("new_offers"))
    return cards.join(accounts, "member").join(earned, "member", "left").select(
        "cardnumber", "enrolled", "purchases", "base_points", "status_points", "last_update",
        F.coalesce("new_offers", F.array().cast("array<string>")).alias("new_offers"))
