"""Audits of the speed layer and of offers, and the member export, over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loyalspark.operators import audits
from loyalspark.operators import messages as M
from loyalspark.operators import speed_layer as SL
from loyalspark.plans import batch, speed
from loyalspark.sources.tables import read_table


def member_delta_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delta state of every member and month, with the purchase that made it."""
    deltas = read_table(spark, data_dir, "delta_balances")
    purchases = M.decode_purchase_events(read_table(spark, data_dir, "purchase_messages"), ("received_at",))
    folded = SL.delta_fold(purchases, read_table(spark, data_dir, "monthly_balances"), deltas, keep=("received_at",))
    return audits.delta_timeline(folded, deltas).select(
        "member", "year", "month", "step", "seq", "amount", "maxdate", "written_at")


def daily_lambda_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """The purchase topic under a nightly batch run: offers made beside offers due."""
    return audits.daily_replay(
        M.decode_purchase_events(read_table(spark, data_dir, "purchase_messages"), ("received_at",)))


def lookup_answer_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly points members were shown at each card lookup beside the exact ones at that moment."""
    return audits.lookup_answers(
        read_table(spark, data_dir, "card_lookups"), read_table(spark, data_dir, "members"),
        M.decode_purchase_events(read_table(spark, data_dir, "purchase_messages"), ("received_at",)))


def offer_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Campaign offers lost, repeated or never stored between the rule and the offer table."""
    return audits.offer_delivery(
        speed.campaign_rule(spark, data_dir),
        M.decode_treatment_events(read_table(spark, data_dir, "treatment_messages")),
        read_table(spark, data_dir, "treatments"))


OFFER_RESPONSE_REPORT_SQL = """
WITH o AS (SELECT *, row_number() OVER () AS offer FROM treatments),
     e AS (
  SELECT o.offer, o.partner, o.headline, year(o.assigned) AS year, month(o.assigned) AS month,
         count(*) FILTER (p.date <= o.assigned AND coalesce(p.amount, 0) >= 0) AS purchases_before,
         count(*) FILTER (p.date > o.assigned AND coalesce(p.amount, 0) >= 0) AS purchases_after,
         sum(p.base_points + coalesce(p.status_points, 0)) FILTER (p.date <= o.assigned) AS points_before,
         sum(p.base_points + coalesce(p.status_points, 0)) FILTER (p.date > o.assigned) AS points_after
  FROM o LEFT JOIN purchases p ON p.member = o.member AND p.partner = o.partner
    AND p.date > o.assigned - INTERVAL 30 DAY AND p.date <= o.assigned + INTERVAL 30 DAY
  GROUP BY ALL)
SELECT partner, headline, CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month, count(*) AS offers,
       count(*) FILTER (purchases_after > 0) AS responded,
       CAST(sum(purchases_before) AS BIGINT) AS purchases_before,
       CAST(sum(purchases_after) AS BIGINT) AS purchases_after,
       CAST(coalesce(sum(points_before), 0) AS BIGINT) AS points_before,
       CAST(coalesce(sum(points_after), 0) AS BIGINT) AS points_after
FROM e GROUP BY ALL
"""


def offer_response_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Did members buy more at a partner in the 30 days after its offer than before?"""
    return audits.offer_response(read_table(spark, data_dir, "treatments"), read_table(spark, data_dir, "purchases"))


def member_profile_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """One nested profile per member for services that show members their card and points."""
    return audits.member_profiles(
        read_table(spark, data_dir, "members"), read_table(spark, data_dir, "accounts"),
        batch.serving_balance(spark, data_dir), read_table(spark, data_dir, "treatments"))
