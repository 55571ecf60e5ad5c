"""Batch-layer and serving queries over a folder of tables.

Each function takes ``(spark, data_dir)``.  Where the result can be stated
in SQL, a reference statement (DuckDB dialect, tables as views under their
names) sits beside the query as a ``*_SQL`` constant; the test-suite runs
both and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loyalspark.functions.partners import partner_table
from loyalspark.functions.points import month_of, points, year_of
from loyalspark.operators import analytics, balances
from loyalspark.schemas import K
from loyalspark.sources.tables import read_table

EXPIRY_AS_OF = "2017-08-25 00:00:00"
DELTA_TTL_SECONDS = 172_800


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


# -------------------------------------------------------------- points and keys

PURCHASE_POINTS_SQL = """
SELECT id, member, base_points + coalesce(status_points, 0) AS points FROM purchases
"""


def purchase_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points a purchase earns: base plus status points (null status counts 0)."""
    return _t(spark, data_dir, "purchases").select("id", "member", points().alias("points"))


MONTH_KEY_SQL = """
SELECT id, member, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month
FROM purchases
"""


def month_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each purchase keyed by the calendar year and month of its own zone-free date."""
    return _t(spark, data_dir, "purchases").select(
        "id", "member", year_of("date").alias("year"), month_of("date").alias("month"))


PARTNER_DISPLAY_NAMES_SQL = """
SELECT p.id, p.partner, n.display_name AS partner_name
FROM purchases p LEFT JOIN (SELECT DISTINCT ON (code) code, display_name FROM partners) n
  ON p.partner = n.code
"""


def partner_display_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each purchase's partner code with its display name (null for an unknown code).

    The partner table is a fixed, four-row domain, so it is broadcast.
    """
    partners = _t(spark, data_dir, "partners").dropDuplicates(["code"])
    return (_t(spark, data_dir, "purchases").select("id", "partner")
            .join(F.broadcast(partners), F.col("partner") == F.col("code"), "left")
            .select("id", "partner", F.col("display_name").alias("partner_name")))


# -------------------------------------------------------------- monthly balances

MONTHLY_BALANCE_SQL = """
SELECT member, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       CAST(sum(base_points + coalesce(status_points, 0)) AS BIGINT) AS amount,
       max(date) AS maxdate
FROM purchases GROUP BY ALL
"""


def monthly_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points and latest purchase time per member and calendar month, no filter."""
    return balances.monthly_balance(_t(spark, data_dir, "purchases"))


BATCH_BALANCE_JOB_SQL = """
WITH new AS (""" + MONTHLY_BALANCE_SQL + """),
old AS (SELECT DISTINCT ON (member, year, month) member, year, month, amount, maxdate
        FROM monthly_balances)
SELECT * FROM new
UNION ALL
SELECT o.* FROM old o ANTI JOIN new n USING (member, year, month)
"""

BALANCE_PREVIEW_SQL = """
SELECT member, year, month, amount, maxdate FROM monthly_balances ORDER BY member, year, month LIMIT 10
"""


def balance_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first ten rows of the monthly balance view, in key order."""
    return balances.balance_preview(_t(spark, data_dir, "monthly_balances"), 10)


MEMBER_BALANCE_HISTORY_SQL = """
SELECT DISTINCT ON (member, year, month) member, year, month, amount, maxdate
FROM monthly_balances
WHERE member IN (SELECT m.id FROM members m SEMI JOIN card_lookups c USING (cardnumber))
ORDER BY member, year, month
"""


def member_balance_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly balance rows of the members behind a batch of cards, in month order."""
    members = _t(spark, data_dir, "members")
    cards = _t(spark, data_dir, "card_lookups")
    asked = members.join(cards.select("cardnumber"), "cardnumber", "left_semi").select(
        F.col("id").alias("member"))
    view = balances.keyed_view(_t(spark, data_dir, "monthly_balances"))
    return balances.member_balance_history(view, asked)


# -------------------------------------------------------------- serving layer

SERVING_BALANCE_SQL = """
WITH b AS (SELECT DISTINCT ON (member, year, month) member, year, month, amount FROM monthly_balances),
     d AS (SELECT DISTINCT ON (member, year, month) member, year, month, amount FROM delta_balances)
SELECT coalesce(b.member, d.member) AS member, coalesce(b.year, d.year) AS year,
       coalesce(b.month, d.month) AS month,
       CAST(coalesce(b.amount, 0) AS BIGINT) AS balance, CAST(coalesce(d.amount, 0) AS BIGINT) AS delta,
       CAST(coalesce(b.amount, 0) + coalesce(d.amount, 0) AS BIGINT) AS total
FROM b FULL JOIN d ON b.member = d.member AND b.year = d.year AND b.month = d.month
"""


def serving_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precomputed plus increment: current points of every member and month."""
    return balances.serving_balance(_t(spark, data_dir, "monthly_balances"),
                                    _t(spark, data_dir, "delta_balances"))


MONTHLY_QUALIFIERS_SQL = ("SELECT * FROM (" + SERVING_BALANCE_SQL +
                          ") WHERE total > 199 AND year >= 2015")


def monthly_qualifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members and months whose balance plus delta already exceeds the campaign threshold."""
    return balances.monthly_qualifiers(serving_balance(spark, data_dir))


SERVING_BALANCE_AUDIT_SQL = """
WITH s AS (""" + SERVING_BALANCE_SQL + """), r AS (""" + MONTHLY_BALANCE_SQL + """),
j AS (
  SELECT coalesce(s.member, r.member) AS member, coalesce(s.year, r.year) AS year,
         coalesce(s.month, r.month) AS month,
         CAST(coalesce(s.total, 0) AS BIGINT) AS serving_total,
         CAST(coalesce(r.amount, 0) AS BIGINT) AS recomputed
  FROM s FULL JOIN r ON s.member = r.member AND s.year = r.year AND s.month = r.month)
SELECT member, year, month, serving_total, recomputed, serving_total - recomputed AS diff
FROM j WHERE serving_total <> recomputed
"""


def serving_balance_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precomputed plus increment against a full recompute from the purchase log."""
    return balances.serving_balance_audit(serving_balance(spark, data_dir),
                                          monthly_balance(spark, data_dir))


EXPIRE_DELTAS_SQL = """
SELECT * FROM delta_balances
WHERE written_at + INTERVAL 172800 SECOND > TIMESTAMP '2017-08-25 00:00:00'
"""


def expire_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored deltas still alive at the fixed clock 2017-08-25T00:00 with a 48-hour TTL."""
    return balances.expire_deltas(_t(spark, data_dir, "delta_balances"), EXPIRY_AS_OF, DELTA_TTL_SECONDS)


SERVING_BALANCE_BY_CARD_SQL = """
WITH m AS (SELECT DISTINCT ON (cardnumber) cardnumber, id FROM members),
b AS (SELECT DISTINCT ON (member, year, month) member, year, month, amount FROM monthly_balances),
d AS (SELECT DISTINCT ON (member, year, month) member, year, month, amount, written_at FROM delta_balances),
l AS (SELECT c.lookup_id, m.id AS member, c.asked_at,
             CAST(year(c.asked_at) AS INTEGER) AS year, CAST(month(c.asked_at) AS INTEGER) AS month
      FROM card_lookups c JOIN m USING (cardnumber))
SELECT l.lookup_id, l.member, l.year, l.month,
       CAST(coalesce(b.amount, 0) AS BIGINT) AS balance,
       CAST(CASE WHEN d.written_at + INTERVAL 172800 SECOND > l.asked_at THEN coalesce(d.amount, 0)
                 ELSE 0 END AS BIGINT) AS delta,
       CAST(coalesce(b.amount, 0) + CASE WHEN d.written_at + INTERVAL 172800 SECOND > l.asked_at
                 THEN coalesce(d.amount, 0) ELSE 0 END AS BIGINT) AS total
FROM l LEFT JOIN b ON b.member = l.member AND b.year = l.year AND b.month = l.month
       LEFT JOIN d ON d.member = l.member AND d.year = l.year AND d.month = l.month
"""


def serving_balance_by_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card lookups answered with the member's live points for the month of the lookup.

    A delta counts only while alive at the lookup time (48-hour TTL).
    """
    members = _t(spark, data_dir, "members").select("cardnumber", F.col("id").alias("member")) \
        .dropDuplicates(["cardnumber"])
    lookups = (_t(spark, data_dir, "card_lookups").join(members, "cardnumber")
               .select("lookup_id", "member", "asked_at", year_of("asked_at").alias("year"),
                       month_of("asked_at").alias("month")))
    b = balances.keyed_view(_t(spark, data_dir, "monthly_balances"), K + ["amount"]) \
        .withColumnRenamed("amount", "b_amount")
    d = balances.keyed_view(_t(spark, data_dir, "delta_balances"), K + ["amount", "written_at"]) \
        .withColumnRenamed("amount", "d_amount")
    joined = lookups.join(b, K, "left").join(d, K, "left")
    alive = (F.col("written_at") + F.make_dt_interval(secs=F.lit(DELTA_TTL_SECONDS))) > F.col("asked_at")
    balance = F.coalesce(F.col("b_amount"), F.lit(0)).cast("bigint")
    delta = F.when(F.coalesce(alive, F.lit(False)), F.coalesce(F.col("d_amount"), F.lit(0))) \
        .otherwise(F.lit(0)).cast("bigint")
    return joined.select("lookup_id", "member", "year", "month", balance.alias("balance"),
                         delta.alias("delta"), (balance + delta).alias("total"))


# -------------------------------------------------------------- reports

PARTNER_MONTHLY_POINTS_SQL = """
SELECT partner, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       count(*) AS purchases, count(DISTINCT member) AS members,
       CAST(sum(base_points + coalesce(status_points, 0)) AS BIGINT) AS points
FROM purchases GROUP BY ALL
"""


def partner_monthly_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points, purchases and active members per partner and calendar month."""
    return analytics.partner_monthly_points(_t(spark, data_dir, "purchases"))


TOP_EARNERS_BY_MONTH_SQL = """
SELECT year, month, CAST(rank AS INTEGER) AS rank, member, amount FROM (
  SELECT year, month, member, amount,
         row_number() OVER (PARTITION BY year, month ORDER BY amount DESC, member ASC) AS rank
  FROM (""" + MONTHLY_BALANCE_SQL + """)) WHERE rank <= 10
"""


def top_earners_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten members who earned the most points in each calendar month."""
    return analytics.top_earners_by_month(_t(spark, data_dir, "purchases"), 10)


def active_members_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct members with a purchase per month (HyperLogLog++, 1% error)."""
    return analytics.active_members_approx(_t(spark, data_dir, "purchases"))


def monthly_balance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of members' monthly points, per month."""
    return analytics.monthly_balance_quantiles(_t(spark, data_dir, "purchases"))
