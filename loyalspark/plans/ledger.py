"""Ledger queries and jobs: members, accounts, stored offers and lookups by card.

Jobs (``*_job``) also write their outputs -- new versions of the ledger
tables, append-only logs and a rejects table -- under ``out_dir`` (by
default a fresh folder in the session's shared checkpoint folder) and return
their main result read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loyalspark import schemas
from loyalspark.functions.partners import is_partner
from loyalspark.functions.timestamps import format_local_datetime
from loyalspark.operators import ledger as L
from loyalspark.operators import lookups as LK
from loyalspark.operators import messages as M
from loyalspark.operators import validation as V
from loyalspark.session import new_work_dir
from loyalspark.sources import views
from loyalspark.sources.tables import read_table


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def _cards(spark: SparkSession, data_dir: str) -> DataFrame:
    return _t(spark, data_dir, "card_lookups")


def _offer_member_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return _t(spark, data_dir, "treatment_messages").where(F.col("msg_key").isNotNull()) \
        .select(F.col("msg_key").alias("member"))


# ------------------------------------------------------------------ scans

MEMBER_LIST_SQL = "SELECT * FROM members"
PURCHASE_LEDGER_SCAN_SQL = "SELECT * FROM purchases"


def member_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """All enrolled members with the declared schema, names exactly as stored."""
    return _t(spark, data_dir, "members")


def purchase_ledger_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole purchase table with its declared schema (see ``sources.jdbc`` for the database path)."""
    return _t(spark, data_dir, "purchases")


# ------------------------------------------------------------------ lookups

MEMBERS_BY_CARD_SQL = "SELECT * FROM members SEMI JOIN card_lookups USING (cardnumber)"
MEMBERS_BY_ID_SQL = """
SELECT * FROM members WHERE id IN (SELECT msg_key FROM treatment_messages WHERE msg_key IS NOT NULL)
"""
ACCOUNTS_BY_CARD_SQL = """
SELECT m.cardnumber, a.member, a.base_points, a.status_points, a.last_update
FROM (SELECT * FROM members SEMI JOIN card_lookups USING (cardnumber)) m JOIN accounts a ON a.member = m.id
"""
ACCOUNTS_BY_MEMBER_SQL = "SELECT * FROM accounts WHERE member IN (SELECT member FROM delta_balances)"
PURCHASES_BY_CARD_SQL = """
SELECT m.cardnumber, p.*
FROM (SELECT * FROM members SEMI JOIN card_lookups USING (cardnumber)) m JOIN purchases p ON p.member = m.id
"""
TREATMENTS_BY_CARD_SQL = """
SELECT m.cardnumber, t.member, t.partner, t.headline, t.assigned
FROM (SELECT * FROM members SEMI JOIN card_lookups USING (cardnumber)) m JOIN treatments t ON t.member = m.id
"""
TREATMENTS_BY_MEMBER_SQL = """
SELECT * FROM treatments WHERE member IN (SELECT msg_key FROM treatment_messages WHERE msg_key IS NOT NULL)
"""


def members_by_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """The members behind a batch of card numbers (each once)."""
    return LK.members_by_card(_t(spark, data_dir, "members"), _cards(spark, data_dir))


def members_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """The members for a batch of member ids (the keys of offer messages)."""
    return LK.members_by_id(_t(spark, data_dir, "members"), _offer_member_ids(spark, data_dir))


def accounts_by_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lifetime account behind each asked card."""
    return LK.accounts_by_card(_t(spark, data_dir, "accounts"), _t(spark, data_dir, "members"),
                               _cards(spark, data_dir))


def accounts_by_member(spark: SparkSession, data_dir: str) -> DataFrame:
    """The accounts of a batch of member ids (the members of the delta view)."""
    return LK.accounts_by_member(_t(spark, data_dir, "accounts"), _t(spark, data_dir, "delta_balances"))


def purchases_by_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """All purchases made with each asked card, unordered."""
    return LK.purchases_by_card(_t(spark, data_dir, "purchases"), _t(spark, data_dir, "members"),
                                _cards(spark, data_dir))


def treatments_by_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stored offers for each asked card."""
    return LK.treatments_by_card(_t(spark, data_dir, "treatments"), _t(spark, data_dir, "members"),
                                 _cards(spark, data_dir))


def treatments_by_member(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stored offers for a batch of member ids."""
    return LK.treatments_by_member(_t(spark, data_dir, "treatments"), _offer_member_ids(spark, data_dir))


def resolve_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each decoded purchase request with the member id behind its card (null if unknown)."""
    requests = M.decode_purchase_requests(_t(spark, data_dir, "purchase_requests"))
    resolved = LK.resolve_cards(requests, _t(spark, data_dir, "members"))
    return resolved.select("seq", "cardnumber", "member", "partner", "amount", "currency",
                           "base_points", "status_points", "date")


# ------------------------------------------------------------------ accounts

OPEN_ACCOUNTS_SQL = """
SELECT * FROM accounts
UNION ALL
SELECT id AS member, CAST(0 AS BIGINT), CAST(0 AS BIGINT), enrolment_date FROM members
ANTI JOIN accounts ON accounts.member = members.id
"""
BOOK_PURCHASES_SQL = """
SELECT a.member, a.base_points + coalesce(t.b, 0) AS base_points,
       a.status_points + coalesce(t.s, 0) AS status_points, coalesce(t.last, a.last_update) AS last_update
FROM accounts a LEFT JOIN (
  SELECT member, CAST(sum(base_points) AS BIGINT) AS b, CAST(sum(coalesce(status_points, 0)) AS BIGINT) AS s,
         arg_max(date, seq) AS last
  FROM purchases GROUP BY member) t ON t.member = a.member
"""
ACCOUNT_RECONCILIATION_SQL = """
WITH a AS (SELECT member, base_points + status_points AS account_points FROM accounts),
p AS (SELECT member, CAST(sum(base_points + coalesce(status_points, 0)) AS BIGINT) AS purchase_points
      FROM purchases GROUP BY member),
j AS (SELECT coalesce(a.member, p.member) AS member, a.account_points,
             CAST(coalesce(p.purchase_points, 0) AS BIGINT) AS purchase_points
      FROM a FULL JOIN p ON a.member = p.member)
SELECT member, account_points, purchase_points, account_points - purchase_points AS diff
FROM j WHERE account_points IS NULL OR account_points <> purchase_points
"""
LEDGER_ORPHANS_SQL = """
WITH ids AS (SELECT id AS member FROM members UNION SELECT member FROM accounts
             UNION SELECT member FROM purchases UNION SELECT member FROM treatments),
f AS (SELECT i.member,
             EXISTS (SELECT 1 FROM members m WHERE m.id = i.member) AS has_member,
             EXISTS (SELECT 1 FROM accounts a WHERE a.member = i.member) AS has_account,
             (SELECT count(*) FROM purchases p WHERE p.member = i.member) AS purchases,
             (SELECT count(*) FROM treatments t WHERE t.member = i.member) AS treatments
      FROM ids i WHERE i.member IS NOT NULL)
SELECT * FROM f WHERE NOT has_member OR NOT has_account
"""


def open_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every account, plus a zero account dated at enrolment for each member without one."""
    return L.open_accounts(_t(spark, data_dir, "accounts"), _t(spark, data_dir, "members"))


def book_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lifetime accounts after booking every purchase in seq order."""
    return L.book_purchases(_t(spark, data_dir, "accounts"), _t(spark, data_dir, "purchases"))


def account_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members whose account points disagree with their booked purchases."""
    return L.account_reconciliation(_t(spark, data_dir, "accounts"), _t(spark, data_dir, "purchases"))


def ledger_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Member ids referred to by the ledger that lack a member row or an account."""
    return L.ledger_orphans(_t(spark, data_dir, "members"), _t(spark, data_dir, "accounts"),
                            _t(spark, data_dir, "purchases"), _t(spark, data_dir, "treatments"))


# ------------------------------------------------------------------ validation

VALIDATE_PURCHASES_SQL = """
SELECT id, errors FROM (
  SELECT p.id, list_filter([
    CASE WHEN p.member IS NULL THEN 'missing_member' END,
    CASE WHEN p.partner IS NULL THEN 'missing_partner' END,
    CASE WHEN p.amount IS NULL THEN 'missing_amount' END,
    CASE WHEN p.currency IS NULL THEN 'missing_currency' END,
    CASE WHEN p.base_points IS NULL THEN 'missing_base_points' END,
    CASE WHEN p.date IS NULL THEN 'missing_date' END,
    CASE WHEN p.seq IS NULL THEN 'missing_seq' END,
    CASE WHEN p.partner IS NULL OR p.partner NOT IN ('BOOKS', 'ECOMMERCE', 'SUPERMARKET', 'HOLIDAY')
         THEN 'bad_partner' END,
    CASE WHEN p.currency IS NULL OR NOT regexp_full_match(p.currency, '[A-Z]{3}') THEN 'bad_currency' END,
    CASE WHEN p.member IS NULL OR p.member NOT IN (SELECT id FROM members WHERE id IS NOT NULL)
         THEN 'unknown_member' END], lambda x: x IS NOT NULL) AS errors
  FROM purchases p) WHERE len(errors) > 0
"""
VALIDATE_MEMBERS_SQL = """
SELECT id, cardnumber, errors FROM (
  SELECT id, cardnumber, list_filter([
    CASE WHEN lastname IS NULL THEN 'missing_lastname' END,
    CASE WHEN firstname IS NULL THEN 'missing_firstname' END,
    CASE WHEN cardnumber IS NULL THEN 'missing_cardnumber' END,
    CASE WHEN partner IS NULL THEN 'missing_partner' END,
    CASE WHEN enrolment_date IS NULL THEN 'missing_enrolment_date' END,
    CASE WHEN partner IS NULL OR partner NOT IN ('BOOKS', 'ECOMMERCE', 'SUPERMARKET', 'HOLIDAY')
         THEN 'bad_partner' END,
    CASE WHEN id IS NOT NULL AND count(*) OVER (PARTITION BY id) > 1 THEN 'duplicate_id' END,
    CASE WHEN cardnumber IS NOT NULL AND count(*) OVER (PARTITION BY cardnumber) > 1
         THEN 'duplicate_card' END], lambda x: x IS NOT NULL) AS errors
  FROM members) WHERE len(errors) > 0
"""
VALIDATE_TREATMENTS_SQL = """
SELECT member, partner, headline, errors FROM (
  SELECT member, partner, headline, list_filter([
    CASE WHEN partner IS NULL THEN 'missing_partner' END,
    CASE WHEN headline IS NULL THEN 'missing_headline' END,
    CASE WHEN assigned IS NULL THEN 'missing_assigned' END,
    CASE WHEN partner IS NULL OR partner NOT IN ('BOOKS', 'ECOMMERCE', 'SUPERMARKET', 'HOLIDAY')
         THEN 'bad_partner' END,
    CASE WHEN member IS NULL OR member NOT IN (SELECT id FROM members WHERE id IS NOT NULL)
         THEN 'unknown_member' END,
    CASE WHEN count(*) OVER (PARTITION BY member, partner, headline) > 1 THEN 'duplicate_key' END],
    lambda x: x IS NOT NULL) AS errors
  FROM treatments) WHERE len(errors) > 0
"""


def validate_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Booked purchases with every fault listed in order."""
    return V.validate_purchases(_t(spark, data_dir, "purchases"), _t(spark, data_dir, "members"))


def validate_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Member rows with every fault listed in order."""
    return V.validate_members(_t(spark, data_dir, "members"))


def validate_treatments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored offers with every fault listed in order."""
    return V.validate_treatments(_t(spark, data_dir, "treatments"), _t(spark, data_dir, "members"))


# ------------------------------------------------------------------ enrolment

def evaluate_enrolment_requests(messages: DataFrame, members: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(all members, new members, rejects) for a batch of enrolment messages."""
    evaluated = M.parsed_once(M.evaluate_enrolments(messages))
    valid = evaluated.where(F.col("reason").isNull()).select(*M.ENROLMENT_COLUMNS)
    invalid = evaluated.where(F.col("reason").isNotNull()).select("seq", "value", "reason")
    everyone, new, refused = L.enrol_members(members, valid)
    refusals = refused.select("seq").join(messages.select("seq", "value"), "seq") \
        .select("seq", "value", F.lit("card_in_use").alias("reason"))
    return everyone, new, invalid.unionByName(refusals)


def enrol_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """The member table after enrolling decoded requests; a card already in use is refused."""
    everyone, _, _ = evaluate_enrolment_requests(_t(spark, data_dir, "enrolment_messages"),
                                                 _t(spark, data_dir, "members"))
    return everyone


def enrolment_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrolment requests not accepted, with the first reason (including 'card_in_use')."""
    _, _, rejects = evaluate_enrolment_requests(_t(spark, data_dir, "enrolment_messages"),
                                                _t(spark, data_dir, "members"))
    return rejects


def enrolment_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Enrol new cards once, open a zero account for each, quarantine the rest.

    Writes the new members (appended to the member ledger), their accounts
    and the rejects under ``out_dir``; returns the new members read back.
    """
    out = out_dir or new_work_dir(spark, "enrolment")
    members = _t(spark, data_dir, "members")
    _, new, rejects = evaluate_enrolment_requests(_t(spark, data_dir, "enrolment_messages"), members)
    new_path = views.write_version(new, out, "new_members")
    new_members = views.read_version(spark, new_path, schemas.MEMBERS)
    accounts = L.open_accounts(_t(spark, data_dir, "accounts").limit(0), new_members)
    views.write_version(accounts, out, "new_accounts")
    views.append_log(new_members, f"{out}/members_log")
    views.write_version(rejects, out, "enrolment_rejects")
    return new_members


# ------------------------------------------------------------------ booking

def evaluate_purchase_requests(requests: DataFrame, members: DataFrame, accounts: DataFrame):
    """(booked requests with member, rejects) for a batch of purchase request messages."""
    evaluated = M.parsed_once(M.evaluate_purchase_requests(requests))
    valid = evaluated.where(F.col("reason").isNull()).select(*M.REQUEST_COLUMNS, "value", "received_at")
    invalid = evaluated.where(F.col("reason").isNotNull()).select("seq", "value", "reason")
    resolved = LK.resolve_cards(valid, members)
    has_account = accounts.select("member").distinct().withColumn("_acct", F.lit(True))
    checked = resolved.join(has_account, "member", "left")
    reason = (F.when(F.col("member").isNull(), F.lit("unknown_card"))
              .when(F.col("_acct").isNull(), F.lit("no_account")))
    checked = checked.withColumn("reason", reason)
    booked = checked.where(F.col("reason").isNull()).drop("reason", "_acct")
    refused = checked.where(F.col("reason").isNotNull()).select("seq", "value", "reason")
    return booked, invalid.unionByName(refused)


def purchase_request_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase requests that cannot be booked, with the first reason."""
    _, rejects = evaluate_purchase_requests(_t(spark, data_dir, "purchase_requests"),
                                            _t(spark, data_dir, "members"), _t(spark, data_dir, "accounts"))
    return rejects


def purchase_booking_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Book card-keyed purchase requests onto lifetime accounts.

    Writes the rejects, appends the booked purchases (new ids, their seq) to
    the month-partitioned purchase log, writes the purchase events they
    publish and the updated accounts; returns the updated accounts.
    """
    out = out_dir or new_work_dir(spark, "booking")
    members = _t(spark, data_dir, "members")
    accounts = _t(spark, data_dir, "accounts")
    purchases = _t(spark, data_dir, "purchases")
    booked, rejects = evaluate_purchase_requests(_t(spark, data_dir, "purchase_requests"), members, accounts)
    views.write_version(rejects, out, "purchase_request_rejects")
    log_rows = L.assign_ids(booked, L.max_id(purchases, "id")).select(
        "id", "member", "partner", "amount", "currency", "base_points", "status_points", "date", "seq")
    views.append_log(log_rows.withColumn("year", F.year("date")).withColumn("month", F.month("date")),
                     f"{out}/purchase_log", ["year", "month"])
    booked_log = spark.read.parquet(f"{out}/purchase_log").select(*schemas.PURCHASES.fieldNames())
    events = booked_log.select(
        "seq", M.member_key_hex(F.col("member")).alias("key_hex"),
        F.to_json(F.struct(F.struct(F.col("member").alias("id")).alias("member"), "partner", "amount",
                           "currency", F.col("base_points").alias("basePoints"),
                           F.col("status_points").alias("statusPoints"),
                           format_local_datetime(F.col("date")).alias("date"))).alias("value"))
    views.write_version(events, out, "purchase_events")
    updated = L.book_purchases(accounts, booked_log)
    path = views.write_version(updated, out, "accounts")
    return views.read_version(spark, path, schemas.ACCOUNTS)


# ------------------------------------------------------------------ offers

def evaluate_offer_messages(messages: DataFrame, members: DataFrame):
    """(accepted offer events, rejects): decodable, known member, partner in the domain."""
    evaluated = M.parsed_once(M.evaluate_treatment_events(messages))
    invalid = evaluated.where(F.col("reason").isNotNull()).select("seq", "value", "reason")
    valid = evaluated.where(F.col("reason").isNull())
    known = members.select(F.col("id").alias("member")).distinct().withColumn("_known", F.lit(True))
    checked = valid.join(known, "member", "left")
    reason = (F.when(F.col("_known").isNull(), F.lit("unknown_member"))
              .when(~is_partner(F.col("partner")), F.lit("bad_partner")))
    checked = checked.withColumn("reason", reason)
    accepted = checked.where(F.col("reason").isNull()).select("seq", "member", "partner", "headline",
                                                               "published_at")
    refused = checked.where(F.col("reason").isNotNull()).select("seq", "value", "reason")
    return accepted, invalid.unionByName(refused)
