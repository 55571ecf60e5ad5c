"""Decoding and encoding of the JSON topics.

Every decoder is a projection over a message table or stream: it parses each
value once into a variant, computes the first failing check as ``reason``
and splits the rows into the valid, typed purchases (or requests, events)
and a rejects output ``(seq, value, reason)``.  Nothing here shuffles, so a
decoder runs inside the scan's stage; valid and reject rows are two filters
over the same projection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loyalspark.functions import json_fields as J
from loyalspark.functions.partners import is_partner
from loyalspark.functions.timestamps import parse_local_datetime

DEFAULT_CURRENCY = "EUR"
TREATMENT_HEADLINE = "5x Points Booster"


def _first_reason(checks: list[tuple[str, Column]]) -> Column:
    """The name of the first failing check, or null when all pass."""
    expr = None
    for name, failed in checks:
        expr = F.when(failed, F.lit(name)) if expr is None else expr.when(failed, F.lit(name))
    return expr.otherwise(F.lit(None).cast("string"))


def _string_field_ok(j: Column, path: str) -> Column:
    return J.is_string(j, path)


def _date_of(j: Column, path: str) -> Column:
    return F.when(J.is_string(j, path), parse_local_datetime(J.get(j, path, "string")))


def _purchase_body_checks(value: Column, j: Column, date: Column) -> list[tuple[str, Column]]:
    """Checks shared by purchase events and card-keyed purchase requests."""
    return [
        ("bad_partner", ~(J.is_string(j, "$.partner") & is_partner(J.get(j, "$.partner", "string")))),
        ("bad_amount", ~J.is_money(value, j, "amount")),
        ("bad_points", ~J.is_integer(j, "$.basePoints")
         | ~(J.absent_or_null(j, "$.statusPoints") | J.is_integer(j, "$.statusPoints"))),
        ("bad_currency", ~(J.absent_or_null(j, "$.currency") | J.is_string(j, "$.currency"))),
        ("bad_date", date.isNull()),
    ]


def _purchase_body_columns(j: Column, date: Column) -> list[Column]:
    return [
        J.get(j, "$.partner", "string").alias("partner"),
        J.get(j, "$.amount", "decimal(19,2)").alias("amount"),
        F.coalesce(J.get(j, "$.currency", "string"), F.lit(DEFAULT_CURRENCY)).alias("currency"),
        J.get(j, "$.basePoints", "bigint").alias("base_points"),
        F.coalesce(J.get(j, "$.statusPoints", "bigint"), F.lit(0).cast("bigint")).alias("status_points"),
        date.alias("date"),
    ]


def _parsed_once(evaluated: DataFrame) -> DataFrame:
    """The evaluated rows behind a one-row generator.

    A filter on ``reason`` would otherwise be pushed below the projection
    and copy the JSON parse into every check of the filter; filtering the
    output of ``inline`` keeps one parse per message, in the scan's stage.
    """
    return evaluated.select(F.inline(F.array(F.struct(*[F.col(c) for c in evaluated.columns]))))


def _split(evaluated: DataFrame, columns: list[str]) -> tuple[DataFrame, DataFrame]:
    once = _parsed_once(evaluated)
    valid = once.where(F.col("reason").isNull()).select(*columns)
    rejects = once.where(F.col("reason").isNotNull()).select("seq", "value", "reason")
    return valid, rejects


# ---------------------------------------------------------------- purchase events

PURCHASE_COLUMNS = ["seq", "member", "partner", "amount", "currency",
                    "base_points", "status_points", "date"]


def parsed_once(evaluated: DataFrame) -> DataFrame:
    """Public form of the one-parse barrier, for callers that filter evaluated rows themselves."""
    return _parsed_once(evaluated)


def evaluate_purchase_events(messages: DataFrame) -> DataFrame:
    """Messages with their decoded purchase columns and first failing ``reason``.

    Extra message columns (``received_at``, ``topic_partition`` ...) are kept.
    """
    value = F.col("value")
    j = F.col("_j")
    date = F.col("_date")
    checks = [("null_value", value.isNull()),
              ("malformed_json", ~J.is_object(value, j)),
              ("missing_member", ~J.is_integer(j, "$.member.id"))]
    checks += _purchase_body_checks(value, j, date)
    staged = messages.withColumn("_j", J.parse(value)).withColumn("_date", _date_of(j, "$.date"))
    return (staged
            .withColumn("reason", _first_reason(checks))
            .select(*messages.columns, "reason",
                    J.get(j, "$.member.id", "bigint").alias("member"),
                    *_purchase_body_columns(j, date)))


def decode_purchase_events(messages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Valid purchase events as typed purchases; currency defaults to EUR, status points to 0."""
    valid, _ = _split(evaluate_purchase_events(messages), PURCHASE_COLUMNS + list(keep))
    return valid


def purchase_message_rejects(messages: DataFrame) -> DataFrame:
    """Purchase messages that cannot be decoded, with the first reason."""
    _, rejects = _split(evaluate_purchase_events(messages), PURCHASE_COLUMNS)
    return rejects


# ---------------------------------------------------------------- purchase requests

REQUEST_COLUMNS = ["seq", "cardnumber", "partner", "amount", "currency",
                   "base_points", "status_points", "date"]


def evaluate_purchase_requests(requests: DataFrame) -> DataFrame:
    value = F.col("value")
    j = F.col("_j")
    date = F.col("_date")
    checks = [("null_value", value.isNull()),
              ("malformed_json", ~J.is_object(value, j)),
              ("bad_card", ~J.is_integer(j, "$.cardnumber"))]
    checks += _purchase_body_checks(value, j, date)
    staged = requests.withColumn("_j", J.parse(value)).withColumn("_date", _date_of(j, "$.date"))
    return (staged
            .withColumn("reason", _first_reason(checks))
            .select(*requests.columns, "reason",
                    J.get(j, "$.cardnumber", "bigint").alias("cardnumber"),
                    *_purchase_body_columns(j, date)))


def decode_purchase_requests(requests: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    valid, _ = _split(evaluate_purchase_requests(requests), REQUEST_COLUMNS + list(keep))
    return valid


def purchase_request_decode_rejects(requests: DataFrame) -> DataFrame:
    _, rejects = _split(evaluate_purchase_requests(requests), REQUEST_COLUMNS)
    return rejects


# ---------------------------------------------------------------- enrolments

ENROLMENT_COLUMNS = ["seq", "lastname", "firstname", "cardnumber", "partner", "enrolment_date"]


def evaluate_enrolments(messages: DataFrame) -> DataFrame:
    value = F.col("value")
    j = F.col("_j")
    date = F.col("_date")
    checks = [("null_value", value.isNull()),
              ("malformed_json", ~J.is_object(value, j)),
              ("bad_name", ~(J.is_string(j, "$.lastname") & J.is_string(j, "$.firstname"))),
              ("bad_card", ~J.is_integer(j, "$.card.number")),
              ("bad_partner", ~(J.is_string(j, "$.card.partner")
                                & is_partner(J.get(j, "$.card.partner", "string")))),
              ("bad_date", date.isNull())]
    staged = messages.withColumn("_j", J.parse(value)).withColumn("_date", _date_of(j, "$.enrolmentDate"))
    return (staged
            .withColumn("reason", _first_reason(checks))
            .select(*messages.columns, "reason",
                    J.get(j, "$.lastname", "string").alias("lastname"),
                    J.get(j, "$.firstname", "string").alias("firstname"),
                    J.get(j, "$.card.number", "bigint").alias("cardnumber"),
                    J.get(j, "$.card.partner", "string").alias("partner"),
                    date.alias("enrolment_date")))


def decode_enrolments(messages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    valid, _ = _split(evaluate_enrolments(messages), ENROLMENT_COLUMNS + list(keep))
    return valid


def enrolment_decode_rejects(messages: DataFrame) -> DataFrame:
    _, rejects = _split(evaluate_enrolments(messages), ENROLMENT_COLUMNS)
    return rejects


# ---------------------------------------------------------------- treatment (offer) events

MEMBER_TEXT = r"^-?[0-9]+\z"


def evaluate_treatment_events(messages: DataFrame) -> DataFrame:
    value = F.col("value")
    j = F.col("_j")
    member_text = J.get(j, "$.member", "string")
    member = F.when(J.is_string(j, "$.member") & member_text.rlike(MEMBER_TEXT),
                    member_text.try_cast("bigint"))
    checks = [("null_value", value.isNull()),
              ("malformed_json", ~J.is_object(value, j)),
              ("bad_member", F.col("member").isNull()),
              ("bad_partner", ~J.is_string(j, "$.partner")),
              ("bad_headline", ~J.is_string(j, "$.headline"))]
    staged = messages.withColumn("_j", J.parse(value)).withColumn("member", member)
    return (staged
            .withColumn("reason", _first_reason(checks))
            .select(*messages.columns, "reason", "member",
                    J.get(j, "$.partner", "string").alias("partner"),
                    J.get(j, "$.headline", "string").alias("headline")))


def decode_treatment_events(messages: DataFrame) -> DataFrame:
    """Valid offer messages with the member id turned back into a number."""
    valid, _ = _split(evaluate_treatment_events(messages),
                      ["seq", "member", "partner", "headline", "published_at"])
    return valid


def treatment_event_rejects(messages: DataFrame) -> DataFrame:
    _, rejects = _split(evaluate_treatment_events(messages),
                        ["seq", "member", "partner", "headline", "published_at"])
    return rejects


def treatment_event_json(member: Column, partner: Column, headline: Column) -> Column:
    """``{"member":"<id>","partner":...,"headline":...}`` with the member id as a string."""
    return F.to_json(F.struct(member.cast("string").alias("member"),
                              partner.alias("partner"), headline.alias("headline")),
                     {"ignoreNullFields": "false"})


def encode_treatment_events(treatments: DataFrame) -> DataFrame:
    """One JSON value per offer row, as the offer topic carries it."""
    return treatments.select(
        "member", "partner", "headline",
        treatment_event_json(F.col("member"), F.col("partner"), F.col("headline")).alias("value"))


def member_key_hex(member: Column) -> Column:
    """The member id as an 8-byte big-endian two's-complement key, in upper-case hex."""
    return F.upper(F.lpad(F.hex(member.cast("bigint")), 16, "0"))


def member_key_bytes(member: Column) -> Column:
    return F.unhex(member_key_hex(member))
