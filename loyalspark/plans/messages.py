"""Message-log queries: decoding, quarantine, timestamps, encoding and replays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loyalspark.functions import json_fields as J
from loyalspark.functions.timestamps import format_local_datetime, parse_local_datetime
from loyalspark.operators import analytics
from loyalspark.operators import messages as M
from loyalspark.sources.tables import read_table


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def decode_purchase_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed purchases from valid purchase messages (EUR and 0 status points by default)."""
    return M.decode_purchase_events(_t(spark, data_dir, "purchase_messages"))


def purchase_message_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase messages that cannot be decoded, with the first failing reason."""
    return M.purchase_message_rejects(_t(spark, data_dir, "purchase_messages"))


def decode_purchase_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed card-keyed purchase requests from valid request messages."""
    return M.decode_purchase_requests(_t(spark, data_dir, "purchase_requests"))


def decode_enrolments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid enrolment requests with the nested card flattened."""
    return M.decode_enrolments(_t(spark, data_dir, "enrolment_messages"))


def decode_treatment_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid offer messages with the member id parsed back from text."""
    return M.decode_treatment_events(_t(spark, data_dir, "treatment_messages"))


def encode_treatment_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored offers as the JSON text the offer topic carries."""
    return M.encode_treatment_events(_t(spark, data_dir, "treatments"))


def normalize_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase date text of messages as zone-free timestamps and canonical ISO text."""
    messages = _t(spark, data_dir, "purchase_messages")
    j = J.parse(F.col("value"))
    staged = messages.select("seq", "value", j.alias("_j"))
    with_text = staged.where(J.is_object(F.col("value"), F.col("_j")) & J.is_string(F.col("_j"), "$.date")) \
        .select("seq", J.get(F.col("_j"), "$.date", "string").alias("date_text"))
    with_ts = with_text.withColumn("ts", parse_local_datetime(F.col("date_text")))
    return with_ts.withColumn("iso_text", format_local_datetime(F.col("ts")))


def purchase_replays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase messages repeating an earlier message's exact value."""
    return analytics.purchase_replays(_t(spark, data_dir, "purchase_messages"))


PURCHASE_REPLAYS_SQL = """
SELECT seq, first_seq, copy FROM (
  SELECT seq, min(seq) OVER (PARTITION BY value) AS first_seq,
         CAST(row_number() OVER (PARTITION BY value ORDER BY seq) AS BIGINT) AS copy
  FROM purchase_messages WHERE value IS NOT NULL) WHERE copy > 1
"""
