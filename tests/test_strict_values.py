"""Edge values of messages, times and stored deltas; all rows are made up for these tests."""

import pytest
from pyspark.sql import functions as F
from loyalspark.functions import json_fields as J
from loyalspark.functions.timestamps import format_local_datetime, parse_local_datetime


@pytest.mark.parametrize("text, is_object", [
    ('{"a":1}', True), ('\n\t {"a":1}\r\n ', True), ('{"a":[1,2]}', True), ('{"a":1} xyz', False), ('{"a":1}}', False),
    ('{"a":[1]}] x', False), ('{"a":1},{}', False), ('[{"a":1}]', False), ('"{"', False), ("", False), (None, False)])
def test_value_is_one_json_object(spark, text, is_object):
    df = spark.createDataFrame([(text,)], "value string").withColumn("j", J.parse(F.col("value")))
    assert bool(df.select(J.is_object(F.col("value"), F.col("j"))).first()[0]) is is_object


def test_times_keep_their_text_in_any_session_zone(spark):
    texts = ["2017-03-12T02:30:00", "2017-03-12T02:30:00.12", "2017-03-12T02:30", "2017-03-12T02:30:00\n"]
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
        got = [r[0] for r in df.orderBy("i").select(format_local_datetime(parse_local_datetime(F.col("t")))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == [texts[0], texts[1], "2017-03-12T02:30:00", None]


@pytest.mark.parametrize("number, accepted", [
    ("4.99", True), ("5", True), ("-0.5", True), ("4.995", False), ("4.99" + "0" * 40 + "1", False), ("499e-2", True), ("4.9950e3", True),
    ("4.995e0", False), ("1e-19", False), ("0e5", True), ("1e30", False), ("12345678901234567.89", True), ('"4.99"', False),
    ("4.99" + "0" * 15 + "1e0", False), ("1.5E+1", True), ("null", False)])
def test_amounts_have_two_decimals_at_most(spark, number, accepted):
    df = spark.createDataFrame([(f'{{"note": "amount 1e1", "amount": {number}}}',)], "value string")
    value = F.col("value")
    assert df.select(J.is_money(value, J.parse(value), "amount")).first()[0] is accepted
