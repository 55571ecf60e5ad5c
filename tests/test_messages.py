"""Message codecs: validity rules, first reasons, defaults and round trips."""

import pytest
from pyspark.sql import functions as F

from loyalspark import schemas
from loyalspark.operators import messages as M
from loyalspark.plans import messages as plans
from loyalspark.sources.tables import read_table

GOOD = ('{"member":{"id":7},"partner":"BOOKS","amount":4.99,"currency":"GBP","basePoints":5,'
        '"statusPoints":45,"date":"2017-06-01T00:09:13"}')

# Made-up purchase messages, one per fault, for the test.
CASES = [
    (GOOD, None),
    (None, "null_value"),
    ('{"member":{"id":7},"partner":"BOOKS"', "malformed_json"),
    ('[1, 2]', "malformed_json"),
    ('{"partner":"BOOKS","amount":1.00,"basePoints":1,"date":"2017-06-01T00:00"}', "missing_member"),
    ('{"member":{"id":"7"},"partner":"BOOKS","amount":1.00,"basePoints":1,"date":"2017-06-01T00:00"}',
     "missing_member"),
    ('{"member":{"id":7},"partner":"Books","amount":1.00,"basePoints":1,"date":"2017-06-01T00:00"}',
     "bad_partner"),
    ('{"member":{"id":7},"partner":"BOOKS ","amount":1.00,"basePoints":1,"date":"2017-06-01T00:00"}',
     "bad_partner"),
    ('{"member":{"id":7},"partner":"BOOKS","amount":4.995,"basePoints":1,"date":"2017-06-01T00:00"}',
     "bad_amount"),
    ('{"member":{"id":7},"partner":"BOOKS","amount":"4.99","basePoints":1,"date":"2017-06-01T00:00"}',
     "bad_amount"),
    ('{"member":{"id":7},"partner":"BOOKS","amount":4.99,"basePoints":1.5,"date":"2017-06-01T00:00"}',
     "bad_points"),
    ('{"member":{"id":7},"partner":"BOOKS","amount":4.99,"basePoints":1,"statusPoints":"2",'
     '"date":"2017-06-01T00:00"}', "bad_points"),
    ('{"member":{"id":7},"partner":"BOOKS","amount":4.99,"basePoints":1,"currency":5,'
     '"date":"2017-06-01T00:00"}', "bad_currency"),
    ('{"member":{"id":7},"partner":"BOOKS","amount":4.99,"basePoints":1,"date":"2017-06-01"}', "bad_date"),
    ('{"member":{"id":7},"partner":"BOOKS","amount":4.99,"basePoints":1,"date":"2017-06-01T00:00:00Z"}',
     "bad_date"),
    ('{"member":{"id":7},"partner":"BOOKS","amount":4.99,"basePoints":1,"date":"2017-06-01 00:00:00"}',
     "bad_date"),
    ('{"member":{"id":7},"partner":"BOOKS","amount":4.99,"basePoints":1,"date":"2017-02-30T00:00:00"}',
     "bad_date"),
    ('{"member":{"id":7},"partner":"BOOKS","amount":4.99,"basePoints":1,"date":"2017-06-01T10:11",'
     '"note":"extra fields are ignored"}', None),
    ('{"member":{"id":7},"partner":"BOOKS","amount":12,"basePoints":1,"statusPoints":null,'
     '"date":"2017-06-01T10:11:12.1234567"}', None),
]


def _messages(spark, values):
    rows = [(i, 0, None, v, None) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, schemas.PURCHASE_MESSAGES)


def test_first_reason(spark):
    evaluated = M.evaluate_purchase_events(_messages(spark, [v for v, _ in CASES]))
    got = {r.seq: r.reason for r in evaluated.select("seq", "reason").collect()}
    assert [got[i] for i in range(len(CASES))] == [reason for _, reason in CASES]


def test_defaults_and_fraction_truncation(spark):
    decoded = M.decode_purchase_events(_messages(spark, [v for v, _ in CASES])).orderBy("seq").collect()
    first, *_, last = decoded
    assert (first.member, first.currency, first.base_points, first.status_points) == (7, "GBP", 5, 45)
    assert (last.currency, last.status_points, str(last.amount)) == ("EUR", 0, "12.00")
    assert last.date.microsecond == 123456


def test_decoded_and_rejects_partition_all_messages(spark, odd):
    messages = read_table(spark, odd, "purchase_messages")
    valid = M.decode_purchase_events(messages).select("seq")
    rejects = M.purchase_message_rejects(messages).select("seq")
    assert valid.join(rejects, "seq").count() == 0
    assert valid.count() + rejects.count() == messages.count()


def test_treatment_round_trip(spark, sf0001):
    encoded = plans.encode_treatment_events(spark, sf0001)
    msgs = encoded.select(F.monotonically_increasing_id().alias("seq"), F.lit(None).cast("bigint").alias("msg_key"),
                          "value", F.lit(None).cast("timestamp_ntz").alias("published_at"))
    decoded = M.decode_treatment_events(msgs)
    original = read_table(spark, sf0001, "treatments").select("member", "partner", "headline")
    assert decoded.select("member", "partner", "headline").exceptAll(original).count() == 0
    assert decoded.count() == original.count()


def test_treatment_json_shape(spark):
    df = spark.createDataFrame([(1640, "ECOMMERCE", "5x Points Booster")], "member bigint, partner string, headline string")
    value = M.encode_treatment_events(df).first().value
    assert value == '{"member":"1640","partner":"ECOMMERCE","headline":"5x Points Booster"}'
    assert df.select(M.member_key_hex(F.col("member"))).first()[0] == "0000000000000668"
    neg = spark.createDataFrame([(-1,)], "member bigint")
    assert neg.select(M.member_key_hex(F.col("member"))).first()[0] == "FFFFFFFFFFFFFFFF"


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles", "Asia/Tokyo"])
def test_timestamps_are_zone_free(spark, sf0001, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        rows = plans.normalize_timestamps(spark, sf0001).where(F.col("ts").isNotNull()).collect()
    finally:
        spark.conf.unset("spark.sql.session.timeZone")
    for r in rows:
        assert r.iso_text.startswith(r.ts.strftime("%Y-%m-%dT%H:%M:%S"))
    assert any("." in r.date_text for r in rows)
