"""Jobs and streams: refresh without double counting, stream equals batch, restarts."""

import datetime
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from loyalspark.operators import speed_layer as SL
from loyalspark.plans import ledger
from loyalspark.sources.tables import read_table
from tests.helpers import rows


def test_enrolment_job_unique_cards(spark, sf0001):
    new = ledger.enrolment_job(spark, sf0001)
    members = read_table(spark, sf0001, "members")
    everyone = members.select("id", "cardnumber").unionByName(new.select("id", "cardnumber"))
    assert everyone.groupBy("cardnumber").count().where(F.col("count") > 1).count() == 0
    assert everyone.groupBy("id").count().where(F.col("count") > 1).count() == 0


def test_hot_key_split_is_exact(spark, sf0001):
    from loyalspark.operators.messages import decode_purchase_events
    p = decode_purchase_events(read_table(spark, sf0001, "purchase_messages"))
    b = read_table(spark, sf0001, "monthly_balances")
    d = read_table(spark, sf0001, "delta_balances")
    a = SL.delta_fold(p, b, d).toPandas()
    c = SL.delta_fold(p, b, d, hot_rows=2).toPandas()
    assert rows(a) == rows(c)


def test_new_ids_need_no_numbering(spark):
    rows = spark.range(0, 1_000, 7).select((F.col("id") * 1_000_003 - 5).alias("seq"))
    ids = [r.id for r in ledger.L.assign_ids(rows, 100).orderBy("seq").collect()]
    assert ids[0] == 101 and sorted(set(ids)) == ids
    assert ledger.L.assign_ids(rows.limit(0), 100).count() == 0
