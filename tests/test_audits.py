"""Audits and reports against row-by-row models, reference SQL and the queries they must agree with."""

from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

from loyalspark.operators import audits, running
from loyalspark.operators import messages as M
from loyalspark.plans import audits as plans
from loyalspark.plans import speed
from loyalspark.sources.tables import read_table
from tests.conftest import duck
from tests.helpers import rows
from tests.models import fold_model

FOLDERS = pytest.mark.parametrize("folder", ["sf0001", "odd"])


@pytest.fixture
def data_dir(request, folder):
    return request.getfixturevalue(folder)


def purchases_of(spark, data_dir):
    return M.decode_purchase_events(read_table(spark, data_dir, "purchase_messages"), ("received_at",))


@FOLDERS
def test_last_state_of_the_timeline_is_the_stored_one(spark, data_dir):
    got = plans.member_delta_timeline(spark, data_dir).toPandas()
    steps = got.groupby(["member", "year", "month"])["step"]
    assert ((steps.max() - steps.min() + 1) == steps.count()).all() and not got.duplicated(
        ["member", "year", "month", "step"]).any()
    last = got.sort_values("step").groupby(["member", "year", "month"]).tail(1)
    stored = speed.delta_balance_upsert(spark, data_dir).toPandas()
    assert rows(last[list(stored.columns)]) == rows(stored)


@FOLDERS
def test_timeline_lists_every_accepted_purchase(spark, data_dir):
    tables = [read_table(spark, data_dir, n).toPandas() for n in ("monthly_balances", "delta_balances")]
    model = fold_model(purchases_of(spark, data_dir).toPandas(), *tables)
    expected = {seq: (r[2], r[3]) for seq, r in model.items() if r[4] and r[2] > 0}
    got = plans.member_delta_timeline(spark, data_dir).where("step > 0").toPandas()
    assert {r.seq: (r.amount, r.maxdate) for r in got.itertuples()} == expected


@FOLDERS
@pytest.mark.parametrize("hot_rows", [2_000_000, 3])
def test_daily_replay_equals_a_fold_for_each_day(spark, data_dir, hot_rows, monkeypatch):
    monkeypatch.setattr(running, "BLOCK_ROWS", 100)
    purchases = purchases_of(spark, data_dir)
    pdf = purchases.toPandas()
    pdf["day"] = pdf.received_at.dt.date
    pdf["year"], pdf["month"] = pdf.date.dt.year, pdf.date.dt.month
    pdf["points"] = pdf.base_points + pdf.status_points.fillna(0)
    nothing = pd.DataFrame(columns=["member", "year", "month", "amount", "maxdate"])
    expected, before = {}, nothing
    for day, today in pdf.sort_values("seq").groupby("day"):
        exact = today.groupby(["member", "year", "month"]).points.cumsum()
        view = {(r.member, r.year, r.month): r.amount for r in before.itertuples()}
        model = fold_model(today, before, nothing)
        for r, so_far in zip(today.itertuples(), exact, strict=True):
            expected[r.seq] = (*model[r.seq][:3:2], int(view.get((r.member, r.year, r.month), 0) + so_far))
        before = pdf[pdf.day <= day].groupby(["member", "year", "month"], as_index=False).agg(
            amount=("points", "sum"), maxdate=("date", "max"))
    got = audits.daily_replay(purchases, hot_rows=hot_rows).toPandas()
    assert len(got) == len(pdf)
    assert {r.seq: (r.balance, r.delta, r.exact) for r in got.itertuples()} == expected
    assert (got.offered == ((got.balance + got.delta > 199) & (got.year >= 2015))).all()
    assert (got.due == ((got.exact > 199) & (got.year >= 2015))).all()


@FOLDERS
@pytest.mark.parametrize("hot_rows", [2_000_000, 3])
def test_lookup_answers_equal_a_replay_up_to_each_lookup(spark, data_dir, hot_rows):
    """Besides the lookups there are, one in five purchases is looked up at the moment it arrives."""
    purchases, members = purchases_of(spark, data_dir), read_table(spark, data_dir, "members")
    cards = members.groupBy(F.col("id").alias("member")).agg(F.min("cardnumber").alias("cardnumber"))
    lookups = read_table(spark, data_dir, "card_lookups")
    own = purchases.join(cards, "member").where(F.date_format("date", "yyyyMM") == F.date_format("received_at", "yyyyMM"))
    lookups = lookups.unionByName(own.select((-F.col("seq") - 1).alias("lookup_id"), "cardnumber",
                                             F.col("received_at").alias("asked_at")).where("hash(lookup_id) % 5 = 0"))
    pdf, holder = purchases.toPandas(), {}
    for r in members.collect():
        holder[r.cardnumber] = min(r.id, holder.get(r.cardnumber, r.id))
    pdf["points"] = pdf.base_points + pdf.status_points.fillna(0)
    by_member, expected = dict(list(pdf.groupby("member"))), {}
    nothing = pd.DataFrame(columns=["member", "year", "month", "amount", "maxdate"])
    for r in lookups.collect():
        if r.cardnumber not in holder:
            continue
        member, at = holder[r.cardnumber], r.asked_at
        p = by_member.get(member, pdf[:0])
        p = p[(p.date.dt.year == at.year) & (p.date.dt.month == at.month) & (p.received_at <= at)]
        old, today = p[p.received_at.dt.date < at.date()], p[p.received_at.dt.date == at.date()]
        view = nothing if old.empty else pd.DataFrame(
            [(member, at.year, at.month, old.points.sum(), old.date.max())], columns=nothing.columns)
        deltas = [v[2] for _, v in sorted(fold_model(today, view, nothing).items()) if v[2] > 0]
        expected[r.lookup_id] = (member, at.year, at.month, int(old.points.sum()), (deltas or [0])[-1], int(p.points.sum()))
    got = audits.lookup_answers(lookups, members, purchases, hot_rows).collect()
    assert len(got) == len(expected) and {r[0]: tuple(r[1:]) for r in got} == expected
    assert any(v[4] for v in expected.values()) and any(v[3] for v in expected.values())


@FOLDERS
def test_offer_delivery_counts(spark, data_dir):
    def count(df):
        return Counter((r.member, r.partner) for r in df.collect() if r.headline == "5x Points Booster")
    fired = count(speed.campaign_rule(spark, data_dir))
    published = count(M.decode_treatment_events(read_table(spark, data_dir, "treatment_messages")))
    stored = count(read_table(spark, data_dir, "treatments"))
    expected = {(*k, fired[k], published[k], k in stored) for k in {*fired, *published, *stored}
                if fired[k] != published[k] or k not in stored}
    got = [tuple(r) for r in plans.offer_delivery_audit(spark, data_dir).collect()]
    assert len(got) == len(expected) and set(got) == expected


@FOLDERS
def test_offer_response_matches_sql(spark, data_dir):
    got = plans.offer_response_report(spark, data_dir).toPandas()
    assert rows(got) == rows(duck(data_dir).execute(plans.OFFER_RESPONSE_REPORT_SQL).df())


@FOLDERS
def test_member_profiles(spark, data_dir):
    def lists(df, key, columns):
        found = {}
        for r in df.collect():
            found.setdefault(r[key], []).append(tuple(r[c] for c in columns))
        return found
    from loyalspark.plans import batch
    order = lambda row: tuple((v is not None, v) for v in row)
    balances = lists(batch.serving_balance(spark, data_dir), "member", ["year", "month", "total"])
    offers = lists(read_table(spark, data_dir, "treatments"), "member", ["assigned", "partner", "headline"])
    accounts = lists(read_table(spark, data_dir, "accounts"), "member", ["base_points", "status_points", "last_update"])
    got = plans.member_profile_export(spark, data_dir).collect()
    assert Counter(r.member for r in got) == Counter(r.id for r in read_table(spark, data_dir, "members").collect())
    for r in got:
        assert [tuple(b) for b in r.balances] == sorted(balances.get(r.member, []), key=order)
        assert [(o.assigned, o.partner, o.headline) for o in r.offers] == sorted(offers.get(r.member, []), key=order)
        assert (tuple(r.account) in accounts[r.member]) if r.account else r.member not in accounts


def test_blocks_hold_many_rows_however_far_apart_seq_is(spark):
    for step in (1, 12_000_000_007):
        rows = spark.range(5_000).select((F.col("id") * step).alias("seq"))
        sizes = [r["count"] for r in running.seq_blocks(rows, 500).groupBy("_block").count().collect()]
        assert len(sizes) == 10 and max(sizes) <= 600 and sum(sizes) == 5_000


def test_replay_decodes_each_purchase_once(spark):
    """Its passes read the decoded purchases, not the messages again (made-up purchases)."""
    decoded = spark.sparkContext.accumulator(0)

    def decode(seq: int) -> int:
        decoded.add(1)
        return 10

    made = spark.range(40).select(
        F.col("id").alias("seq"), (F.col("id") % 4).alias("member"), F.lit(0).alias("status_points"),
        F.expr("TIMESTAMP_NTZ '2017-06-01 08:00:00' + make_dt_interval(0, cast(id AS int))").alias("date"))
    purchases = made.withColumn("received_at", F.col("date")).withColumn(
        "base_points", F.udf(decode, "bigint")("seq"))
    replay = audits.daily_replay(purchases).toPandas()
    assert decoded.value == 40 and len(replay) == 40 and replay["exact"].max() == 100
