"""Speed-layer, statistics and ledger queries against small models written row by row."""

import json
import math
from datetime import datetime

import pandas as pd
import pytest

from loyalspark import schemas
from loyalspark.plans import batch, ledger, messages, speed
from loyalspark.sources.tables import read_table
from tests.helpers import rows
from tests.models import fold_model

FOLDERS = pytest.mark.parametrize("folder", ["sf0001", "odd"])
K = ["member", "year", "month"]


@pytest.fixture
def data_dir(request, folder):
    return request.getfixturevalue(folder)


def table(spark, data_dir, name):
    return read_table(spark, data_dir, name).toPandas()


def keyed(purchases):
    return purchases.assign(year=purchases.date.dt.year, month=purchases.date.dt.month,
                            points=purchases.base_points + purchases.status_points.fillna(0))


@pytest.fixture
def topic(spark, data_dir):
    """Decoded purchases with their arrival, and both views."""
    arrivals = table(spark, data_dir, "purchase_messages")[["seq", "received_at"]]
    purchases = keyed(messages.decode_purchase_events(spark, data_dir).toPandas()).merge(arrivals, on="seq")
    return purchases, table(spark, data_dir, "monthly_balances"), table(spark, data_dir, "delta_balances")


@FOLDERS
def test_lookups_find_the_row_of_the_month(spark, data_dir, topic):
    purchases, balances, deltas = topic
    for query, view in ((speed.batch_balance_lookup, balances), (speed.delta_balance_lookup, deltas)):
        expected = purchases[["seq", *K]].merge(view.drop_duplicates(K), on=K, how="left")
        assert rows(query(spark, data_dir).toPandas()) == rows(expected)


@FOLDERS
def test_delta_step_sees_only_the_stored_state(spark, data_dir, topic):
    purchases, balances, deltas = topic
    got = {r.seq: (r.balance, r.delta, r.maxdate) for r in speed.delta_step(spark, data_dir).toPandas().itertuples()}
    by_key = [{k: g for k, g in view.groupby(K)} for view in (balances, deltas)]
    assert len(got) == len(purchases)
    for n in range(len(purchases)):
        one = purchases.iloc[n:n + 1]
        key = tuple(one.iloc[0][K])
        views = [found.get(key, view.head(0)) for found, view in zip(by_key, (balances, deltas), strict=True)]
        balance, _, delta, maxdate, *_ = fold_model(one, *views)[one.seq.iloc[0]]
        assert got[one.seq.iloc[0]] == (balance, delta, maxdate)


@FOLDERS
def test_stored_and_late_purchases(spark, data_dir, topic):
    purchases, balances, deltas = topic
    model = fold_model(purchases, balances, deltas)
    stored, late, view = [], [], {tuple(r[:3]): tuple(r) for r in deltas.drop_duplicates(K)[
        [*K, "amount", "maxdate", "written_at"]].itertuples(index=False)}
    for r in purchases.sort_values("seq").itertuples():
        _, increment, delta, maxdate, accepted, written_at = model[r.seq]
        key = (r.member, r.year, r.month)
        if delta > 0:
            stored.append((r.seq, *key, delta, maxdate))
            view[key] = (*key, delta, maxdate, written_at)
        if r.points > 0 and not accepted:
            late.append((r.seq, *key, r.date, "not_after_delta" if increment else "before_cutoff"))
    for query, expected in ((speed.positive_deltas, stored), (speed.late_purchases, late),
                            (speed.delta_balance_upsert, list(view.values()))):
        assert rows(query(spark, data_dir).toPandas()) == rows(pd.DataFrame(expected))


@FOLDERS
def test_offers_are_stored_with_their_first_purchase(spark, data_dir, topic):
    dates = topic[0].set_index("seq").date
    key = ["member", "partner", "headline"]
    expected = {tuple(r[:3]): r[3] for r in table(spark, data_dir, "treatments")[[*key, "assigned"]].itertuples(index=False)}
    before = len(read_table(spark, data_dir, "treatments").collect()) - len(expected)
    for r in speed.campaign_rule(spark, data_dir).toPandas().sort_values("seq").itertuples():
        expected.setdefault((r.member, r.partner, r.headline), dates[r.seq])
    got = speed.assign_treatments(spark, data_dir).toPandas()
    assert len(got) == len(expected) + before
    assert {tuple(r[:3]): r[3] for r in got[[*key, "assigned"]].itertuples(index=False)} == expected


@FOLDERS
def test_booked_history_replayed(spark, data_dir):
    """The backtest starts from nothing; rebuilt deltas count only what the batch view lacks."""
    purchases, balances = keyed(table(spark, data_dir, "purchases")), table(spark, data_dir, "monthly_balances")
    purchases = purchases.dropna(subset=["member", "date", "base_points"])
    nothing = balances.head(0)
    model = fold_model(purchases, nothing, nothing)
    fired = [(r.id, r.seq) for r in purchases.itertuples() if model[r.seq][2] > 199 and r.year >= 2015]
    got = speed.campaign_backtest(spark, data_dir).toPandas()
    assert rows(got[["id", "seq"]]) == rows(pd.DataFrame(fired))
    model, last = fold_model(purchases, balances, nothing), {}
    for r in purchases.sort_values("seq").itertuples():
        if model[r.seq][2] > 0:
            last[r.member, r.year, r.month] = model[r.seq][2:4]
    expected = pd.DataFrame([(*k, *v) for k, v in last.items()])
    assert rows(speed.rebase_deltas(spark, data_dir).toPandas()) == rows(expected)


@FOLDERS
def test_approximate_statistics_stay_within_their_bounds(spark, data_dir):
    purchases = keyed(table(spark, data_dir, "purchases"))
    months = purchases.groupby(["year", "month"])
    active = batch.active_members_approx(spark, data_dir).toPandas()
    assert len(active) == months.ngroups
    for r in active.itertuples():
        month = months.get_group((r.year, r.month))
        assert r.purchases == len(month)
        assert abs(r.members_approx - month.member.nunique()) <= 0.05 * month.member.nunique()
    amounts = purchases.groupby(K, dropna=False).points.sum().reset_index().groupby(["year", "month"]).points
    for r in batch.monthly_balance_quantiles(spark, data_dir).toPandas().itertuples():
        values = sorted(amounts.get_group((r.year, r.month)))
        n = len(values)
        assert r.members == n
        for share, found in ((0.5, r.p50), (0.9, r.p90)):
            at, slack = math.ceil(share * n), max(1, 0.01 * n)
            assert any(abs(i - at) <= slack for i, v in enumerate(values, 1) if v == found)


# The members, requests and messages below are made up for these tests.
DAY = datetime(2017, 6, 1, 12)
GOOD = {"lastname": "Roe", "firstname": "Ann", "card": {"number": 20, "partner": "BOOKS"},
        "enrolmentDate": "2017-06-01T12:00:00"}
BUY = {"cardnumber": 10, "partner": "BOOKS", "amount": 4.99, "currency": "EUR", "basePoints": 5,
       "statusPoints": 45, "date": "2017-06-01T12:00:00"}


@pytest.fixture
def made_up(spark, tmp_path):
    def write(name, content):
        spark.createDataFrame(content, schemas.TABLES[name]).write.parquet(f"{tmp_path}/{name}.parquet")

    write("members", [(1, "Doe", "Jo", 10, "BOOKS", DAY), (2, "Poe", "Al", 11, "HOLIDAY", DAY)])
    write("accounts", [(1, 100, 7, DAY)])
    write("purchases", [(5, 1, "BOOKS", None, "EUR", 1, None, DAY, 3)])
    enrolments = [GOOD, GOOD | {"firstname": "Second"}, GOOD | {"card": {"number": 10, "partner": "BOOKS"}},
                  GOOD | {"lastname": None}, GOOD | {"card": {"number": "21", "partner": "BOOKS"}},
                  GOOD | {"card": {"number": 22, "partner": "books"}}, GOOD | {"enrolmentDate": "2017-06-01"},
                  GOOD | {"card": {"number": 23, "partner": "HOLIDAY"}, "firstname": ""}]
    texts = [*map(json.dumps, enrolments), None, '{"lastname": "Ro']
    write("enrolment_messages", [(n, None, text, DAY) for n, text in enumerate(texts)])
    requests = [BUY | {"date": "2017-06-05T12:00:00"}, BUY | {"statusPoints": None, "date": "2017-06-02T08:30:00"},
                BUY | {"cardnumber": 99}, BUY | {"cardnumber": 11}, BUY | {"cardnumber": "10"},
                BUY | {"partner": " BOOKS"}, BUY | {"date": "2017-06-01T12:00:00Z"}]
    write("purchase_requests", [(n, text, DAY) for n, text in enumerate([*map(json.dumps, requests), None, "[1]"])])
    return str(tmp_path)


def test_enrolment_takes_each_card_once_and_says_why_not(spark, made_up):
    decoded = messages.decode_enrolments(spark, made_up).orderBy("seq").collect()
    assert [(r.seq, r.firstname, r.cardnumber, r.partner, r.enrolment_date) for r in decoded] == [
        (0, "Ann", 20, "BOOKS", DAY), (1, "Second", 20, "BOOKS", DAY), (2, "Ann", 10, "BOOKS", DAY),
        (7, "", 23, "HOLIDAY", DAY)]
    everyone = ledger.enrol_members(spark, made_up).orderBy("cardnumber").collect()
    assert [(r.cardnumber, r.firstname) for r in everyone] == [(10, "Jo"), (11, "Al"), (20, "Ann"), (23, "")]
    assert [r.id for r in everyone[:2]] == [1, 2] and len({r.id for r in everyone}) == 4
    assert {r.seq: r.reason for r in ledger.enrolment_rejects(spark, made_up).collect()} == {
        1: "card_in_use", 2: "card_in_use", 3: "bad_name", 4: "bad_card", 5: "bad_partner", 6: "bad_date",
        8: "null_value", 9: "malformed_json"}


def test_requests_are_booked_by_card_or_rejected_with_a_reason(spark, made_up):
    assert [r.seq for r in messages.decode_purchase_requests(spark, made_up).orderBy("seq").collect()] == [0, 1, 2, 3]
    resolved = ledger.resolve_cards(spark, made_up).collect()
    assert {r.seq: r.member for r in resolved} == {0: 1, 1: 1, 2: None, 3: 2} and len(resolved) == 4
    assert {r.seq: r.reason for r in ledger.purchase_request_rejects(spark, made_up).collect()} == {
        2: "unknown_card", 3: "no_account", 4: "bad_card", 5: "bad_partner", 6: "bad_date",
        7: "null_value", 8: "malformed_json"}
    account, = ledger.purchase_booking_job(spark, made_up).collect()
    assert tuple(account) == (1, 110, 52, datetime(2017, 6, 2, 8, 30))
