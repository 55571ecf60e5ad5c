"""The cut-off gate, the delta fold and the campaign rule."""

from datetime import datetime, timedelta

import pandas as pd
import pytest
from pyspark.sql import functions as F

from loyalspark import schemas
from loyalspark.operators import messages as M
from loyalspark.operators import speed_layer as SL
from loyalspark.sources.tables import read_table
from tests.models import fold_model

PURCHASE = datetime(2016, 11, 15, 12, 0, 0)
YESTERDAY = PURCHASE - timedelta(days=1)
TOMORROW = PURCHASE + timedelta(days=1)
JUST_BEFORE = PURCHASE - timedelta(seconds=1)


def nov(day):
    return datetime(2016, 11, day, 12, 0, 0)


def purchases_df(spark, items, member=1, status=None):
    """items: (points, date) in arrival order; base points carry the points."""
    rows = [(i + 1, member, "BOOKS", None, "EUR", pts, status, d) for i, (pts, d) in enumerate(items)]
    return spark.createDataFrame(rows, schemas.DECODED_PURCHASE)


def view_df(spark, rows, schema=schemas.MONTHLY_BALANCES):
    return spark.createDataFrame(rows, schema)


def balance_row(points, date, member=1):
    return (member, date.year, date.month, points, date)


def delta_row(points, date, member=1):
    return (member, date.year, date.month, points, date, date)


# The reference's end-to-end scenarios: one 50-point purchase (5 base + 45 status).
SCENARIOS = [
    (None, None, 50, None),
    (None, (100, JUST_BEFORE), 150, None),
    (None, (100, TOMORROW), 100, None),
    ((150, YESTERDAY), None, 50, 1),
    ((149, YESTERDAY), None, 50, 0),
    ((50, YESTERDAY), (100, TOMORROW), 100, 0),
    ((50, YESTERDAY), (100, JUST_BEFORE), 150, 1),
    ((49, YESTERDAY), (100, TOMORROW), 100, 0),
]


def test_null_status_counts_zero(spark):
    p = purchases_df(spark, [(5, nov(10))], status=None)
    folded = SL.delta_fold(p, None, None)
    assert [r.points for r in folded.collect()] == [5]


def test_last_microsecond_stays_in_month(spark):
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
    try:
        p = purchases_df(spark, [(5, datetime(2016, 11, 30, 23, 59, 59, 999999))])
        row = SL.cutoff_gate(p, view_df(spark, [])).first()
        assert (row.year, row.month) == (2016, 11)
    finally:
        spark.conf.unset("spark.sql.session.timeZone")


def _decoded(spark, folder, keep=()):
    return M.decode_purchase_events(read_table(spark, folder, "purchase_messages"), keep)


def _compare(got, ref, with_written=False):
    bad = 0
    for r in got.itertuples():
        e = ref[r.seq]
        g = (r.balance, r.increment, r.delta, r.maxdate, r.accepted)
        if with_written:
            g = g + (r.written_at,)
        else:
            e = e[:5]
        same = all((pd.isna(x) and pd.isna(y)) if (x is None or y is None or pd.isna(x))
                   else x == y for x, y in zip(e, g))
        bad += 0 if same else 1
    return bad


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
@pytest.mark.parametrize("hot_rows", [SL.DEFAULT_HOT_ROWS, 3])
def test_fold_equals_row_by_row_model(spark, request, folder, hot_rows):
    data_dir = request.getfixturevalue(folder)
    p = _decoded(spark, data_dir)
    b = read_table(spark, data_dir, "monthly_balances")
    d = read_table(spark, data_dir, "delta_balances")
    ref = fold_model(p.toPandas(), b.toPandas(), d.toPandas())
    got = SL.delta_fold(p, b, d, hot_rows=hot_rows).toPandas()
    assert len(got) == len(ref)
    assert _compare(got, ref) == 0


def test_split_into_batches_gives_same_state(spark, sf0001):
    """Folding two consecutive halves, carrying the state, equals one fold."""
    p = _decoded(spark, sf0001, keep=("received_at",))
    b = read_table(spark, sf0001, "monthly_balances")
    d = read_table(spark, sf0001, "delta_balances")
    whole = SL.delta_fold(p, b, d).toPandas().set_index("seq").sort_index()
    cut = whole.index[len(whole) // 2]
    first = SL.delta_fold(p.where(F.col("seq") <= cut), b, d)
    carried = SL.final_deltas(first)
    from loyalspark.operators.balances import upsert_balances
    state = upsert_balances(d.select(*schemas.K, "amount", "maxdate"), carried)
    second = SL.delta_fold(p.where(F.col("seq") > cut), b, state).toPandas().set_index("seq").sort_index()
    both = pd.concat([first.toPandas().set_index("seq"), second]).sort_index()
    assert both[["delta", "accepted"]].equals(whole[["delta", "accepted"]])
