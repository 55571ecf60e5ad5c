"""Nightly balance updates and the compacted purchase log, against full recomputes."""

import glob
import math

import pytest
from pyspark.sql import functions as F

from loyalspark import schemas
from loyalspark.operators.balances import BALANCE_COLUMNS, monthly_balance
from loyalspark.plans import nightly
from loyalspark.sources.month_table import MonthTable
from loyalspark.sources.tables import read_table
from tests.helpers import rows


def files_of(root):
    return set(glob.glob(f"{root}/data/**/*.parquet", recursive=True))


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_updates_add_up_to_a_full_recompute(spark, request, folder, tmp_path):
    purchases = read_table(spark, request.getfixturevalue(folder), "purchases")
    low, high = purchases.agg(F.min("seq"), F.max("seq")).first()
    view = nightly.create_balance_view(spark, str(tmp_path))
    before = {}
    for cut in [low + (high - low) // 3, low + (high - low) // 2, high]:
        known = purchases.where(F.col("seq") <= cut)
        changes = nightly.update_balances(view, known).toPandas()
        now = {r[:3]: r for r in rows(monthly_balance(known).toPandas())}
        assert rows(view.read().select(*BALANCE_COLUMNS).toPandas()) == sorted(
            now.values(), key=lambda r: tuple((x is None, str(x)) for x in r))
        for change in rows(changes):
            assert change[:5] == now[change[:3]]
            assert change[5:] == before.get(change[:3], (None,) * 5)[3:]
        assert {k for k in now if now[k] != before.get(k)} <= {r[:3] for r in rows(changes)}
        before = now
    assert view.position() == high


def purchase_rows(spark, items):
    """Made-up purchases from (seq, member, date, points)."""
    return spark.createDataFrame(items, "seq BIGINT, member BIGINT, day STRING, base_points BIGINT").select(
        F.col("seq").alias("id"), "member", F.lit("BOOKS").alias("partner"),
        F.lit(1).cast("decimal(19,2)").alias("amount"), F.lit("EUR").alias("currency"), "base_points",
        F.lit(None).cast("bigint").alias("status_points"), F.col("day").cast("timestamp_ntz").alias("date"), "seq")


def test_update_touches_only_months_with_new_purchases(spark, tmp_path):
    first = [(1, 7, "2016-01-05", 10), (2, 7, "2016-02-05", 20), (3, None, None, 5)]
    view = nightly.create_balance_view(spark, str(tmp_path))
    nightly.update_balances(view, purchase_rows(spark, first))
    stored = {r["month"]: r["run"] for r in view.folders().collect()}
    late = purchase_rows(spark, first + [(4, 7, "2016-01-02", 1), (5, None, None, 2)])
    old_reader = view.read()
    changes = {r["month"]: (r["amount"], r["old_amount"]) for r in nightly.update_balances(view, late).collect()}
    assert changes == {1: (11, 10), None: (7, 5)}
    now = {r["month"]: r["run"] for r in view.folders().collect()}
    assert now[2] == stored[2] and now[1] != stored[1] and now[None] != stored[None]
    assert old_reader.agg(F.sum("amount")).first()[0] == 35  # a reader from before the switch
    files = files_of(tmp_path)
    assert nightly.update_balances(view, late).count() == 0  # nothing new
    assert files_of(tmp_path) == files


def test_update_of_an_empty_ledger(spark, tmp_path):
    view = nightly.create_balance_view(spark, str(tmp_path))
    assert nightly.update_balances(view, spark.createDataFrame([], schemas.PURCHASES)).count() == 0
    assert view.read().count() == 0 and view.position() is None


def test_failed_write_leaves_the_table_as_it_was(spark, tmp_path):
    log = nightly.create_purchase_log(spark, str(tmp_path))
    good = purchase_rows(spark, [(1, 7, "2016-01-05", 10)])
    nightly.append_purchases(log, good)
    broken = good.withColumn("base_points", F.raise_error(F.lit("disk lost")).cast("bigint"))
    with pytest.raises(Exception, match="disk lost"):
        nightly.append_purchases(log, broken)
    assert log.version() == 1 and log.read().count() == 1


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_compaction_keeps_every_purchase(spark, request, folder, tmp_path):
    purchases = read_table(spark, request.getfixturevalue(folder), "purchases")
    log = nightly.create_purchase_log(spark, str(tmp_path))
    for part in range(3):
        nightly.append_purchases(log, purchases.where(F.coalesce(F.col("seq"), F.lit(0)) % 3 == part))
    old_reader = log.read()
    report = nightly.compact_purchase_log(log).toPandas()
    columns = schemas.PURCHASES.fieldNames()
    expected = rows(purchases.toPandas())
    assert rows(log.read().select(*columns).toPandas()) == expected
    assert rows(old_reader.select(*columns).toPandas()) == expected
    assert report["purchases"].sum() == len(expected)
    assert (report["files"] == 1).all() and (report["files_before"] >= report["files"]).all()
    version = log.version()
    nightly.compact_purchase_log(log)
    assert log.version() == version


def test_large_months_are_split_by_size(spark, tmp_path):
    log = MonthTable.create(spark, str(tmp_path), nightly.LOG_SCHEMA)
    many = purchase_rows(spark, [(n, n * 7919 % 10007, f"2016-0{1 + (n % 10 == 0)}-05", n * n) for n in range(20000)])
    for part in range(2):
        nightly.append_purchases(log, many.where(F.col("seq") % 2 == part))
    limit = 64 * 1024
    log.compact(limit)
    for month in log.month_files().collect():
        assert month["largest"] <= 2 * limit
        assert month["files"] <= math.ceil(2 * month["bytes"] / limit)
        assert (month["files"] == 1) == (month["bytes"] <= limit)
    assert {r["month"]: r["files"] > 1 for r in log.month_files().collect()}[1]
    on_disk = [path for row in log.folders().collect() for path in glob.glob(f"{log._folder(row)}/*.parquet")]
    assert len(on_disk) == log.month_files().agg(F.sum("files")).first()[0]
    assert log.read().agg(F.count("*"), F.countDistinct("seq")).first()[:] == (20000, 20000)
