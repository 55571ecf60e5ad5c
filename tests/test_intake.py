"""The intake of raw requests against a model that takes them one at a time."""

import pandas as pd
import pytest

from loyalspark.operators import messages as M
from loyalspark.plans.intake import programme_intake_job
from loyalspark.sources.tables import read_table
from tests.models import fold_model


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_intake_equals_requests_taken_one_at_a_time(spark, data_root, folder, tmp_path):
    data_dir = f"{data_root}/{folder}"
    table = lambda name: read_table(spark, data_dir, name)
    holder, enrolled = {}, {}
    for r in table("members").collect():
        holder[r.cardnumber] = min(r.id, holder.get(r.cardnumber, r.id))
    account = {r.member: [r.base_points, r.status_points, r.last_update] for r in table("accounts").collect()}
    stored = {(r.member, r.partner, r.headline) for r in table("treatments").collect()}
    for r in sorted(M.decode_enrolments(table("enrolment_messages"), ("received_at",)).collect(), key=lambda r: r.seq):
        if r.cardnumber not in holder:
            member = holder[r.cardnumber] = 10 ** 12 + r.cardnumber
            enrolled[r.cardnumber], account[member] = r.received_at, [0, 0, r.enrolment_date]

    requests = M.decode_purchase_requests(table("purchase_requests"), ("received_at",)).toPandas().sort_values("seq")
    requests["member"] = [holder.get(c, -1) for c in requests.cardnumber]
    known = [m in account and (c not in enrolled or enrolled[c] <= at)
             for m, c, at in zip(requests.member, requests.cardnumber, requests.received_at, strict=True)]
    booked, offers, count = requests[known], {}, {}
    folded = fold_model(booked, table("monthly_balances").toPandas(), table("delta_balances").toPandas())
    for r in booked.itertuples():
        own = account[r.member]
        account[r.member] = [own[0] + r.base_points, own[1] + (0 if pd.isna(r.status_points) else r.status_points), r.date]
        count[r.cardnumber] = count.get(r.cardnumber, 0) + 1
        balance, _, delta = folded[r.seq][:3]
        if balance + delta > 199 and r.date.year >= 2015 and (r.member, r.partner, "5x Points Booster") not in stored:
            offers.setdefault(r.member, set()).add(r.partner)
    expected = {c: (c in enrolled, count.get(c, 0), *account[holder[c]], sorted(offers.get(holder[c], ())))
                for c in {*enrolled, *count}}

    got = programme_intake_job(spark, data_dir, str(tmp_path)).collect()
    assert len(got) == len(expected) and {r[0]: tuple(r[1:]) for r in got} == expected
    assert spark.read.parquet(f"{tmp_path}/purchase_log").count() == len(booked)
    rejects = spark.read.parquet(f"{tmp_path}/rejects/*")
    assert rejects.where("request = 'purchase'").count() == table("purchase_requests").count() - len(booked)
    assert rejects.where("request = 'enrolment'").count() == table("enrolment_messages").count() - len(enrolled)
