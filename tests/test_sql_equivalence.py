"""Every query with reference SQL returns the same rows as DuckDB on the same tables."""

import pytest

from loyalspark.plans import batch, ledger, messages
from tests.conftest import duck
from tests.helpers import rows

CASES = [
    (batch.purchase_points, batch.PURCHASE_POINTS_SQL),
    (batch.month_key, batch.MONTH_KEY_SQL),
    (batch.partner_display_names, batch.PARTNER_DISPLAY_NAMES_SQL),
    (batch.monthly_balance, batch.MONTHLY_BALANCE_SQL),
    (batch.balance_preview, batch.BALANCE_PREVIEW_SQL),
    (batch.member_balance_history, batch.MEMBER_BALANCE_HISTORY_SQL),
    (batch.serving_balance, batch.SERVING_BALANCE_SQL),
    (batch.monthly_qualifiers, batch.MONTHLY_QUALIFIERS_SQL),
    (batch.serving_balance_audit, batch.SERVING_BALANCE_AUDIT_SQL),
    (batch.expire_deltas, batch.EXPIRE_DELTAS_SQL),
    (batch.serving_balance_by_card, batch.SERVING_BALANCE_BY_CARD_SQL),
    (batch.partner_monthly_points, batch.PARTNER_MONTHLY_POINTS_SQL),
    (batch.top_earners_by_month, batch.TOP_EARNERS_BY_MONTH_SQL),
    (ledger.member_list, ledger.MEMBER_LIST_SQL),
    (ledger.purchase_ledger_scan, ledger.PURCHASE_LEDGER_SCAN_SQL),
    (ledger.members_by_card, ledger.MEMBERS_BY_CARD_SQL),
    (ledger.members_by_id, ledger.MEMBERS_BY_ID_SQL),
    (ledger.accounts_by_card, ledger.ACCOUNTS_BY_CARD_SQL),
    (ledger.accounts_by_member, ledger.ACCOUNTS_BY_MEMBER_SQL),
    (ledger.purchases_by_card, ledger.PURCHASES_BY_CARD_SQL),
    (ledger.treatments_by_card, ledger.TREATMENTS_BY_CARD_SQL),
    (ledger.treatments_by_member, ledger.TREATMENTS_BY_MEMBER_SQL),
    (ledger.open_accounts, ledger.OPEN_ACCOUNTS_SQL),
    (ledger.book_purchases, ledger.BOOK_PURCHASES_SQL),
    (ledger.account_reconciliation, ledger.ACCOUNT_RECONCILIATION_SQL),
    (ledger.ledger_orphans, ledger.LEDGER_ORPHANS_SQL),
    (ledger.validate_purchases, ledger.VALIDATE_PURCHASES_SQL),
    (ledger.validate_members, ledger.VALIDATE_MEMBERS_SQL),
    (ledger.validate_treatments, ledger.VALIDATE_TREATMENTS_SQL),
    (messages.purchase_replays, messages.PURCHASE_REPLAYS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql(spark, request, folder, query, sql):
    data_dir = request.getfixturevalue(folder)
    got = query(spark, data_dir).toPandas()
    expected = duck(data_dir).execute(sql).df()
    assert len(got.columns) == len(expected.columns)
    assert rows(got) == rows(expected)
