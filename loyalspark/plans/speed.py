"""Speed-layer queries: gating, folding and the campaign rule over the message log.

Purchases come from decoding ``purchase_messages`` (invalid messages are
left out); the batch view is ``monthly_balances`` and the initial delta
state ``delta_balances``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loyalspark.operators import balances as BAL
from loyalspark.operators import campaigns as C
from loyalspark.operators import messages as M
from loyalspark.operators import speed_layer as SL
from loyalspark.operators.expiry import fold_with_expiry
from loyalspark.schemas import K
from loyalspark.sources.tables import read_table


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def _purchases(spark: SparkSession, data_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    return M.decode_purchase_events(_t(spark, data_dir, "purchase_messages"), keep)


def batch_balance_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each incoming purchase with its month's batch amount and cut-off, if any."""
    return SL.batch_balance_lookup(_purchases(spark, data_dir), _t(spark, data_dir, "monthly_balances"))


def delta_balance_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each incoming purchase with its month's stored delta row, if any."""
    return SL.delta_balance_lookup(_purchases(spark, data_dir), _t(spark, data_dir, "delta_balances"))


def cutoff_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late-data gate: does each purchase add to the increment or fall before the cut-off?"""
    return SL.cutoff_gate(_purchases(spark, data_dir), _t(spark, data_dir, "monthly_balances"))


def delta_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each purchase against a snapshot of the stored deltas, as one micro-batch would."""
    return SL.delta_step(_purchases(spark, data_dir), _t(spark, data_dir, "monthly_balances"),
                         _t(spark, data_dir, "delta_balances"))


def delta_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed state: purchases folded in arrival order into each month's delta."""
    return SL.delta_fold(_purchases(spark, data_dir), _t(spark, data_dir, "monthly_balances"),
                         _t(spark, data_dir, "delta_balances"))


def positive_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluated purchases whose resulting delta is above zero (the rows to store)."""
    return SL.positive_deltas(delta_fold(spark, data_dir))


def late_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earning purchases the speed layer left out, with the reason."""
    folded = SL.delta_fold(_purchases(spark, data_dir), _t(spark, data_dir, "monthly_balances"),
                           _t(spark, data_dir, "delta_balances"), keep=("date",))
    return SL.late_purchases(folded)


def campaign_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """An offer for every purchase whose month's balance plus delta exceeds 199, from 2015 on."""
    folded = SL.delta_fold(_purchases(spark, data_dir), _t(spark, data_dir, "monthly_balances"),
                           _t(spark, data_dir, "delta_balances"), keep=("partner",))
    return C.campaign_rule(folded)


def assign_treatments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offers fired by the rule, stored once per (member, partner, headline)."""
    folded = SL.delta_fold(_purchases(spark, data_dir), _t(spark, data_dir, "monthly_balances"),
                           _t(spark, data_dir, "delta_balances"), keep=("partner", "date"))
    events = C.campaign_rule(folded, keep=("date",))
    return C.assign_treatments(_t(spark, data_dir, "treatments"), events, assigned_col="date")


def delta_balance_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delta view after storing each key's newest positive delta, stamped with its arrival."""
    folded = SL.delta_fold(_purchases(spark, data_dir, keep=("received_at",)),
                           _t(spark, data_dir, "monthly_balances"), _t(spark, data_dir, "delta_balances"),
                           keep=("received_at",))
    changes = SL.final_deltas(folded, written_at=F.col("received_at"))
    old = BAL.keyed_view(_t(spark, data_dir, "delta_balances"), BAL.DELTA_COLUMNS)
    return old.join(changes.select(*K), K, "left_anti").unionByName(changes.select(*BAL.DELTA_COLUMNS))


def campaign_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole booked history replayed through the rule from empty state."""
    folded = SL.delta_fold(_t(spark, data_dir, "purchases"), None, None, keep=("id", "partner"))
    return C.backtest_rule(folded, keep=("id",))


def rebase_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deltas rebuilt from the purchase log past each key's cut-off in the (new) batch view."""
    folded = SL.delta_fold(_t(spark, data_dir, "purchases"), _t(spark, data_dir, "monthly_balances"), None)
    return SL.final_deltas(folded)


def delta_fold_with_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """The speed layer replayed over the message log with the 48-hour state expiry."""
    return fold_with_expiry(_purchases(spark, data_dir, keep=("received_at",)),
                            _t(spark, data_dir, "monthly_balances"), _t(spark, data_dir, "delta_balances"))
