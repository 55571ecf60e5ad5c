"""Speed layer: the cut-off gate, the delta step and the keyed delta fold.

A purchase with ``points`` and ``date`` belongs to key ``K`` of its date.  Let
``B`` be the key's batch row and ``S`` its current delta state.

* **gate** -- no ``B``: the purchase adds its points (``increment``) and its date
  is the ``mark``; a date strictly after ``B.maxdate`` adds its points too;
  otherwise it falls at or before the batch cut-off and adds nothing, with the
  cut-off as mark.
* **step** -- no ``S``: ``delta = increment``; a positive increment whose mark is
  strictly after ``S.maxdate`` is *accepted* and adds to ``S.amount``; otherwise
  the state is repeated.
* **fold** -- purchases of a key are stepped in ``seq`` order, each one seeing the
  state left by the previous one; the state is rewritten whenever ``delta > 0``.

The fold needs no recursion.  While the state is positive it only changes on
accepted purchases, and a refused positive increment never has a mark above
the current state's maxdate, so

    high(i)  = max mark of positive increments from the first storing purchase p up to i-1
    accepted = increment > 0 and mark > high(i)
    delta    = a0 + running sum of accepted increments from p

where ``p`` is the first purchase that, on its own, would store a positive
delta.  That is two running aggregates over ``Window.partitionBy(K)
.orderBy(seq)``.

**Skew.** A key that holds a large share of the purchases would otherwise be
folded by one task.  Keys above ``hot_rows`` purchases are split into
seq-range chunks of about ``hot_rows`` rows; each chunk folds in parallel and
receives its carry-in (running max and running sum so far) from a small
per-chunk summary, the classic two-pass parallel prefix scan.  Only the hot
keys' statistics are broadcast, and their number is bounded by
``rows / hot_rows``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loyalspark.functions.points import month_of, points, year_of
from loyalspark.operators.balances import keyed_view
from loyalspark.schemas import K
from loyalspark.session import shared_dir

DEFAULT_HOT_ROWS = 2_000_000

GATE_COLUMNS = ["seq", "member", "year", "month", "points", "balance", "increment", "mark"]
FOLD_COLUMNS = ["seq", "member", "year", "month", "points", "balance", "increment",
                "delta", "maxdate", "accepted"]


def keyed_purchases(purchases: DataFrame) -> DataFrame:
    """Decoded purchases with their points and month key."""
    return purchases.withColumn("points", points()).withColumn(
        "year", year_of("date")).withColumn("month", month_of("date"))


def _after(ts: Column, bound: Column) -> Column:
    """``ts`` strictly after ``bound``; a null bound counts as earlier than any time."""
    return bound.isNull() | (ts > bound)


def gate_columns(has_b: Column, b_amount: Column, b_maxdate: Column) -> list[Column]:
    """balance, increment and mark of a purchase against its batch row."""
    counts = ~has_b | _after(F.col("date"), b_maxdate)
    balance = F.when(has_b, F.coalesce(b_amount, F.lit(0))).otherwise(F.lit(0)).cast("bigint")
    increment = F.when(counts, F.col("points")).otherwise(F.lit(0)).cast("bigint")
    mark = F.when(counts, F.col("date")).otherwise(b_maxdate)
    return [balance.alias("balance"), increment.alias("increment"), mark.alias("mark")]


def _batch_side(balances: DataFrame) -> DataFrame:
    return keyed_view(balances, K + ["amount", "maxdate"]).select(
        *K, F.lit(True).alias("_has_b"), F.col("amount").alias("_b_amount"),
        F.col("maxdate").alias("_b_maxdate"))


def _delta_side(deltas: DataFrame) -> DataFrame:
    if "written_at" not in deltas.columns:
        deltas = deltas.withColumn("written_at", F.lit(None).cast("timestamp_ntz"))
    return keyed_view(deltas, K + ["amount", "maxdate", "written_at"]).select(
        *K, F.lit(True).alias("_has_d"), F.col("amount").alias("_d_amount"),
        F.col("maxdate").alias("_d_maxdate"), F.col("written_at").alias("_d_written_at"))


def batch_balance_lookup(purchases: DataFrame, balances: DataFrame) -> DataFrame:
    """Each purchase with its month's batch amount and cut-off (null when the key has none)."""
    p = keyed_purchases(purchases).select("seq", *K)
    b = keyed_view(balances, K + ["amount", "maxdate"]).withColumnRenamed(
        "amount", "b_amount").withColumnRenamed("maxdate", "b_maxdate")
    return p.join(b, K, "left").select("seq", *K, "b_amount", "b_maxdate")


def delta_balance_lookup(purchases: DataFrame, deltas: DataFrame) -> DataFrame:
    """Each purchase with its month's stored delta row (nulls when the key has none)."""
    p = keyed_purchases(purchases).select("seq", *K)
    d = keyed_view(deltas, K + ["amount", "maxdate", "written_at"]).select(
        *K, F.col("amount").alias("d_amount"), F.col("maxdate").alias("d_maxdate"),
        F.col("written_at").alias("d_written_at"))
    return p.join(d, K, "left").select("seq", *K, "d_amount", "d_maxdate", "d_written_at")


def cutoff_gate(purchases: DataFrame, balances: DataFrame) -> DataFrame:
    """Late-data gate: each purchase on its own against its month's batch row."""
    p = keyed_purchases(purchases)
    joined = p.join(_batch_side(balances), K, "left")
    has_b = F.coalesce(F.col("_has_b"), F.lit(False))
    return joined.select("seq", *K, "points", *gate_columns(has_b, F.col("_b_amount"),
                                                            F.col("_b_maxdate")))


def _step_columns(has_d: Column, d_amount: Column, d_maxdate: Column) -> tuple[Column, Column, Column]:
    inc = F.col("increment")
    mark = F.col("mark")
    a0 = F.coalesce(d_amount, F.lit(0)).cast("bigint")
    accepted = (inc > 0) & (~has_d | _after(mark, d_maxdate))
    delta = F.when(~has_d, inc).when(accepted, a0 + inc).otherwise(a0)
    maxdate = F.when(~has_d | accepted, mark).otherwise(d_maxdate)
    return delta.cast("bigint"), maxdate, accepted


def delta_step(purchases: DataFrame, balances: DataFrame, deltas: DataFrame) -> DataFrame:
    """Each gated purchase on its own against a snapshot of the stored deltas."""
    gated = cutoff_gate(purchases, balances)
    joined = gated.join(_delta_side(deltas), K, "left")
    has_d = F.coalesce(F.col("_has_d"), F.lit(False))
    delta, maxdate, _ = _step_columns(has_d, F.col("_d_amount"), F.col("_d_maxdate"))
    return joined.select("seq", *K, "balance", delta.alias("delta"), maxdate.alias("maxdate"))


# ---------------------------------------------------------------------------- the fold

def hot_keys(rows: DataFrame, hot_rows: int) -> DataFrame:
    """Keys holding more than ``hot_rows`` rows, with how to cut them into seq ranges.

    Key sizes come from a partial aggregation.  There are at most
    rows / hot_rows hot keys; the table stays distributed, and adaptive
    execution broadcasts it only while its measured size allows.
    """
    stats = (rows.groupBy(*K)
             .agg(F.count(F.lit(1)).alias("_n"), F.min("seq").alias("_lo"), F.max("seq").alias("_hi"))
             .where(F.col("_n") > hot_rows))
    pieces = F.ceil(F.col("_n") / F.lit(hot_rows)).cast("bigint")
    width = F.ceil((F.col("_hi") - F.col("_lo") + 1) / pieces).cast("bigint")
    return stats.select(*K, "_lo", width.alias("_w"),
                        F.ceil((F.col("_hi") - F.col("_lo") + 1) / width).cast("bigint").alias("_pieces"))


def with_chunk(rows: DataFrame, hot: DataFrame) -> DataFrame:
    """Tag rows with ``_chunk``: 0 for ordinary keys, the seq range for hot keys."""
    tagged = rows.join(hot.select(*K, "_lo", "_w"), K, "left")
    chunk = F.when(F.col("_w").isNull(), F.lit(0)).otherwise(
        F.floor((F.col("seq") - F.col("_lo")) / F.col("_w"))).cast("bigint")
    return tagged.withColumn("_chunk", chunk).drop("_lo", "_w")


def per_chunk(view: DataFrame, hot: DataFrame) -> DataFrame:
    """A key-level view repeated once per chunk of its key (once for ordinary keys)."""
    tagged = view.join(hot.select(*K, "_pieces"), K, "left")
    chunks = F.when(F.col("_pieces").isNull(), F.array(F.lit(0).cast("bigint"))).otherwise(
        F.sequence(F.lit(0).cast("bigint"), F.col("_pieces") - 1))
    return tagged.withColumn("_chunk", F.explode(chunks)).drop("_pieces")


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` once to the session's shared checkpoint folder and cut the lineage.

    The fold reads its input in two passes plus two summaries; reading a
    checkpoint (which keeps the hash partitioning on the fold key) avoids
    re-running the scan, the JSON decode and the view joins for each branch,
    and a lost executor recomputes nothing upstream.
    """
    shared_dir(rows.sparkSession)
    return rows.checkpoint(eager=True)


def fold_deltas(rows: DataFrame, keys: list[str] = K, checkpoint: bool = True,
                chunked: bool = True) -> DataFrame:
    """Fold gated rows into each key's delta in ``seq`` order.

    ``rows`` holds ``seq, K, _chunk, increment, mark`` and the initial state
    ``_has_d, _d_amount, _d_maxdate`` (other columns are kept) and is
    expected to be hash-partitioned by ``K + _chunk``.  Adds ``delta``,
    ``maxdate`` and ``accepted``.  ``keys`` names the fold's state key (``K``,
    or ``K`` plus an epoch number when state can expire).  ``chunked=False``
    is for inputs where every key is a single chunk (bounded micro-batches):
    the carries then are plain window aggregates and no summary is joined.
    """
    chunk_keys = keys + ["_chunk"]
    if checkpoint:
        rows = materialize(rows.repartition(*chunk_keys))
    inc, mark, seq = F.col("increment"), F.col("mark"), F.col("seq")
    has0 = F.coalesce(F.col("_has_d"), F.lit(False))
    a0 = F.when(has0, F.coalesce(F.col("_d_amount"), F.lit(0))).otherwise(F.lit(0)).cast("bigint")
    m0 = F.when(has0, F.col("_d_maxdate"))
    acc1 = (inc > 0) & (~has0 | _after(mark, m0))
    cand = acc1 & ((a0 + inc) > 0)
    rows = rows.withColumn("_acc1", acc1).withColumn("_cand", cand)

    w_chunk = Window.partitionBy(*chunk_keys).orderBy("seq")
    before = w_chunk.rowsBetween(Window.unboundedPreceding, -1)
    upto = w_chunk.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    if not chunked:
        # every key is one piece: the carries are plain window aggregates
        rows = rows.withColumn("_p", F.min(F.when(F.col("_cand"), seq)).over(Window.partitionBy(*keys)))
        rows = rows.withColumn("_phase", F.col("_p").isNotNull() & (seq >= F.col("_p")))
        rows = rows.withColumn("_high", F.max(F.when(F.col("_phase") & (inc > 0), mark)).over(before))
        accepted_tail = (seq == F.col("_p")) | ((inc > 0) & _after(mark, F.col("_high")))
        rows = rows.withColumn("_accepted", F.when(F.col("_phase"), accepted_tail)
                               .otherwise(has0 & F.col("_acc1")))
        add = F.when(F.col("_phase") & F.col("_accepted"), inc).otherwise(F.lit(0)).cast("bigint")
        rows = rows.withColumn("_sum_in", F.lit(0).cast("bigint")).withColumn(
            "_local_sum", F.sum(add).over(upto))
        return _finish(rows, a0, m0, has0, inc, mark)

    # pass 1: the first storing purchase p and the running max of marks from it
    rows = rows.withColumn("_cand_seen", F.max(F.col("_cand")).over(upto))
    pos_after_cand = F.when(F.col("_cand_seen") & (inc > 0), mark)
    summary1 = (rows.groupBy(*chunk_keys).agg(
        F.min(F.when(F.col("_cand"), seq)).alias("_c_first"),
        F.max(F.when(inc > 0, mark)).alias("_c_max_all"),
        F.max(pos_after_cand).alias("_c_max_from_first")))
    whole_key = Window.partitionBy(*keys)
    key_before = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    summary1 = summary1.withColumn(
        "_p_chunk", F.min(F.when(F.col("_c_first").isNotNull(), F.col("_chunk"))).over(whole_key))
    contribution = (F.when(F.col("_p_chunk").isNull() | (F.col("_chunk") < F.col("_p_chunk")), F.lit(None))
                    .when(F.col("_chunk") == F.col("_p_chunk"), F.col("_c_max_from_first"))
                    .otherwise(F.col("_c_max_all")))
    summary1 = summary1.select(
        *chunk_keys,
        F.min(F.when(F.col("_chunk") == F.col("_p_chunk"), F.col("_c_first"))).over(whole_key).alias("_p"),
        F.max(contribution).over(key_before).alias("_high_in"))
    rows = rows.join(summary1, chunk_keys, "left")

    rows = rows.withColumn("_phase", F.col("_p").isNotNull() & (seq >= F.col("_p")))
    local_high = F.max(F.when(F.col("_phase") & (inc > 0), mark)).over(before)
    rows = rows.withColumn("_high", F.greatest(F.col("_high_in"), local_high))
    accepted_tail = (seq == F.col("_p")) | ((inc > 0) & _after(mark, F.col("_high")))
    rows = rows.withColumn("_accepted", F.when(F.col("_phase"), accepted_tail)
                           .otherwise(has0 & F.col("_acc1")))

    # pass 2: running sum of accepted increments from p, with a carry-in per chunk
    add = F.when(F.col("_phase") & F.col("_accepted"), inc).otherwise(F.lit(0)).cast("bigint")
    rows = rows.withColumn("_add", add).withColumn("_local_sum", F.sum("_add").over(upto))
    summary2 = rows.groupBy(*chunk_keys).agg(F.sum("_add").alias("_c_sum"))
    summary2 = summary2.select(*chunk_keys, F.coalesce(F.sum("_c_sum").over(key_before), F.lit(0))
                               .cast("bigint").alias("_sum_in"))
    rows = rows.join(summary2, chunk_keys, "left")
    return _finish(rows, a0, m0, has0, inc, mark)


def _finish(rows: DataFrame, a0, m0, has0, inc, mark) -> DataFrame:
    """delta, maxdate and accepted from the phase, running high and running sum."""
    run_sum = F.col("_sum_in") + F.col("_local_sum")
    delta = (F.when(F.col("_phase"), a0 + run_sum)
             .when(has0, F.when(F.col("_acc1"), a0 + inc).otherwise(a0))
             .otherwise(inc)).cast("bigint")
    maxdate = (F.when(F.col("_phase"), F.when(F.col("_accepted"), mark).otherwise(F.col("_high")))
               .when(has0, F.when(F.col("_acc1"), mark).otherwise(m0))
               .otherwise(mark))
    out = rows.withColumn("delta", delta).withColumn("maxdate", maxdate).withColumn(
        "accepted", F.col("_accepted"))
    return out.drop(*[c for c in out.columns if c.startswith("_")])


def find_hot_keys(purchases: DataFrame, hot_rows: int | None) -> DataFrame | None:
    """The hot keys of keyed purchases, counted once and stored, or None when there are none.

    With no hot key the fold runs as plain window passes.
    """
    if hot_rows is None:
        return None
    found = materialize(hot_keys(purchases, hot_rows))
    return None if found.isEmpty() else found


def gated_rows(purchases: DataFrame, balances: DataFrame | None, deltas: DataFrame | None,
               hot: DataFrame | None = None) -> DataFrame:
    """Purchases gated against the batch view, with their chunk and initial delta state.

    ``purchases`` must already be keyed (``keyed_purchases``).  ``hot`` is
    the hot-key table from ``find_hot_keys`` (None: every key is one chunk).
    The batch and delta views are joined on ``K + _chunk``, so the purchases
    are shuffled once and the fold's windows reuse that partitioning.
    """
    p = purchases
    if hot is None:
        rows = p.withColumn("_chunk", F.lit(0).cast("bigint"))
    else:
        rows = with_chunk(p, hot)
    chunk_keys = K + ["_chunk"]

    def by_chunk(view: DataFrame) -> DataFrame:
        if hot is None:
            return view.withColumn("_chunk", F.lit(0).cast("bigint"))
        return per_chunk(view, hot)

    if balances is not None:
        rows = rows.join(by_chunk(_batch_side(balances)), chunk_keys, "left")
        has_b = F.coalesce(F.col("_has_b"), F.lit(False))
        gate = gate_columns(has_b, F.col("_b_amount"), F.col("_b_maxdate"))
    else:
        gate = [F.lit(0).cast("bigint").alias("balance"), F.col("points").alias("increment"),
                F.col("date").alias("mark")]
    rows = rows.select(*p.columns, "_chunk", *gate)
    if deltas is not None:
        rows = rows.join(by_chunk(_delta_side(deltas)), chunk_keys, "left")
    else:
        rows = rows.select("*", F.lit(None).cast("boolean").alias("_has_d"),
                           F.lit(None).cast("bigint").alias("_d_amount"),
                           F.lit(None).cast("timestamp_ntz").alias("_d_maxdate"),
                           F.lit(None).cast("timestamp_ntz").alias("_d_written_at"))
    return rows


def delta_fold(purchases: DataFrame, balances: DataFrame | None, deltas: DataFrame | None,
               hot_rows: int | None = DEFAULT_HOT_ROWS, keep: tuple[str, ...] = ()) -> DataFrame:
    """Keyed state: fold purchases in arrival order into each month's delta.

    ``purchases`` are decoded purchases (``seq, member, date, base_points,
    status_points`` ...).  ``balances=None`` means no batch view (every
    purchase counts); ``deltas=None`` means empty initial state.  The result
    does not depend on how the input would be split into micro-batches.
    ``hot_rows=None`` skips the key-size pass, for inputs whose size is
    already bounded (a rate-capped micro-batch).
    """
    p = keyed_purchases(purchases).select(*dict.fromkeys(["seq", *K, "points", "date", *keep]))
    if hot_rows is not None:
        p = materialize(p)  # decoded once, for the key sizes and for the fold
    hot = find_hot_keys(p, hot_rows)
    folded = fold_deltas(gated_rows(p, balances, deltas, hot), checkpoint=hot is not None,
                         chunked=hot is not None)
    return folded.select(*FOLD_COLUMNS, *keep)


def positive_deltas(folded: DataFrame) -> DataFrame:
    """The evaluated purchases whose resulting delta is above zero: the rows to store."""
    return folded.where(F.col("delta") > 0).select(
        "seq", *K, F.col("delta").alias("amount"), "maxdate")


def final_deltas(folded: DataFrame, written_at: Column | None = None) -> DataFrame:
    """Per key, the state after its last storing row (largest seq with delta above 0)."""
    stored = folded.where(F.col("delta") > 0)
    cols = [F.col("delta").alias("amount"), F.col("maxdate")]
    if written_at is not None:
        cols.append(written_at.alias("written_at"))
    last = F.max_by(F.struct(*cols), F.col("seq"))
    agg = stored.groupBy(*K).agg(last.alias("_last"))
    return agg.select(*K, "_last.*")


def late_purchases(folded: DataFrame) -> DataFrame:
    """Earning purchases the speed layer left out, and why."""
    reason = F.when(F.col("increment") == 0, F.lit("before_cutoff")).otherwise(F.lit("not_after_delta"))
    return folded.where((F.col("points") > 0) & ~F.col("accepted")).select(
        "seq", *K, "date", reason.alias("reason"))
