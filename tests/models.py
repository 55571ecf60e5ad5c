"""Row-by-row models of the speed layer, used as brute-force references in tests."""

from datetime import timedelta

import pandas as pd


def _na(v):
    return v is None or (not isinstance(v, str) and pd.isna(v))


def fold_model(purchases, balances, deltas, ttl_seconds=None):
    """Evaluate purchases one at a time in seq order, exactly as the speed layer defines it.

    Returns {seq: (balance, increment, delta, maxdate, accepted, written_at)}.
    """
    batch = {}
    for r in balances.itertuples():
        batch.setdefault((r.member, r.year, r.month), (r.amount, r.maxdate))
    state = {}
    for r in deltas.itertuples():
        state.setdefault((r.member, r.year, r.month), (r.amount, r.maxdate, getattr(r, "written_at", None)))
    ttl = None if ttl_seconds is None else timedelta(seconds=ttl_seconds)
    out = {}
    for r in purchases.sort_values("seq").itertuples():
        points = r.base_points + (0 if _na(r.status_points) else r.status_points)
        key = (r.member, r.date.year, r.date.month)
        if key not in batch:
            balance, inc, mark = 0, points, r.date
        else:
            amount, cutoff = batch[key]
            amount = 0 if _na(amount) else amount
            if _na(cutoff) or r.date > cutoff:
                balance, inc, mark = amount, points, r.date
            else:
                balance, inc, mark = amount, 0, cutoff
        clock = getattr(r, "received_at", None)
        if ttl is not None and key in state and state[key][2] + ttl <= clock:
            del state[key]
        if key not in state:
            delta, maxdate, accepted = inc, mark, inc > 0
        else:
            amount, high, _ = state[key]
            amount = 0 if _na(amount) else amount
            if inc > 0 and (_na(high) or mark > high):
                delta, maxdate, accepted = amount + inc, mark, True
            else:
                delta, maxdate, accepted = amount, high, False
        if delta > 0:
            state[key] = (delta, maxdate, clock)
        out[r.seq] = (int(balance), int(inc), int(delta), maxdate, bool(accepted),
                      state[key][2] if key in state else None)
    return out


def lives_model(purchases, balances, deltas, last_arrival, ttl_seconds):
    """Every life of a delta, one purchase at a time: {(member, year, month, life): (amount, maxdate, written_at, expired)}."""
    ttl, lives = timedelta(seconds=ttl_seconds), {}
    for r in deltas.itertuples():
        lives.setdefault((r.member, r.year, r.month), [(r.amount, r.maxdate, r.written_at)])
    folded = fold_model(purchases, balances, deltas, ttl_seconds)
    for r in purchases.sort_values("seq").itertuples():
        delta, maxdate = folded[r.seq][2:4]
        if delta > 0:
            own = lives.setdefault((r.member, r.date.year, r.date.month), [])
            if own and own[-1][2] + ttl > r.received_at:
                own.pop()
            own.append((delta, maxdate, r.received_at))
    return {(*key, n): (None if _na(a) else int(a), None if _na(m) else m, w, w + ttl <= last_arrival)
            for key, own in lives.items() for n, (a, m, w) in enumerate(own, 1)}
