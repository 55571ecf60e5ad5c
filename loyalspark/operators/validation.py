"""Record validation: every fault of a row, in a fixed order.

Faults are computed as an array of optional labels and compacted, so a row
lists all its faults in one pass; uniqueness checks are key counts from a
partial aggregation joined back on the key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loyalspark.functions.partners import is_partner


def _faults(checks: list[tuple[str, Column]]) -> Column:
    return F.array_compact(F.array(*[F.when(failed, F.lit(label)) for label, failed in checks]))


def _missing(columns: list[str]) -> list[tuple[str, Column]]:
    return [(f"missing_{c}", F.col(c).isNull()) for c in columns]


def _bad_partner() -> tuple[str, Column]:
    return ("bad_partner", ~is_partner(F.col("partner")))


def _with_errors(df: DataFrame, checks: list[tuple[str, Column]], columns: list[str]) -> DataFrame:
    return df.select(*columns, _faults(checks).alias("errors")).where(F.size("errors") > 0)


def validate_purchases(purchases: DataFrame, members: DataFrame) -> DataFrame:
    known = members.select(F.col("id").alias("_known")).where(F.col("_known").isNotNull()).distinct()
    joined = purchases.join(known, purchases["member"] == known["_known"], "left")
    checks = _missing(["member", "partner", "amount", "currency", "base_points", "date", "seq"])
    checks += [_bad_partner(),
               ("bad_currency", ~F.coalesce(F.col("currency").rlike(r"^[A-Z]{3}\z"), F.lit(False))),
               ("unknown_member", F.col("_known").isNull())]
    return _with_errors(joined, checks, ["id"])


def _with_count(df: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Rows with the number of rows sharing their (non-null) key.

    The count is a partial aggregation joined back on the key, so a key held
    by a large share of the rows is counted map-side rather than buffered in
    one window partition.
    """
    source = df.where(F.col(keys[0]).isNotNull()) if len(keys) == 1 else df
    counts = source.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))
    return df.join(counts, [df[k].eqNullSafe(counts[k]) for k in keys], "left") \
        .drop(*[counts[k] for k in keys])


def validate_members(members: DataFrame) -> DataFrame:
    counted = _with_count(_with_count(members, ["id"], "_ids"), ["cardnumber"], "_cards")
    checks = _missing(["lastname", "firstname", "cardnumber", "partner", "enrolment_date"])
    checks += [_bad_partner(),
               ("duplicate_id", F.col("id").isNotNull() & (F.col("_ids") > 1)),
               ("duplicate_card", F.col("cardnumber").isNotNull() & (F.col("_cards") > 1))]
    return _with_errors(counted, checks, ["id", "cardnumber"])


def validate_treatments(treatments: DataFrame, members: DataFrame) -> DataFrame:
    known = members.select(F.col("id").alias("_known")).where(F.col("_known").isNotNull()).distinct()
    joined = treatments.join(known, treatments["member"] == known["_known"], "left")
    counted = _with_count(joined, ["member", "partner", "headline"], "_copies")
    checks = _missing(["partner", "headline", "assigned"])
    checks += [_bad_partner(),
               ("unknown_member", F.col("_known").isNull()),
               ("duplicate_key", F.col("_copies") > 1)]
    return _with_errors(counted, checks, ["member", "partner", "headline"])
