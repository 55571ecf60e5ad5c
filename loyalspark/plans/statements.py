"""Points statements over the ledger tables, with reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loyalspark.operators import statements
from loyalspark.sources.tables import read_table


def member_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each member's monthly statement: opening and closing points, points by partner, refunds and offers."""
    return statements.member_statements(read_table(spark, data_dir, "purchases"),
                                        read_table(spark, data_dir, "treatments"))


MEMBER_STATEMENTS_SQL = """
WITH p AS (
  SELECT member, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month, partner,
         coalesce(base_points + coalesce(status_points, 0), 0) AS points, coalesce(amount < 0, false) AS refund
  FROM purchases WHERE member IS NOT NULL AND date IS NOT NULL),
o AS (
  SELECT member, CAST(year(assigned) AS INTEGER) AS year, CAST(month(assigned) AS INTEGER) AS month,
         partner, headline, assigned
  FROM treatments WHERE member IS NOT NULL AND assigned IS NOT NULL),
k AS (SELECT member, year, month FROM p UNION SELECT member, year, month FROM o)
SELECT member, year, month,
       CAST(coalesce((SELECT sum(points) FROM p WHERE p.member = k.member
                      AND p.year * 12 + p.month < k.year * 12 + k.month), 0) AS BIGINT) AS opening,
       CAST(coalesce((SELECT sum(points) FROM p WHERE (p.member, p.year, p.month) = (k.member, k.year, k.month)
                      AND NOT refund), 0) AS BIGINT) AS collected,
       CAST(coalesce((SELECT sum(points) FROM p WHERE (p.member, p.year, p.month) = (k.member, k.year, k.month)
                      AND refund), 0) AS BIGINT) AS refunded,
       CAST(coalesce((SELECT sum(points) FROM p WHERE p.member = k.member
                      AND p.year * 12 + p.month <= k.year * 12 + k.month), 0) AS BIGINT) AS closing,
       coalesce(partners, []) AS partners, coalesce(offers, []) AS offers
FROM k
LEFT JOIN (SELECT member, year, month, list({'partner': partner, 'points': CAST(points AS BIGINT)}
                                            ORDER BY partner NULLS FIRST) AS partners
           FROM (SELECT member, year, month, partner, sum(points) AS points FROM p GROUP BY ALL) GROUP BY ALL)
  USING (member, year, month)
LEFT JOIN (SELECT member, year, month, list({'partner': partner, 'headline': headline, 'assigned': assigned}
                                            ORDER BY assigned, partner NULLS FIRST, headline NULLS FIRST) AS offers
           FROM o GROUP BY ALL)
  USING (member, year, month)
"""
