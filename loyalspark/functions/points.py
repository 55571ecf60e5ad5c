"""Points and month keys of a purchase.

A purchase earns ``base_points + status_points``; a missing status counts 0
and the money amount plays no part.  A purchase belongs to the calendar month
of its own zone-free date.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def points(base: str = "base_points", status: str = "status_points") -> Column:
    return (F.col(base) + F.coalesce(F.col(status), F.lit(0))).cast("bigint")


def year_of(ts: str = "date") -> Column:
    return F.year(F.col(ts)).cast("int")


def month_of(ts: str = "date") -> Column:
    return F.month(F.col(ts)).cast("int")


def with_points(df: DataFrame) -> DataFrame:
    return df.withColumn("points", points())


def with_month_key(df: DataFrame, ts: str = "date") -> DataFrame:
    return df.withColumn("year", year_of(ts)).withColumn("month", month_of(ts))
