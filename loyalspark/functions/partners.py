"""The partner domain and its display names."""

from pyspark.sql import Column, SparkSession, DataFrame
from pyspark.sql import functions as F

# Partner codes and their display labels, as the programme defines them.
PARTNER_NAMES = {
    "BOOKS": "Online Bookstore",
    "ECOMMERCE": "eCommerce Store",
    "SUPERMARKET": "Local Supermarket",
    "HOLIDAY": "Holiday Booking Platform",
}
PARTNER_CODES = list(PARTNER_NAMES)


def is_partner(col: Column) -> Column:
    """True when ``col`` is exactly one of the four codes (case and spaces count)."""
    return F.coalesce(col.isin(*PARTNER_CODES), F.lit(False))


def partner_table(spark: SparkSession) -> DataFrame:
    """The fixed four-row partner table."""
    return spark.createDataFrame(list(PARTNER_NAMES.items()), "code STRING, display_name STRING")
