"""Zone-free local date-times as sent in messages.

Accepted text: ``yyyy-MM-ddTHH:mm``, optionally ``:ss`` and a 1-9 digit
fraction, with no zone or offset.  Extra fraction digits beyond microseconds
are truncated.  Parsing goes through a strict shape check and then a cast to
``TIMESTAMP_NTZ`` (which rejects impossible dates such as 30 February), so no
session time zone can move a value.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

LOCAL_DATETIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?\z"


def has_local_datetime_shape(text: Column) -> Column:
    return F.coalesce(text.rlike(LOCAL_DATETIME_SHAPE), F.lit(False))


def parse_local_datetime(text: Column) -> Column:
    """The TIMESTAMP_NTZ named by ``text``, or null when it is not a valid local date-time."""
    seconds = F.when(F.length(text) == 16, F.concat(text, F.lit(":00"))).otherwise(text)
    # keep at most six fraction digits (yyyy-MM-ddTHH:mm:ss.ffffff is 26 characters)
    truncated = F.substring(seconds, 1, 26)
    canonical = F.regexp_replace(truncated, "T", " ")
    return F.when(has_local_datetime_shape(text), canonical.try_cast("timestamp_ntz"))


def format_local_datetime(ts: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ss`` plus ``.fraction`` without trailing zeros when non-zero."""
    return F.replace(ts.cast("timestamp_ntz").cast("string"), F.lit(" "), F.lit("T"))
