"""Declared schemas of the ledger tables, views and message logs.

Schemas are declared rather than inferred.  Times are zone-free
(``TIMESTAMP_NTZ``), so no session time zone moves a purchase to another
month.  ``K`` is the key of both balance views.
"""

from pyspark.sql import types as T

K = ["member", "year", "month"]


_TYPES = {
    "BIGINT": T.LongType(), "INT": T.IntegerType(), "STRING": T.StringType(),
    "DECIMAL(19,2)": T.DecimalType(19, 2), "TIMESTAMP_NTZ": T.TimestampNTZType(),
    "BOOLEAN": T.BooleanType(), "DOUBLE": T.DoubleType(),
}


def _struct(columns: str) -> T.StructType:
    """A struct from ``"name TYPE, name TYPE"`` using the flat types above."""
    fields = []
    for column in columns.replace("DECIMAL(19,2)", "DECIMAL(19;2)").split(","):
        name, type_name = column.split()
        fields.append(T.StructField(name, _TYPES[type_name.replace(";", ",")], True))
    return T.StructType(fields)


PARTNERS = _struct("code STRING, display_name STRING")
MEMBERS = _struct("id BIGINT, lastname STRING, firstname STRING, cardnumber BIGINT, "
                  "partner STRING, enrolment_date TIMESTAMP_NTZ")
ACCOUNTS = _struct("member BIGINT, base_points BIGINT, status_points BIGINT, "
                   "last_update TIMESTAMP_NTZ")
PURCHASES = _struct("id BIGINT, member BIGINT, partner STRING, amount DECIMAL(19,2), "
                    "currency STRING, base_points BIGINT, status_points BIGINT, "
                    "date TIMESTAMP_NTZ, seq BIGINT")
PURCHASE_MESSAGES = _struct("seq BIGINT, topic_partition INT, msg_key BIGINT, value STRING, "
                            "received_at TIMESTAMP_NTZ")
PURCHASE_REQUESTS = _struct("seq BIGINT, value STRING, received_at TIMESTAMP_NTZ")
ENROLMENT_MESSAGES = _struct("seq BIGINT, msg_key BIGINT, value STRING, received_at TIMESTAMP_NTZ")
TREATMENT_MESSAGES = _struct("seq BIGINT, msg_key BIGINT, value STRING, published_at TIMESTAMP_NTZ")
TREATMENTS = _struct("member BIGINT, partner STRING, headline STRING, assigned TIMESTAMP_NTZ")
MONTHLY_BALANCES = _struct("member BIGINT, year INT, month INT, amount BIGINT, "
                           "maxdate TIMESTAMP_NTZ")
DELTA_BALANCES = _struct("member BIGINT, year INT, month INT, amount BIGINT, "
                         "maxdate TIMESTAMP_NTZ, written_at TIMESTAMP_NTZ")
CARD_LOOKUPS = _struct("lookup_id BIGINT, cardnumber BIGINT, asked_at TIMESTAMP_NTZ")

TABLES = {
    "partners": PARTNERS,
    "members": MEMBERS,
    "accounts": ACCOUNTS,
    "purchases": PURCHASES,
    "purchase_messages": PURCHASE_MESSAGES,
    "purchase_requests": PURCHASE_REQUESTS,
    "enrolment_messages": ENROLMENT_MESSAGES,
    "treatment_messages": TREATMENT_MESSAGES,
    "treatments": TREATMENTS,
    "monthly_balances": MONTHLY_BALANCES,
    "delta_balances": DELTA_BALANCES,
    "card_lookups": CARD_LOOKUPS,
}

# Decoded row shapes produced by the message codecs.
DECODED_PURCHASE = _struct("seq BIGINT, member BIGINT, partner STRING, amount DECIMAL(19,2), "
                           "currency STRING, base_points BIGINT, status_points BIGINT, "
                           "date TIMESTAMP_NTZ")
REJECT = _struct("seq BIGINT, value STRING, reason STRING")
TREATMENT_EVENT = _struct("seq BIGINT, member BIGINT, partner STRING, headline STRING")
