"""Declared schemas: the message envelope, the decoded payload and the two stored tables.

Every schema is declared once here; readers, writers and streams take it from this module.
"""

from pyspark.sql import types as T

# The seven keys a transaction message must carry, in their canonical order.
MESSAGE_FIELDS = (
    "transaction_id",
    "account_id",
    "amount",
    "merchant",
    "timestamp",
    "location",
    "transaction_type",
)

# Text-length limits of the stored ledger columns, counted in code points.
MERCHANT_MAX_CHARS = 100
LOCATION_MAX_CHARS = 100
TRANSACTION_TYPE_MAX_CHARS = 20
ALERT_REASON_MAX_CHARS = 255

# Raw message as read from the log: position, producer time and payload bytes.
ENVELOPE = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("log_time", T.TimestampType()),
        T.StructField("value", T.BinaryType()),
    ]
)

# Ledger: one row per transaction id, insert-only.
LEDGER = T.StructType(
    [
        T.StructField("id", T.LongType(), False),
        T.StructField("transaction_id", T.LongType(), False),
        T.StructField("account_id", T.IntegerType(), False),
        T.StructField("amount", T.DecimalType(10, 2), False),
        T.StructField("merchant", T.StringType(), False),
        T.StructField("timestamp", T.TimestampNTZType(), False),
        T.StructField("location", T.StringType()),
        T.StructField("transaction_type", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("updated_at", T.TimestampNTZType()),
    ]
)

# Fraud alerts: many-to-one to the ledger, insert-only.
ALERTS = T.StructType(
    [
        T.StructField("id", T.LongType(), False),
        T.StructField("transaction_id", T.LongType(), False),
        T.StructField("account_id", T.IntegerType(), False),
        T.StructField("amount", T.DecimalType(10, 2)),
        T.StructField("alert_reason", T.StringType()),
        T.StructField("alert_timestamp", T.TimestampNTZType()),
    ]
)

# Quarantined input: the untouched message plus why it was not stored.
REJECTS = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("log_time", T.TimestampType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("reject_reason", T.StringType()),
    ]
)

LEDGER_COLUMNS = tuple(f.name for f in LEDGER.fields)
ALERT_COLUMNS = tuple(f.name for f in ALERTS.fields)
