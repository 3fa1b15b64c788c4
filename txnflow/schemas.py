"""Schemas of the event, the landing table and the derived tables."""

from __future__ import annotations

from pyspark.sql import types as T

# Keys of one wire event, in wire order.  ``timestamp`` is landed as
# ``event_timestamp``.
EVENT_FIELDS = (
    "transaction_id", "user_id", "user_name", "account_number", "bank", "type",
    "amount", "currency", "timestamp", "channel", "description",
)

TEXT_EVENT_FIELDS = tuple(f for f in EVENT_FIELDS if f != "amount")

# Landing (Bronze) table: every delivered event, bad and repeated ones included.
BRONZE_COLUMNS = (
    "transaction_id", "user_id", "user_name", "account_number", "bank", "type",
    "amount", "currency", "event_timestamp", "channel", "description",
    "ingested_at", "raw_payload",
)

BRONZE_SCHEMA = T.StructType(
    [T.StructField(c, T.DoubleType() if c == "amount" else T.StringType(), True)
     for c in BRONZE_COLUMNS])

# Topic messages as a stream reader sees them.
WIRE_SCHEMA = T.StructType([
    T.StructField("msg_offset", T.LongType(), True),
    T.StructField("msg_partition", T.IntegerType(), True),
    T.StructField("topic", T.StringType(), True),
    T.StructField("msg_key", T.BinaryType(), True),
    T.StructField("value", T.BinaryType(), True),
    T.StructField("broker_ts", T.TimestampType(), True),
])

# Stored reject archive objects.
ARCHIVE_OBJECT_SCHEMA = T.StructType([
    T.StructField("object_key", T.StringType(), True),
    T.StructField("body", T.StringType(), True),
    T.StructField("last_modified", T.TimestampType(), True),
    T.StructField("size_bytes", T.LongType(), True),
])

DLQ_COLUMNS = (
    "transaction_id", "user_id", "user_name", "bank", "type", "amount",
    "currency", "channel", "description", "raw_payload", "failed_at",
    "error_reason",
)

CLEAN_COLUMNS = (
    "transaction_id", "user_id", "user_name", "account_number", "bank", "type",
    "amount", "currency", "event_timestamp", "channel", "description",
    "processed_at",
)

ALERT_COLUMNS = (
    "transaction_id", "user_id", "user_name", "bank", "type", "amount",
    "currency", "channel", "description", "fraud_reason", "flagged_at",
)

GOLD_KEY = ("user_id", "user_name", "bank", "account_number")

GOLD_COLUMNS = GOLD_KEY + (
    "balance", "total_deposits", "total_withdrawals", "transaction_count",
    "last_updated",
)

GOLD_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType(), True) for c in GOLD_KEY]
    + [T.StructField("balance", T.DoubleType(), True),
       T.StructField("total_deposits", T.DoubleType(), True),
       T.StructField("total_withdrawals", T.DoubleType(), True),
       T.StructField("transaction_count", T.LongType(), True),
       T.StructField("last_updated", T.TimestampType(), True)])

_TIMESTAMPS = {"event_timestamp", "processed_at", "failed_at", "flagged_at"}


def _typed(columns) -> T.StructType:
    def kind(c):
        if c == "amount":
            return T.DoubleType()
        if c in _TIMESTAMPS:
            return T.TimestampType()
        return T.StringType()
    return T.StructType([T.StructField(c, kind(c), True) for c in columns])


DLQ_SCHEMA = _typed(DLQ_COLUMNS)
CLEAN_SCHEMA = _typed(CLEAN_COLUMNS)
ALERT_SCHEMA = _typed(ALERT_COLUMNS)
