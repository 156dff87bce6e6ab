"""Schemas of the inputs and of the warehouse tables."""

from __future__ import annotations

from pyspark.sql import types as T

PAYLOAD_FIELDS = (
    "user_id",
    "country",
    "name",
    "device_os",
    "marketing_campaign",
    "transaction_amount",
    "transaction_currency",
)

EVENT_DATA = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("device_os", T.StringType()),
        T.StructField("marketing_campaign", T.StringType()),
        T.StructField("transaction_amount", T.DoubleType()),
        T.StructField("transaction_currency", T.StringType()),
    ]
)

# The stored event log: one row per received line, `ingest_seq` orders the log.
EVENT_LOG = T.StructType(
    [
        T.StructField("ingest_seq", T.LongType(), False),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("event_timestamp", T.LongType()),
        T.StructField("event_data", EVENT_DATA),
    ]
)

# Raw JSON-lines deliveries, one row per received line.
LOG_LINES = T.StructType(
    [
        T.StructField("record_offset", T.LongType(), False),
        T.StructField("log_file", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("line", T.StringType()),
    ]
)

CLEAN_COLUMNS = (
    "ingest_seq",
    "user_id",
    "event_type",
    "event_timestamp",
    "date",
    "country",
    "name",
    "device_os",
    "marketing_campaign",
    "transaction_amount",
    "transaction_currency",
)

USER_LEVEL_STAT_COLUMNS = (
    "user_id",
    "date",
    "number_of_logins",
    "last_login",
    "session_num",
    "time_spent",
    "inactive_days",
)

GAME_LEVEL_STAT_COLUMNS = (
    "country",
    "date",
    "number_of_logins",
    "active_users",
    "total_revenue_usd",
    "paid_users",
    "avg_session_num",
    "session_sum",
    "session_users_count",
    "avg_time_spent",
    "time_spent_sum",
    "time_spent_users_count",
)
