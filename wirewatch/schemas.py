"""Fixed schemas shared by the batch and streaming paths."""

from __future__ import annotations

from pyspark.sql import types as T

# The nine fields of a transfer message, as the producer sends them.
TRANSFER_FIELDS = [
    "id", "datetime", "creditor_name", "creditor_account", "creditor_country",
    "debtor_name", "debtor_account", "debtor_country", "amount_usd",
]

TRANSFER_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType()) for name in TRANSFER_FIELDS[:-1]]
    + [T.StructField("amount_usd", T.DoubleType())])

# Arrival columns carried next to each transfer: slot, source partition and offset give
# the order rows arrived in; ingest_ts is the clock the batch path uses.
ARRIVAL_COLUMNS = ["batch_id", "src_partition", "src_offset", "ingest_ts"]

LANDED_TRANSFER_SCHEMA = T.StructType(
    TRANSFER_SCHEMA.fields + [
        T.StructField("batch_id", T.LongType()),
        T.StructField("src_partition", T.IntegerType()),
        T.StructField("src_offset", T.LongType()),
        T.StructField("ingest_ts", T.TimestampType()),
    ])

MESSAGE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

MONEY = T.DecimalType(18, 2)

# The alert table, in the column order of its DDL; id is the key.
ALERT_COLUMNS = [
    "id", "ts_utc", "datetime_norm", "creditor_name", "creditor_account",
    "creditor_country", "debtor_name", "debtor_account", "debtor_country",
    "amount_usd", "agent_first", "agent_last",
]

ALERT_SCHEMA = T.StructType([
    T.StructField("id", T.StringType(), False),
    T.StructField("ts_utc", T.TimestampType()),
    T.StructField("datetime_norm", T.StringType()),
    T.StructField("creditor_name", T.StringType()),
    T.StructField("creditor_account", T.StringType()),
    T.StructField("creditor_country", T.StringType()),
    T.StructField("debtor_name", T.StringType()),
    T.StructField("debtor_account", T.StringType()),
    T.StructField("debtor_country", T.StringType()),
    T.StructField("amount_usd", MONEY),
    T.StructField("agent_first", T.StringType()),
    T.StructField("agent_last", T.StringType()),
])

# Alert columns that describe the transfer, as opposed to the key, clock and reviewer.
ALERT_PAYLOAD = ALERT_COLUMNS[2:10]
AGENT_COLUMNS = ["agent_first", "agent_last"]

# Roster documents are schemaless; reading with this schema turns a missing key into null.
ROSTER_SCHEMA = T.StructType([
    T.StructField("agent_id", T.StringType()),
    T.StructField("first", T.StringType()),
    T.StructField("last", T.StringType()),
    T.StructField("desk", T.StringType()),
])

WATCHLIST_SCHEMA = T.StructType([T.StructField("code", T.StringType())])

LABELS = T.ArrayType(T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("value", T.StringType()),
]))

METRIC_SAMPLE_SCHEMA = T.StructType([
    T.StructField("metric", T.StringType()),
    T.StructField("labels", LABELS),
    T.StructField("ts", T.TimestampType()),
    T.StructField("value", T.DoubleType()),
])
