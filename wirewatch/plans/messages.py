"""Jobs over the captured transfer topic: decode, quarantine, delivery checks, publish."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wirewatch.operators import messages as ops
from wirewatch.plans.common import prepare
from wirewatch.session import work_root
from wirewatch.sinks.messages import publish_to_folder
from wirewatch.sources import tables


def decode_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Every message decoded into the nine transfer fields, with its position."""
    prepare(spark)
    return ops.decode(tables.transfer_messages(spark, root)).select(*ops.DECODED_COLUMNS)


def decode_malformed(spark: SparkSession, root: str) -> DataFrame:
    """Messages with no payload or a payload that is not one JSON object."""
    prepare(spark)
    return ops.malformed(tables.transfer_messages(spark, root))


def decode_stats_by_partition(spark: SparkSession, root: str) -> DataFrame:
    """Decode quality per topic partition."""
    prepare(spark)
    return ops.decode_stats(ops.decode(tables.transfer_messages(spark, root)))


def duplicate_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Payloads the topic holds more than once."""
    prepare(spark)
    return ops.duplicate_deliveries(tables.transfer_messages(spark, root))


DUPLICATE_DELIVERIES_SQL = """
SELECT value, count(*) AS copies, count(DISTINCT "partition") AS partitions,
       min("timestamp") AS first_timestamp, max("timestamp") AS last_timestamp
FROM transfer_messages WHERE value IS NOT NULL
GROUP BY value HAVING count(*) >= 2
"""


def publish_transfers(spark: SparkSession, root: str) -> DataFrame:
    """Publish every landed transfer as an unkeyed JSON message; the messages as published."""
    prepare(spark)
    topic = work_root(spark, "topic")
    publish_to_folder(ops.encode(tables.transfers(spark, root)), topic)
    return spark.read.parquet(topic)


# The payload as text with every non-ASCII byte masked as 'x'. Invalid UTF-8 can only sit
# inside JSON strings, so masking changes neither the structure nor whether a field is
# null or empty, which is all the quarantine and quality reports look at.
_MASKED_TEXT = """decode(unhex(list_aggregate(list_transform(range(0, len(hex(value)) // 2),
    lambda i: CASE WHEN substr(hex(value), 2 * i + 1, 1) IN ('8', '9', 'A', 'B', 'C', 'D', 'E', 'F')
                   THEN '78' ELSE substr(hex(value), 2 * i + 1, 2) END), 'string_agg', '')))"""

_PAYLOADS = f"""
WITH texts AS (
  SELECT "partition", "offset", "timestamp", value,
         CASE WHEN value IS NULL THEN NULL ELSE {_MASKED_TEXT} END AS body
  FROM transfer_messages
), parsed AS (
  SELECT *, value IS NULL AS is_tombstone,
         coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false)
           AS is_object
  FROM texts
)
"""

MALFORMED_MESSAGES_SQL = _PAYLOADS + """
SELECT "partition", "offset", "timestamp", value,
       CASE WHEN is_tombstone THEN 'tombstone' ELSE 'unparseable' END AS reason
FROM parsed WHERE NOT is_object
"""

DECODE_QUALITY_SQL = _PAYLOADS + """
, fields AS (
  SELECT "partition", is_tombstone, is_object,
         CASE WHEN is_object THEN json_extract_string(body, '$.id') END AS id,
         CASE WHEN is_object THEN json_type(body, '$.amount_usd') END AS amount_type,
         CASE WHEN is_object THEN json_extract_string(body, '$.amount_usd') END AS amount_text
  FROM parsed
)
SELECT "partition", count(*) AS messages,
       count(*) FILTER (WHERE is_tombstone) AS tombstones,
       count(*) FILTER (WHERE NOT is_tombstone AND NOT is_object) AS unparseable,
       count(*) FILTER (WHERE id IS NULL OR id = '') AS missing_id,
       count(*) FILTER (WHERE amount_type IS NULL
                           OR amount_type NOT IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT')
                              AND NOT (amount_type = 'VARCHAR' AND amount_text = 'NaN'))
         AS missing_amount,
       count(*) FILTER (WHERE amount_type = 'VARCHAR' AND amount_text = 'NaN'
                           OR amount_type = 'DOUBLE' AND lower(amount_text) = 'nan')
         AS nan_amount
FROM fields GROUP BY 1
"""
