"""Transfer messages: permissive decoding, quarantine report, publishing, delivery checks.

Decoding never rejects a message. The payload is read as UTF-8 (invalid bytes become
U+FFFD) and parsed against the fixed nine-field schema; keys match exactly, unknown keys
are ignored, and a field of the wrong type is null without affecting the others. A
payload that is not exactly one JSON object decodes to nine nulls and is reported as
unparseable; a null payload (a tombstone) likewise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wirewatch.schemas import TRANSFER_FIELDS, TRANSFER_SCHEMA

_ONE_VALUE = T.ArrayType(T.StringType())
_STRICT = {"allowSingleQuotes": "false"}
# NaN and infinities where a JSON value may stand; the JSON reader takes them, variants don't.
_NOT_A_NUMBER = r"([:\[,]\s*)[-+]?(?:NaN|INF|Infinity)\b"
_DECODED = "_decoded"
# The reader leaves a payload here when it could not take all of it as it stands.
_DOUBTFUL = "_doubtful"
_DECODED_SCHEMA = T.StructType([*TRANSFER_SCHEMA.fields, T.StructField(_DOUBTFUL, T.StringType())])
# One brace opens the payload and one ends it, so no text can follow the first object.
_SINGLE_BRACES = r"^[ \t\n\r]*\{[^}]*\}[ \t\n\r]*\z"


def payload_text(value: Column) -> Column:
    """The payload as text; invalid UTF-8 sequences become U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


def is_json_object(text: Column) -> Column:
    """True when `text` is exactly one JSON object, surrounded by JSON white space at most.

    Spark's JSON reader stops after the first value, so trailing text would go unnoticed.
    As the only element of an array, the payload can hide such text only behind a `]` of its own.
    One that has a `]` is also read as a member of an object: no trailing text can close both.
    The first non-blank character tells an object from other values.
    """
    element = F.from_json(F.concat(F.lit("["), text, F.lit("]")), _ONE_VALUE, _STRICT)
    member = F.from_json(F.concat(F.lit('{"k":'), text, F.lit("}")), "k string", _STRICT)
    starts_as_object = F.ltrim(text, F.lit(" \t\n\r")).startswith("{")
    closed = ~text.contains("]") | member["k"].isNotNull()
    return F.coalesce(starts_as_object & (F.size(element) == 1) & closed, F.lit(False))


def _amount(decoded: Column, text: Column) -> Column:
    """JSON numbers and NaN (bare or as the string 'NaN') are amounts; other strings are not.

    Spark also reads strings such as 'Infinity' as numbers; an infinite amount is kept only
    when the JSON value was a number (an overflowing literal like 1e400).
    """
    amount = decoded["amount_usd"]
    readable = F.regexp_replace(text, _NOT_A_NUMBER, "$1null")
    raw_type = F.schema_of_variant(
        F.try_variant_get(F.try_parse_json(readable), "$.amount_usd", "variant"))
    finite = F.abs(amount) != F.lit(float("inf"))
    return F.when(finite, amount).when(raw_type.isNull() | (raw_type != F.lit("STRING")), amount)


def decode(messages: DataFrame) -> DataFrame:
    """The nine transfer fields of every message, plus its position and broker time.

    Also returns `is_tombstone` and `is_object` for the quarantine report. Most payloads are flat
    objects that the reader takes without a doubt; only the others are parsed again to judge them.
    """
    text = F.col("_text")
    options = {**_STRICT, "columnNameOfCorruptRecord": _DOUBTFUL}
    staged = messages.select("*", payload_text(F.col("value")).alias("_text"))
    staged = staged.select("*", F.from_json(text, _DECODED_SCHEMA, options).alias(_DECODED))
    plain = F.col(f"{_DECODED}.{_DOUBTFUL}").isNull() & text.rlike(_SINGLE_BRACES)
    staged = staged.select(
        "*",
        F.col("value").isNull().alias("is_tombstone"),
        F.when(plain, F.lit(True)).otherwise(is_json_object(text)).alias("is_object"))
    fields = [F.when(F.col("is_object"), F.col(f"{_DECODED}.{name}")).alias(name)
              for name in TRANSFER_FIELDS[:-1]]
    amount = F.when(F.col("is_object"), _amount(F.col(_DECODED), F.col("_text")))
    return staged.select(
        *fields, amount.alias("amount_usd"),
        F.col("partition").alias("src_partition"),
        F.col("offset").alias("src_offset"),
        F.col("timestamp").alias("ingest_ts"),
        "is_tombstone", "is_object",
        *[c for c in messages.columns if c not in ("partition", "offset", "timestamp")])


DECODED_COLUMNS = TRANSFER_FIELDS + ["src_partition", "src_offset", "ingest_ts"]


def malformed(messages: DataFrame) -> DataFrame:
    """Quarantine report: tombstones and payloads that are not one JSON object."""
    text = payload_text(F.col("value"))
    reason = (F.when(F.col("value").isNull(), F.lit("tombstone"))
              .when(~is_json_object(text), F.lit("unparseable")))
    return (messages.select("partition", "offset", "timestamp", "value", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def decode_stats(decoded: DataFrame) -> DataFrame:
    """Per source partition: messages, tombstones, unparseable and missing fields."""
    def count_if(cond: Column) -> Column:
        return F.count(F.when(cond, F.lit(1)))

    amount = F.col("amount_usd")
    return decoded.groupBy(F.col("src_partition").alias("partition")).agg(
        F.count(F.lit(1)).alias("messages"),
        count_if(F.col("is_tombstone")).alias("tombstones"),
        count_if(~F.col("is_tombstone") & ~F.col("is_object")).alias("unparseable"),
        count_if(F.col("id").isNull() | (F.col("id") == "")).alias("missing_id"),
        count_if(amount.isNull()).alias("missing_amount"),
        count_if(F.isnan(amount)).alias("nan_amount"))


def encode(transfers: DataFrame) -> DataFrame:
    """Unkeyed messages holding the nine fields as one JSON object each, values unchanged.

    Null fields are left out, NaN is written as the string "NaN" and an infinite amount as a
    number beyond the range of doubles; all decode back to the same values.
    """
    body = F.regexp_replace(F.to_json(F.struct(*[F.col(c) for c in TRANSFER_FIELDS])),
                            r'"amount_usd":"(-?)Infinity"\}$', r'"amount_usd":$19e999}')
    return transfers.select(F.lit(None).cast("binary").alias("key"),
                            F.encode(body, "UTF-8").alias("value"))


def duplicate_deliveries(messages: DataFrame) -> DataFrame:
    """Payloads delivered two or more times, grouped by their exact bytes."""
    grouped = messages.where(F.col("value").isNotNull()).groupBy("value").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct("partition").alias("partitions"),
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"))
    return grouped.where(F.col("copies") >= 2)
