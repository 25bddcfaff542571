"""Turn suspicious transfers into alerts and merge them into the keyed alert table.

Arrival order is carried explicitly as `(batch_id, src_partition, src_offset)`; a
DataFrame has no row order of its own. Merging is an aggregate by id over the union of
stored and new rows: "first payload wins" is `min_by` on arrival and "latest touch" is
`max`, both associative, so Spark combines partially on the map side and a hot id costs
one row per task in the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wirewatch.functions.ids import fresh_alert_id, usable_id
from wirewatch.functions.money import to_money
from wirewatch.operators.copies import count_copies, expand_copies
from wirewatch.schemas import AGENT_COLUMNS, ALERT_COLUMNS, ALERT_PAYLOAD
from wirewatch.sources.dimensions import Dimension

ARRIVAL = ["batch_id", "src_partition", "src_offset"]

# Seed that separates agent draws from any other hash of the same columns.
AGENT_DRAW_SEED = 7


def arrival_order() -> Column:
    return F.struct(*[F.col(c) for c in ARRIVAL])


def backfill_ids(suspicious: DataFrame, namespace: Column | None = None) -> DataFrame:
    """Add `alert_id`: the id when usable, else a fresh UUID-shaped id per row.

    Exact copies of a row (same source position) must still get distinct ids. Copies are
    identical, so they are counted rather than ranked: rows are counted by source
    position, then expanded again with a copy number that feeds a fresh id where one is
    needed (see `copies`). One pass over the input; `namespace` separates runs whose
    positions may repeat (a stream's epoch). Rows with a `topic` have their position in it.
    """
    namespace = F.lit("batch") if namespace is None else namespace
    position = list(ARRIVAL)
    if "topic" in suspicious.columns:
        position.append("topic")
        namespace = F.concat_ws("/", namespace, "topic")
    expanded = expand_copies(count_copies(suspicious, key=position), spread_by=position)
    fresh = fresh_alert_id(namespace, F.col("src_partition"), F.col("src_offset"),
                           F.col("_copy_no"))
    return (expanded
            .withColumn("alert_id", F.when(usable_id(F.col("id")), F.col("id")).otherwise(fresh))
            .drop("_copies", "_copy_no"))


def assign_agents(alerts: DataFrame, roster: Dimension) -> DataFrame:
    """Add `agent_first` and `agent_last`: one roster document per alert.

    The document index is a hash of the alert's position and id modulo the roster size,
    so every document is equally likely, independent of the transfer's content, and a
    retried task draws the same agent. An empty roster gives 'N/A' for both names.
    """
    size = max(roster.rows, 1)
    draw = F.pmod(F.xxhash64(F.lit(AGENT_DRAW_SEED), F.col("src_partition"),
                             F.col("src_offset"), F.col("alert_id")), F.lit(size))
    agents = roster.for_join().select(
        F.col("agent_idx").alias("_agent_idx"),
        F.col("first").alias("_agent_first"), F.col("last").alias("_agent_last"))
    joined = alerts.withColumn("_draw", draw).join(
        agents, F.col("_draw") == F.col("_agent_idx"), "left")
    return (joined
            .withColumn("agent_first", F.coalesce(F.col("_agent_first"), F.lit("N/A")))
            .withColumn("agent_last", F.coalesce(F.col("_agent_last"), F.lit("N/A")))
            .drop("_draw", "_agent_idx", "_agent_first", "_agent_last"))


def shape_alerts(with_ids: DataFrame, clock: Column | None = None) -> DataFrame:
    """The twelve alert columns plus arrival, from screened rows carrying `alert_id`.

    `ts_utc` is the clock (the row's `ingest_ts` unless a stream passes its batch time)
    truncated to the second; the amount is compared unrounded upstream and stored as money.
    """
    clock = F.col("ingest_ts") if clock is None else clock
    agent_cols = [F.col(c) for c in AGENT_COLUMNS if c in with_ids.columns]
    return with_ids.select(
        *[F.col(c) for c in ARRIVAL],
        F.col("alert_id").alias("id"),
        F.date_trunc("second", clock).alias("ts_utc"),
        "datetime_norm", "creditor_name", "creditor_account", "creditor_country",
        "debtor_name", "debtor_account", "debtor_country",
        to_money(F.col("amount_usd")).alias("amount_usd"),
        *agent_cols)


def build_alerts(suspicious: DataFrame, roster: Dimension | None,
                 clock: Column | None = None, namespace: Column | None = None) -> DataFrame:
    """Suspicious rows as alerts: ids backfilled, reviewer assigned, money rounded."""
    with_ids = backfill_ids(suspicious, namespace)
    if roster is not None:
        with_ids = assign_agents(with_ids, roster)
    return shape_alerts(with_ids, clock)


def first_wins(alerts: DataFrame) -> DataFrame:
    """One row per id: payload of the first arrival, first and last clock, occurrences."""
    payload = F.struct(*[F.col(c) for c in ALERT_PAYLOAD])
    merged = alerts.groupBy("id").agg(
        F.min_by(payload, arrival_order()).alias("_first"),
        F.min("ts_utc").alias("first_ts"),
        F.max("ts_utc").alias("last_ts"),
        F.count(F.lit(1)).alias("occurrences"))
    return merged.select("id", "_first.*", "first_ts", "last_ts", "occurrences")


ARRIVAL_TYPE = "struct<epoch:bigint,batch_id:bigint,src_partition:int,src_offset:bigint>"


def arrival(epoch: Column | None = None) -> Column:
    """Arrival position: micro-batch epoch (0 for a batch run), then slot, partition, offset."""
    epoch = F.lit(0) if epoch is None else epoch
    return F.struct(epoch.cast("bigint").alias("epoch"),
                    F.col("batch_id").cast("bigint").alias("batch_id"),
                    F.col("src_partition").cast("int").alias("src_partition"),
                    F.col("src_offset").cast("bigint").alias("src_offset"))


def ranked_rows(df: DataFrame, at: Column | None, source_rank: int) -> DataFrame:
    """Alert rows as (id, ts_utc, _row, _arrival) for merging.

    `_arrival` orders the candidates for an id: stored rows (rank 0) before new rows
    (rank 1), new rows by arrival.
    """
    at = F.lit(None).cast(ARRIVAL_TYPE) if at is None else at
    return df.select(
        F.col("id"), F.col("ts_utc"),
        F.struct(*[F.col(c) for c in ALERT_PAYLOAD + AGENT_COLUMNS]).alias("_row"),
        F.struct(F.lit(source_rank).alias("source"), at.alias("at")).alias("_arrival"))


def first_per_id(rows: DataFrame) -> DataFrame:
    """Collapse ranked rows to one per id, keeping the first arrival and latest touch."""
    return rows.groupBy("id").agg(
        F.min_by(F.col("_row"), F.col("_arrival")).alias("_row"),
        F.max("ts_utc").alias("ts_utc"),
        F.min("_arrival").alias("_arrival"))


def merge_ranked(rows: DataFrame) -> DataFrame:
    """The alert table from ranked rows: one row per id, ids compared exactly."""
    return first_per_id(rows).select("id", "ts_utc", "_row.*").select(*ALERT_COLUMNS)


def upsert(stored: DataFrame, new_alerts: DataFrame, epoch: Column | None = None) -> DataFrame:
    """Merge new alerts into the stored table by id.

    A stored id keeps every column except `ts_utc`, which becomes the greatest of its
    stored value and the new rows' clocks. An unknown id is inserted with the payload and
    agent of its first new row (arrival order) and the clock of its last. Ids compare
    exactly. Applying the same rows twice, or batch by batch, gives the same table.
    """
    rows = ranked_rows(stored, None, 0).unionByName(
        ranked_rows(new_alerts, arrival(epoch), 1))
    return merge_ranked(rows)
