"""The screening run, batch or streaming, as one micro-batch handler.

Each micro-batch (or the whole landed table in a batch run) is normalised and screened
once and kept in executor storage for its two outputs, written in order:

1. alerts: suspicious rows become alerts (fresh ids, reviewer, money); the batch's alerts,
   one row per id, are written as this epoch's part of the alert table;
2. archive: cleared rows become JSON-lines objects of at most 20 rows per source
   partition, written only after the alerts are committed.

Both writes replace what a replay of the same epoch wrote before, so a restart from the
checkpoint neither loses nor duplicates output. Empty micro-batches and empty branches
write nothing.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wirewatch.operators import alerts as alert_ops
from wirewatch.operators import archive as archive_ops
from wirewatch.operators.screening import (DEFAULT_THRESHOLD, cleared, normalize_transfers,
                                           screen, suspicious)
from wirewatch.sinks.alert_table import AlertTable
from wirewatch.sinks.archive import epoch_folder, write_objects
from wirewatch.sources.dimensions import Dimension, indexed_roster
from wirewatch.streaming.feed import FeedPublisher

log = logging.getLogger(__name__)

CLOCK = "_clock"
# What alerts and archive lines need of a screened row; nothing else is kept for them.
NEEDED = [*archive_ops.LINE_KEYS, *alert_ops.ARRIVAL, "is_suspicious", CLOCK]


@dataclass
class ScreeningRun:
    """Everything a micro-batch needs: dimensions, outputs and parameters."""

    watchlist: Dimension
    read_roster: Callable[[], DataFrame]
    store: AlertTable
    archive_root: str
    threshold: float = DEFAULT_THRESHOLD
    chunk_size: int = archive_ops.CHUNK_SIZE
    feed: FeedPublisher | None = None

    def __call__(self, batch: DataFrame, epoch: int) -> None:
        self.process(batch, epoch)

    def process(self, batch: DataFrame, epoch: int, clock: Column | None = None) -> None:
        """Screen one micro-batch and write its alerts, then its archive objects.

        `clock` defaults to the micro-batch time carried in the `_clock` column.
        """
        clock = F.col(CLOCK) if clock is None else clock
        if batch.isEmpty():
            log.info("epoch %d is empty; nothing to write", epoch)
            return
        if "batch_id" not in batch.columns:
            batch = batch.withColumn("batch_id", F.lit(epoch).cast("bigint"))
        screened = screen(normalize_transfers(batch, clock), self.watchlist, self.threshold)
        needed = screened.withColumn(CLOCK, clock).select(*archive_ops.with_topic(NEEDED, screened))
        # Every use reads whole rows, so they are stored as such: column by column takes longer.
        stored = needed.select(F.struct("*").alias("row")).persist(StorageLevel.MEMORY_AND_DISK)
        screened = stored.select("row.*")
        try:
            flagged = suspicious(screened)
            if not flagged.isEmpty():
                roster = indexed_roster(self.read_roster())
                built = alert_ops.build_alerts(flagged, roster, F.col(CLOCK),
                                               namespace=F.lit(f"epoch-{epoch}"))
                ranked = alert_ops.ranked_rows(built, alert_ops.arrival(F.lit(epoch)), 1)
                self.store.write(epoch, ranked)
                if self.feed is not None:
                    self.feed.after_batch(epoch)
            passed = cleared(screened)
            if not passed.isEmpty():
                per_batch = passed.withColumns({
                    "batch_id": F.lit(epoch).cast("bigint"), "ingest_ts": F.col(CLOCK)})
                lines = archive_ops.archive_lines(per_batch, self.chunk_size, unique_names=False)
                write_objects(archive_ops.archive_objects(lines),
                              epoch_folder(self.archive_root, epoch))
        finally:
            stored.unpersist()


def start_stream(source: DataFrame, run: ScreeningRun,
                 trigger: dict | None = None, query_name: str | None = None):
    """Start the screening stream: stamp the micro-batch clock, then run each batch.

    `current_timestamp()` evaluated in the stream is the micro-batch's logged time, so a
    replayed batch gets the same clock it had the first time.
    """
    stamped = source.withColumn(CLOCK, F.current_timestamp())
    writer = (stamped.writeStream
              .foreachBatch(run)
              .outputMode("update")
              .option("checkpointLocation", run.store.checkpoint)
              .trigger(**(trigger or {"processingTime": "5 seconds"})))
    if query_name:
        writer = writer.queryName(query_name)
    return writer.start()


def run_to_end(source: DataFrame, run: ScreeningRun) -> None:
    """Process everything available now, then stop (a drained, restartable run)."""
    query = start_stream(source, run, {"availableNow": True})
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def batch_run(spark: SparkSession, transfers: DataFrame, run: ScreeningRun) -> DataFrame:
    """The landed table screened as a whole, each row's clock its own ingest time.

    Its alerts join the alert table as one micro-batch, and cleared rows are archived by (batch_id, source partition) with day-unique names. The
    table and the archive folder belong to this input: a rerun on it changes nothing. The input
    is read once for each output, which costs less than storing all of it.
    """
    screened = screen(normalize_transfers(transfers), run.watchlist, run.threshold)
    built = alert_ops.build_alerts(suspicious(screened), indexed_roster(run.read_roster()))
    run.store.write(0, alert_ops.ranked_rows(built, alert_ops.arrival(), 1))
    lines = archive_ops.archive_lines(cleared(screened), run.chunk_size)
    write_objects(archive_ops.archive_objects(lines), run.archive_root)
    return run.store.read()
