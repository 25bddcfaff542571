"""Dimension tables: the watchlist and the reviewer roster.

Both are small and fixed in size, but nothing here takes that on trust: each load measures
its rows and bytes, and a dimension is broadcast only when its bytes are under a bound. Above it,
the join falls back to a shuffled join that Catalyst and AQE plan.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wirewatch.functions.countries import normalize_country
from wirewatch.schemas import ROSTER_SCHEMA, WATCHLIST_SCHEMA
from wirewatch.session import checkpoint_dir

log = logging.getLogger(__name__)

# Size up to which a dimension is shipped whole to every task.
BROADCAST_BYTES = 32 << 20
# What a row takes in memory beside the text of its values.
ROW_BYTES = 64


@dataclass(frozen=True)
class Dimension:
    """A small table with its rows and bytes, measured when it was loaded."""

    df: DataFrame
    rows: int
    size: int = 0
    broadcast_bytes: int = BROADCAST_BYTES

    def for_join(self) -> DataFrame:
        if self.size <= self.broadcast_bytes:
            return F.broadcast(self.df)
        return self.df


def measured(df: DataFrame) -> Dimension:
    text = F.coalesce(F.sum(F.octet_length(F.to_json(F.struct("*")))), F.lit(0))
    rows, size = df.agg(F.count(F.lit(1)), text).first()
    return Dimension(df, rows, size + rows * ROW_BYTES)


def snapshot(df: DataFrame) -> DataFrame:
    """Pin a dimension's contents for the rest of the run.

    With a shared checkpoint folder the rows are written there, so a lost executor cannot
    make a later batch see a re-read (and possibly changed) source. Without one, the rows
    are kept in executor storage, replicated, which is what a local run needs.
    """
    if checkpoint_dir(df.sparkSession):
        return df.checkpoint(eager=True)
    pinned = df.persist(StorageLevel.MEMORY_AND_DISK_2)
    pinned.count()
    return pinned


def load_with_retry(load: Callable[[], DataFrame], max_tries: int = 20, sleep_s: float = 3.0,
                    on_failure: str = "raise", empty: Callable[[], DataFrame] | None = None,
                    sleep: Callable[[float], None] = time.sleep) -> Dimension:
    """Run `load` (which must end in an action-free DataFrame) and materialise it.

    Reads are lazy, so the count that materialises the snapshot runs inside the retry.
    After `max_tries` failures, raise, or with `on_failure="empty"` return `empty()`:
    every transfer then clears, which is how a run without its watchlist behaves.
    """
    if on_failure not in ("raise", "empty"):
        raise ValueError("on_failure must be 'raise' or 'empty'")
    last_error: Exception | None = None
    for attempt in range(1, max_tries + 1):
        try:
            return measured(snapshot(load()))
        except Exception as error:  # the source may be down; any failure is retried
            last_error = error
            log.warning("dimension load failed (try %d of %d): %s", attempt, max_tries, error)
            if attempt < max_tries:
                sleep(sleep_s)
    if on_failure == "empty" and empty is not None:
        log.warning("dimension unavailable after %d tries; continuing with no rows", max_tries)
        return Dimension(empty(), 0)
    raise RuntimeError(f"dimension unavailable after {max_tries} tries") from last_error


def watchlist_codes(raw: DataFrame) -> DataFrame:
    """Distinct normalised codes: upper-cased, null as '', white space kept."""
    return raw.select(normalize_country(F.col("code")).alias("code")).distinct()


def load_watchlist(spark: SparkSession, read: Callable[[], DataFrame], max_tries: int = 20,
                   sleep_s: float = 3.0, on_failure: str = "raise",
                   sleep: Callable[[float], None] = time.sleep) -> Dimension:
    """One snapshot of the normalised watchlist for a whole run, loaded with retries."""
    return load_with_retry(
        lambda: watchlist_codes(read()), max_tries=max_tries, sleep_s=sleep_s,
        on_failure=on_failure,
        empty=lambda: spark.createDataFrame([], WATCHLIST_SCHEMA), sleep=sleep)


def read_roster(spark: SparkSession, path: str, fmt: str = "parquet",
                options: dict[str, str] | None = None) -> DataFrame:
    """Roster documents with the fixed schema: a key a document lacks reads as null."""
    reader = spark.read.format(fmt).options(**(options or {}))
    if fmt != "parquet":
        reader = reader.schema(ROSTER_SCHEMA)
    df = reader.load(path)
    for field in ROSTER_SCHEMA.fields:
        if field.name not in df.columns:
            df = df.withColumn(field.name, F.lit(None).cast(field.dataType))
    return df.select(*ROSTER_SCHEMA.fieldNames())


def roster_names(documents: DataFrame) -> DataFrame:
    """Name pairs of the roster, a null or missing name becoming 'N/A'."""
    return documents.select(
        "agent_id",
        F.coalesce(F.col("first"), F.lit("N/A")).alias("first"),
        F.coalesce(F.col("last"), F.lit("N/A")).alias("last"))


def indexed_roster(documents: DataFrame) -> Dimension:
    """Roster with a dense zero-based `agent_idx`, ordered by document id.

    The numbering window sorts all documents in one task, spilling if it must: a roster has a
    row per reviewer, never per transfer.
    """
    names = roster_names(documents)
    order = Window.orderBy(F.col("agent_id").asc_nulls_last(), "first", "last")
    indexed = names.withColumn("agent_idx", F.row_number().over(order) - 1)
    return measured(indexed.select("agent_idx", "first", "last"))
