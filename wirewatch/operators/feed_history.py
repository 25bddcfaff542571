"""Replay the feed batch by batch, without replaying batches one at a time.

After batch v the feed is the top `k` alert ids by their latest touch (ts desc, nulls
last, then id). "Top k distinct ids by latest touch" over a union of touch sets equals
the top k of the union of each set's own top k, so the feed at the end of every block of
versions is a prefix combination of per-block top-k sets. That prefix is computed in rounds:
after round j each block holds the top k of the 4^j blocks ending at it, and round j + 1
merges it with the holdings of the blocks 4^j, 2 x 4^j and 3 x 4^j earlier. Each round is
written out and read back, so lineage never grows with the number of rounds. Starting from
the feed before it, each block is then replayed version by version, all blocks at once: what
is shuffled are the touches, not a whole feed for every version and round.

A snapshot is emitted when its (rank, id, ts_utc) list differs from the previous
version's, which is the same as differing from the last emitted one.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import groupby
from operator import itemgetter

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wirewatch.operators.feed import DEFAULT_FEED_SIZE

BLOCK = 1 << 16
# Holdings merged per round: after round j each block holds the top k of the RADIX^j
# blocks ending at it.
RADIX = 4
# Versions replayed by one task; each brings at most the feed's size of touches.
BLOCK_VERSIONS = 500
# Stands for no touch time, which sorts last.
NEVER = -(1 << 63)
# The place of the feed before a block's first version.
OPENING = -1


def dense_index(values: DataFrame, column: str, block: int = BLOCK) -> DataFrame:
    """Number the distinct values of `column` 0, 1, 2, ... in ascending order.

    Values are numbered within blocks of the value range, and each block's first number is
    a running count over a table with one row per block, so no task holds every value.
    """
    keyed = values.select(column).withColumn("_block", F.floor(F.col(column) / F.lit(block)))
    local = keyed.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_block").orderBy(column)) - 1)
    sizes = keyed.groupBy("_block").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_block", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    return (local.join(starts, "_block")
            .select(column, (F.col("_start") + F.col("_local")).alias("idx")))


def first_top_per_version(touches: DataFrame, size: int, partitions: int) -> DataFrame:
    """Top `size` distinct ids of each version straight from raw touches.

    A single batch may touch a large share of all alerts, so touches are first reduced to
    one row per (version, id) with an aggregate that combines map-side, then cut to the
    top `size` within (version, id hash mod `partitions`) before the final top per version,
    which then sees at most `partitions` x `size` rows.
    """
    latest = touches.groupBy("idx", "id").agg(F.max("ts_utc").alias("ts_utc"))
    salted = latest.withColumn("_salt", F.pmod(F.xxhash64("id"), F.lit(partitions)))
    order = [F.col("ts_utc").desc_nulls_last(), F.col("id")]
    local = salted.withColumn("_n", F.row_number().over(
        Window.partitionBy("idx", "_salt").orderBy(*order)))
    candidates = local.where(F.col("_n") <= size).drop("_salt", "_n")
    return top_per_version(candidates, size, partitions)


def top_per_version(touches: DataFrame, size: int, partitions: int) -> DataFrame:
    """Keep each version's `size` best distinct ids: (idx, id, ts_utc) in, same out.

    One shuffle by version: both windows run on that partitioning.
    """
    spread = touches.repartition(partitions, "idx")
    best_per_id = spread.withColumn("_n", F.row_number().over(
        Window.partitionBy("idx", "id").orderBy(F.col("ts_utc").desc_nulls_last())))
    distinct = best_per_id.where(F.col("_n") == 1).drop("_n")
    ranked = distinct.withColumn("rank", F.row_number().over(
        Window.partitionBy("idx").orderBy(F.col("ts_utc").desc_nulls_last(), F.col("id"))))
    return ranked.where(F.col("rank") <= size)


def feed_changes(spark: SparkSession, stored: DataFrame, touches: DataFrame, work_dir: str,
                 size: int = DEFAULT_FEED_SIZE, partitions: int | None = None,
                 block_versions: int = BLOCK_VERSIONS) -> DataFrame:
    """Emitted feed snapshots: (version, rank, id, ts_utc).

    `stored` holds the table before the first batch (id, ts_utc); `touches` holds every
    (batch_id, id, ts_utc) the batches write, one row per alert row. Version -1 is the
    stored table's feed and is always emitted; an emitted empty snapshot is one row whose
    rank, id and ts_utc are null.
    """
    partitions = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    versions = dense_index(
        touches.select(F.col("batch_id").alias("version")).distinct()
        .unionByName(spark.range(1).select(F.lit(-1).cast("bigint").alias("version"))),
        "version")
    versions = versions.select("version", "idx")
    per_version = (
        touches.join(versions, touches["batch_id"] == versions["version"])
        .select("idx", "id", "ts_utc")
        .unionByName(stored.select(F.lit(0).cast("bigint").alias("idx"), "id", "ts_utc")))
    touched = _materialize(first_top_per_version(per_version, size, partitions), f"{work_dir}/touched")
    count = -(-versions.count() // block_versions)
    block = F.floor(F.col("idx") / F.lit(block_versions))
    held = _materialize(first_top_per_version(touched.select(block.alias("idx"), "id", "ts_utc"), size, partitions),
                        f"{work_dir}/round-0")
    span, round_no = 1, 1
    while span < count:
        merged = held.select("idx", "id", "ts_utc")
        for step in range(1, RADIX):
            earlier = held.select((F.col("idx") + F.lit(step * span)).alias("idx"), "id", "ts_utc")
            merged = merged.unionByName(earlier.where(F.col("idx") < F.lit(count)))
        held = _materialize(top_per_version(merged, size, partitions),
                            f"{work_dir}/round-{round_no}")
        span, round_no = span * RADIX, round_no + 1

    at = F.coalesce(F.unix_micros("ts_utc"), F.lit(NEVER)).alias("at")
    own = touched.join(versions, "idx").select(block.alias("block"), "idx", "version", "id", at)
    opening = held.where(F.col("idx") < F.lit(count - 1)).select(
        (F.col("idx") + 1).alias("block"), F.lit(OPENING).alias("idx"), F.lit(0).cast("bigint").alias("version"), "id", at)
    # The stored table's feed is emitted even if it is empty.
    first = spark.range(1).select(F.lit(0).cast("bigint").alias("block"), F.lit(0).cast("bigint").alias("idx"),
                                  F.lit(-1).cast("bigint").alias("version"), F.lit(None).cast("string").alias("id"),
                                  F.lit(NEVER).alias("at"))
    emitted = own.unionByName(opening).unionByName(first).groupBy("block").applyInPandas(
        _replay(size), "version bigint, rank int, id string, at bigint")
    return emitted.select("version", F.when(F.col("rank") > 0, F.col("rank")).alias("rank"), "id",
                          F.when(F.col("at") != F.lit(NEVER), F.timestamp_micros("at")).alias("ts_utc"))


def _replay(size: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Apply one block's versions in order to its opening feed; the snapshots that differ from the one before."""
    def replay(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("idx")
        feed, shown, emitted = {}, None, []
        touches = zip(*(rows[c].tolist() for c in ("idx", "version", "id", "at")))
        for (idx, version), touched in groupby(touches, key=itemgetter(0, 1)):
            for _, _, alert, at in touched:
                if isinstance(alert, str):
                    feed[alert] = max(at, feed.get(alert, at))
            top = sorted(feed.items(), key=lambda one: (-one[1], one[0]))[:size]
            if idx != OPENING and top != shown:
                emitted += [(version, rank, *one) for rank, one in enumerate(top, 1)] or [(version, 0, None, NEVER)]
            feed, shown = dict(top), top
        return pd.DataFrame(emitted, columns=["version", "rank", "id", "at"])

    return replay


def _materialize(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
