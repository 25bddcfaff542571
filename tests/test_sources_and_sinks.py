"""Dimension loads, the alert table, message publishing, the feed."""

from __future__ import annotations

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from landed_tables import data_dir
from wirewatch.operators import alerts as alert_ops
from wirewatch.operators import messages as msg_ops
from wirewatch.sinks.alert_table import AlertTable
from wirewatch.sinks.messages import publish_to_folder
from wirewatch.sources import tables
from wirewatch.sources.dimensions import load_watchlist, read_roster, roster_names
from wirewatch.streaming.feed import FeedPublisher


def test_watchlist_load_retries_then_succeeds(spark):
    attempts, waits = [], []

    def flaky():
        attempts.append(1)
        if len(attempts) < 3:
            raise ConnectionError("source not ready")
        return spark.createDataFrame([("ky",), ("KY",)], "code string")

    dim = load_watchlist(spark, flaky, max_tries=5, sleep_s=3.0, sleep=waits.append)
    assert [r.code for r in dim.df.collect()] == ["KY"] and dim.rows == 1
    assert waits == [3.0, 3.0]


def test_watchlist_load_gives_up(spark):
    def broken():
        raise ConnectionError("source down")

    with pytest.raises(RuntimeError):
        load_watchlist(spark, broken, max_tries=3, sleep=lambda s: None)
    empty = load_watchlist(spark, broken, max_tries=2, on_failure="empty", sleep=lambda s: None)
    assert empty.rows == 0 and empty.df.count() == 0


def test_roster_documents_with_missing_keys(spark):
    folder = tempfile.mkdtemp(prefix="roster-")
    # Roster documents are made up for the test.
    docs = [{"agent_id": "1", "first": "Sam"}, {"agent_id": "2", "last": "Lee", "extra": 1},
            {"agent_id": "3", "first": None, "last": " Ada "}]
    with open(os.path.join(folder, "agents.json"), "w") as handle:
        handle.write("\n".join(json.dumps(d) for d in docs))
    names = roster_names(read_roster(spark, folder, fmt="json"))
    got = sorted((r.agent_id, r.first, r.last) for r in names.collect())
    assert got == [("1", "Sam", "N/A"), ("2", "N/A", "Lee"), ("3", "N/A", " Ada ")]


def test_alert_table_is_created_once_and_takes_each_epoch_once(spark):
    root = data_dir("sf0.001")
    store = AlertTable(spark, tempfile.mkdtemp(prefix="store-") + "/alerts")
    stored = tables.alerts(spark, root)
    store.create(stored)
    store.create(stored.limit(1))
    assert store.read().count() == stored.count()
    new = stored.limit(3).select(
        "id", F.lit("2030-01-01 00:00:00").cast("timestamp").alias("ts_utc"),
        *[c for c in stored.columns if c not in ("id", "ts_utc")],
        F.lit(1).cast("bigint").alias("batch_id"), F.lit(0).alias("src_partition"),
        F.lit(5).cast("bigint").alias("src_offset"))
    ranked = alert_ops.ranked_rows(new, alert_ops.arrival(F.lit(7)), 1)
    store.write(7, ranked)
    before = sorted(store.read().collect())
    assert sum(1 for r in before if r.ts_utc.year == 2030) == 3
    store.write(7, ranked)
    assert sorted(store.read().collect()) == before


def test_published_folder_reads_back_as_topic(spark):
    root = data_dir("sf0.001")
    folder = tempfile.mkdtemp(prefix="topic-") + "/messages"
    publish_to_folder(msg_ops.encode(tables.transfers(spark, root)), folder)
    assert spark.read.parquet(folder).count() == tables.transfers(spark, root).count()


def test_feed_publishes_only_changes(spark):
    root = data_dir("sf0.001")
    work = tempfile.mkdtemp(prefix="feed-")
    store = AlertTable(spark, f"{work}/alerts")
    stored = tables.alerts(spark, root)
    store.create(stored)
    feed = FeedPublisher(spark, store, f"{work}/feed", size=5)
    feed.publish_initial()
    feed.publish_initial()
    top = [r.id for r in feed.published().where("version = -1").orderBy("rank").collect()]
    assert len(top) == 5

    def touch(epoch, ids, ts):
        rows = stored.where(F.col("id").isin(ids)).select(
            "id", F.lit(ts).cast("timestamp").alias("ts_utc"),
            *[c for c in stored.columns if c not in ("id", "ts_utc")],
            F.lit(epoch).cast("bigint").alias("batch_id"), F.lit(0).alias("src_partition"),
            F.lit(epoch).cast("bigint").alias("src_offset"))
        store.write(epoch, alert_ops.ranked_rows(rows, alert_ops.arrival(F.lit(epoch)), 1))
        feed.after_batch(epoch)

    oldest = [r.id for r in stored.orderBy("ts_utc").limit(2).collect()]
    touch(1, oldest, "2031-01-01 00:00:00")
    versions = sorted({r.version for r in feed.published().collect()})
    assert versions == [-1, 1]
    latest = [r.id for r in feed.published().where("version = 1").orderBy("rank").collect()]
    assert latest[:2] == sorted(oldest) and latest[2:] == top[:3]
    touch(2, [top[4]], "1990-01-01 00:00:00")
    assert sorted({r.version for r in feed.published().collect()}) == [-1, 1]


def test_watchlist_snapshot_ignores_later_source_changes(spark):
    path = tempfile.mkdtemp(prefix="watchlist-") + "/codes"
    spark.createDataFrame([("KY",), ("bs",)], "code string").write.parquet(path)
    dim = load_watchlist(spark, lambda: spark.read.parquet(path))
    spark.createDataFrame([("FR",)], "code string").write.mode("overwrite").parquet(path)
    assert sorted(r.code for r in dim.df.collect()) == ["BS", "KY"]
