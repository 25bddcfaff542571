"""Streaming runs: equal to the batch run, and safe to stop, restart and replay."""

from __future__ import annotations

import glob
import json
import os
import shutil
import tempfile

from pyspark.sql import functions as F

from landed_tables import data_dir
from wirewatch.operators.screening import cleared
from wirewatch.plans import runs
from wirewatch.plans.common import watchlist
from wirewatch.sinks.alert_table import AlertTable
from wirewatch.sources import tables
from wirewatch.streaming.screening import ScreeningRun

STABLE = ["id", "creditor_name", "creditor_account", "creditor_country", "debtor_name",
          "debtor_account", "debtor_country", "amount_usd", "agent_first", "agent_last"]


def _kept_ids(df):
    """Rows of alerts whose id came from the data (fresh ids are open), stable columns."""
    fresh = F.substring("id", 15, 1) == F.lit("8")
    return sorted(tuple(r) for r in df.where(~fresh).select(*STABLE).collect())


def _split_transfers(spark, root: str, pieces: int) -> list[str]:
    """Landed transfers cut into files by batch_id range, oldest first."""
    df = tables.transfers(spark, root)
    cuts = df.select(F.percentile_approx("batch_id", [i / pieces for i in range(1, pieces)])
                     ).first()[0]
    bounds = [None, *cuts, None]
    staging = tempfile.mkdtemp(prefix="landed-")
    files = []
    for i in range(pieces):
        part = df
        if bounds[i] is not None:
            part = part.where(F.col("batch_id") > bounds[i])
        if bounds[i + 1] is not None:
            part = part.where(F.col("batch_id") <= bounds[i + 1])
        out = f"{staging}/piece-{i}"
        part.coalesce(1).write.parquet(out)
        files.append(glob.glob(f"{out}/part-*.parquet")[0])
    return files


def _run(spark, root, work):
    store = AlertTable(spark, f"{work}/alerts")
    store.create(tables.alerts(spark, root))
    return ScreeningRun(watchlist=watchlist(spark, root),
                        read_roster=lambda: tables.read_table(spark, root, "agents"),
                        store=store, archive_root=f"{work}/archive")


def test_one_micro_batch_equals_batch_run(spark):
    root = data_dir("sf0.001")
    streamed = runs.stream_alerts(spark, root)
    batch = runs.screen_transfers_batch(spark, root)
    assert streamed.count() == batch.count()
    assert _kept_ids(streamed) == _kept_ids(batch)


def test_empty_micro_batch_writes_nothing(spark):
    root = data_dir("sf0.001")
    work = tempfile.mkdtemp(prefix="empty-")
    run = _run(spark, root, work)
    run.process(tables.transfers(spark, root).where(F.lit(False)), 3, F.current_timestamp())
    assert run.store.rows().where("epoch >= 0").isEmpty()
    assert not os.path.exists(f"{work}/archive")


def test_ingest_delivers_every_message_once(spark):
    root = data_dir("odd")
    got = runs.stream_ingest(spark, root)
    want = tables.transfer_messages(spark, root)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_topic_stream_keeps_stored_alerts_and_unique_ids(spark):
    root = data_dir("sf0.001")
    streamed = runs.screen_transfer_stream(spark, root)
    ids = streamed.select("id").distinct().count()
    assert ids == streamed.count()
    stored = tables.alerts(spark, root)
    kept = stored.join(streamed, "id", "left_anti")
    assert kept.count() == 0


def test_a_table_made_from_another_holds_the_same_alerts(spark):
    root = data_dir("sf0.001")
    work = tempfile.mkdtemp(prefix="folded-")
    before = runs._landed_stream(spark, root, runs.Outputs(work)).store.read()
    folded = AlertTable(spark, f"{work}/folded")
    folded.create(before)
    assert sorted(folded.read().collect()) == sorted(before.collect())
    assert [r.epoch for r in folded.rows().select("epoch").distinct().collect()] == [-1]


def test_latest_delivers_only_what_arrives_after_the_first_start(spark):
    messages = tables.transfer_messages(spark, data_dir("sf0.001"))
    captured, output = tempfile.mkdtemp(prefix="captured-"), tempfile.mkdtemp(prefix="delivered-")

    def land(rows):
        rows.coalesce(1).write.mode("append").parquet(captured)

    land(messages.where("offset % 3 = 0"))
    assert runs.ingest_messages(spark, captured, output).count() == 0
    for remainder in (1, 2):
        land(messages.where(F.col("offset") % 3 == remainder))
        got = runs.ingest_messages(spark, captured, output)
        want = messages.where(F.col("offset") % 3 > 0).where(F.col("offset") % 3 <= remainder)
        assert got.count() == want.count() > 0 and got.exceptAll(want).isEmpty()


def test_live_feed_ends_at_the_final_table(spark):
    from wirewatch.operators.feed import latest_alerts
    root = data_dir("sf0.001")
    work = tempfile.mkdtemp(prefix="live-")
    outputs = runs.Outputs(work)
    run = runs._topic_run(spark, root, outputs, feed=True)
    published = run.feed.published()
    last = published.agg(F.max("version")).first()[0]
    got = [(r["rank"], r.id, r.ts_utc) for r in
           published.where(F.col("version") == last).orderBy("rank").collect()]
    want = [(r["rank"], r.id, r.ts_utc) for r in
            latest_alerts(run.store.read()).orderBy("rank").collect()]
    assert got == want


def test_topic_stream_equals_batch_merge_of_decoded_messages(spark):
    from wirewatch.operators import alerts as alert_ops
    from wirewatch.operators import messages as message_ops
    from wirewatch.operators.screening import screen_transfers, suspicious
    from wirewatch.plans.common import roster
    root = data_dir("sf0.001")
    streamed = runs.screen_transfer_stream(spark, root)
    decoded = message_ops.decode(tables.transfer_messages(spark, root)).select(
        *message_ops.DECODED_COLUMNS).withColumn("batch_id", F.lit(0).cast("bigint"))
    flagged = suspicious(screen_transfers(decoded, watchlist(spark, root)))
    merged = alert_ops.upsert(tables.alerts(spark, root),
                              alert_ops.build_alerts(flagged, roster(spark, root)))
    assert streamed.count() == merged.count()
    assert _kept_ids(streamed) == _kept_ids(merged)


def test_roster_is_read_for_each_batch_with_alerts(spark):
    from wirewatch.operators.screening import screen_transfers
    root = data_dir("sf0.001")
    work = tempfile.mkdtemp(prefix="roster-")
    run = _run(spark, root, work)
    reads = []
    run.read_roster = lambda: reads.append(1) or tables.read_table(spark, root, "agents")
    clock = F.lit("2026-06-01 12:00:00").cast("timestamp")
    transfers = tables.transfers(spark, root)
    flags = screen_transfers(transfers, watchlist(spark, root)).select(
        "src_partition", "src_offset", "is_suspicious").distinct()
    quiet = transfers.join(flags.where(~F.col("is_suspicious")),
                           ["src_partition", "src_offset"], "left_semi")
    run.process(transfers, 0, clock)
    run.process(transfers, 1, clock)
    run.process(quiet, 2, clock)
    assert len(reads) == 2
