"""Archive chunking, rendering and writing; feed history against a sequential replay."""

from __future__ import annotations

import json
import math
import os
import tempfile
import threading

import pyarrow as pa
import pytest

from landed_tables import data_dir
from wirewatch.operators import alerts as alert_ops
from wirewatch.operators.feed_history import dense_index, feed_changes
from wirewatch.operators.screening import cleared, suspicious
from wirewatch.plans.common import screened_transfers
from wirewatch.sources import tables


def _rows(spark, counts: dict[tuple[int, int], int], copies_at: int | None = None):
    rows = []
    for (batch, part), n in counts.items():
        for offset in range(n):
            rows.append((batch, part, 1000 + offset * 3))
            if copies_at == offset:
                rows.append((batch, part, 1000 + offset * 3))
    return spark.createDataFrame(rows, "batch_id bigint, src_partition int, src_offset bigint")


def _value(v):
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    return v


def test_dense_index(spark):
    values = spark.createDataFrame([(v,) for v in [5, -1, 70000, 3, 131072, 9]], "v bigint")
    got = sorted((r.v, r.idx) for r in dense_index(values, "v", block=4).collect())
    assert got == [(-1, 0), (3, 1), (5, 2), (9, 3), (70000, 4), (131072, 5)]


def _replay(stored, touches, size):
    table = {r.id: r.ts_utc for r in stored}
    by_batch = {}
    for r in touches:
        by_batch.setdefault(r.batch_id, []).append((r.id, r.ts_utc))

    def top():
        items = sorted(table.items(),
                       key=lambda kv: (kv[1] is None, -(kv[1].timestamp() if kv[1] else 0), kv[0]))
        return [(i + 1, k, v) for i, (k, v) in enumerate(items[:size])]

    last = top()
    out = [(-1, *x) for x in last] or [(-1, None, None, None)]
    for batch in sorted(by_batch):
        for alert_id, ts in by_batch[batch]:
            current = table.get(alert_id)
            table[alert_id] = ts if current is None or (ts and ts > current) else current
        snap = top()
        if snap != last:
            out += [(batch, *x) for x in snap]
            last = snap
    return out


def _sorted(rows):
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.mark.parametrize("scale,size", [("sf0.001", 100), ("odd", 7)])
def test_feed_history_matches_sequential_replay(spark, scale, size):
    root = data_dir(scale)
    flagged = suspicious(screened_transfers(spark, root))
    touches = alert_ops.build_alerts(flagged, None).select("batch_id", "id", "ts_utc")
    stored = tables.alerts(spark, root).select("id", "ts_utc")
    got = feed_changes(spark, stored, touches, tempfile.mkdtemp(), size=size)
    want = _replay(stored.collect(), touches.collect(), size)
    assert _sorted(tuple(r) for r in got.collect()) == _sorted(want)


def test_feed_history_empty_start_is_one_null_row(spark):
    stored = spark.createDataFrame([], "id string, ts_utc timestamp")
    touches = spark.createDataFrame([], "batch_id bigint, id string, ts_utc timestamp")
    got = [tuple(r) for r in feed_changes(spark, stored, touches, tempfile.mkdtemp()).collect()]
    assert got == [(-1, None, None, None)]


def test_feed_history_goes_on_from_block_to_block(spark):
    # Touches are made up for the test; some have no time.
    stored = spark.createDataFrame([("a", None)], "id string, ts_utc string").selectExpr("id", "cast(ts_utc as timestamp) ts_utc")
    touches = spark.range(60).selectExpr(
        "cast(id * 7 % 23 as bigint) as batch_id", "concat('alert ', id % 11) as id",
        "if(id % 13 = 0, null, timestamp_seconds(id * 31 % 17)) as ts_utc")
    got = feed_changes(spark, stored, touches, tempfile.mkdtemp(), size=4, block_versions=3)
    assert _sorted(tuple(r) for r in got.collect()) == _sorted(_replay(stored.collect(), touches.collect(), 4))


class WaitingStorage:
    """Made up for the test: a file opens only once three others are being opened."""

    def __init__(self):
        self.waiting = threading.Barrier(4, timeout=30)
        self.files = {}

    def create_dir(self, path):
        pass

    def open_output_stream(self, path, compression):
        self.waiting.wait()
        self.files[path] = pa.BufferOutputStream()
        return self.files[path]

    def open_input_stream(self, path, compression):
        self.waiting.wait()
        return pa.BufferReader(path.encode())
