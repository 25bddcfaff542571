"""Rates from a stream of samples equal those of the whole table."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from landed_tables import data_dir
from wirewatch.plans import metrics, runs
from wirewatch.sources import tables

JOBS = {"cpu_cores": metrics.cpu_by_pod, "network_rx": metrics.network_rx_by_pod,
        "network_tx": metrics.network_tx_by_pod, "disk_read": metrics.disk_read_by_pod,
        "disk_write": metrics.disk_write_by_pod}


def from_the_whole_table(spark, root):
    rates = {}
    for name, job in JOBS.items():
        for r in job(spark, root).collect():
            rates.setdefault((r.eval_ts, r.pod), {})[name] = r.value
    return rates


def check(streamed, rates):
    rows = streamed.collect()
    assert len(rows) == len(rates) > 0
    for r in rows:
        want = rates[r.eval_ts, r.pod]
        for name in JOBS:
            assert r[name] == (pytest.approx(want[name], rel=1e-9) if name in want else None)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_drained_stream_equals_the_table(spark, scale):
    root = data_dir(scale)
    check(runs.live_metric_rates(spark, root), from_the_whole_table(spark, root))


def test_late_and_repeated_samples_and_restarts(spark):
    """Samples come in three files, out of order and some of them twice, with a restart before each."""
    root, output = tempfile.mkdtemp(prefix="scraped-"), tempfile.mkdtemp(prefix="rates-")
    samples = tables.metric_samples(spark, data_dir("sf0.001"))
    # An hour of samples: none is too late.
    start = samples.select(F.min("ts")).first()[0]
    samples = samples.where(F.col("ts") < F.lit(start) + F.expr("interval 1 hour"))
    part = F.pmod(F.xxhash64("ts", "metric"), F.lit(4))
    for n in range(3):
        samples.where(part.isin(n, 3)).coalesce(1).write.mode("append").parquet(f"{root}/metric_samples.parquet")
        streamed = runs.live_metric_rates(spark, root, output=output)
        check(streamed, from_the_whole_table(spark, root))
