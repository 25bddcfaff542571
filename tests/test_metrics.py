"""Metric operators: rate rules on hand-made series, instant values against brute force."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from landed_tables import data_dir
from wirewatch.operators import metrics as ops
from wirewatch.plans import metrics as plans
from wirewatch.schemas import METRIC_SAMPLE_SCHEMA

START = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
# Collected timestamps come back as naive local times; the test process runs in UTC.
START_NAIVE = START.replace(tzinfo=None)

RATE_CASES = {
    "steady": ([(60, 1120), (120, 1240), (180, 1360), (240, 1480)], 2.0),
    "reset": ([(60, 100), (120, 160), (180, 20), (240, 80)], 0.777778),
    "late_start": ([(240, 0), (270, 30), (300, 60)], 0.2),
    "early_stop": ([(0, 500), (30, 530), (60, 560)], 0.25),
    "single": ([(120, 7)], None),
    "repeated": ([(60, 1120), (60, 1120), (120, 1240), (180, 1360), (240, 1480)], 2.0),
}


def _samples(spark, series: dict[str, list[tuple[int, float]]], metric="m_total"):
    rows = []
    for name, points in series.items():
        labels = [("series", name), ("empty", "")]
        for sec, value in points:
            rows.append((metric, labels, START + dt.timedelta(seconds=sec), float(value)))
    return spark.createDataFrame(rows, METRIC_SAMPLE_SCHEMA)


def test_rate_rules(spark):
    series = {name: pts for name, (pts, _) in RATE_CASES.items()}
    series["clock"] = [(300, 0.0)]
    samples = _samples(spark, series)
    rates = ops.rate(samples, ops.last_eval_us(samples))
    at_300 = {r.labels[0]["value"]: r.value for r in rates.where(
        F.col("eval_ts") == F.lit(START + dt.timedelta(seconds=300))).collect()}
    for name, (_, want) in RATE_CASES.items():
        if want is None:
            assert name not in at_300
        else:
            assert at_300[name] == pytest.approx(want, abs=1e-6), name


def test_instant_lookback_and_stale_markers(spark):
    samples = _samples(spark, {
        "a": [(0, 1.0), (90, 2.0)],
        "stale": [(0, 5.0), (100, float("nan"))],
        "clock": [(600, 0.0)],
    }, metric="g")
    got = {(r.labels[0]["value"], int((r.eval_ts - START_NAIVE).total_seconds())): r.value
           for r in ops.instant(samples, ops.last_eval_us(samples)).collect()}
    assert got[("a", 0)] == 1.0 and got[("a", 60)] == 1.0 and got[("a", 120)] == 2.0
    assert ("a", 300) in got and ("a", 420) not in got
    assert ("stale", 60) in got and ("stale", 120) not in got


def _series_key(labels):
    return tuple(sorted((l["name"], l["value"]) for l in labels if l["value"]))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_instant_matches_brute_force(spark, scale):
    root = data_dir(scale)
    raw = spark.read.parquet(f"{root}/metric_samples.parquet")
    rows = raw.collect()
    last = max(r.ts for r in rows)
    first = min(r.ts for r in rows)
    mem = [r for r in rows if r.metric == plans.MEMORY]
    t = first.replace(second=0, microsecond=0)
    if t < first:
        t += dt.timedelta(minutes=1)
    want = {}
    while t <= last:
        latest = {}
        for r in mem:
            if t - dt.timedelta(seconds=300) < r.ts <= t:
                key = _series_key(r.labels)
                if key not in latest or (r.ts, r.value) > latest[key][:2]:
                    latest[key] = (r.ts, r.value)
        for key, (_, value) in latest.items():
            if not math.isnan(value):
                want[(t, key)] = value
        t += dt.timedelta(minutes=1)
    got = {(r.eval_ts, _series_key(r.labels)): r.value
           for r in plans.metric_instant(spark, root).collect()}
    assert got.keys() == want.keys()
    assert all(got[k] == pytest.approx(want[k]) for k in want)


def test_counter_resets_match_brute_force(spark):
    root = data_dir("odd")
    rows = spark.read.parquet(f"{root}/metric_samples.parquet").collect()
    by_series = {}
    for r in rows:
        if r.metric.endswith("_total") and not math.isnan(r.value):
            by_series.setdefault((r.metric, _series_key(r.labels)), set()).add((r.ts, r.value))
    want = {}
    for key, points in by_series.items():
        ordered = sorted(points)
        drops = [b[0] for a, b in zip(ordered, ordered[1:]) if b[1] < a[1]]
        if drops:
            want[key] = (len(drops), min(drops))
    got = {(r.metric, _series_key(r.labels)): (r.resets, r.first_reset_ts)
           for r in plans.counter_resets(spark, root).collect()}
    assert got == want


def test_scrape_gaps_match_brute_force(spark):
    root = data_dir("sf0.001")
    rows = spark.read.parquet(f"{root}/metric_samples.parquet").collect()
    by_series = {}
    for r in rows:
        by_series.setdefault((r.metric, _series_key(r.labels)), []).append(r.ts)
    want = set()
    for key, times in by_series.items():
        ordered = sorted(times)
        for a, b in zip(ordered, ordered[1:]):
            if (b - a).total_seconds() > 30:
                want.add((key, a, b))
    got = {((r.metric, _series_key(r.labels)), r.gap_start, r.gap_end)
           for r in plans.scrape_gaps(spark, root).collect()}
    assert got == want


def test_pod_sums_add_series_rates(spark):
    root = data_dir("sf0.001")
    per_series = plans.metric_rate(spark, root, plans.CPU)
    screening = per_series.where(F.exists("labels", lambda l: (l["name"] == "namespace")
                                          & (l["value"] == plans.NAMESPACE)))
    total = {r.eval_ts: r.value for r in plans.cpu_total(spark, root).collect()}
    summed = {r.eval_ts: r.s for r in screening.groupBy("eval_ts").agg(
        F.sum("value").alias("s")).collect()}
    assert total.keys() == summed.keys()
    assert all(total[k] == pytest.approx(summed[k]) for k in total)
