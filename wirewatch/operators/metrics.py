"""Metric queries over a table of scraped samples.

A series is a metric plus its canonical label set ('' labels dropped, sorted by name).
Queries are evaluated at every whole minute from the earliest to the latest sample.

Each sample is exploded to the few evaluation times whose look-back window holds it (five
for a five-minute window at a one-minute step), so every (series, time) group is bounded
by the samples of one series in one window, however long or hot a series is. Instant
values are an aggregate over that group; rates drop repeated samples first, then number
the group's samples with a window partitioned by (series, time), which shares its shuffle
with the aggregate that follows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wirewatch.functions.labels import label, series_labels

STEP_S = 60
LOOKBACK_S = 300
RANGE_S = 300
SCRAPE_INTERVAL_S = 15
_US = 1_000_000

SERIES = ["metric", "labels"]


def select_series(samples: DataFrame, metric: str,
                  matchers: list[tuple[str, str, str]] = ()) -> DataFrame:
    """Samples of `metric` whose labels satisfy every (label, '=' or '!=', value)."""
    return samples.where(in_series(metric, matchers))


def in_series(metric: str, matchers: list[tuple[str, str, str]] = ()) -> Column:
    """Whether a sample is of `metric` and its labels satisfy all matchers."""
    wanted = F.col("metric") == F.lit(metric)
    for name, op, value in matchers:
        current = label(F.col("labels"), name)
        if op == "=":
            wanted &= current == F.lit(value)
        elif op == "!=":
            wanted &= current != F.lit(value)
        else:
            raise ValueError(f"unsupported matcher {op!r}")
    return wanted


def canonical(samples: DataFrame) -> DataFrame:
    """Samples keyed by series: labels replaced by the canonical label set."""
    return samples.withColumn("labels", series_labels(F.col("labels")))


def distinct_samples(samples: DataFrame) -> DataFrame:
    """Canonical samples with equal repeats kept once (combined map-side, so a flood of
    repeated samples never reaches a window as one group)."""
    return canonical(samples).select(*SERIES, "ts", "value").dropDuplicates()


def last_eval_us(samples: DataFrame) -> Column:
    """Latest sample time of the whole table, in microseconds (a scalar subquery)."""
    return samples.select(F.unix_micros(F.max("ts"))).scalar()


def eval_times(ts_us: Column, first_us: Column, last_us: Column, step_s: int) -> Column:
    """Whole-step evaluation times in [first_us, last_us], in microseconds (may be empty)."""
    step = step_s * _US
    start = F.ceil(first_us / F.lit(step)) * F.lit(step)
    stop = F.floor(last_us / F.lit(step)) * F.lit(step)
    times = F.sequence(start.cast("bigint"), stop.cast("bigint"), F.lit(step).cast("bigint"))
    return F.when(start <= stop, times)


def _explode_times(samples: DataFrame, ts_us: Column, upper: Column, step_s: int) -> DataFrame:
    exploded = samples.select(
        *SERIES, "ts", "value",
        F.explode(eval_times(ts_us, ts_us, upper, step_s)).alias("_eval_us"))
    return exploded.withColumn("eval_ts", F.timestamp_micros("_eval_us")).drop("_eval_us")


def instant(samples: DataFrame, last_us: Column, step_s: int = STEP_S,
            lookback_s: int = LOOKBACK_S) -> DataFrame:
    """Each series' latest sample value at each evaluation time, looking back `lookback_s`.

    A sample at ts serves times T with T - lookback < ts <= T. No row when the latest
    sample is a NaN stale marker.
    """
    ts_us = F.unix_micros("ts")
    upper = F.least(ts_us + F.lit(lookback_s * _US - 1), last_us)
    exploded = _explode_times(canonical(samples), ts_us, upper, step_s)
    latest = exploded.groupBy("eval_ts", *SERIES).agg(
        F.max_by("value", F.struct("ts", "value")).alias("value"))
    return latest.where(~F.isnan("value"))


def rate(samples: DataFrame, last_us: Column, range_s: int = RANGE_S,
         step_s: int = STEP_S) -> DataFrame:
    """Per-second rate of each counter series over `range_s` at each evaluation time.

    Per time T and series, the non-NaN samples in [T - range, T], repeats once. A drop
    between consecutive samples is a reset: that step counts as the new value. The result
    is extrapolated toward the window edges as the rate rules describe (no row with fewer
    than two samples).
    """
    ts_us = F.unix_micros("ts")
    upper = F.least(ts_us + F.lit(range_s * _US), last_us)
    distinct = distinct_samples(samples.where(~F.isnan("value")))
    return range_rates(_explode_times(distinct, ts_us, upper, step_s), range_s)


def range_rates(exploded: DataFrame, range_s: int = RANGE_S) -> DataFrame:
    """Rates from the distinct samples in range of each `eval_ts`."""
    window = Window.partitionBy("eval_ts", *SERIES).orderBy("ts", "value")
    prev_v = F.lag("value").over(window)
    stepped = exploded.select(
        "eval_ts", *SERIES, "ts", "value",
        F.when(prev_v.isNull(), F.lit(0.0))
         .when(F.col("value") >= prev_v, F.col("value") - prev_v)
         .otherwise(F.col("value")).alias("_step"),
        F.when(prev_v.isNull(), F.col("value")).alias("_first"))
    # Every aggregate here has a fixed-width buffer, so Spark hash-aggregates (the first
    # sample's value comes from the window: it is the row with no predecessor).
    grouped = stepped.groupBy("eval_ts", *SERIES).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("_step").alias("increase"),
        F.min("ts").alias("t_first"), F.max("ts").alias("t_last"),
        F.max("_first").alias("v_first"))
    return _extrapolated(grouped, range_s)


def _seconds(column: str) -> Column:
    return F.unix_micros(column) / F.lit(float(_US))


def _extrapolated(grouped: DataFrame, range_s: int) -> DataFrame:
    t_first, t_last, t_eval = _seconds("t_first"), _seconds("t_last"), _seconds("eval_ts")
    span = t_last - t_first
    gap = span / (F.col("n") - 1)
    increase = F.col("increase")
    head = t_first - (t_eval - F.lit(float(range_s)))
    head = F.when((increase > 0) & (F.col("v_first") >= 0),
                  F.least(head, span * F.col("v_first") / increase)).otherwise(head)
    head = F.when(head >= gap * 1.1, gap / 2).otherwise(head)
    tail = t_eval - t_last
    tail = F.when(tail >= gap * 1.1, gap / 2).otherwise(tail)
    value = increase * (span + head + tail) / span / F.lit(float(range_s))
    rows = grouped.where((F.col("n") >= 2) & (F.col("t_last") > F.col("t_first")))
    return rows.select("eval_ts", *SERIES, value.alias("value"))


def container_series(samples: DataFrame) -> DataFrame:
    """Series of real containers: the container label is neither '' (or absent) nor 'POD'."""
    container = label(F.col("labels"), "container")
    return samples.where((container != F.lit("")) & (container != F.lit("POD")))


def sum_by(vector: DataFrame, *label_names: str) -> DataFrame:
    """Sum a vector per evaluation time and the given labels (absent as '')."""
    keys = [label(F.col("labels"), n).alias(n) for n in label_names]
    return vector.groupBy("eval_ts", *keys).agg(F.sum("value").alias("value"))


def count_by(vector: DataFrame, *label_names: str, active_only: bool = False) -> DataFrame:
    rows = vector.where(F.col("value") == 1) if active_only else vector
    keys = [label(F.col("labels"), n).alias(n) for n in label_names]
    return rows.groupBy("eval_ts", *keys).agg(F.count(F.lit(1)).alias("value"))


def with_previous(samples: DataFrame, bucket_s: int = 3600) -> DataFrame:
    """Add `prev_ts` and `prev_value`: the series' previous sample in (ts, value) order.

    Samples are ordered within (series, hour); the first sample of an hour takes the last
    sample of the series' previous non-empty hour (the row of that window with no
    successor) from a table with one row per (series, hour). No window ever holds a whole
    series.
    """
    keyed = distinct_samples(samples).withColumn(
        "_bucket", F.floor(F.unix_seconds("ts") / F.lit(bucket_s)))
    order = F.struct("ts", "value")
    inside = Window.partitionBy(*SERIES, "_bucket").orderBy("ts", "value")
    local = keyed.withColumns({"_prev": F.lag(order).over(inside),
                               "_is_last": F.lead("ts").over(inside).isNull()})
    lasts = local.where(F.col("_is_last")).select(*SERIES, "_bucket", order.alias("_last"))
    carry = lasts.select(
        *SERIES, "_bucket",
        F.lag("_last").over(Window.partitionBy(*SERIES).orderBy("_bucket")).alias("_carry"))
    joined = local.join(carry, SERIES + ["_bucket"], "left")
    prev = F.coalesce(F.col("_prev"), F.col("_carry"))
    return joined.select(*SERIES, "ts", "value",
                         prev["ts"].alias("prev_ts"), prev["value"].alias("prev_value"))


def counter_resets(samples: DataFrame) -> DataFrame:
    """Counter series (`*_total`) with at least one drop between consecutive samples."""
    counters = samples.where(F.col("metric").endswith("_total") & ~F.isnan("value"))
    steps = with_previous(counters)
    resets = steps.where(F.col("value") < F.col("prev_value"))
    return resets.groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("resets"), F.min("ts").alias("first_reset_ts"))


def scrape_gaps(samples: DataFrame, interval_s: int = SCRAPE_INTERVAL_S) -> DataFrame:
    """Consecutive samples of a series more than twice the scrape interval apart."""
    steps = with_previous(samples)
    seconds = (F.unix_micros("ts") - F.unix_micros("prev_ts")) / F.lit(float(_US))
    gaps = steps.select(*SERIES, F.col("prev_ts").alias("gap_start"),
                        F.col("ts").alias("gap_end"), seconds.alias("gap_seconds"))
    return gaps.where(F.col("gap_seconds") > F.lit(2.0 * interval_s))
