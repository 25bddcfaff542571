"""Metric jobs: the documented dashboard queries over scraped samples.

Every job takes a session and the tables' folder; namespace and metric are parameters
with the dashboard's defaults. Rates are taken per series before any sum, so a reset in
one series never affects another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wirewatch.functions.labels import label
from wirewatch.operators import metrics as ops
from wirewatch.plans.common import prepare
from wirewatch.sources import tables

NAMESPACE = "screening"
CPU = "container_cpu_usage_seconds_total"
MEMORY = "container_memory_working_set_bytes"
NETWORK_RX = "container_network_receive_bytes_total"
NETWORK_TX = "container_network_transmit_bytes_total"
DISK_READ = "container_fs_reads_bytes_total"
DISK_WRITE = "container_fs_writes_bytes_total"
PHASE = "kube_pod_status_phase"
RESTARTS = "kube_pod_container_status_restarts_total"
UP = "up"

CONTAINER_MATCHERS = [("container", "!=", ""), ("container", "!=", "POD")]


def _samples(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return tables.metric_samples(spark, root)


def _vector(spark: SparkSession, root: str, metric: str, matchers, kind: str) -> DataFrame:
    samples = _samples(spark, root)
    selected = ops.select_series(samples, metric, matchers)
    last = ops.last_eval_us(samples)
    return ops.rate(selected, last) if kind == "rate" else ops.instant(selected, last)


def _in_namespace(namespace: str, *extra) -> list:
    return [("namespace", "=", namespace), *extra]


def metric_select(spark: SparkSession, root: str, metric: str = CPU,
                  matchers=(("namespace", "=", NAMESPACE), *CONTAINER_MATCHERS)) -> DataFrame:
    """Samples of one metric whose labels satisfy the matchers, unchanged."""
    return ops.select_series(_samples(spark, root), metric, list(matchers))


def metric_instant(spark: SparkSession, root: str, metric: str = MEMORY,
                   step_s: int = ops.STEP_S) -> DataFrame:
    """Each series' latest value at every evaluation time, five minutes back."""
    samples = _samples(spark, root)
    return ops.instant(ops.select_series(samples, metric, []), ops.last_eval_us(samples), step_s)


def metric_rate(spark: SparkSession, root: str, metric: str = CPU) -> DataFrame:
    """Per-second rate of each counter series over five minutes at every evaluation time."""
    return _vector(spark, root, metric, [], "rate")


def _by_pod(spark, root, metric, kind, namespace, container_filter) -> DataFrame:
    extra = CONTAINER_MATCHERS if container_filter else []
    vector = _vector(spark, root, metric, _in_namespace(namespace, *extra), kind)
    return ops.sum_by(vector, "pod")


def _total(spark, root, metric, kind, namespace) -> DataFrame:
    return ops.sum_by(_vector(spark, root, metric, _in_namespace(namespace), kind))


def cpu_by_pod(spark: SparkSession, root: str, namespace: str = NAMESPACE) -> DataFrame:
    """CPU cores per pod: summed five-minute rate of its container series."""
    return _by_pod(spark, root, CPU, "rate", namespace, True)


def cpu_total(spark: SparkSession, root: str, namespace: str = NAMESPACE) -> DataFrame:
    """CPU cores of a namespace: summed rate of every CPU series, pod-level ones included."""
    return _total(spark, root, CPU, "rate", namespace)


def memory_by_pod(spark: SparkSession, root: str, namespace: str = NAMESPACE) -> DataFrame:
    """Working-set memory per pod: summed latest values of its container series."""
    return _by_pod(spark, root, MEMORY, "instant", namespace, True)


def memory_total(spark: SparkSession, root: str, namespace: str = NAMESPACE) -> DataFrame:
    """Working-set memory of a namespace, every series included."""
    return _total(spark, root, MEMORY, "instant", namespace)


def network_rx_by_pod(spark: SparkSession, root: str, namespace: str = NAMESPACE) -> DataFrame:
    """Bytes received per second per pod."""
    return _by_pod(spark, root, NETWORK_RX, "rate", namespace, False)


def network_tx_by_pod(spark: SparkSession, root: str, namespace: str = NAMESPACE) -> DataFrame:
    """Bytes sent per second per pod."""
    return _by_pod(spark, root, NETWORK_TX, "rate", namespace, False)


def disk_read_by_pod(spark: SparkSession, root: str, namespace: str = NAMESPACE) -> DataFrame:
    """Disk bytes read per second per pod."""
    return _by_pod(spark, root, DISK_READ, "rate", namespace, False)


def disk_write_by_pod(spark: SparkSession, root: str, namespace: str = NAMESPACE) -> DataFrame:
    """Disk bytes written per second per pod."""
    return _by_pod(spark, root, DISK_WRITE, "rate", namespace, False)


def pods_running(spark: SparkSession, root: str, namespace: str = NAMESPACE,
                 active_only: bool = False) -> DataFrame:
    """Phase series labelled Running that have a value, as the dashboard counts them."""
    vector = _vector(spark, root, PHASE,
                     _in_namespace(namespace, ("phase", "=", "Running")), "instant")
    return ops.count_by(vector, active_only=active_only)


def restarts_total(spark: SparkSession, root: str, namespace: str = NAMESPACE) -> DataFrame:
    """Container restarts recorded in a namespace."""
    return _total(spark, root, RESTARTS, "instant", namespace)


def pods_by_phase(spark: SparkSession, root: str, namespace: str = NAMESPACE,
                  active_only: bool = False) -> DataFrame:
    """Phase series with a value, per phase."""
    vector = _vector(spark, root, PHASE, _in_namespace(namespace), "instant")
    return ops.count_by(vector, "phase", active_only=active_only)


def targets_up(spark: SparkSession, root: str) -> DataFrame:
    """Whether each scrape target answered, per evaluation time."""
    vector = _vector(spark, root, UP, [], "instant")
    return vector.select("eval_ts", "labels",
                         label(F.col("labels"), "job").alias("job"),
                         label(F.col("labels"), "instance").alias("instance"), "value")


def namespace_resource_rollup(spark: SparkSession, root: str) -> DataFrame:
    """CPU cores and working-set memory per namespace at every evaluation time."""
    cpu = ops.sum_by(_vector(spark, root, CPU, CONTAINER_MATCHERS, "rate"), "namespace")
    memory = ops.sum_by(_vector(spark, root, MEMORY, CONTAINER_MATCHERS, "instant"), "namespace")
    joined = cpu.withColumnRenamed("value", "cpu_cores").join(
        memory.withColumnRenamed("value", "memory_bytes"), ["eval_ts", "namespace"], "full")
    return joined.select("eval_ts", "namespace", "cpu_cores", "memory_bytes")


def counter_resets(spark: SparkSession, root: str) -> DataFrame:
    """Counter series that reset, with how many times and when first."""
    return ops.counter_resets(_samples(spark, root))


def scrape_gaps(spark: SparkSession, root: str,
                interval_s: int = ops.SCRAPE_INTERVAL_S) -> DataFrame:
    """Missed scrapes: consecutive samples more than two intervals apart."""
    return ops.scrape_gaps(_samples(spark, root), interval_s)


# Expected results in DuckDB SQL. Samples are read in UTC; a series is the metric plus its
# label list without '' values, sorted; evaluation times are whole minutes up to the
# latest sample of the whole table.

_CANONICAL = "list_sort(list_filter(labels, lambda x: coalesce(x.value, '') <> ''))"
# A number, not NaN. DuckDB's isnan() in a WHERE clause over Parquet misses NaN values,
# so NaN is recognised by its text.
_NUMBER = "CAST(value AS VARCHAR) <> 'nan'"
_CEIL_MINUTE = ("CASE WHEN date_trunc('minute', ts) = ts THEN ts "
                "ELSE date_trunc('minute', ts) + INTERVAL 1 MINUTE END")


def _label_sql(column: str, name: str) -> str:
    return f"coalesce(list_filter({column}, lambda x: x.name = '{name}')[1].value, '')"


def _matcher_sql(matchers) -> str:
    parts = [f"{_label_sql('labels', name)} {'=' if op == '=' else '<>'} '{value}'"
             for name, op, value in matchers]
    return "".join(f" AND {p}" for p in parts)


def _instant_sql(metric: str, matchers=()) -> str:
    """CTE `vec` (eval_ts, metric, labels, value): latest value per series and minute."""
    return f"""
WITH bounds AS (SELECT max(ts AT TIME ZONE 'UTC') AS tmax FROM metric_samples),
picked AS (
  SELECT metric, {_CANONICAL} AS labels, ts AT TIME ZONE 'UTC' AS ts, value
  FROM metric_samples WHERE metric = '{metric}'{_matcher_sql(matchers)}
), exploded AS (
  SELECT metric, labels, ts, value,
         unnest(generate_series({_CEIL_MINUTE},
                                least(ts + INTERVAL 299999999 MICROSECOND,
                                      (SELECT tmax FROM bounds)),
                                INTERVAL 1 MINUTE)) AS eval_ts
  FROM picked
), ranked AS (
  SELECT *, row_number() OVER w AS rn, first_value(CAST(value AS VARCHAR)) OVER w AS latest
  FROM exploded
  WINDOW w AS (PARTITION BY eval_ts, metric, labels ORDER BY ts DESC, value DESC)
), vec AS (
  SELECT eval_ts, metric, labels, value FROM ranked WHERE rn = 1 AND latest <> 'nan'
)
"""


def _rate_sql(metric: str, matchers=()) -> str:
    """CTE `vec` (eval_ts, metric, labels, value): five-minute counter rate per series."""
    return f"""
WITH bounds AS (SELECT max(ts AT TIME ZONE 'UTC') AS tmax FROM metric_samples),
picked AS (
  SELECT DISTINCT metric, {_CANONICAL} AS labels, ts AT TIME ZONE 'UTC' AS ts, value
  FROM metric_samples
  WHERE metric = '{metric}' AND {_NUMBER}{_matcher_sql(matchers)}
), exploded AS (
  SELECT metric, labels, ts, value,
         unnest(generate_series({_CEIL_MINUTE},
                                least(ts + INTERVAL 300 SECOND, (SELECT tmax FROM bounds)),
                                INTERVAL 1 MINUTE)) AS eval_ts
  FROM picked
), stepped AS (
  SELECT *, lag(value) OVER w AS prev, row_number() OVER w AS rn
  FROM exploded WINDOW w AS (PARTITION BY eval_ts, metric, labels ORDER BY ts, value)
), grouped AS (
  SELECT eval_ts, metric, labels, count(*) AS n,
         sum(CASE WHEN prev IS NULL THEN 0 WHEN value >= prev THEN value - prev
                  ELSE value END) AS inc,
         epoch_us(min(ts)) / 1e6 AS t_first, epoch_us(max(ts)) / 1e6 AS t_last,
         max(value) FILTER (WHERE rn = 1) AS v_first,
         epoch_us(eval_ts) / 1e6 AS t_eval
  FROM stepped GROUP BY eval_ts, metric, labels
), edges AS (
  SELECT *, t_last - t_first AS span, (t_last - t_first) / (n - 1) AS gap,
         CASE WHEN inc > 0 AND v_first >= 0
              THEN least(t_first - (t_eval - 300), (t_last - t_first) * v_first / inc)
              ELSE t_first - (t_eval - 300) END AS head,
         t_eval - t_last AS tail
  FROM grouped WHERE n >= 2 AND t_last > t_first
), vec AS (
  SELECT eval_ts, metric, labels,
         inc * (span + CASE WHEN head >= gap * 1.1 THEN gap / 2 ELSE head END
                     + CASE WHEN tail >= gap * 1.1 THEN gap / 2 ELSE tail END)
             / span / 300 AS value
  FROM edges
)
"""


_NS = [("namespace", "=", NAMESPACE)]
_SUM_BY_POD = f"SELECT eval_ts, {_label_sql('labels', 'pod')} AS pod, sum(value) AS value FROM vec GROUP BY 1, 2"
_SUM = "SELECT eval_ts, sum(value) AS value FROM vec GROUP BY 1"

METRIC_SELECT_SQL = f"""
SELECT metric, labels, ts, value FROM metric_samples
WHERE metric = '{CPU}'{_matcher_sql(_NS + CONTAINER_MATCHERS)}
"""
MEMORY_INSTANT_SQL = _instant_sql(MEMORY) + "SELECT * FROM vec"
CPU_RATE_SQL = _rate_sql(CPU) + "SELECT * FROM vec"
CPU_BY_POD_SQL = _rate_sql(CPU, _NS + CONTAINER_MATCHERS) + _SUM_BY_POD
CPU_TOTAL_SQL = _rate_sql(CPU, _NS) + _SUM
MEMORY_BY_POD_SQL = _instant_sql(MEMORY, _NS + CONTAINER_MATCHERS) + _SUM_BY_POD
MEMORY_TOTAL_SQL = _instant_sql(MEMORY, _NS) + _SUM
NETWORK_RX_BY_POD_SQL = _rate_sql(NETWORK_RX, _NS) + _SUM_BY_POD
NETWORK_TX_BY_POD_SQL = _rate_sql(NETWORK_TX, _NS) + _SUM_BY_POD
DISK_READ_BY_POD_SQL = _rate_sql(DISK_READ, _NS) + _SUM_BY_POD
DISK_WRITE_BY_POD_SQL = _rate_sql(DISK_WRITE, _NS) + _SUM_BY_POD
PODS_RUNNING_SQL = (_instant_sql(PHASE, _NS + [("phase", "=", "Running")])
                    + "SELECT eval_ts, count(*) AS value FROM vec GROUP BY 1")
RESTARTS_TOTAL_SQL = _instant_sql(RESTARTS, _NS) + _SUM
PODS_BY_PHASE_SQL = _instant_sql(PHASE, _NS) + (
    f"SELECT eval_ts, {_label_sql('labels', 'phase')} AS phase, count(*) AS value "
    "FROM vec GROUP BY 1, 2")
TARGETS_UP_SQL = _instant_sql(UP) + (
    f"SELECT eval_ts, labels, {_label_sql('labels', 'job')} AS job, "
    f"{_label_sql('labels', 'instance')} AS instance, value FROM vec")
NAMESPACE_ROLLUP_SQL = f"""
WITH cpu AS ({_rate_sql(CPU, CONTAINER_MATCHERS)}
  SELECT eval_ts, {_label_sql('labels', 'namespace')} AS namespace, sum(value) AS cpu_cores
  FROM vec GROUP BY 1, 2
), memory AS ({_instant_sql(MEMORY, CONTAINER_MATCHERS)}
  SELECT eval_ts, {_label_sql('labels', 'namespace')} AS namespace, sum(value) AS memory_bytes
  FROM vec GROUP BY 1, 2
)
SELECT coalesce(cpu.eval_ts, memory.eval_ts) AS eval_ts,
       coalesce(cpu.namespace, memory.namespace) AS namespace, cpu_cores, memory_bytes
FROM cpu FULL OUTER JOIN memory
  ON cpu.eval_ts = memory.eval_ts AND cpu.namespace = memory.namespace
"""
COUNTER_RESETS_SQL = f"""
WITH picked AS (
  SELECT DISTINCT metric, {_CANONICAL} AS labels, ts, value FROM metric_samples
  WHERE metric LIKE '%\\_total' ESCAPE '\\' AND {_NUMBER}
), stepped AS (
  SELECT *, lag(value) OVER (PARTITION BY metric, labels ORDER BY ts, value) AS prev
  FROM picked
)
SELECT metric, labels, count(*) AS resets, min(ts) AS first_reset_ts
FROM stepped WHERE value < prev GROUP BY 1, 2
"""
SCRAPE_GAPS_SQL = f"""
WITH picked AS (
  SELECT DISTINCT metric, {_CANONICAL} AS labels, ts, value FROM metric_samples
), stepped AS (
  SELECT *, lag(ts) OVER (PARTITION BY metric, labels ORDER BY ts, value) AS prev_ts
  FROM picked
)
SELECT metric, labels, prev_ts AS gap_start, ts AS gap_end,
       (epoch_us(ts) - epoch_us(prev_ts)) / 1e6 AS gap_seconds
FROM stepped WHERE (epoch_us(ts) - epoch_us(prev_ts)) / 1e6 > 30
"""
