"""Scrape-target jobs: the relabelling rules applied to discovered targets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wirewatch.operators import relabel as ops
from wirewatch.plans.common import prepare
from wirewatch.sources import tables


def _targets(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return tables.scrape_targets(spark, root)


def labels_keep(spark: SparkSession, root: str, name: str = ops.SCRAPE_ANNOTATION,
                pattern: str = "true") -> DataFrame:
    """Targets whose chosen label fully matches the pattern, unchanged."""
    targets = _targets(spark, root)
    return targets.where(ops.keep(F.col("labels"), name, pattern)).select(
        "target_id", "job", "labels")


def labels_replace(spark: SparkSession, root: str,
                   sources: tuple[str, ...] = ("__address__", ops.PORT_ANNOTATION),
                   pattern: str = ops.ADDRESS_PATTERN, replacement: str = "$1:$2",
                   target: str = "__address__", separator: str = ";") -> DataFrame:
    """Every target with one label set from its joined source labels."""
    targets = _targets(spark, root)
    rewritten = ops.replace(F.col("labels"), list(sources), pattern, replacement, target,
                            separator)
    return targets.select("target_id", rewritten.alias("labels"))


def labels_map(spark: SparkSession, root: str, pattern: str = ops.POD_LABEL_PATTERN,
               replacement: str = "$1") -> DataFrame:
    """Every target with matching labels copied to their captured names."""
    targets = _targets(spark, root)
    return targets.select("target_id",
                          ops.label_map(F.col("labels"), pattern, replacement).alias("labels"))


def relabel_scrape_targets(spark: SparkSession, root: str) -> DataFrame:
    """Discovered targets turned into final scrape targets by each job's rules."""
    return ops.relabel_targets(_targets(spark, root))


def _label_sql(name: str) -> str:
    return f"coalesce(list_filter(labels, lambda x: x.name = '{name}')[1].value, '')"


ANNOTATED_TARGETS_SQL = f"""
SELECT target_id, job, labels FROM scrape_targets
WHERE regexp_full_match({_label_sql(ops.SCRAPE_ANNOTATION)}, 'true')
"""

_JOINED = f"{_label_sql('__address__')} || ';' || {_label_sql(ops.PORT_ANNOTATION)}"

ADDRESS_REWRITE_SQL = f"""
WITH rewritten AS (
  SELECT target_id, labels,
         regexp_full_match({_JOINED}, '{ops.ADDRESS_PATTERN}') AS matched,
         regexp_replace({_JOINED}, '^(?:{ops.ADDRESS_PATTERN})$', '\\1:\\2') AS address
  FROM scrape_targets
)
SELECT target_id,
       list_sort(CASE WHEN NOT matched THEN labels
                      WHEN address = '' THEN list_filter(labels, lambda x: x.name <> '__address__')
                      ELSE list_append(list_filter(labels, lambda x: x.name <> '__address__'),
                                       {{'name': '__address__', 'value': address}}) END) AS labels
FROM rewritten
"""

POD_LABELS_COPIED_SQL = f"""
WITH copied AS (
  SELECT target_id, labels,
         list_transform(
           list_filter(labels, lambda x: regexp_full_match(x.name, '{ops.POD_LABEL_PATTERN}')),
           lambda x: {{'name': regexp_replace(x.name, '^(?:{ops.POD_LABEL_PATTERN})$', '\\1'),
                       'value': x.value}}) AS copies
  FROM scrape_targets
)
SELECT target_id,
       list_sort(list_concat(
         list_filter(labels, lambda x: NOT list_contains(list_transform(copies, lambda c: c.name),
                                                         x.name)),
         copies)) AS labels
FROM copied
"""


def _lab(column: str, name: str) -> str:
    return f"coalesce(list_filter({column}, lambda x: x.name = '{name}')[1].value, '')"


def _set_sql(column: str, name: str, value: str) -> str:
    others = f"list_filter({column}, lambda x: x.name <> '{name}')"
    return (f"list_sort(CASE WHEN ({value}) = '' THEN {others} ELSE "
            f"list_append({others}, {{'name': '{name}', 'value': ({value})}}) END)")


def _replace_sql(column: str, sources: list[str], pattern: str, replacement: str,
                 target: str) -> str:
    joined = " || ';' || ".join(_lab(column, name) for name in sources)
    value = f"regexp_replace({joined}, '^(?:{pattern})$', '{replacement}')"
    return (f"CASE WHEN regexp_full_match({joined}, '{pattern}') "
            f"THEN {_set_sql(column, target, value)} ELSE list_sort({column}) END")


def _pod_step(expression: str) -> str:
    return f"CASE WHEN job = 'kubernetes-pods' THEN {expression} ELSE ls END"


_STEPS = [
    _pod_step(_replace_sql("ls", [ops.PATH_ANNOTATION], "(.+)", "\\1", "__metrics_path__")),
    _pod_step(_replace_sql("ls", ["__address__", ops.PORT_ANNOTATION], ops.ADDRESS_PATTERN,
                           "\\1:\\2", "__address__")),
    _pod_step("list_sort(list_concat(list_filter(ls, lambda x: NOT list_contains("
              "list_transform(copies, lambda c: c.name), x.name)), copies))"),
    _pod_step(_replace_sql("ls", ["__meta_kubernetes_namespace"], "(.*)", "\\1", "namespace")),
    _pod_step(_replace_sql("ls", ["__meta_kubernetes_pod_name"], "(.*)", "\\1", "pod")),
    f"CASE WHEN {_lab('ls', 'instance')} = '' "
    f"THEN {_set_sql('ls', 'instance', _lab('ls', '__address__'))} ELSE ls END",
]


def _relabel_sql() -> str:
    start = _set_sql(_set_sql("labels", "job", "job"), "__metrics_path__", "'/metrics'")
    keep = (f"CASE WHEN job = 'kubernetes-pods' "
            f"THEN regexp_full_match({_lab('ls', ops.SCRAPE_ANNOTATION)}, 'true') "
            f"WHEN job = 'node-exporter' "
            f"THEN regexp_full_match({_lab('ls', '__meta_kubernetes_service_name')}, "
            f"'node-exporter') ELSE true END")
    copies = ("list_transform(list_filter(ls, lambda x: regexp_full_match(x.name, "
              f"'{ops.POD_LABEL_PATTERN}')), lambda x: {{'name': regexp_replace(x.name, "
              f"'^(?:{ops.POD_LABEL_PATTERN})$', '\\1'), 'value': x.value}})")
    ctes = [f"s0 AS (SELECT target_id, job, {start} AS ls FROM scrape_targets)",
            f"s1 AS (SELECT target_id, job, ls FROM s0 WHERE {keep})"]
    for n, step in enumerate(_STEPS, start=2):
        extra = f", {copies} AS copies" if n == 4 else ""
        source = f"(SELECT *{extra} FROM s{n - 1})"
        ctes.append(f"s{n} AS (SELECT target_id, job, {step} AS ls FROM {source})")
    last = f"s{len(_STEPS) + 1}"
    return ("WITH " + ",\n".join(ctes) + f"""
SELECT target_id, {_lab('ls', 'job')} AS job, {_lab('ls', '__address__')} AS address,
       {_lab('ls', '__metrics_path__')} AS metrics_path,
       list_sort(list_filter(ls, lambda x: NOT starts_with(x.name, '__'))) AS labels
FROM {last}
""")


FINAL_TARGETS_SQL = _relabel_sql()
