"""Relabelling of discovered scrape targets.

Rules work on a target's label set (`array<struct<name, value>>`) and are plain column
expressions, applied one projection per rule with no shuffle. Patterns
must match a whole value; an absent label reads as ''. Results are sorted by name, each
name once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wirewatch.functions.labels import label

# Rules of each scrape job, in order, as the scrape configuration defines them.
SCRAPE_ANNOTATION = "__meta_kubernetes_pod_annotation_prometheus_io_scrape"
PATH_ANNOTATION = "__meta_kubernetes_pod_annotation_prometheus_io_path"
PORT_ANNOTATION = "__meta_kubernetes_pod_annotation_prometheus_io_port"
ADDRESS_PATTERN = r"([^:]+)(?::\d+)?;(\d+)"
POD_LABEL_PATTERN = "__meta_kubernetes_pod_label_(.+)"
DEFAULT_METRICS_PATH = "/metrics"


def anchored(pattern: str) -> str:
    """Whole-value match: Java's `$` would also accept a trailing newline, `\\z` does not."""
    return f"^(?:{pattern})\\z"


def full_match(value: Column, pattern: str) -> Column:
    return value.rlike(anchored(pattern))


def set_label(labels: Column, name: str, value: Column) -> Column:
    """Set `name` to `value`, replacing any existing value; '' removes the label."""
    others = F.filter(labels, lambda entry: entry["name"] != F.lit(name))
    added = F.concat(others, F.array(F.struct(F.lit(name).alias("name"), value.alias("value"))))
    return F.array_sort(F.when(value == F.lit(""), others).otherwise(added))


def keep(labels: Column, name: str, pattern: str) -> Column:
    """True when label `name` (absent as '') matches `pattern` over its whole length."""
    return full_match(label(labels, name), pattern)


def replace(labels: Column, sources: list[str], pattern: str, replacement: str,
            target: str, separator: str = ";") -> Column:
    """Set `target` from the joined source values when they match `pattern` in full.

    The replacement's `$n` refer to the pattern's groups; an empty result removes the
    target. No match leaves the labels as they are.
    """
    joined = F.concat_ws(separator, *[label(labels, s) for s in sources])
    result = F.regexp_replace(joined, anchored(pattern), replacement)
    return F.when(full_match(joined, pattern), set_label(labels, target, result)).otherwise(
        F.array_sort(labels))


def label_map(labels: Column, pattern: str, replacement: str = "$1") -> Column:
    """Copy every label whose name matches `pattern` to the name the replacement gives.

    Originals stay. A copied name overwrites an existing label; when two copies land on
    one name, the one from the later source name wins.
    """
    ordered = F.array_sort(labels)
    copies = F.transform(
        F.filter(ordered, lambda entry: full_match(entry["name"], pattern)),
        lambda entry: F.struct(
            F.regexp_replace(entry["name"], anchored(pattern), replacement).alias("name"),
            entry["value"].alias("value")))
    empty = F.filter(copies, lambda entry: F.lit(False))
    last_wins = F.aggregate(
        copies, empty,
        lambda acc, entry: F.concat(F.filter(acc, lambda a: a["name"] != entry["name"]),
                                    F.array(entry)))
    kept = F.filter(ordered, lambda entry: ~F.exists(
        last_wins, lambda copy: copy["name"] == entry["name"]))
    return F.array_sort(F.concat(kept, last_wins))


def _step(df: DataFrame, rule, when: Column | None = None) -> DataFrame:
    """Apply one rule to `_labels` as its own projection, optionally only where `when`."""
    current = F.col("_labels")
    new = rule(current)
    return df.withColumn("_labels", new if when is None else F.when(when, new).otherwise(current))


def relabel_targets(targets: DataFrame) -> DataFrame:
    """Final scrape targets after each job's rules; internal labels dropped.

    Every target starts with its discovered labels plus `job` and a default metrics path.
    `kubernetes-pods` keeps annotated pods, takes path and port from annotations, copies
    pod labels and names namespace and pod; `node-exporter` keeps its service's endpoints.
    Each rule is one projection over the previous one's column, so the plan stays linear
    in the number of rules.
    """
    is_pods = F.col("job") == F.lit("kubernetes-pods")
    is_nodes = F.col("job") == F.lit("node-exporter")
    df = targets.withColumn("_labels", F.col("labels"))
    df = _step(df, lambda ls: set_label(ls, "job", F.col("job")))
    df = _step(df, lambda ls: set_label(ls, "__metrics_path__", F.lit(DEFAULT_METRICS_PATH)))
    kept = (F.when(is_pods, keep(F.col("_labels"), SCRAPE_ANNOTATION, "true"))
            .when(is_nodes, keep(F.col("_labels"), "__meta_kubernetes_service_name",
                                 "node-exporter"))
            .otherwise(F.lit(True)))
    df = df.where(kept)
    pod_rules = [
        lambda ls: replace(ls, [PATH_ANNOTATION], "(.+)", "$1", "__metrics_path__"),
        lambda ls: replace(ls, ["__address__", PORT_ANNOTATION], ADDRESS_PATTERN, "$1:$2",
                           "__address__"),
        lambda ls: label_map(ls, POD_LABEL_PATTERN, "$1"),
        lambda ls: replace(ls, ["__meta_kubernetes_namespace"], "(.*)", "$1", "namespace"),
        lambda ls: replace(ls, ["__meta_kubernetes_pod_name"], "(.*)", "$1", "pod"),
    ]
    for rule in pod_rules:
        df = _step(df, rule, is_pods)
    df = _step(df, lambda ls: F.when(label(ls, "instance") == F.lit(""),
                                     set_label(ls, "instance", label(ls, "__address__")))
               .otherwise(ls))
    public = F.filter(F.col("_labels"), lambda entry: ~entry["name"].startswith("__"))
    return df.select(
        "target_id",
        label(F.col("_labels"), "job").alias("job"),
        label(F.col("_labels"), "__address__").alias("address"),
        label(F.col("_labels"), "__metrics_path__").alias("metrics_path"),
        F.array_sort(public).alias("labels"))
