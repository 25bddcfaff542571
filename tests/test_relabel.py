"""Relabelling rules against a direct Python reading of the same rules."""

from __future__ import annotations

import re

import pytest

from landed_tables import data_dir
from wirewatch.operators import relabel as ops
from wirewatch.plans import targets as plans


def _get(labels: dict, name: str) -> str:
    return labels.get(name, "")


def _set(labels: dict, name: str, value: str) -> None:
    if value == "":
        labels.pop(name, None)
    else:
        labels[name] = value


def _replace(labels, sources, pattern, replacement, target, sep=";"):
    joined = sep.join(_get(labels, s) for s in sources)
    match = re.fullmatch(pattern, joined)
    if match:
        _set(labels, target, match.expand(replacement.replace("$", "\\")))


def _label_map(labels, pattern, replacement):
    copies = {}
    for name in sorted(labels):
        match = re.fullmatch(pattern, name)
        if match:
            copies[match.expand(replacement.replace("$", "\\"))] = labels[name]
    labels.update(copies)


def _relabel(job, labels):
    labels = dict(labels)
    labels["job"] = job
    labels["__metrics_path__"] = "/metrics"
    if job == "node-exporter":
        if not re.fullmatch("node-exporter", _get(labels, "__meta_kubernetes_service_name")):
            return None
    if job == "kubernetes-pods":
        if not re.fullmatch("true", _get(labels, ops.SCRAPE_ANNOTATION)):
            return None
        _replace(labels, [ops.PATH_ANNOTATION], "(.+)", "$1", "__metrics_path__")
        _replace(labels, ["__address__", ops.PORT_ANNOTATION], ops.ADDRESS_PATTERN, "$1:$2",
                 "__address__")
        _label_map(labels, ops.POD_LABEL_PATTERN, "$1")
        _replace(labels, ["__meta_kubernetes_namespace"], "(.*)", "$1", "namespace")
        _replace(labels, ["__meta_kubernetes_pod_name"], "(.*)", "$1", "pod")
    if _get(labels, "instance") == "":
        _set(labels, "instance", _get(labels, "__address__"))
    public = sorted((k, v) for k, v in labels.items() if not k.startswith("__"))
    return (_get(labels, "job"), _get(labels, "__address__"), _get(labels, "__metrics_path__"),
            public)


def _targets(spark, scale):
    rows = spark.read.parquet(f"{data_dir(scale)}/scrape_targets.parquet").collect()
    return [(r.target_id, r.job, {l["name"]: l["value"] for l in r.labels}) for r in rows]


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_relabel_pipeline(spark, scale):
    want = {}
    for target_id, job, labels in _targets(spark, scale):
        out = _relabel(job, labels)
        if out is not None:
            want[target_id] = out
    got = {r.target_id: (r.job, r.address, r.metrics_path,
                         [(l["name"], l["value"]) for l in r.labels])
           for r in plans.relabel_scrape_targets(spark, data_dir(scale)).collect()}
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_single_rules(spark, scale):
    root = data_dir(scale)
    targets = _targets(spark, scale)
    kept = {r.target_id for r in plans.labels_keep(spark, root).collect()}
    assert kept == {t for t, _, labels in targets
                    if re.fullmatch("true", _get(labels, ops.SCRAPE_ANNOTATION))}
    replaced = {r.target_id: [(l["name"], l["value"]) for l in r.labels]
                for r in plans.labels_replace(spark, root).collect()}
    mapped = {r.target_id: [(l["name"], l["value"]) for l in r.labels]
              for r in plans.labels_map(spark, root).collect()}
    for target_id, _, labels in targets:
        one = dict(labels)
        _replace(one, ["__address__", ops.PORT_ANNOTATION], ops.ADDRESS_PATTERN, "$1:$2",
                 "__address__")
        assert replaced[target_id] == sorted(one.items())
        two = dict(labels)
        _label_map(two, ops.POD_LABEL_PATTERN, "$1")
        assert mapped[target_id] == sorted(two.items())


def test_replace_examples(spark):
    # Target labels are made up for the test.
    rows = [(1, "p", [("__address__", "10.0.0.2:8080"), (ops.PORT_ANNOTATION, "9102")]),
            (2, "p", [("__address__", "10.0.0.2:8080"), (ops.PORT_ANNOTATION, "metrics")]),
            (3, "p", [("__address__", "10.0.0.2:8080")])]
    df = spark.createDataFrame(rows, "target_id bigint, job string, "
                                     "labels array<struct<name:string,value:string>>")
    from pyspark.sql import functions as F
    out = df.select("target_id", ops.replace(
        F.col("labels"), ["__address__", ops.PORT_ANNOTATION], ops.ADDRESS_PATTERN, "$1:$2",
        "__address__").alias("labels")).collect()
    address = {r.target_id: dict((l["name"], l["value"]) for l in r.labels)["__address__"]
               for r in out}
    assert address == {1: "10.0.0.2:9102", 2: "10.0.0.2:8080", 3: "10.0.0.2:8080"}
