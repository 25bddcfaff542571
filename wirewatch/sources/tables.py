"""Batch reads of the landed tables.

Each table is one Parquet dataset named `<name>.parquet` under a root folder (a file or a
folder of part files both work). Reads stay lazy so Catalyst can prune columns and push
filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def transfers(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "transfers")


def transfer_messages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "transfer_messages")


def alerts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "alerts")


def metric_samples(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "metric_samples")


def scrape_targets(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "scrape_targets")
