"""Inputs shared by the named jobs: dimensions loaded once, transfers screened."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wirewatch.operators.screening import DEFAULT_THRESHOLD, normalize_transfers, screen_transfers
from wirewatch.session import ensure_utc
from wirewatch.sources import tables
from wirewatch.sources.dimensions import Dimension, indexed_roster, load_watchlist


def prepare(spark: SparkSession) -> None:
    ensure_utc(spark)


def watchlist(spark: SparkSession, root: str, **retry) -> Dimension:
    return load_watchlist(spark, lambda: tables.read_table(spark, root, "watchlist"), **retry)


def roster(spark: SparkSession, root: str) -> Dimension:
    return indexed_roster(tables.read_table(spark, root, "agents"))


def normalized_transfers(spark: SparkSession, root: str) -> DataFrame:
    """Every transfers row with normalised countries and event time; needs no watchlist."""
    prepare(spark)
    return normalize_transfers(tables.transfers(spark, root))


def screened_transfers(spark: SparkSession, root: str,
                       threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Every transfers row, normalised and flagged, repeats included."""
    prepare(spark)
    return screen_transfers(tables.transfers(spark, root), watchlist(spark, root), threshold)
