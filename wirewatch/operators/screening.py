"""Normalise and screen transfers.

A transfer is suspicious when its amount is a number strictly above the threshold,
compared unrounded, and its normalised creditor country is a watchlist code. The debtor
country plays no part. Every row goes to exactly one of two branches: suspicious rows
become alerts, cleared rows go to the archive.

The watchlist is a `Dimension` (distinct codes with a measured row count), joined on the
creditor country with a left join, so no transfer is multiplied or dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wirewatch.functions.countries import normalize_country
from wirewatch.functions.timestamps import normalize_event_time
from wirewatch.sources.dimensions import Dimension

DEFAULT_THRESHOLD = 100_000.0

_WATCHLIST_CODE = "_watchlist_code"


def normalize_transfers(transfers: DataFrame, clock: Column | None = None) -> DataFrame:
    """Countries upper-cased ('' for null), plus `datetime_norm` and `is_fallback`.

    `clock` defaults to the row's `ingest_ts`; a stream passes its batch time instead.
    """
    clock = F.col("ingest_ts") if clock is None else clock
    norm, fallback = normalize_event_time(F.col("datetime"), clock)
    return transfers.withColumns({
        "creditor_country": normalize_country(F.col("creditor_country")),
        "debtor_country": normalize_country(F.col("debtor_country")),
        "datetime_norm": norm,
        "is_fallback": fallback,
    })


def large_amount(amount: Column, threshold: float = DEFAULT_THRESHOLD) -> Column:
    """Amount strictly above the threshold; null and NaN never are.

    Spark orders NaN above every number, so the NaN guard is needed. Written this way the
    comparison also reaches the Parquet scan as a pushed filter.
    """
    return amount.isNotNull() & ~F.isnan(amount) & (amount > F.lit(threshold))


def match_watchlist(normalized: DataFrame, watchlist: Dimension) -> DataFrame:
    """Add `on_watchlist`: the normalised creditor country is a watchlist code."""
    codes = watchlist.for_join().select(F.col("code").alias(_WATCHLIST_CODE))
    joined = normalized.join(
        codes, normalized["creditor_country"] == codes[_WATCHLIST_CODE], "left")
    return (joined
            .withColumn("on_watchlist", F.col(_WATCHLIST_CODE).isNotNull())
            .drop(_WATCHLIST_CODE))


def screen(normalized: DataFrame, watchlist: Dimension,
           threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Add `on_watchlist` and the never-null `is_suspicious` flag."""
    matched = match_watchlist(normalized, watchlist)
    return matched.withColumn(
        "is_suspicious", large_amount(F.col("amount_usd"), threshold) & F.col("on_watchlist"))


def screen_transfers(transfers: DataFrame, watchlist: Dimension,
                     threshold: float = DEFAULT_THRESHOLD,
                     clock: Column | None = None) -> DataFrame:
    """Normalise, then screen: every input row once, with `is_suspicious`."""
    return screen(normalize_transfers(transfers, clock), watchlist, threshold)


def suspicious(screened: DataFrame) -> DataFrame:
    return screened.where(F.col("is_suspicious"))


def cleared(screened: DataFrame) -> DataFrame:
    return screened.where(~F.col("is_suspicious"))
