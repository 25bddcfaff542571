"""Aggregate reports over screened transfers and the alert table.

All of them are grouped aggregates that Spark combines partially before the shuffle, so a
hot group (one clearing account, one day) costs one row per task, not its row count.
Totals used for shares never rescan the facts: a row count is a `count(*)` that Parquet
answers from file footers, and a sum over a bounded grouped result is a window over it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wirewatch.functions.ids import usable_id
from wirewatch.functions.timestamps import WHITESPACE_RUN, parse_event_time
from wirewatch.operators.screening import large_amount
from wirewatch.sources.dimensions import Dimension

ARCHIVE_CHUNK = 20


def _count_if(condition: Column) -> Column:
    return F.count(F.when(condition, F.lit(1)))


def _ranked_top(grouped: DataFrame, order: list[Column], k: int) -> DataFrame:
    """First `k` rows of `grouped` in `order`, numbered 1..k (a top-k, then a k-row window)."""
    top = grouped.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def daily_summary(screened: DataFrame) -> DataFrame:
    day = F.to_date("ingest_ts").alias("day")
    return screened.groupBy(day).agg(
        F.count(F.lit(1)).alias("rows"),
        _count_if(F.col("is_suspicious")).alias("suspicious"),
        _count_if(~F.col("is_suspicious")).alias("cleared"),
        _count_if(F.col("is_fallback")).alias("fallbacks"),
        F.sum(F.when(F.col("is_suspicious"), F.col("amount_usd"))).alias("suspicious_amount_usd"))


def batch_throughput(screened: DataFrame, chunk: int = ARCHIVE_CHUNK) -> DataFrame:
    per_partition = screened.groupBy("batch_id", "src_partition").agg(
        F.count(F.lit(1)).alias("rows"),
        _count_if(F.col("is_suspicious")).alias("suspicious"),
        _count_if(~F.col("is_suspicious")).alias("cleared"),
        F.min("ingest_ts").alias("first_ingest_ts"),
        F.max("ingest_ts").alias("last_ingest_ts"))
    return per_partition.groupBy("batch_id").agg(
        F.sum("rows").alias("rows"),
        F.sum("suspicious").alias("suspicious"),
        F.sum("cleared").alias("cleared"),
        F.count(F.lit(1)).alias("partitions"),
        F.sum(F.ceil(F.col("cleared") / F.lit(chunk))).cast("bigint").alias("archive_objects"),
        F.min("first_ingest_ts").alias("first_ingest_ts"),
        F.max("last_ingest_ts").alias("last_ingest_ts"))


def alerts_by_agent(alerts: DataFrame) -> DataFrame:
    return alerts.groupBy("agent_first", "agent_last").agg(
        F.count(F.lit(1)).alias("alerts"),
        F.sum("amount_usd").alias("amount_usd"),
        F.max("ts_utc").alias("latest_ts_utc"))


def agent_daily_workload(alerts: DataFrame) -> DataFrame:
    return alerts.groupBy("agent_first", "agent_last", F.to_date("ts_utc").alias("day")).agg(
        F.count(F.lit(1)).alias("alerts"))


def alerts_by_creditor_country(screened: DataFrame) -> DataFrame:
    rows = screened.where(F.col("is_suspicious"))
    return rows.groupBy(F.to_date("ingest_ts").alias("day"), "creditor_country").agg(
        F.count(F.lit(1)).alias("suspicious"),
        F.sum("amount_usd").alias("amount_usd"),
        F.count_distinct(F.when(usable_id(F.col("id")), F.col("id"))).alias("distinct_ids"))


def top_creditor_accounts(screened: DataFrame, k: int = 20) -> DataFrame:
    rows = screened.where(F.col("is_suspicious") & F.col("creditor_account").isNotNull())
    grouped = rows.groupBy("creditor_account").agg(
        F.count(F.lit(1)).alias("suspicious_count"),
        F.sum("amount_usd").alias("suspicious_amount_usd"))
    order = [F.col("suspicious_amount_usd").desc(), F.col("creditor_account").asc()]
    return _ranked_top(grouped, order, k).select(
        "rank", "creditor_account", "suspicious_count", "suspicious_amount_usd")


def country_pair_exposure(screened: DataFrame) -> DataFrame:
    """Suspicious count and value per (debtor, creditor) country pair, with its share.

    Suspicious creditor countries are watchlist codes, so the grouped result has at most
    (watchlist codes x debtor codes) rows; the share's total is summed from them.
    """
    rows = screened.where(F.col("is_suspicious"))
    grouped = rows.groupBy("debtor_country", "creditor_country").agg(
        F.count(F.lit(1)).alias("suspicious"),
        F.sum("amount_usd").alias("amount_usd"))
    total = grouped.select(F.sum("amount_usd")).scalar()
    return grouped.withColumn("share", F.col("amount_usd") / total)


def creditor_concentration(transfers: DataFrame, k: int = 10) -> DataFrame:
    grouped = transfers.groupBy("creditor_account").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.when(~F.isnan("amount_usd"), F.col("amount_usd"))).alias("amount_usd"))
    total = transfers.select(F.count(F.lit(1))).scalar()
    order = [F.col("rows").desc(), F.col("creditor_account").asc_nulls_last()]
    top = _ranked_top(grouped, order, k)
    return top.select("rank", "creditor_account", "rows",
                      (F.col("rows") / total).alias("share"), "amount_usd")


def watchlist_hits(screened: DataFrame, watchlist: Dimension) -> DataFrame:
    per_country = screened.where(F.col("on_watchlist")).groupBy("creditor_country").agg(
        F.count(F.lit(1)).alias("transfers"),
        _count_if(F.col("is_suspicious")).alias("suspicious"),
        F.sum(F.when(F.col("is_suspicious"), F.col("amount_usd"))).alias("suspicious_amount_usd"))
    codes = watchlist.df.select("code")
    joined = codes.join(per_country, codes["code"] == per_country["creditor_country"], "left")
    return joined.select(
        "code",
        F.coalesce(F.col("transfers"), F.lit(0)).alias("transfers"),
        F.coalesce(F.col("suspicious"), F.lit(0)).alias("suspicious"),
        "suspicious_amount_usd")


def watchlist_exposure_by_day(screened: DataFrame, watchlist: Dimension) -> DataFrame:
    """Per UTC day and watchlist code: transfers to it, suspicious count and value.

    A code no transfer matched appears once, with a null day and zero counts, so the
    report always lists the whole watchlist without pairing every code with every day.
    """
    per_day = screened.where(F.col("on_watchlist")).groupBy(
        F.to_date("ingest_ts").alias("day"), "creditor_country").agg(
        F.count(F.lit(1)).alias("transfers"),
        _count_if(F.col("is_suspicious")).alias("suspicious"),
        F.sum(F.when(F.col("is_suspicious"), F.col("amount_usd"))).alias("suspicious_amount_usd"))
    codes = watchlist.df.select("code")
    joined = codes.join(per_day, codes["code"] == per_day["creditor_country"], "left")
    return joined.select(
        "day", "code",
        F.coalesce(F.col("transfers"), F.lit(0)).alias("transfers"),
        F.coalesce(F.col("suspicious"), F.lit(0)).alias("suspicious"),
        "suspicious_amount_usd")


def strip_whitespace(text: Column) -> Column:
    return F.regexp_replace(text, f"^{WHITESPACE_RUN}|{WHITESPACE_RUN}$", "")


def unmatched_country_variants(screened: DataFrame, raw_country: str,
                               watchlist: Dimension, threshold: float) -> DataFrame:
    """Large, cleared transfers whose creditor country matches once white space is removed."""
    codes = watchlist.for_join().select(F.col("code").alias("_code"))
    stripped = F.upper(F.coalesce(strip_whitespace(F.col(raw_country)), F.lit("")))
    rows = screened.where(large_amount(F.col("amount_usd"), threshold) & ~F.col("is_suspicious"))
    rows = rows.withColumn("_stripped", stripped)
    matched = rows.join(codes, rows["_stripped"] == codes["_code"], "left_semi")
    return matched.groupBy(F.col(raw_country).alias("creditor_country")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum("amount_usd").alias("amount_usd"))


def distinct_accounts_per_day(transfers: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate per day; rsd 1% keeps every day well inside 5%."""
    return transfers.groupBy(F.to_date("ingest_ts").alias("day")).agg(
        F.approx_count_distinct("creditor_account", rsd).cast("double").alias("distinct_accounts"),
        F.count(F.lit(1)).alias("rows"))


def amount_quantiles(screened: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90, p99 per country; rank error at most rows / accuracy."""
    rows = screened.where(F.col("amount_usd").isNotNull() & ~F.isnan("amount_usd"))
    q = F.percentile_approx("amount_usd", [0.5, 0.9, 0.99], accuracy)
    grouped = rows.groupBy("creditor_country").agg(
        F.count(F.lit(1)).alias("rows"), q.alias("_q"))
    return grouped.select("creditor_country", "rows",
                          F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                          F.col("_q")[2].alias("p99"))


def alert_id_collisions(stored_ids: DataFrame, transfer_ids: DataFrame) -> DataFrame:
    """Groups of distinct ids equal once lower-cased.

    Ids are first made distinct, so a group's list holds only its case variants.
    """
    ids = stored_ids.select("id").union(transfer_ids.select("id")).distinct()
    grouped = ids.groupBy(F.lower("id").alias("id_folded")).agg(
        F.count(F.lit(1)).alias("variants"), F.array_sort(F.collect_list("id")).alias("ids"))
    return grouped.where(F.col("variants") >= 2)


def repeated_transfer_ids(transfers: DataFrame) -> DataFrame:
    payload = F.struct(*[F.col(c) for c in (
        "datetime", "creditor_name", "creditor_account", "creditor_country", "debtor_name",
        "debtor_account", "debtor_country", "amount_usd")])
    rows = transfers.where(usable_id(F.col("id")))
    grouped = rows.groupBy("id").agg(
        F.count_distinct(F.struct("src_partition", "src_offset")).alias("positions"),
        F.count_distinct(payload).alias("payloads"),
        F.min("ingest_ts").alias("first_ingest_ts"),
        F.max("ingest_ts").alias("last_ingest_ts"))
    return grouped.where(F.col("positions") >= 2)


def clock_fallbacks(screened: DataFrame) -> DataFrame:
    return screened.where(F.col("is_fallback")).groupBy("datetime").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("ingest_ts").alias("first_ingest_ts"),
        F.max("ingest_ts").alias("last_ingest_ts"))


LAG_BANDS = [("ahead", None, -60), ("on_time", -60, 60), ("minutes", 60, 3600),
             ("hours", 3600, 86400), ("days", 86400, None)]


def arrival_lag(transfers: DataFrame) -> DataFrame:
    """Rows per band of (arrival - stated event time), for readable event times."""
    event = parse_event_time(F.col("datetime"))
    lag = (F.unix_micros("ingest_ts") - F.unix_micros(event)) / F.lit(1_000_000.0)
    band = None
    for name, low, high in LAG_BANDS:
        cond = F.lit(True)
        if low is not None:
            cond = cond & (F.col("_lag") >= low)
        if high is not None:
            cond = cond & (F.col("_lag") < high)
        band = F.when(cond, F.lit(name)) if band is None else band.when(cond, F.lit(name))
    rows = transfers.select(lag.alias("_lag")).where(F.col("_lag").isNotNull())
    return rows.groupBy(band.alias("band")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("_lag").alias("min_lag_s"), F.max("_lag").alias("max_lag_s"))


def reviewer_balance(assigned: DataFrame, roster: DataFrame) -> DataFrame:
    """Alerts per reviewer name pair against an even draw over roster documents.

    `roster` holds one row per document (`first`, `last`, N/A for missing names); a pair
    stored twice expects twice the share. `z_score` is the deviation in binomial standard
    deviations; reviewers with no alert appear with 0.
    """
    documents = roster.groupBy("first", "last").agg(F.count(F.lit(1)).alias("documents"))
    size = roster.select(F.count(F.lit(1))).scalar()
    counts = assigned.groupBy(F.col("agent_first").alias("first"),
                              F.col("agent_last").alias("last")).agg(
        F.count(F.lit(1)).alias("alerts"))
    total = counts.select(F.coalesce(F.sum("alerts"), F.lit(0))).scalar()
    joined = documents.join(counts, ["first", "last"], "left")
    share = F.col("documents") / size
    expected = total * share
    spread = F.sqrt(total * share * (F.lit(1) - share))
    return joined.select(
        F.col("first").alias("agent_first"), F.col("last").alias("agent_last"), "documents",
        F.coalesce(F.col("alerts"), F.lit(0)).alias("alerts"),
        expected.alias("expected"),
        F.when(spread > 0, (F.coalesce(F.col("alerts"), F.lit(0)) - expected) / spread)
        .alias("z_score"))
