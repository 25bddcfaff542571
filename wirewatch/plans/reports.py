"""Report jobs over landed transfers and the stored alert table.

Each job takes a session and the tables' folder. The `*_SQL` constants state in DuckDB
SQL what the exact reports return; tests compare the jobs with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wirewatch.functions.ids import usable_id
from wirewatch.operators import reports as ops
from wirewatch.operators.screening import DEFAULT_THRESHOLD, screen_transfers, suspicious
from wirewatch.plans.common import normalized_transfers, prepare, screened_transfers, watchlist
from wirewatch.plans.screening import SCREENED_TRANSFERS
from wirewatch.sources import tables


def screening_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day: rows, suspicious, cleared, clock fallbacks, suspicious value."""
    return ops.daily_summary(screened_transfers(spark, root))


SCREENING_DAILY_SUMMARY_SQL = SCREENED_TRANSFERS + """
SELECT CAST(ingest_utc AS DATE) AS day, count(*) AS rows,
       count(*) FILTER (WHERE is_suspicious) AS suspicious,
       count(*) FILTER (WHERE NOT is_suspicious) AS cleared,
       count(*) FILTER (WHERE is_fallback) AS fallbacks,
       sum(amount_usd) FILTER (WHERE is_suspicious) AS suspicious_amount_usd
FROM screened GROUP BY 1
"""


def batch_throughput(spark: SparkSession, root: str) -> DataFrame:
    """Per arrival slot: rows, split, source partitions, archive objects, time bounds."""
    return ops.batch_throughput(screened_transfers(spark, root))


BATCH_THROUGHPUT_SQL = SCREENED_TRANSFERS + """
, per_partition AS (
  SELECT batch_id, src_partition, count(*) AS rows,
         count(*) FILTER (WHERE is_suspicious) AS suspicious,
         count(*) FILTER (WHERE NOT is_suspicious) AS cleared,
         min(ingest_ts) AS first_ingest_ts, max(ingest_ts) AS last_ingest_ts
  FROM screened GROUP BY 1, 2
)
SELECT batch_id, sum(rows) AS rows, sum(suspicious) AS suspicious, sum(cleared) AS cleared,
       count(*) AS partitions, CAST(sum(ceil(cleared / 20)) AS BIGINT) AS archive_objects,
       min(first_ingest_ts) AS first_ingest_ts, max(last_ingest_ts) AS last_ingest_ts
FROM per_partition GROUP BY 1
"""


def alerts_by_agent(spark: SparkSession, root: str) -> DataFrame:
    """Workload per reviewer in the stored alert table."""
    prepare(spark)
    return ops.alerts_by_agent(tables.alerts(spark, root))


ALERTS_BY_AGENT_SQL = """
SELECT agent_first, agent_last, count(*) AS alerts,
       CAST(sum(amount_usd) AS DECIMAL(28, 2)) AS amount_usd, max(ts_utc) AS latest_ts_utc
FROM alerts GROUP BY 1, 2
"""


def agent_daily_workload(spark: SparkSession, root: str) -> DataFrame:
    """Alerts last touched per reviewer and UTC day."""
    prepare(spark)
    return ops.agent_daily_workload(tables.alerts(spark, root))


AGENT_DAILY_WORKLOAD_SQL = """
SELECT agent_first, agent_last, CAST(ts_utc AT TIME ZONE 'UTC' AS DATE) AS day,
       count(*) AS alerts
FROM alerts GROUP BY 1, 2, 3
"""


def alerts_by_creditor_country(spark: SparkSession, root: str) -> DataFrame:
    """Suspicious transfers per UTC day and normalised creditor country."""
    return ops.alerts_by_creditor_country(screened_transfers(spark, root))


ALERTS_BY_CREDITOR_COUNTRY_SQL = SCREENED_TRANSFERS + """
SELECT CAST(ingest_utc AS DATE) AS day, cc_norm AS creditor_country, count(*) AS suspicious,
       sum(amount_usd) AS amount_usd,
       count(DISTINCT id) FILTER (WHERE id IS NOT NULL AND id <> '') AS distinct_ids
FROM screened WHERE is_suspicious GROUP BY 1, 2
"""


def top_creditor_accounts(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The 20 (`k`) creditor accounts receiving the most suspicious value."""
    return ops.top_creditor_accounts(screened_transfers(spark, root), k)


TOP_CREDITOR_ACCOUNTS_SQL = SCREENED_TRANSFERS + """
, grouped AS (
  SELECT creditor_account, count(*) AS suspicious_count, sum(amount_usd) AS suspicious_amount_usd
  FROM screened WHERE is_suspicious AND creditor_account IS NOT NULL GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY suspicious_amount_usd DESC, creditor_account) AS INTEGER)
         AS rank, *
FROM grouped ORDER BY suspicious_amount_usd DESC, creditor_account LIMIT 20
"""


def country_pair_exposure(spark: SparkSession, root: str) -> DataFrame:
    """Suspicious value between each debtor and creditor country, with its share."""
    return ops.country_pair_exposure(screened_transfers(spark, root))


COUNTRY_PAIR_EXPOSURE_SQL = SCREENED_TRANSFERS + """
, grouped AS (
  SELECT dc_norm AS debtor_country, cc_norm AS creditor_country, count(*) AS suspicious,
         sum(amount_usd) AS amount_usd
  FROM screened WHERE is_suspicious GROUP BY 1, 2
)
SELECT *, amount_usd / sum(amount_usd) OVER () AS share FROM grouped
"""


def creditor_concentration(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ten (`k`) creditor accounts receiving the most transfers, with their share."""
    prepare(spark)
    return ops.creditor_concentration(tables.transfers(spark, root), k)


CREDITOR_CONCENTRATION_SQL = """
WITH grouped AS (
  SELECT creditor_account, count(*) AS rows,
         sum(CASE WHEN NOT isnan(amount_usd) THEN amount_usd END) AS amount_usd
  FROM transfers GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY rows DESC, creditor_account NULLS LAST) AS INTEGER) AS rank,
       creditor_account, rows, rows / (SELECT count(*) FROM transfers) AS share, amount_usd
FROM grouped ORDER BY rows DESC, creditor_account NULLS LAST LIMIT 10
"""


def watchlist_hits(spark: SparkSession, root: str) -> DataFrame:
    """Per normalised watchlist code: transfers to it and how many were suspicious."""
    prepare(spark)
    codes = watchlist(spark, root)
    screened = screen_transfers(tables.transfers(spark, root), codes)
    return ops.watchlist_hits(screened, codes)


WATCHLIST_HITS_SQL = SCREENED_TRANSFERS + """
SELECT c.code, count(s.cc_norm) AS transfers,
       count(*) FILTER (WHERE s.is_suspicious) AS suspicious,
       sum(s.amount_usd) FILTER (WHERE s.is_suspicious) AS suspicious_amount_usd
FROM codes c LEFT JOIN screened s ON s.cc_norm = c.code
GROUP BY 1
"""


def watchlist_exposure_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day and watchlist code: transfers, suspicious count and value."""
    prepare(spark)
    codes = watchlist(spark, root)
    screened = screen_transfers(tables.transfers(spark, root), codes)
    return ops.watchlist_exposure_by_day(screened, codes)


WATCHLIST_EXPOSURE_BY_DAY_SQL = SCREENED_TRANSFERS + """
, per_day AS (
  SELECT CAST(ingest_utc AS DATE) AS day, cc_norm, count(*) AS transfers,
         count(*) FILTER (WHERE is_suspicious) AS suspicious,
         sum(amount_usd) FILTER (WHERE is_suspicious) AS suspicious_amount_usd
  FROM screened WHERE on_watchlist GROUP BY 1, 2
)
SELECT p.day, c.code, coalesce(p.transfers, 0) AS transfers,
       coalesce(p.suspicious, 0) AS suspicious, p.suspicious_amount_usd
FROM codes c LEFT JOIN per_day p ON p.cc_norm = c.code
"""


def unmatched_country_variants(spark: SparkSession, root: str) -> DataFrame:
    """Large cleared transfers that match the watchlist once white space is removed."""
    prepare(spark)
    codes = watchlist(spark, root)
    raw = tables.transfers(spark, root).withColumn("raw_creditor_country", F.col("creditor_country"))
    screened = screen_transfers(raw, codes)
    return ops.unmatched_country_variants(
        screened, "raw_creditor_country", codes, DEFAULT_THRESHOLD)


UNMATCHED_COUNTRY_VARIANTS_SQL = SCREENED_TRANSFERS.replace(
    "SELECT t.*,", "SELECT t.*, t.creditor_country AS raw_cc,", 1) + r"""
SELECT raw_cc AS creditor_country, count(*) AS rows, sum(amount_usd) AS amount_usd
FROM screened
WHERE amount_usd IS NOT NULL AND CAST(amount_usd AS VARCHAR) <> 'nan' AND amount_usd > 100000.0
  AND NOT is_suspicious
  AND upper(coalesce(regexp_replace(raw_cc,
        '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$',
        '', 'g'), '')) IN (SELECT code FROM codes)
GROUP BY 1
"""


def distinct_creditor_accounts_approx(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct creditor accounts per UTC day, with the exact row count."""
    prepare(spark)
    return ops.distinct_accounts_per_day(tables.transfers(spark, root))


def amount_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, p90 and p99 amount per normalised creditor country."""
    return ops.amount_quantiles(normalized_transfers(spark, root))


def alert_id_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Alert ids (stored, or about to be) that differ only in letter case."""
    rows = suspicious(screened_transfers(spark, root)).where(usable_id(F.col("id")))
    return ops.alert_id_collisions(tables.alerts(spark, root), rows)


ALERT_ID_COLLISIONS_SQL = SCREENED_TRANSFERS + """
, ids AS (
  SELECT id FROM alerts
  UNION
  SELECT id FROM screened WHERE is_suspicious AND id IS NOT NULL AND id <> ''
)
SELECT lower(id) AS id_folded, count(*) AS variants, list_sort(list(id)) AS ids
FROM ids GROUP BY 1 HAVING count(*) >= 2
"""


def repeated_transfer_ids(spark: SparkSession, root: str) -> DataFrame:
    """Ids used at more than one source position, and how many payloads they carry."""
    prepare(spark)
    return ops.repeated_transfer_ids(tables.transfers(spark, root))


REPEATED_TRANSFER_IDS_SQL = """
SELECT id, count(DISTINCT (src_partition, src_offset)) AS positions,
       count(DISTINCT (datetime, creditor_name, creditor_account, creditor_country,
                       debtor_name, debtor_account, debtor_country, amount_usd)) AS payloads,
       min(ingest_ts) AS first_ingest_ts, max(ingest_ts) AS last_ingest_ts
FROM transfers WHERE id IS NOT NULL AND id <> ''
GROUP BY id HAVING count(DISTINCT (src_partition, src_offset)) >= 2
"""


def clock_fallback_report(spark: SparkSession, root: str) -> DataFrame:
    """Unreadable event-time values, with how often they occur."""
    return ops.clock_fallbacks(normalized_transfers(spark, root))


CLOCK_FALLBACK_REPORT_SQL = SCREENED_TRANSFERS + """
SELECT datetime, count(*) AS rows, min(ingest_ts) AS first_ingest_ts,
       max(ingest_ts) AS last_ingest_ts
FROM screened WHERE is_fallback GROUP BY 1
"""


def arrival_lag_profile(spark: SparkSession, root: str) -> DataFrame:
    """Rows per band of lateness between stated event time and arrival."""
    prepare(spark)
    return ops.arrival_lag(tables.transfers(spark, root))


ARRIVAL_LAG_PROFILE_SQL = SCREENED_TRANSFERS + """
, lags AS (
  SELECT (epoch_us(ingest_utc) - epoch_us(event_ts)) / 1000000.0 AS lag
  FROM screened WHERE NOT is_fallback
)
SELECT CASE WHEN lag < -60 THEN 'ahead' WHEN lag < 60 THEN 'on_time'
            WHEN lag < 3600 THEN 'minutes' WHEN lag < 86400 THEN 'hours' ELSE 'days' END AS band,
       count(*) AS rows, min(lag) AS min_lag_s, max(lag) AS max_lag_s
FROM lags GROUP BY 1
"""
