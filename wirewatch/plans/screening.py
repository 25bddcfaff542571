"""Screening jobs: normalise, flag, route, build and merge alerts, serve the feed.

Each job takes a session and the folder holding the tables and returns a DataFrame. The
`*_SQL` constants state in DuckDB SQL what a job returns, for the jobs whose result is
fully fixed; tests run them over the same Parquet tables, registered as views under their
table names. `SCREENED_TRANSFERS` is their shared prefix: every transfers row with
normalised countries, the normalised event time and the flag.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wirewatch.operators import alerts as alert_ops
from wirewatch.operators import feed as feed_ops
from wirewatch.operators import reports as report_ops
from wirewatch.operators.screening import DEFAULT_THRESHOLD, cleared, suspicious
from wirewatch.plans.common import normalized_transfers, prepare, roster, screened_transfers, watchlist
from wirewatch.session import work_root
from wirewatch.sinks.alert_table import AlertTable
from wirewatch.sources import tables
from wirewatch.sources.dimensions import Dimension, roster_names

# White space as str.isspace() defines it, in RE2 syntax.
_WS = (r"[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}"
       r"\x{202f}\x{205f}\x{3000}]+")

_MONTH = "(1[0-2]|0?[1-9])"
_DAY = "(3[01]|[12][0-9]|0[1-9]|[1-9]| [1-9])"
_HOUR = "(2[0-3]|[01]?[0-9])"
_MINUTE = _SECOND = "([0-5]?[0-9])"
_DASHED = f"([0-9]{{4}})-{_MONTH}-{_DAY}{_WS}{_HOUR}:{_MINUTE}:{_SECOND}"
_SLASHED = f"{_DAY}/{_MONTH}/([0-9]{{4}}){_WS}{_HOUR}:{_MINUTE}"
_COMPACT = f"([0-9]{{4}}){_MONTH}{_DAY}[Tt]{_HOUR}{_MINUTE}{_SECOND}[Zz]"


def _fields(pattern: str, order: list[int]) -> str:
    """y-m-d h:m:s text from regex groups (given in y, m, d, h, mi, s order), padded."""
    parts = []
    for n, group in enumerate(order):
        if group == 0:
            parts.append("'00'")
        else:
            width = 4 if n == 0 else 2
            parts.append(f"lpad(trim(regexp_extract(datetime, '^{pattern}$', {group})), {width}, '0')")
    y, m, d, h, mi, s = parts
    return f"{y} || '-' || {m} || '-' || {d} || ' ' || {h} || ':' || {mi} || ':' || {s}"


def _parse(text: str) -> str:
    return f"try_strptime({text}, '%Y-%m-%d %H:%M:%S')"


PARSED_EVENT_TIME = f"""CASE
    WHEN regexp_full_match(datetime, '{_DASHED}')
      THEN {_parse(_fields(_DASHED, [1, 2, 3, 4, 5, 6]))}
    WHEN regexp_full_match(datetime, '{_SLASHED}')
      THEN {_parse(_fields(_SLASHED, [3, 2, 1, 4, 5, 0]))}
    WHEN regexp_full_match(datetime, '{_COMPACT}')
      THEN {_parse(_fields(_COMPACT, [1, 2, 3, 4, 5, 6]))}
  END"""

SCREENED_TRANSFERS = f"""
WITH codes AS (
  SELECT DISTINCT upper(coalesce(code, '')) AS code FROM watchlist
), parsed AS (
  SELECT t.*,
         upper(coalesce(t.creditor_country, '')) AS cc_norm,
         upper(coalesce(t.debtor_country, '')) AS dc_norm,
         CAST(t.ingest_ts AT TIME ZONE 'UTC' AS TIMESTAMP) AS ingest_utc,
         {PARSED_EVENT_TIME} AS event_ts
  FROM transfers t
), screened AS (
  SELECT p.*,
         event_ts IS NULL OR year(event_ts) < 1 AS is_fallback,
         CASE WHEN event_ts IS NULL OR year(event_ts) < 1
              THEN strftime(date_trunc('second', ingest_utc), '%Y-%m-%d %H:%M:%S')
              ELSE strftime(event_ts, '%Y-%m-%d %H:%M:%S') END AS datetime_norm,
         c.code IS NOT NULL AS on_watchlist,
         (amount_usd IS NOT NULL AND NOT isnan(amount_usd) AND amount_usd > 100000.0
          AND c.code IS NOT NULL) AS is_suspicious
  FROM parsed p LEFT JOIN codes c ON p.cc_norm = c.code
)
"""

NORMALIZED_COUNTRIES_SQL = SCREENED_TRANSFERS + """
SELECT src_partition, src_offset, cc_norm AS creditor_country, dc_norm AS debtor_country
FROM screened
"""

NORMALIZED_TIMESTAMPS_SQL = SCREENED_TRANSFERS + """
SELECT src_partition, src_offset, datetime, datetime_norm, is_fallback FROM screened
"""

SCREEN_FLAGS_SQL = SCREENED_TRANSFERS + """
SELECT src_partition, src_offset, is_suspicious FROM screened
"""

WATCHLIST_MATCH_SQL = SCREENED_TRANSFERS + """
SELECT src_partition, src_offset, cc_norm AS creditor_country, on_watchlist FROM screened
"""

_ROUTED = """
SELECT id, datetime, creditor_name, creditor_account, cc_norm AS creditor_country,
       debtor_name, debtor_account, dc_norm AS debtor_country, amount_usd, datetime_norm,
       batch_id, src_partition, src_offset, ingest_ts
FROM screened
"""

SUSPICIOUS_ROWS_SQL = SCREENED_TRANSFERS + _ROUTED + "WHERE is_suspicious\n"

CLEARED_ROWS_SQL = SCREENED_TRANSFERS + _ROUTED + "WHERE NOT is_suspicious\n"

DISTINCT_WATCHLIST_SQL = "SELECT DISTINCT upper(coalesce(code, '')) AS code FROM watchlist"

WATCHLIST_ROWS_SQL = "SELECT code FROM watchlist"

ROSTER_NAMES_SQL = """
SELECT coalesce("first", 'N/A') AS "first", coalesce("last", 'N/A') AS "last",
       count(*) OVER () AS roster_size
FROM agents
"""

_FEED = """
SELECT CAST(row_number() OVER (ORDER BY ts_utc DESC NULLS LAST, id) AS INTEGER) AS rank, *
FROM alerts
ORDER BY ts_utc DESC NULLS LAST, id
LIMIT 100
"""

LATEST_ALERTS_SQL = _FEED

ALERT_REPORT_SQL = f"""
WITH feed AS ({_FEED})
SELECT rank, id,
       coalesce(strftime(ts_utc AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S'), '') AS ts,
       coalesce(datetime_norm, '') AS datetime_norm,
       coalesce(creditor_name, '') AS creditor,
       coalesce(creditor_account, '') AS account,
       coalesce(creditor_country, '') AS country,
       coalesce(debtor_name, '') || ' (' || coalesce(debtor_country, '') || ')' AS debtor,
       coalesce(CAST(amount_usd AS VARCHAR), '') AS amount,
       coalesce(agent_first, '') || ' ' || coalesce(agent_last, '') AS agent
FROM feed
"""

ROUTED_COLUMNS = [
    "id", "datetime", "creditor_name", "creditor_account", "creditor_country",
    "debtor_name", "debtor_account", "debtor_country", "amount_usd", "datetime_norm",
    "batch_id", "src_partition", "src_offset", "ingest_ts",
]


def normalize_countries(spark: SparkSession, root: str) -> DataFrame:
    """Both country codes of every transfer, upper-cased, null as ''."""
    return normalized_transfers(spark, root).select(
        "src_partition", "src_offset", "creditor_country", "debtor_country")


def normalize_timestamps(spark: SparkSession, root: str) -> DataFrame:
    """Every event time read under the accepted layouts, or the clock with a flag."""
    return normalized_transfers(spark, root).select(
        "src_partition", "src_offset", "datetime", "datetime_norm", "is_fallback")


def screen_transactions(spark: SparkSession, root: str,
                        threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """The suspicious flag of every transfer."""
    return screened_transfers(spark, root, threshold).select(
        "src_partition", "src_offset", "is_suspicious")


def watchlist_match(spark: SparkSession, root: str) -> DataFrame:
    """Whether each transfer's normalised creditor country is watchlisted."""
    return screened_transfers(spark, root).select(
        "src_partition", "src_offset", "creditor_country", "on_watchlist")


def route_suspicious(spark: SparkSession, root: str) -> DataFrame:
    """The branch that becomes alerts."""
    return suspicious(screened_transfers(spark, root)).select(*ROUTED_COLUMNS)


def route_cleared(spark: SparkSession, root: str) -> DataFrame:
    """The branch that goes to the archive."""
    return cleared(screened_transfers(spark, root)).select(*ROUTED_COLUMNS)


def backfill_ids(spark: SparkSession, root: str) -> DataFrame:
    """Suspicious rows with the alert id each will be stored under."""
    rows = alert_ops.backfill_ids(suspicious(screened_transfers(spark, root)))
    return rows.select("src_partition", "src_offset", "id", "alert_id")


def _alerts(spark: SparkSession, root: str, with_agents: bool = True,
            roster_dim: Dimension | None = None) -> DataFrame:
    rows = suspicious(screened_transfers(spark, root))
    if with_agents and roster_dim is None:
        roster_dim = roster(spark, root)
    return alert_ops.build_alerts(rows, roster_dim if with_agents else None)


def build_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Suspicious transfers shaped as alert records, with their source position."""
    return _alerts(spark, root).drop("batch_id")


def assign_agents(spark: SparkSession, root: str) -> DataFrame:
    """The reviewer drawn for each suspicious transfer."""
    return _alerts(spark, root).select(
        "src_partition", "src_offset", "agent_first", "agent_last")


def assign_agents_fallback(spark: SparkSession, root: str) -> DataFrame:
    """Reviewer assignment against an empty roster: every name is 'N/A'."""
    empty = roster_names(tables.read_table(spark, root, "agents").where(F.lit(False)))
    empty_dim = Dimension(empty.select(F.lit(0).alias("agent_idx"), "first", "last"), 0)
    return _alerts(spark, root, roster_dim=empty_dim).select(
        "src_partition", "src_offset", "agent_first", "agent_last")


AGENT_FALLBACK_SQL = SCREENED_TRANSFERS + """
SELECT src_partition, src_offset, 'N/A' AS agent_first, 'N/A' AS agent_last
FROM screened WHERE is_suspicious
"""


def reviewer_balance(spark: SparkSession, root: str) -> DataFrame:
    """How evenly this run's alerts spread over the reviewer roster."""
    names = roster_names(tables.read_table(spark, root, "agents"))
    return report_ops.reviewer_balance(_alerts(spark, root), names)


def alerts_first_wins(spark: SparkSession, root: str) -> DataFrame:
    """Alerts collapsed by id: first payload, first and last clock, occurrences."""
    return alert_ops.first_wins(_alerts(spark, root, with_agents=False))


def alerts_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Merge this run's alerts into the stored table in one commit; the table read back."""
    table = AlertTable(spark, work_root(spark, "alerts"))
    table.create(tables.alerts(spark, root))
    table.write(0, alert_ops.ranked_rows(_alerts(spark, root), alert_ops.arrival(), 1))
    return table.read()


def roster_scan(spark: SparkSession, root: str) -> DataFrame:
    """Reviewer name pairs with the roster size on every row."""
    prepare(spark)
    documents = tables.read_table(spark, root, "agents")
    size = documents.select(F.count(F.lit(1))).scalar()
    return roster_names(documents).select("first", "last", size.alias("roster_size"))


def watchlist_scan(spark: SparkSession, root: str) -> DataFrame:
    """The stored watchlist codes, unchanged."""
    prepare(spark)
    return tables.read_table(spark, root, "watchlist").select("code")


def load_watchlist(spark: SparkSession, root: str) -> DataFrame:
    """The normalised, distinct watchlist snapshot a run screens against."""
    prepare(spark)
    return watchlist(spark, root).df


def latest_alerts(spark: SparkSession, root: str,
                  size: int = feed_ops.DEFAULT_FEED_SIZE) -> DataFrame:
    """The feed: the 100 (`size`) most recently touched stored alerts, ranked."""
    prepare(spark)
    return feed_ops.latest_alerts(tables.alerts(spark, root), size)


def alert_report(spark: SparkSession, root: str,
                 size: int = feed_ops.DEFAULT_FEED_SIZE) -> DataFrame:
    """The feed's alerts as display strings."""
    prepare(spark)
    return feed_ops.alert_report(feed_ops.latest_alerts(tables.alerts(spark, root), size))


def screen_transfers_feed(spark: SparkSession, root: str,
                          size: int = feed_ops.DEFAULT_FEED_SIZE) -> DataFrame:
    """Which are the 100 latest suspicious transfers, and who reviews each?

    Screens every landed transfer and returns the feed of the stored table merged with the
    new alerts, without writing anything. Only the ids that can reach the feed are merged.
    """
    return feed_ops.latest_after_merge(tables.alerts(spark, root), _alerts(spark, root), size)
