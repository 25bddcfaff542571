"""The live feed: the most recently touched alerts, and their display form."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wirewatch.functions.money import money_text
from wirewatch.operators.alerts import arrival, first_per_id, merge_ranked, ranked_rows
from wirewatch.schemas import ALERT_COLUMNS

DEFAULT_FEED_SIZE = 100


def feed_order() -> list:
    """Latest touch first (nulls last), ties broken by id in code-point order."""
    return [F.col("ts_utc").desc_nulls_last(), F.col("id").asc()]


def latest_alerts(alerts: DataFrame, size: int = DEFAULT_FEED_SIZE) -> DataFrame:
    """The `size` most recently touched alerts with their rank, 1 first.

    `orderBy(...).limit(size)` plans as a per-task top-k followed by one merge of at most
    `size` rows per task; the rank window then runs over those `size` rows only.
    """
    top = alerts.select(*ALERT_COLUMNS).orderBy(*feed_order()).limit(size)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*feed_order())))
    return ranked.select("rank", *ALERT_COLUMNS)


def latest_after_merge(stored: DataFrame, new_alerts: DataFrame,
                       size: int = DEFAULT_FEED_SIZE) -> DataFrame:
    """The feed of `upsert(stored, new_alerts)` without merging the whole table.

    After a merge an id's key is the larger of its stored and new clocks, so an id in the
    merged feed is either in the stored table's top `size` or among the top `size` ids of
    the new alerts alone. Only those candidates (at most 2 x `size` ids, a bound set by the
    two limits, so they are broadcast) are merged. New alerts are collapsed per id once and
    both the top list and the merge read that result, so the facts are scanned once.
    """
    new_first = first_per_id(ranked_rows(new_alerts, arrival(), 1))
    stored_top = stored.select("id", "ts_utc").orderBy(*feed_order()).limit(size)
    new_top = new_first.select("id", "ts_utc").orderBy(*feed_order()).limit(size)
    candidates = F.broadcast(stored_top.select("id").union(new_top.select("id")).distinct())
    rows = ranked_rows(stored, None, 0).join(candidates, "id", "left_semi").unionByName(
        new_first.join(candidates, "id", "left_semi").select("id", "ts_utc", "_row", "_arrival"))
    return latest_alerts(merge_ranked(rows), size)


def _text(col) -> F.Column:
    return F.coalesce(col, F.lit(""))


def alert_report(feed: DataFrame) -> DataFrame:
    """The eight display strings per alert; a null part prints as ''."""
    return feed.select(
        "rank", "id",
        _text(F.date_format("ts_utc", "yyyy-MM-dd HH:mm:ss")).alias("ts"),
        _text(F.col("datetime_norm")).alias("datetime_norm"),
        _text(F.col("creditor_name")).alias("creditor"),
        _text(F.col("creditor_account")).alias("account"),
        _text(F.col("creditor_country")).alias("country"),
        F.concat(_text(F.col("debtor_name")), F.lit(" ("), _text(F.col("debtor_country")),
                 F.lit(")")).alias("debtor"),
        _text(money_text(F.col("amount_usd"))).alias("amount"),
        F.concat(_text(F.col("agent_first")), F.lit(" "),
                 _text(F.col("agent_last"))).alias("agent"))
