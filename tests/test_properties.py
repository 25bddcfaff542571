"""Laws the jobs must keep, checked on the generated tables."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from landed_tables import data_dir
from wirewatch.operators import alerts as alert_ops
from wirewatch.operators import reports as report_ops
from wirewatch.operators.screening import suspicious
from wirewatch.plans import messages, reports, screening
from wirewatch.plans.common import roster, screened_transfers
from wirewatch.sources import tables


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_branches_partition_the_input(spark, scale):
    root = data_dir(scale)
    total = tables.transfers(spark, root).count()
    flagged = screening.route_suspicious(spark, root).count()
    passed = screening.route_cleared(spark, root).count()
    assert flagged + passed == total
    flags = screening.screen_transactions(spark, root)
    assert flags.where(F.col("is_suspicious").isNull()).count() == 0


def test_agent_draws_are_near_uniform(spark):
    root = data_dir("sf0.01")
    rows = alert_ops.backfill_ids(suspicious(screened_transfers(spark, root)))
    dim = roster(spark, root)
    assigned = alert_ops.assign_agents(rows, dim)
    n = assigned.count()
    assert n == rows.count()
    docs = tables.read_table(spark, root, "agents").select(
        F.coalesce("first", F.lit("N/A")).alias("f"), F.coalesce("last", F.lit("N/A")).alias("l"))
    weight = {}
    for r in docs.collect():
        weight[(r.f, r.l)] = weight.get((r.f, r.l), 0) + 1
    counts = {(r.agent_first, r.agent_last): r["count"]
              for r in assigned.groupBy("agent_first", "agent_last").count().collect()}
    assert set(counts) <= set(weight)
    for pair, w in weight.items():
        p = w / dim.rows
        sigma = math.sqrt(n * p * (1 - p))
        assert abs(counts.get(pair, 0) - n * p) <= 5 * sigma, pair


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_fresh_ids_collide_with_nothing(spark, scale):
    root = data_dir(scale)
    ids = screening.backfill_ids(spark, root)
    fresh = ids.where(F.col("id").isNull() | (F.col("id") == ""))
    assert fresh.select("alert_id").distinct().count() == fresh.count()
    known = tables.transfers(spark, root).select("id").union(tables.alerts(spark, root).select("id"))
    assert fresh.join(known, fresh["alert_id"] == known["id"], "left_semi").count() == 0


def test_upsert_batch_by_batch_equals_all_at_once(spark):
    root = data_dir("sf0.001")
    stored = tables.alerts(spark, root)
    new = screening._alerts(spark, root)
    cut = new.select(F.percentile_approx("batch_id", 0.5)).first()[0]
    at_once = alert_ops.upsert(stored, new)
    stepwise = alert_ops.upsert(alert_ops.upsert(stored, new.where(F.col("batch_id") <= cut)),
                                new.where(F.col("batch_id") > cut))
    assert sorted(at_once.collect()) == sorted(stepwise.collect())
    twice = alert_ops.upsert(at_once, new)
    assert sorted(twice.collect()) == sorted(at_once.collect())


def test_result_does_not_depend_on_partitioning(spark):
    root = data_dir("sf0.01")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    for parts in ("3", "17"):
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        results.append(sorted(reports.screening_daily_summary(spark, root).collect()))
        results.append(sorted(screening.alerts_upsert(spark, root).collect()))
    spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[2] and results[1] == results[3]


def test_distinct_accounts_within_five_percent(spark):
    root = data_dir("sf0.01")
    approx = {r.day: r for r in reports.distinct_creditor_accounts_approx(spark, root).collect()}
    exact = tables.transfers(spark, root).groupBy(F.to_date("ingest_ts").alias("day")).agg(
        F.count_distinct("creditor_account").alias("n"), F.count(F.lit(1)).alias("rows"))
    for r in exact.collect():
        assert approx[r.day].rows == r.rows
        assert abs(approx[r.day].distinct_accounts - r.n) <= 0.05 * r.n


def test_quantile_ranks_within_one_percent(spark):
    root = data_dir("sf0.01")
    got = {r.creditor_country: r for r in reports.amount_quantiles_approx(spark, root).collect()}
    rows = screened_transfers(spark, root).where(
        F.col("amount_usd").isNotNull() & ~F.isnan("amount_usd")).select(
        "creditor_country", "amount_usd").collect()
    groups = {}
    for r in rows:
        groups.setdefault(r.creditor_country, []).append(r.amount_usd)
    for country, values in groups.items():
        values.sort()
        n = len(values)
        assert got[country].rows == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            value = got[country][col]
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks and min(abs(r - target) for r in ranks) <= max(0.01 * n, 1), (country, q)


def test_published_messages_decode_back(spark):
    root = data_dir("odd")
    from wirewatch.operators import messages as ops
    published = messages.publish_transfers(spark, root)
    assert published.where(F.col("key").isNotNull()).count() == 0
    framed = published.select("key", "value", F.lit("t").alias("topic"),
                              F.lit(0).alias("partition"),
                              F.monotonically_increasing_id().alias("offset"),
                              F.current_timestamp().alias("timestamp"),
                              F.lit(0).alias("timestampType"))
    fields = ["id", "datetime", "creditor_name", "creditor_account", "creditor_country",
              "debtor_name", "debtor_account", "debtor_country", "amount_usd"]
    back = ops.decode(framed).select(*fields)
    original = tables.transfers(spark, root).select(*fields)
    assert back.exceptAll(original).count() == 0 and original.exceptAll(back).count() == 0


def test_decode_laws(spark):
    root = data_dir("odd")
    stats = messages.decode_stats_by_partition(spark, root).collect()
    assert all(r.tombstones + r.unparseable <= r.missing_id for r in stats)
    malformed = messages.decode_malformed(spark, root)
    decoded = messages.decode_transactions(spark, root)
    assert decoded.count() == tables.transfer_messages(spark, root).count()
    nulls = decoded.where(F.coalesce(*[F.col(c).cast("string") for c in (
        "id", "datetime", "creditor_name", "creditor_account", "creditor_country",
        "debtor_name", "debtor_account", "debtor_country", "amount_usd")]).isNull())
    keys = malformed.select(F.col("partition").alias("src_partition"),
                            F.col("offset").alias("src_offset"))
    assert keys.join(nulls, ["src_partition", "src_offset"], "left_anti").count() == 0


def test_report_laws(spark):
    root = data_dir("odd")
    daily = reports.screening_daily_summary(spark, root).collect()
    assert sum(r.rows for r in daily) == tables.transfers(spark, root).count()
    assert all(r.suspicious + r.cleared == r.rows for r in daily)
    by_agent = reports.alerts_by_agent(spark, root).collect()
    assert sum(r.alerts for r in by_agent) == tables.alerts(spark, root).count()
    first = screening.alerts_first_wins(spark, root)
    assert first.agg(F.sum("occurrences")).first()[0] == screening.route_suspicious(
        spark, root).count()


def test_strip_whitespace_handles_unicode_spaces(spark):
    df = spark.createDataFrame([(" KY\t",), (" BS ",), ("KY",)], "c string")
    got = [r[0] for r in df.select(report_ops.strip_whitespace(F.col("c"))).collect()]
    assert got == ["KY", "BS", "KY"]


@pytest.mark.parametrize("scale", ["sf0.001", "odd", "sf0.01"])
def test_feed_after_merge_equals_feed_of_full_merge(spark, scale):
    from wirewatch.operators import feed
    root = data_dir(scale)
    stored = tables.alerts(spark, root)
    new = screening._alerts(spark, root)
    full = feed.latest_alerts(alert_ops.upsert(stored, new)).collect()
    assert screening.screen_transfers_feed(spark, root).collect() == full
    assert feed.latest_after_merge(stored, new, size=7).collect() == feed.latest_alerts(
        alert_ops.upsert(stored, new), 7).collect()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_reviewer_balance_covers_every_alert(spark, scale):
    root = data_dir(scale)
    rows = screening.reviewer_balance(spark, root).collect()
    assert sum(r.alerts for r in rows) == screening.route_suspicious(spark, root).count()
    assert sum(r.documents for r in rows) == tables.read_table(spark, root, "agents").count()
    assert all(abs(r.z_score) <= 5 for r in rows if r.z_score is not None)
