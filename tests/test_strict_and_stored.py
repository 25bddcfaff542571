"""Strict message decoding, exact archive names, and an alert table that outlives failed writes."""

from __future__ import annotations

import math
import os
import tempfile

import pytest
from landed_tables import data_dir
from pyspark.sql import functions as F
from wirewatch.operators.messages import decode, encode
from wirewatch.plans import messages, reports, runs, screening
from wirewatch.schemas import ALERT_SCHEMA
from wirewatch.operators.alerts import ranked_rows
from wirewatch.sinks.alert_table import AlertTable
from wirewatch.streaming import sources

# Broken on purpose: none is exactly one JSON object.
NOT_ONE_OBJECT = ['{"id":"a"}]', '{"id":"a"}] junk', "{'id':'a'}", '{"id":"a"}}', '{"id":"a"}{}', '[{}]', "", "null"]


def decoded(spark, payloads):
    rows = spark.createDataFrame([(p.encode(), i) for i, p in enumerate(payloads)], "value binary, offset long")
    return decode(rows.withColumns({"partition": F.lit(0), "timestamp": F.current_timestamp()})).orderBy(
        "src_offset").collect()


def test_only_single_objects_decode(spark):
    assert not any(r.is_object or r.id for r in decoded(spark, NOT_ONE_OBJECT))
    assert [r.is_object for r in decoded(spark, ["{}", ' {"id":"a","x":NaN} '])] == [True, True]


def test_amounts_by_json_type(spark):
    rows = decoded(spark, ['{"amount_usd":"Infinity","x":NaN}', '{"amount_usd":1e999,"x":NaN}',
                           '{"amount_usd":"NaN"}', '{"amount_usd":"12"}', '{"amount_usd":12}'])
    amounts = [r.amount_usd for r in rows]
    assert amounts[0] is None and amounts[1] == math.inf and math.isnan(amounts[2]) and amounts[4] == 12


def test_infinite_amounts_survive_publishing(spark):
    some = spark.read.parquet(f"{data_dir('sf0.001')}/transfers.parquet").limit(2)
    sent = encode(some.withColumn("amount_usd", F.lit(-math.inf))).collect()
    assert [r.amount_usd for r in decoded(spark, [bytes(r.value).decode() for r in sent])] == [-math.inf] * 2


@pytest.mark.parametrize("fails", ["first", "later"])
def test_a_failed_write_leaves_the_alert_table_as_it_was(spark, fails):
    stored = reports.tables.alerts(spark, data_dir("sf0.001"))
    table = AlertTable(spark, tempfile.mkdtemp(prefix="alerts-"))
    if fails == "later":
        table.create(stored)
    before = table.read().count()
    broken = spark.range(1).select(
        *[F.raise_error(F.lit("disk full")).cast(f.dataType).alias(f.name) for f in ALERT_SCHEMA.fields])
    with pytest.raises(Exception, match="disk full"):
        table.write(0, ranked_rows(broken, None, 1)) if fails == "later" else table.create(broken)
    assert table.read().count() == before
    table.create(stored)
    assert table.read().count() == stored.count()


def test_normalising_needs_no_watchlist(spark):
    root = tempfile.mkdtemp(prefix="only-transfers-")
    spark.read.parquet(f"{data_dir('sf0.001')}/transfers.parquet").write.parquet(f"{root}/transfers.parquet")
    for job in (screening.normalize_countries, screening.normalize_timestamps,
                reports.amount_quantiles_approx, reports.clock_fallback_report):
        assert job(spark, root).count() > 0


def test_topic_service_passes_its_settings(spark, monkeypatch):
    """The topic is replaced by captured messages: no broker runs here."""
    asked = {}

    def captured(spark, brokers, topic, starting, max_per_trigger):
        asked.update(brokers=brokers, topic=topic, starting=starting, bound=max_per_trigger)
        return sources.message_file_stream(spark, f"{data_dir('sf0.001')}/transfer_messages.parquet")

    monkeypatch.setattr(sources, "topic_stream", captured)
    output = tempfile.mkdtemp(prefix="service-")
    query = runs.screen_topic(spark, "broker:9092", "transfers", data_dir("sf0.001"), output)
    query.processAllAvailable()
    query.stop()
    assert asked == {"brokers": "broker:9092", "topic": "transfers", "starting": "latest", "bound": 1_000_000}
    assert AlertTable(spark, f"{output}/alerts").read().count() > 0
