"""Hand-written cases for decoding, normalising, screening and merging.

Transfers here are made up for the tests; each row states one rule.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from wirewatch.functions.timestamps import normalize_event_time
from wirewatch.operators import alerts as alert_ops
from wirewatch.operators import messages as msg
from wirewatch.operators.screening import screen_transfers
from wirewatch.schemas import ALERT_SCHEMA, MESSAGE_SCHEMA, ROSTER_SCHEMA
from wirewatch.sources.dimensions import Dimension, indexed_roster, watchlist_codes

SEED_CODES = ["VG", "KY", "BM", "NL", "CH", "LU", "HK", "JE", "SG", "AE"]
CLOCK = dt.datetime(2024, 1, 2, 12, 0, 0, 900000, tzinfo=dt.timezone.utc)


def _messages(spark, payloads):
    rows = [(None, None if p is None else p.encode("utf-8") if isinstance(p, str) else p,
             "t", 0, i, CLOCK, 0) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def _watchlist(spark, codes):
    raw = spark.createDataFrame([(c,) for c in codes], "code string")
    df = watchlist_codes(raw)
    return Dimension(df, df.count())


def _screen(spark, payloads, codes=SEED_CODES):
    decoded = msg.decode(_messages(spark, payloads)).withColumn("batch_id", F.lit(0).cast("bigint"))
    rows = screen_transfers(decoded.select(*msg.DECODED_COLUMNS, "batch_id"),
                            _watchlist(spark, codes))
    return {r.src_offset: r.is_suspicious for r in rows.collect()}


ROUTING = [
    ('{"creditor_country":"KY","amount_usd":100000.01}', True),
    ('{"creditor_country":"KY","amount_usd":100000}', False),
    ('{"creditor_country":"KY","amount_usd":100000.004}', True),
    ('{"creditor_country":"ky","amount_usd":250000}', True),
    ('{"creditor_country":" KY","amount_usd":250000}', False),
    ('{"creditor_country":"FR","debtor_country":"KY","amount_usd":250000}', False),
    ('{"amount_usd":250000}', False),
    ('{"creditor_country":"KY"}', False),
    ('{"creditor_country":"KY","amount_usd":NaN}', False),
    ('{"creditor_country":"KY","amount_usd":"250000"}', False),
    ('{"creditor_country":"KY","amount_usd":-250000}', False),
    ('{"creditor_country":"KY","amount_usd":250000,"extra":1}', True),
    ('{broken', False),
]


def test_routing_rules(spark):
    flags = _screen(spark, [p for p, _ in ROUTING])
    assert [flags[i] for i in range(len(ROUTING))] == [want for _, want in ROUTING]


def test_empty_code_on_watchlist_flags_missing_country(spark):
    flags = _screen(spark, ['{"amount_usd":250000}', '{"creditor_country":"","amount_usd":3e5}'],
                    SEED_CODES + [""])
    assert flags == {0: True, 1: True}


def test_empty_watchlist_clears_everything(spark):
    flags = _screen(spark, ['{"creditor_country":"KY","amount_usd":250000}'], [])
    assert flags == {0: False}


def test_case_variants_on_watchlist_count_once(spark):
    wl = _watchlist(spark, ["ky", "KY", " KY", None])
    assert sorted(r.code for r in wl.df.collect()) == ["", " KY", "KY"]


TIMES = [
    ("2024-03-05 07:08:09", "2024-03-05 07:08:09"),
    ("05/03/2024 07:08", "2024-03-05 07:08:00"),
    ("20240305T070809Z", "2024-03-05 07:08:09"),
    ("20240305t070809z", "2024-03-05 07:08:09"),
    ("2024-3-5 7:8:9", "2024-03-05 07:08:09"),
    ("5/3/2024 7:8", "2024-03-05 07:08:00"),
    ("2024-03-05   07:08:09", "2024-03-05 07:08:09"),
    ("2024-03-05\t07:08:09", "2024-03-05 07:08:09"),
    ("2024-03-05T07:08:09", None),
    ("2024-03-05 07:08:09.5", None),
    (" 2024-03-05 07:08:09", None),
    ("2024-03-05 07:08:09 ", None),
    ("2024-03-05 07:08:09\n", None),
    ("2024-02-30 00:00:00", None),
    ("03/25/2024 07:08", None),
    ("2024-03-05 24:00:00", None),
    ("2024-03-05 07:08:60", None),
    ("", None),
    (None, None),
    ("202435T789Z", "2024-03-05 07:08:09"),
    ("2024-03- 5 07:08:09", "2024-03-05 07:08:09"),
    (" 5/3/2024 07:08", "2024-03-05 07:08:00"),
    ("202403 5T070809Z", "2024-03-05 07:08:09"),
    ("2024111T101010Z", "2024-11-01 10:10:10"),
    ("2024131T101010Z", "2024-01-31 10:10:10"),
    ("2024311T12345Z", "2024-03-11 12:34:05"),
    ("03/13/2026 10:00", None),
    ("2024-03-\t5 07:08:09", None),
    ("2024-03-  5 07:08:09", None),
    ("2024-03- 05 07:08:09", None),
    ("2024- 3-05 07:08:09", None),
    ("2024-03-05 07: 8:09", None),
    ("2024-003-05 07:08:09", None),
    ("0000-01-01 00:00:00", None),
    ("0001-01-01 00:00:00", "0001-01-01 00:00:00"),
    ("2024-02-29 23:59:59", "2024-02-29 23:59:59"),
]


def test_event_time_layouts(spark):
    df = spark.createDataFrame([(t, CLOCK) for t, _ in TIMES], "raw string, clock timestamp")
    norm, fallback = normalize_event_time(F.col("raw"), F.col("clock"))
    got = df.select(norm.alias("n"), fallback.alias("f")).collect()
    for (raw, want), row in zip(TIMES, got):
        expected = want or "2024-01-02 12:00:00"
        assert (row.n, row.f) == (expected, want is None), raw


def test_decoding_rules(spark):
    # Payloads are made up for the test.
    payloads = [
        '{"id":"a","ID":"b","amount_usd":5,"nested":{"x":[1,2]}}',
        '{"id":12.5,"creditor_name":{"b":[1,2]},"amount_usd":"150000"}',
        '{"id":"n","amount_usd":"NaN"}',
        '{"id":"i","amount_usd":"Infinity"}',
        '{"id":"big","amount_usd":1e400}',
        '[{"id":"a"}]',
        '{"id":"a"} trailing',
        '{"id":"a"}{"id":"b"}',
        '',
        'null',
        None,
        b'{"id":"bad\xff"}',
        '  {"id":"spaced"}  ',
        '{"id":null,"amount_usd":null}',
    ]
    rows = msg.decode(_messages(spark, payloads)).orderBy("src_offset").collect()
    assert (rows[0].id, rows[0].amount_usd) == ("a", 5.0)
    assert (rows[1].id, json.loads(rows[1].creditor_name), rows[1].amount_usd) == (
        "12.5", {"b": [1, 2]}, None)
    assert rows[2].amount_usd != rows[2].amount_usd  # NaN
    assert rows[3].amount_usd is None and rows[3].id == "i"
    assert rows[4].amount_usd == float("inf")
    for i in (5, 6, 7, 8, 9):
        assert not rows[i].is_object and rows[i].id is None, payloads[i]
    assert rows[10].is_tombstone and rows[10].id is None
    assert rows[11].id == "bad�"
    assert rows[12].id == "spaced"
    assert rows[13].is_object and rows[13].id is None
    reasons = {r.offset: r.reason for r in msg.malformed(_messages(spark, payloads)).collect()}
    assert reasons == {5: "unparseable", 6: "unparseable", 7: "unparseable", 8: "unparseable",
                       9: "unparseable", 10: "tombstone"}


def test_flat_payloads_are_parsed_once(spark, monkeypatch):
    monkeypatch.setattr(msg, "is_json_object", lambda text: F.raise_error(F.concat(F.lit("parsed again: "), text)))
    payloads = ['{"id":"a","amount_usd":5}', ' {"amount_usd":NaN,"other":[1]}\n', "{}"]
    rows = msg.decode(_messages(spark, payloads)).orderBy("src_offset").collect()
    assert [(r.is_object, r.id) for r in rows] == [(True, "a"), (True, None), (True, None)]


def test_text_after_an_object_is_noticed(spark):
    payloads = ['{"id":"a"} x', '{"id":"a"}{}', '{"id":"a"},{}', '{"id":"a"}] x', '{"id":"a"}],[{}', '{"id":"a"}}',
                '{"id":"a","other":tru}', '{"id":"a","amount_usd":tru}', '{"id":"}"', '{"id":"a"', '{"id":"}]"}', '{"id":{"b":[]}}']
    rows = msg.decode(_messages(spark, payloads)).orderBy("src_offset").collect()
    assert [r.id for r in rows] == [None] * 10 + ["}]", '{"b":[]}']


def _alert_rows(spark, rows, clock):
    schema = ("batch_id bigint, src_partition int, src_offset bigint, id string, "
              "amount double")
    df = spark.createDataFrame(rows, schema)
    return df.select(
        "batch_id", "src_partition", "src_offset", "id",
        F.lit(clock).cast("timestamp").alias("ts_utc"),
        *[F.lit(None).cast("string").alias(c) for c in (
            "datetime_norm", "creditor_name", "creditor_account", "creditor_country",
            "debtor_name", "debtor_account", "debtor_country")],
        F.col("amount").cast("decimal(18,2)").alias("amount_usd"),
        F.lit("A").alias("agent_first"), F.lit("B").alias("agent_last"))


def test_upsert_keeps_first_payload_and_latest_clock(spark):
    empty = spark.createDataFrame([], ALERT_SCHEMA)
    first = _alert_rows(spark, [(0, 0, 0, "a", 200000.0), (0, 0, 1, "a", 300000.0),
                                (0, 0, 2, "b", 400000.0)], "2024-01-01 12:00:00")
    second = _alert_rows(spark, [(1, 0, 3, "a", 999999.0), (1, 0, 4, "c", 500000.0)],
                         "2024-01-01 12:00:05")
    after_one = alert_ops.upsert(empty, first)
    after_two = alert_ops.upsert(after_one, second)
    got = {r.id: (float(r.amount_usd), r.ts_utc.strftime("%H:%M:%S")) for r in after_two.collect()}
    assert got == {"a": (200000.0, "12:00:05"), "b": (400000.0, "12:00:00"),
                   "c": (500000.0, "12:00:05")}
    once = alert_ops.upsert(empty, first.unionByName(second))
    assert sorted(once.collect()) == sorted(after_two.collect())
    again = alert_ops.upsert(after_two, first.unionByName(second))
    assert sorted(again.collect()) == sorted(after_two.collect())


def test_roster_fallbacks(spark):
    docs = spark.createDataFrame([("1", "Sam", None, None)], ROSTER_SCHEMA)
    roster = indexed_roster(docs)
    alerts = spark.createDataFrame([(0, i, f"id{i}") for i in range(5)],
                                   "src_partition int, src_offset bigint, alert_id string")
    got = {(r.agent_first, r.agent_last) for r in alert_ops.assign_agents(alerts, roster).collect()}
    assert got == {("Sam", "N/A")}
    empty = indexed_roster(spark.createDataFrame([], ROSTER_SCHEMA))
    got = {(r.agent_first, r.agent_last) for r in alert_ops.assign_agents(alerts, empty).collect()}
    assert got == {("N/A", "N/A")}


@pytest.mark.parametrize("copies", [1, 3])
def test_backfilled_ids_are_fresh_and_distinct(spark, copies):
    rows = [(0, 0, 7, None, "x"), (0, 0, 8, "", "y"), (0, 0, 9, "kept", "z")] * copies
    df = spark.createDataFrame(rows, "batch_id bigint, src_partition int, src_offset bigint, "
                                     "id string, other string")
    out = alert_ops.backfill_ids(df).collect()
    assert len(out) == 3 * copies
    fresh = [r.alert_id for r in out if r.id in (None, "")]
    assert len(set(fresh)) == len(fresh) == 2 * copies
    assert all(len(f) == 36 and f[14] == "8" for f in fresh)
    assert {r.alert_id for r in out if r.id == "kept"} == {"kept"}
