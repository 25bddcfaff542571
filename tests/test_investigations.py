"""Investigation jobs against plain Python over the same rows."""

from __future__ import annotations

import datetime as dt
import json
from collections import defaultdict
from decimal import Decimal

import pytest

from landed_tables import data_dir
from wirewatch.operators.investigations import account_networks, structured_transfers
from wirewatch.plans.common import screened_transfers
from wirewatch.plans.metrics import scrape_gaps
from wirewatch.sources import tables

SCALES = pytest.mark.parametrize("scale", ["sf0.001", "odd"])


def transfers(spark, scale):
    """Screened transfers by source position, copies left out."""
    rows = screened_transfers(spark, data_dir(scale)).collect()
    return {(r.src_partition, r.src_offset): r for r in rows}


def networks_of(rows):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for r in rows:
        named = [a for a in (r["creditor_account"], r["debtor_account"]) if a]
        for a in named:
            low, high = sorted((find(named[0]), find(a)))
            parent[high] = low
    members = defaultdict(list)
    for a in parent:
        members[find(a)].append(a)
    alarms = defaultdict(list)
    for r in rows:
        if r["is_suspicious"] and (r["creditor_account"] or r["debtor_account"]):
            alarms[find(r["creditor_account"] or r["debtor_account"])].append(r["amount_usd"])
    return {a: (root, len(group), len(alarms[root]), pytest.approx(sum(alarms[root])))
            for root, group in members.items() for a in group}


def test_a_hub_and_a_long_chain(spark):
    """Made-up accounts: one pays half of all others, the rest form a chain."""
    pairs = [("hub", f"leaf{n}") for n in range(300)] + [(f"chain{n:03}", f"chain{n + 1:03}") for n in range(300)]
    rows = [(0, n, a, b, n % 50 == 0, 1.5) for n, (a, b) in enumerate(pairs + [("alone", None), (None, "")])]
    table = spark.createDataFrame(rows, "src_partition int, src_offset long, creditor_account string, "
                                        "debtor_account string, is_suspicious boolean, amount_usd double")
    got = {r[0]: tuple(r[1:]) for r in account_networks(table).collect()}
    assert got == networks_of([r.asDict() for r in table.collect()]) and len({r[0] for r in got.values()}) == 3


def split_transfers(rows, threshold=100000, hours=24):
    by_account, found = defaultdict(list), set()
    for (part, offset), r in rows.items():
        if r["creditor_account"] and r["on_watchlist"] and r["amount_usd"] is not None and 0 < r["amount_usd"] <= threshold:
            cents = Decimal(repr(r["amount_usd"])).quantize(Decimal("0.01"), "ROUND_HALF_UP")
            by_account[r["creditor_account"]].append((r["ingest_ts"], cents, part, offset))
    for account, some in by_account.items():
        for ts, cents, part, offset in some:
            inside = [c for t, c, _, _ in some if ts - dt.timedelta(hours=hours) < t <= ts]
            if sum(inside) > threshold:
                found.add((part, offset, account, ts, cents, len(inside), sum(inside)))
    return found


def test_one_account_receives_half_of_all(spark):
    """Made-up transfers on the edges of the window, most of them to one account."""
    start = dt.datetime(2026, 5, 4)
    rows = [(0, n, "busy" if n % 2 else f"a{n % 7}", start + dt.timedelta(hours=n % 80), True, 30000.004 + n) for n in range(200)]
    table = spark.createDataFrame(rows + rows[:50], "src_partition int, src_offset long, creditor_account string, "
                                                    "ingest_ts timestamp, on_watchlist boolean, amount_usd double")
    expected = split_transfers({(r.src_partition, r.src_offset): r for r in table.collect()})
    assert {tuple(r) for r in structured_transfers(table).collect()} == expected and len(expected) > 100


def test_a_busy_account_is_summed_once(spark):
    """A frame that slides is summed anew for each transfer, so it must not be used."""
    table = spark.createDataFrame([], "src_partition int, src_offset bigint, creditor_account string, "
                                  "ingest_ts timestamp, amount_usd double, on_watchlist boolean")
    plan = structured_transfers(table)._jdf.queryExecution().analyzed().toString()
    assert "RangeFrame, unboundedpreceding$(), currentrow$()" in plan
    assert plan.count("RangeFrame") == plan.count("RangeFrame, unboundedpreceding$()")
