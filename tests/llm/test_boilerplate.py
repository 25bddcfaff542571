"""Boilerplate lines against exact site counts."""

from __future__ import annotations

from llm_rows import prose

from wirewatch.llm import boilerplate
from wirewatch.llm.boilerplate import remove_boilerplate
from wirewatch.session import stored


def test_lines_on_enough_sites_go(docs):
    """Line k appears on k sites; all but the shared lines of each text stay."""
    rows = []
    for site in range(16):
        shared = [f"shared line {k}" for k in range(1, 17) if site < k]
        rows.append((site, "\n".join([prose(site, 200), "", *shared, prose(site + 50, 200)]), f"s{site}"))
    rows += [(100 + i, "on one site only\n" + prose(i, 50), "s0") for i in range(30)]
    found = {r.doc_id: r.text for r in remove_boilerplate(docs(rows), min_sites=10).collect()}
    for doc_id, text, _ in rows:
        kept = [line for line in text.split("\n")
                if not (line.startswith("shared") and int(line.split()[-1]) >= 10)]
        assert found[doc_id] == "\n".join(kept)


def test_copied_pages_stay_whole(docs):
    page = prose(1, 100) + "\n" + prose(2, 100)
    rows = [(i, page + f"\nread on site {i}", f"s{i}") for i in range(15)]
    assert {r.doc_id: r.text for r in remove_boilerplate(docs(rows)).collect()} == {i: t for i, t, _ in rows}


def test_short_pages_lose_long_notices(docs):
    """Also where the notice is most of the page, or all of it."""
    notice = prose(99, 60)
    rows = [(i, prose(i, 15) + "\n" + notice, f"s{i}") for i in range(12)] + [(20, notice, "s0")]
    found = {r.doc_id: r.text for r in remove_boilerplate(docs(rows)).collect()}
    assert found == {i: prose(i, 15) for i in range(12)} | {20: ""}


def test_odd_rows(docs, odd_docs):
    table = odd_docs.withColumnRenamed("lang", "lines")
    found = remove_boilerplate(table, min_sites=1, max_share=0)
    assert found.columns == table.columns
    assert sorted(map(str, found.collect())) == sorted(map(str, table.collect()))
    assert remove_boilerplate(docs([])).collect() == []


def test_rows_without_an_id_keep_their_own_lines(docs):
    """Half of the rows have no id; each loses the shared line and nothing else."""
    rows = [(None if n % 2 else n, f"own line {n}\nshared by all sites", f"site{n}") for n in range(30)]
    got = sorted(r.text for r in remove_boilerplate(docs(rows)).collect())
    assert got == sorted(f"own line {n}" for n in range(30))


def test_pages_of_each_group_are_never_broadcast(spark, monkeypatch):
    # As many pages may stay as there are; Spark would guess their size from compressed files.
    plans = []

    def kept(rows, purpose):
        plans.append((purpose, rows._jdf.queryExecution().sparkPlan().toString()))
        return stored(rows, purpose)

    monkeypatch.setattr(boilerplate, "stored", kept)
    docs = spark.range(50).selectExpr("id as doc_id", "cast(id % 12 as string) as source", "concat('page ', id) as text")
    assert boilerplate.remove_boilerplate(docs).count() == 50
    assert "Broadcast" not in dict(plans)["lines"]
