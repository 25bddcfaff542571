"""Source mix: targets against a plain fill, words taken, order and odd rows."""

from __future__ import annotations

import random
from collections import defaultdict

from wirewatch.llm.curriculum import mix_sources, training_order


def fill(sizes, weights=(1, 2, 3)):
    """Share the total by weight; cap at three times the size; share the excess again."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, rest = {}, dict(sizes)
    while rest:
        left = sum(sizes.values()) - sum(target.values())
        level = left / sum(weight[s] for s in rest)
        over = [s for s in rest if level * weight[s] > 3 * sizes[s]]
        if not over:
            return target | {s: level * weight[s] for s in rest}
        for s in over:
            target[s] = 3 * rest.pop(s)
    return target


def corpus():
    draw = random.Random(3)
    many = [(i, "word " * draw.randrange(1, 40), "big") for i in range(600)]
    return many + [(1000 + i, "word " * draw.randrange(30), f"s{i % 7}" if i % 9 else None) for i in range(300)]


def test_targets_and_words_taken(docs):
    rows = corpus()
    mix = mix_sources(docs(rows), ["doc_id", "source"]).collect()
    assert len(mix) == len(rows)
    sizes, taken = defaultdict(int), defaultdict(int)
    for _, text, source in rows:
        sizes[source] += len(text.split())
    for r in mix:
        taken[r.document.source] += r.size * len(r.positions)
        assert len(r.positions) <= 3 and all(0 <= p <= 1 for p in r.positions)
        assert r.source_size == sizes[r.document.source]
    expected = fill(sizes)
    for r in mix:
        assert abs(r.target - expected[r.document.source]) < 1e-6
    assert all(abs(taken[s] - expected[s]) <= 20 for s in sizes)


def test_schedule_moves_sources(docs):
    """A source with falling weight has more of its words in the first half."""
    rows = [(i, "word " * 10, "abc"[i % 3]) for i in range(900)]
    mix = mix_sources(docs(rows), ["source"], weights=(1, 1, 1), tilts=(-0.9, 0, 0.9)).collect()
    early = defaultdict(list)
    for r in mix:
        early[r.document.source] += [p < 0.5 for p in r.positions]
    share = {s: sum(v) / len(v) for s, v in early.items()}
    assert abs(share["a"] - 0.725) < 0.02 and abs(share["b"] - 0.5) < 0.02 and abs(share["c"] - 0.275) < 0.02


def test_training_order_and_reruns(docs):
    table = docs(corpus())
    one = [tuple(r) for r in training_order(mix_sources(table, table.columns)).collect()]
    two = [tuple(r) for r in training_order(mix_sources(table.repartition(5), table.columns)).collect()]
    assert one == two and len(one) > len({r[0] for r in one})


def test_odd_rows(odd_docs, docs):
    mix = mix_sources(odd_docs, odd_docs.columns).collect()
    assert len(mix) == odd_docs.count()
    assert all(r.size == len((r.document.text or "").split()) for r in mix if r.document.doc_id != 5)
    assert mix_sources(docs([]), ["doc_id"]).collect() == []
    assert [r.positions for r in mix_sources(docs([(1, None)]), ["doc_id"]).collect()] == [[]]
