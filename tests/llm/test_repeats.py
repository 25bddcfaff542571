"""Repeat removal against marking every repeated 100-byte window one by one."""

from __future__ import annotations

import hashlib
import random

import pytest
from llm_rows import ODD_TEXTS, prose

from wirewatch.llm import repeats
from wirewatch.llm.repeats import remove_repeats


def plain_removal(rows):
    """(doc_id, bytes, removed, spans, checksum) by looking up every window in a set."""
    seen, out = set(), []
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        text = (text or "").encode()
        gone = bytearray(len(text))
        for p in range(len(text) - 99):
            window = text[p:p + 100]
            if window in seen:
                gone[p:p + 100] = b"\1" * 100
            seen.add(window)
        spans = sum(g and (i == 0 or not gone[i - 1]) for i, g in enumerate(gone))
        kept = bytes(b for b, g in zip(text, gone) if not g)
        out.append((doc_id, len(text), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    return out


def edited(seed, text, edits):
    """A near copy: characters changed, dropped or added at random places."""
    draw, letters = random.Random(seed), list(text)
    for _ in range(edits):
        letters[draw.randrange(len(letters))] = draw.choice(["", "é", "x", "yz"])
    return "".join(letters)


@pytest.mark.parametrize("group", [1 << 18, 700])
def test_equals_plain_removal(docs, monkeypatch, group):
    monkeypatch.setattr(repeats, "GROUP_BYTES", group)
    base, passage = prose(1, 500), prose(2, 60)
    texts = ODD_TEXTS[:7] + ["ab" * 300, "a" * 99, "a" * 100, "a" * 101, prose(5, 3000), prose(5, 2000)]
    texts += [edited(i, base, i % 6) for i in range(20)]
    texts += [prose(50 + i, 5 + i) + passage[i:len(passage) - 2 * i] + prose(90 + i, 9) for i in range(30)]
    texts += [passage, passage[:99], passage[:100], passage[1:101], passage + passage]
    rows = list(enumerate(texts))
    random.Random(2).shuffle(rows)
    found = remove_repeats(docs(rows).repartition(3)).collect()
    assert sorted(tuple(r) for r in found) == plain_removal(rows)


@pytest.mark.parametrize("parts", [1, 4])
def test_repeated_rows_count_as_one_document(docs, parts):
    """Each keeps what is its own and loses what an earlier document holds."""
    rows = [(1, prose(1, 90)), (2, prose(2, 90) + prose(1, 90)[50:300]), (3, "x" + prose(2, 90)[:250])]
    expected = plain_removal(rows)
    found = remove_repeats(docs(rows * 4).repartition(parts)).collect()
    assert sorted(tuple(r) for r in found) == [r for r in expected for _ in range(4)]


def test_odd_rows(docs, odd_docs):
    assert len(remove_repeats(odd_docs).collect()) == odd_docs.count()
    assert remove_repeats(docs([])).collect() == []
    text = prose(3, 80)
    rows = {(r.doc_id, r.n_removed) for r in remove_repeats(docs([(None, text), (7, text), (7, "x" + text)])).collect()}
    assert (None, len(text)) in rows and {n for i, n in rows if i == 7} <= {0, len(text)}
