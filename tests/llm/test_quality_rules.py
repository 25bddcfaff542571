"""Quality rules: counts against a plain version, verdicts, and a plan without Python."""

from __future__ import annotations

import re

from llm_rows import prose

from wirewatch.llm.quality_rules import SYMBOLS, passes, text_counts

TEXTS = [None, "", " \n ", "one", "a b c", "a b c a b c", "a a a a a", "\na b\nc\n\na b\n a b\nc",
         "x y z w x y z q x y", "## | <b> é😀&%", prose(4, 3000), "of the and " * 50,
         "one two three one two\x0bthree\tone", "tail space \t", prose(8, 40) + "\n" + prose(8, 40)]


def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), sum(c in SYMBOLS for c in text),
            len(lines) - len(set(lines)), len(covered))


def test_counts_equal_plain_counts(docs):
    rows = text_counts(docs(list(enumerate(TEXTS)))).collect()
    assert {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)
            for r in rows} == {i: plain_counts(t) for i, t in enumerate(TEXTS)}


def test_verdicts(docs):
    texts = [prose(1, 300), prose(1, 300).upper(), prose(1, 300).replace(" ", "### "), "zzz yyy " * 40]
    rows = text_counts(docs(list(enumerate(texts)))).select("doc_id", passes().alias("ok")).collect()
    assert {r.doc_id: r.ok for r in rows} == {0: True, 1: False, 2: False, 3: False}


def test_odd_rows_and_native_plan(docs, odd_docs, capsys):
    counted = text_counts(odd_docs)
    assert len(counted.collect()) == odd_docs.count()
    assert text_counts(docs([])).collect() == []
    counted.explain()
    assert "Python" not in capsys.readouterr().out
