"""Spelling variants against a comparison of all pairs."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from wirewatch.llm.spelling import document_spellings, near_words, spelling_variants, word_occurrences


def near(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(counts: dict[str, int]) -> set[tuple]:
    others = {w: [v for v in counts if near(w, v)] for w in counts}
    form = {}
    for word, found in others.items():
        best = min(found, key=lambda v: (-counts[v], v), default=None)
        if best and counts[best] >= 2 * counts[word]:
            form[word] = best

    def root(word):
        while word in form:
            word = form[word]
        return word

    return {(w, form.get(w), root(w), n, len(others[w]), counts.get(form.get(w))) for w, n in counts.items()}


def made_up_words(letters: str, number: int) -> dict[str, int]:
    draw = random.Random(7)
    words = {"".join(draw.choice(letters) for _ in range(draw.randrange(5, 9))) for _ in range(number)}
    # Long runs of one letter, where an edit can be read in several places.
    words |= {"a" * 5, "a" * 6, "a" * 7, "aaaab", "baaaa", "été" * 40, "été" * 40 + "s", "hapax"}
    return {w: draw.randrange(3, 40) for w in words}


@pytest.mark.parametrize("letters", ["ab", "aeß"])
def test_equal_to_all_pairs(spark, letters):
    counts = made_up_words(letters, 250)
    rows = spark.createDataFrame([(w,) for w, n in counts.items() for _ in range(n)], "word string")
    assert {tuple(r) for r in spelling_variants(rows).collect()} == expected(counts)


def test_halves_that_most_words_share(spark):
    """Half of the words start alike, so they are dealt to several groups."""
    counts = made_up_words("ab", 150)
    counts |= {"prefix" + w: n for w, n in counts.items()}
    vocabulary = spark.createDataFrame(list(counts.items()), "word string, n long")
    got = {r.word: (r.n_near, r.near) for r in near_words(vocabulary, group_rows=40).collect()}
    others = {w: [v for v in counts if near(w, v)] for w in counts}
    assert got == {w: (len(vs), min(vs, key=lambda v: (-counts[v], v))) for w, vs in others.items() if vs}


def test_words_of_texts(spark, docs, odd_docs, tmp_path):
    rows = word_occurrences(docs([(1, "Été ÉTÉ don't x2y"), (2, None), (3, "")])).collect()
    assert Counter(r.word for r in rows) == Counter(["Été", "ÉtÉ", "don", "t", "x", "y"])
    odd_docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert document_spellings(spark, str(tmp_path)).where("n < 3 or length(word) < 5").isEmpty()
    assert spelling_variants(word_occurrences(odd_docs.limit(0))).collect() == []
