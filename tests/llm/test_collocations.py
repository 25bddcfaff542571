"""Collocations against counts of all phrases."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest
from llm_rows import ODD_TEXTS, WORDS

from wirewatch.llm.collocations import collocations


def expected(rows, least: int, top: int) -> set[tuple]:
    counts, total, found = defaultdict(Counter), Counter(), set()
    for lang, text in rows:
        lang = lang or "und"
        lower = re.sub("[A-Z]", lambda c: c[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            for k in range(1, 5):
                counts[lang].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {q[i:i + k] for q, b in frequent.items() for k in range(2, len(q)) for i in range(len(q) - k + 1)
                  if 100 * b >= 80 * f[q[i:i + k]]}
        scored = []
        for p, a in frequent.items():
            if p not in inside:
                score, k = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        found |= {(lang, n, p.decode(), -a, left, right, total[lang], -score)
                  for n, (score, a, p, left, right) in enumerate(sorted(scored)[:top], 1)}
    return found


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(2)
    texts = [" ".join(draw.choice(WORDS[:9]).title() + draw.choice(["", "", "", ",", ".\n", " \t", ";"])
                      for _ in range(draw.randrange(80))) for _ in range(300)]
    # One passage in half of all texts: most of its phrases only occur inside longer ones.
    texts = [t + " all rights reserved by the owner of this very page" * (n % 2) for n, t in enumerate(texts)]
    return [(draw.choice(["en", "en", "de", None]), t) for t in texts + ODD_TEXTS]


# Two bits keep no pair apart: the filter is full, and the result the same.
@pytest.mark.parametrize("bits", [1 << 16, 2])
def test_equal_to_all_phrases(spark, rows, bits):
    table = spark.createDataFrame(rows, "lang string, text string")
    got = collocations(table, least=12, top=60, bits=bits).collect()
    assert len(got) > 100 and {tuple(r) for r in got} == expected(rows, 12, 60)


def test_no_texts(spark, rows):
    assert collocations(spark.createDataFrame(rows, "lang string, text string").limit(0)).collect() == []
