"""Token counts against the tokenizers library."""

from __future__ import annotations

import os
import random

import pytest
import regex
from llm_rows import ODD_TEXTS, prose
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wirewatch.llm import token_counts
from wirewatch.llm.token_counts import SPLIT_PATTERN, TokenTransducer, piece_starts, token_count

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def tricky(seed):
    """Contractions, runs of white space, digits and other scripts in random order."""
    draw = random.Random(seed)
    bits = ["'s", "'re", "'r", "'ll", "'l", "''", "'", " ", "  ", "\n", "\t", "\x0b", " ", " ", "a", "don't",
            "RE'VE", "12", "½", "!?", "é", "漢字", "\U0001f600", "é", "<|endoftext|>", "<|end", "_", "x" * 40]
    return "".join(draw.choice(bits) for _ in range(draw.randrange(60)))


TEXTS = [t for t in ODD_TEXTS] + [tricky(i) for i in range(400)] + [prose(i, 300) for i in range(20)]


def test_pieces_equal_the_pattern():
    for text in TEXTS:
        text = text or ""
        starts = piece_starts(text + "\n", [len(text)]).tolist()
        assert starts == [m.start() for m in regex.finditer(SPLIT_PATTERN, text)] + [len(text)]


@pytest.mark.parametrize("most", [200_000, 50])
def test_counts_equal_the_library(monkeypatch, most):
    monkeypatch.setattr(token_counts, "MOST_STATES", most)
    texts = [t or "" for t in (TEXTS if most > 50 else TEXTS[-60:-18])]
    expected = [len(e.ids) for e in Tokenizer.from_file(VOCABULARY).encode_batch(texts, add_special_tokens=False)]
    assert TokenTransducer(VOCABULARY).count_all(texts).tolist() == expected


def test_odd_rows(spark, docs, odd_docs):
    count = token_count(spark, VOCABULARY).alias("n")
    rows = odd_docs.withColumn("n", F.lit("taken")).select("doc_id", count).collect()
    assert len(rows) == odd_docs.count()
    assert all(r.n == 0 for r in rows if r.doc_id in (0, 1))
    assert docs([]).select(count).collect() == []
