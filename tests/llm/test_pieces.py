"""Piece encoding against trying every segmentation, and exact round trips."""

from __future__ import annotations

import os

import pytest
from llm_rows import ODD_TEXTS, prose
from pyspark.sql import functions as F

from wirewatch.llm.pieces import BLANK, WORDS, PieceModel, decoded, encoded

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def model():
    return PieceModel(MODEL)


def every_cut(model, text):
    """(log-probability, pieces) of every way to cut `text`, best first."""
    if not text:
        return [(0.0, ())]
    cuts = []
    for n in range(1, len(text) + 1):
        piece = model.pieces.get(text[:n])
        if piece:
            cuts += [(piece[0] + s, (*piece[1], *p)) for s, p in every_cut(model, text[n:])]
    return sorted(cuts, reverse=True)


@pytest.mark.parametrize("text", ["the", "a  to", "reading it", "x y z", "  in"])
def test_n_best_equals_every_cut(model, text):
    pieces, score, others = next(model.encode_all([text], 6))
    expected = every_cut(model, BLANK + text.replace(" ", BLANK))[:6]
    assert model.decode(pieces) == text and score == pytest.approx(expected[0][0])
    assert [o["log_prob"] for o in others] == pytest.approx([s for s, _ in expected[1:]])
    for other in others:
        changed = list(pieces)
        for change in reversed(other["changes"]):
            changed[change["at"]:change["at"] + change["length"]] = change["pieces"]
        assert model.decode(changed) == text and changed != list(pieces)


def test_round_trip_of_any_text(spark, docs, odd_docs):
    texts = ODD_TEXTS + ["\t\r\n  tab", "\x00 ȿ 𓀀", "  two", "a" * 70, prose(3, 400)]
    table = docs(list(enumerate(texts))).withColumn("pieces", F.lit("taken"))
    rows = table.select("doc_id", "text", encoded(spark, MODEL).alias("e"))
    again = rows.select("doc_id", "text", "e.*").withColumn("again", decoded(spark, MODEL)).collect()
    assert len(again) == len(texts)
    assert all(r.again == (r.text or "") for r in again)
    assert docs([]).select(encoded(spark, MODEL)).collect() == []
    assert len(odd_docs.select(encoded(spark, MODEL)).collect()) == odd_docs.count()


def test_sign_for_a_space_does_not_survive(model):
    assert model.decode(next(model.encode_all(["a▁b"], 1))[0]) == "a b"


def test_forward_pass_over_many_words_equals_single_search(model):
    """Words of all kinds, also with letters that only byte pieces can spell."""
    words = sorted({w for t in ODD_TEXTS + [prose(9, 2000)] for w in WORDS.findall(BLANK + (t or ""))}
                   | {BLANK + w for w in ("ȿȿa", "𓀀", "x" * 64, "x" * 65, "thandndha", "")} | {"ab"})
    model.forget()
    assert [model.words[word] for word in words] == list(range(len(words)))
    model.learn()
    for word in words:
        n, found = model.words[word], model.best_of_word(word, 2)
        pieces = model.known[model.starts[n]:model.starts[n] + model.sizes[n]]
        assert model.scores[pieces].sum() == pytest.approx(found[0][0])
        assert model.decode(pieces) == word.replace(BLANK, " ")[1:]
        if len(found) > 1:
            assert model.losses[n] == pytest.approx(found[0][0] - found[1][0], abs=1e-9)
        else:
            assert model.losses[n] == float("inf")
