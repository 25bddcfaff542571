"""Byte-pair encoding against the tokenizers library, and decoding back."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
from llm_rows import ODD_TEXTS, prose
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wirewatch.llm.byte_pairs import BytePairEncoder, TokenTexts, encoded_documents, token_ids, token_text

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(VOCABULARY)


@pytest.fixture(scope="module")
def encoder():
    return BytePairEncoder(VOCABULARY)


@pytest.fixture(scope="module")
def token_texts():
    return TokenTexts(VOCABULARY)


def encode(encoder, texts):
    tokens, counts = encoder.encode_all(texts)
    return [part.tolist() for part in np.split(tokens, counts.cumsum()[:-1])]


def test_equal_to_the_library(encoder, library):
    draw = random.Random(5)
    texts = ["", " ", "a  b", "\n\n b", "a\t \nfoo", " \x1cx", "a b  c", "it's we'LL don't 'tis",
             "x<|endoftext|>y <|endoftext|>", "漢字かな交じり文 🎉🎉", "1234 ²³ Ⅷ ٣٤", "été À l'été", "trail   ",
             "ab" * 777, "a" * 5001, prose(3, 400)]
    for letters in ("aab  'sl<>|\n\té漢²1.  \x1c🎉", "ab", "theion n"):
        texts += ["".join(draw.choice(letters) for _ in range(draw.randrange(90))) for _ in range(400)]
    assert encode(encoder, texts) == [library.encode(t, add_special_tokens=False).ids for t in texts]


def test_portions_and_forgetting_change_nothing(encoder, token_texts, library, monkeypatch):
    monkeypatch.setattr("wirewatch.llm.byte_pairs.GROUP_CHARS", 50)
    monkeypatch.setattr("wirewatch.llm.byte_pairs.MOST_PIECES", 20)
    texts = [prose(seed, 200) for seed in range(5)]
    for text in texts:
        ids = library.encode(text, add_special_tokens=False).ids
        assert encode(encoder, [text]) == [ids] and token_texts.decode(np.array(ids)) == text


def test_broken_characters_decode_like_the_library(token_texts, library):
    for ids in ([160, 117], [50256, 162, 260], list(range(120, 256))):
        assert token_texts.decode(np.array(ids)) == library.decode(ids, skip_special_tokens=False)


def test_columns_round_trip(spark, odd_docs):
    coded = odd_docs.withColumn("ids", token_ids(spark, VOCABULARY))
    rows = coded.select("text", "ids", token_text(spark, VOCABULARY).alias("back")).collect()
    assert len(rows) == len(ODD_TEXTS) + 1 and all(r.back == (r.text or "") for r in rows)
    assert odd_docs.limit(0).select(token_ids(spark, VOCABULARY)).collect() == []
    nothing = spark.range(1).select(F.lit(None).cast("array<int>").alias("ids"))
    assert nothing.select(token_text(spark, VOCABULARY)).first()[0] == ""


def test_digests(spark, odd_docs, library, tmp_path):
    odd_docs.write.parquet(f"{tmp_path}/documents.parquet")
    got = {tuple(r) for r in encoded_documents(spark, str(tmp_path)).collect()}
    want = set()
    for n, text in enumerate(ODD_TEXTS):
        ids = library.encode(text or "", add_special_tokens=False).ids
        want.add((n, len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(),
                  hashlib.sha256((text or "").encode()).hexdigest()))
    assert got == want
