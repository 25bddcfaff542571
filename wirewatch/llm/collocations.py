"""Collocations: phrases of two to four words that occur together far more often than apart.

The texts are read as a weighted graph. Its nodes are phrases of three words, its edges phrases of
four, each leading from its first three words to its last three. Every word of a text gives one
edge, or a shorter phrase where a piece of text ends. The counts of shorter phrases follow from the
flow: a phrase occurs as often as the edges that start with it, plus the ends that do.

Most phrases of four words occur once, and need not be counted: a first pass counts neighbouring
words by hash, and the second cuts the texts where a pair is rarer than any wanted phrase. The cuts
are kept in a filter of fixed size. It never loses a frequent pair; if it fills up, more edges are
counted, with the same result.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wirewatch.llm.common import documents, stored

LONGEST = 4
LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
BREAKS = ".,;:!?\n\v\f\r"
# Words and breaks; texts are searched as UTF-8, whose longer characters hold none of these bytes.
WORD_OR_BREAK = re.compile(rb"[^ \t.,;:!?\n-\r]+|[.,;:!?\n-\r]")
GROUP_CHARS = 1 << 22
FILTER_BITS = 1 << 27
UNKNOWN_LANGUAGE = "und"
SALTS = 64


class WordNumbers(dict):
    """Numbers words from 1 as they are met; breaks have the number 0."""

    def __init__(self):
        super().__init__({c.encode(): 0 for c in BREAKS})
        self.words = [b""]

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self.words)
        self.words.append(word)
        return number


def numbered_words(lang: str, texts: list[str]) -> tuple[np.ndarray, list[bytes], np.ndarray]:
    """Word numbers of all texts with breaks between, the words, and a hash of each neighbouring pair."""
    known = WordNumbers()
    found = WORD_OR_BREAK.findall("\n".join(texts).encode("utf-8", "replace").translate(LOWER))
    numbers = np.fromiter(map(known.__getitem__, found), np.int64, len(found))
    seed = xxhash.xxh64_intdigest(lang.encode())
    hashes = np.array([xxhash.xxh64_intdigest(w, seed) for w in known.words], dtype=np.uint64)[numbers]
    pairs = hashes[:-1] * np.uint64(0x9E3779B97F4A7C15) + (hashes[1:] ^ hashes[1:] >> np.uint64(29))
    return numbers, known.words, pairs ^ pairs >> np.uint64(32)


def _by_language(batches: Iterator[pa.RecordBatch], work: Callable[[str, list[str]], pa.RecordBatch]) -> Iterator:
    """Hand the texts of each language to `work`, in groups of bounded size."""
    for batch in batches:
        groups: dict[str, tuple[list, int]] = {}
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
            texts, held = groups.get(lang, ([], 0))
            texts.append(text.as_py())
            groups[lang] = texts, held + len(texts[-1])
            if groups[lang][1] > GROUP_CHARS:
                yield work(lang, groups.pop(lang)[0])
        for lang, (texts, _) in groups.items():
            yield work(lang, texts)


def _pair_counts(lang: str, texts: list[str]) -> pa.RecordBatch:
    numbers, _, pairs = numbered_words(lang, texts)
    pairs, counts = np.unique(pairs[(numbers[:-1] > 0) & (numbers[1:] > 0)], return_counts=True)
    return pa.RecordBatch.from_arrays([pa.array(pairs.view(np.int64)), pa.array(counts)], ["pair", "n"])


def frequent_pairs(texts: DataFrame, least: int, bits: int = FILTER_BITS) -> np.ndarray:
    """Filter of neighbouring words found `least` times or more: a bit for each hash modulo `bits`.

    The driver gets `bits` / 8 bytes at most.
    """
    counts = texts.mapInArrow(lambda batches: _by_language(batches, _pair_counts), "pair long, n long")
    place = F.pmod("pair", F.lit(bits)) + 1
    pages = (counts.groupBy("pair").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
             .groupBy(F.bitmap_bucket_number(place).alias("page"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")))
    found = np.zeros((-(-bits // 32768), 4096), dtype=np.uint8)
    for page, some in pages.toLocalIterator():
        found[page - 1] = np.frombuffer(some, dtype=np.uint8)
    return found.ravel()


def _edge_counts(lang: str, texts: list[str], frequent: np.ndarray, bits: int) -> pa.RecordBatch:
    """Count the phrase that starts at each word and goes on for four words or to the next cut."""
    numbers, words, pairs = numbered_words(lang, texts)
    place = (pairs.view(np.int64) % bits).astype(np.int64)
    linked = np.append((numbers[1:] > 0) & (frequent[place >> 3] >> (place & 7) & 1 > 0), [False] * LONGEST)
    columns, going = [numbers], np.ones(len(numbers), dtype=bool)
    padded = np.append(numbers, [0] * LONGEST)
    for n in range(1, LONGEST):
        going = going & linked[n - 1:len(numbers) + n - 1]
        columns.append(np.where(going, padded[n:len(numbers) + n], 0))
    edges = np.stack(columns)[:, numbers > 0]
    order = np.lexsort(edges)
    edges = edges[:, order]
    starts = np.flatnonzero(np.append(True, (edges[:, 1:] != edges[:, :-1]).any(axis=0))[:edges.shape[1]])
    counts = np.diff(np.append(starts, edges.shape[1]))
    phrases = [b" ".join([words[i] for i in edge if i]).decode("utf-8", "replace") for edge in edges[:, starts].T.tolist()]
    return pa.RecordBatch.from_arrays(
        [pa.array([lang] * len(phrases), pa.string()), pa.array(phrases, pa.string()), pa.array(counts, pa.int64())],
        ["lang", "phrase", "n"])


def edge_counts(texts: DataFrame, least: int, bits: int = FILTER_BITS) -> DataFrame:
    """Edges and ends of the graph with their weights: columns `lang`, `phrase`, `n`."""
    frequent = texts.sparkSession.sparkContext.broadcast(frequent_pairs(texts, least, bits))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _by_language(batches, lambda lang, some: _edge_counts(lang, some, frequent.value, bits))

    return texts.mapInArrow(count, "lang string, phrase string, n long").groupBy("lang", "phrase").agg(
        F.sum("n").alias("n"))


def _first(phrase: str, words: Column) -> Column:
    """The first words of a phrase, or its last ones if `words` is negative."""
    return F.call_function("substring_index", F.col(phrase), F.lit(" "), words)


def collocations(docs: DataFrame, least: int = 30, top: int = 2000, absorbed: int = 80,
                 bits: int = FILTER_BITS) -> DataFrame:
    """The `top` phrases of each language that occur `least` times or more, best first.

    A phrase is cut in two where its parts are most frequent apart: `l` and `r` count its first and
    last part, `a` the whole, and `score` is two million times a / (l + r), rounded down. Phrases
    that occur inside a longer one in `absorbed` percent of all cases are left out. `n` counts all
    words of the language. Null texts are empty; a null language is `und`.
    """
    texts = docs.select(F.coalesce("lang", F.lit(UNKNOWN_LANGUAGE)).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    edges = stored(edge_counts(texts, least, bits), "edges")
    totals = edges.groupBy("lang").agg(F.sum("n").alias("n"))
    size = F.size(F.split("phrase", " "))
    # An edge has its own count already; only its beginnings take part in the flow.
    flow = edges.select("lang", "phrase", "n", F.explode(F.sequence(F.lit(1), size)).alias("words")).where(
        (F.col("words") < LONGEST) | (F.col("n") >= least))
    counts = stored(flow.groupBy("lang", _first("phrase", F.col("words")).alias("phrase"), "words")
                    .agg(F.sum("n").alias("a")).where(F.col("a") >= least), "phrases")

    phrases = counts.where("words > 1")
    inner = F.array_compact(F.array(*[
        F.when((F.col("words") > length) & (F.col("words") >= start + length),
               F.array_join(F.slice(F.split("phrase", " "), start + 1, length), " "))
        for length in range(2, LONGEST) for start in range(LONGEST - length + 1)]))
    longer = (phrases.where("words > 2").select("lang", "a", F.explode(inner).alias("phrase"))
              .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    wide = "decimal(20,0)"
    kept = phrases.join(longer, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (F.col("longer").cast(wide) * 100 < F.col("a").cast(wide) * absorbed))

    cuts = kept.select("lang", "phrase", "a", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("cut"),
                       "words").select("lang", "phrase", "a", "cut", _first("phrase", F.col("cut")).alias("first"),
                                       _first("phrase", F.col("cut") - F.col("words")).alias("rest"))
    parts = counts.select("lang", "phrase", "a")
    scored = (cuts.join(parts.select("lang", F.col("phrase").alias("first"), F.col("a").alias("l")), ["lang", "first"])
              .join(parts.select("lang", F.col("phrase").alias("rest"), F.col("a").alias("r")), ["lang", "rest"])
              .withColumn("score", F.expr(f"cast(a as {wide}) * 2000000 div (cast(l as {wide}) + r)")))
    best = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("best"))

    rows = best.select("lang", "phrase", "a", "best.l", "best.r", "best.score")
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    salted = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(SALTS))).orderBy(*order)
    few = rows.withColumn("rank", F.row_number().over(salted)).where(F.col("rank") <= top)
    ranked = few.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
    return ranked.where(F.col("rank") <= top).join(F.broadcast(totals), "lang").select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 best collocations of each language among all documents."""
    return collocations(documents(spark, root))
