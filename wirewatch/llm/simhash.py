"""Near-duplicate documents by SimHash fingerprints, compared around the words of a code.

Two fingerprints within two bits differ by at most one bit in one of their 32-bit halves.
In each half, 31 bits are covered by the Hamming code, whose words lie within one bit of
every value, and the last bit by itself; the code words are the anchors. A fingerprint has
its home at the anchor nearest to a half and is copied to all anchors within two bits, the
covering radius plus the threshold, so a linked pair always meets at a home.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from wirewatch.llm.common import connected_components, documents, stored

SEED = 42
HALVES = (0, 32)


def fingerprint_of(text: str | None, shingle_words: int) -> int:
    """64-bit SimHash of a text's word shingles; 0 without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.fromiter(map(len, words), dtype=np.int64, count=len(words)).cumsum() + np.arange(len(words))
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = max(len(words) - shingle_words, 0)
    spans = zip(starts[:last + 1].tolist(), ends[min(shingle_words, len(words)) - 1:].tolist())
    hashes = np.array([xxh64_intdigest(joined[a:b], SEED) for a, b in spans], dtype="<u8")
    votes = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), 65_536):
        part = hashes[start:start + 65_536]
        votes += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    set_bits = (2 * votes > len(hashes)).astype(np.uint8)
    return int(np.packbits(set_bits, bitorder="little").view("<i8")[0])


def fingerprint(text: str, shingle_words: int = 3) -> Column:
    @F.pandas_udf("long")
    def simhash(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([fingerprint_of(t, shingle_words) for t in batch], dtype="int64")

    return simhash(F.col(text))


def _syndrome(half: Column) -> Column:
    """XOR of the positions, 1 to 31, of the set bits: 0 for a word of the Hamming code."""
    masks = [sum(1 << (p - 1) for p in range(1, 32) if p >> k & 1) for k in range(5)]
    return sum(((F.bit_count(half.bitwiseAND(F.lit(m))) % 2) * (1 << k) for k, m in enumerate(masks)),
               F.lit(0)).cast("int")


def _flips() -> list[list[int]]:
    """For each syndrome, what to flip in a half to reach every anchor within two bits.

    The home comes first. Positions 1 to 31 are bits 0 to 30; bit 31 stands by itself.
    """
    bit = [0] + [1 << (p - 1) for p in range(1, 32)]
    top = 1 << 31
    table = [[0, top]]
    for s in range(1, 32):
        pairs = [bit[p] | bit[p ^ s] for p in range(1, 32) if p != s and p < p ^ s]
        table.append([bit[s], bit[s] | top, *pairs])
    return table


def fingerprint_links(prints: DataFrame) -> DataFrame:
    """Pairs `a`, `b` of different fingerprints within two bits, from distinct `print` values."""
    table = F.array(*[F.array(*[F.lit(v).cast("long") for v in row]) for row in _flips()])
    halves = []
    for side, shift in enumerate(HALVES):
        half = F.shiftrightunsigned("print", shift).bitwiseAND(F.lit(0xFFFFFFFF))
        halves.append(prints.select("print", F.lit(side).alias("side"), half.alias("half"),
                                    F.element_at(table, _syndrome(half) + 1).alias("flips")))
    placed = halves[0].unionByName(halves[1])
    homes = placed.select("side", F.col("half").bitwiseXOR(F.col("flips")[0]).alias("anchor"),
                          F.col("print").alias("a"))
    copies = placed.select("side", "half", F.col("print").alias("b"), F.explode("flips").alias("flip")
                           ).select("side", F.col("half").bitwiseXOR(F.col("flip")).alias("anchor"), "b")
    # Merged, since Spark plans by the size before `explode` and would send all copies to every task.
    return (homes.join(copies.hint("merge"), ["side", "anchor"])
            .where((F.col("a") != F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= 2))
            .select("a", "b"))


def _fingerprint_groups(prints: DataFrame, least: Column) -> DataFrame:
    """Every `print` with its group's `root` and the smallest value of `least` among its rows."""
    first = prints.groupBy("print").agg(F.min(least).alias("first"))
    roots = connected_components(fingerprint_links(first.select("print")))
    return (first.join(roots.withColumnRenamed("node", "print").hint("merge"), "print", "left")
            .select("print", "first", F.coalesce("root", "print").alias("root")))


def one_of_each_group(rows: DataFrame) -> DataFrame:
    """The `row` of one document per near-duplicate group: that with the smallest id.

    `rows` is a stored table of `row`, a number of its own for each row, `doc_id` and `print`.
    Null ids come last; among equal ids the smallest number counts, so of a repeated row one stays.
    """
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")
    return (_fingerprint_groups(rows, order).groupBy("root").agg(F.min("first").alias("first"))
            .select("first.row"))


def near_duplicates(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Groups of documents whose fingerprints link, directly or through others.

    `docs` has `doc_id` and `text`. Fingerprints link at two or fewer differing bits; texts
    without a word, null ones included, have fingerprint 0 and link like any other. Every
    row returns once: `doc_id`, `print` and `component_id`, the smallest id reachable.
    Equal fingerprints are compared once, so copies cost no comparisons.
    """
    prints = stored(docs.select("doc_id", fingerprint("text", shingle_words).alias("print")), "prints")
    placed = _fingerprint_groups(prints, F.col("doc_id"))
    lowest = placed.groupBy("root").agg(F.min("first").alias("component_id"))
    groups = placed.join(lowest.hint("merge"), "root").select("print", "component_id")
    return prints.join(groups.hint("merge"), "print").select("doc_id", "print", "component_id")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint (16 hex digits) and near-duplicate group of every document."""
    found = near_duplicates(documents(spark, root))
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
                        "component_id")
