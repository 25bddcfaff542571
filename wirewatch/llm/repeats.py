"""Removal of long repeated byte strings, as a suffix array sorted only to a fixed depth.

Two suffixes that agree in their first 100 bytes start the same repeated window, and their
order beyond that depth does not matter. So suffixes are sorted from the most significant
digit on, and each pass settles or drops all it can:

1. The first digit is a 20-byte string inside the window, the one with the least hash: its
   anchor. Equal windows hold it at the same place. Neighbouring windows mostly share it, so
   one row stands for a run of some 36 suffixes. Runs with an anchor of their own leave.
2. Runs whose whole stretch of text is equal are copies: all but the first are removed.
3. What is left lies across the edge of a repeat. Each further pass cuts these runs shorter,
   which lengthens the text common to a run's windows, the next digits. After the last pass a
   run is one suffix, and equal groups are exactly the repeated windows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest
from zstandard import ZstdCompressor, ZstdDecompressor

from wirewatch.llm.common import documents, stored

DEPTH = 100
ANCHOR = 20
PIECE = 16
EDGE_COLUMNS = ["doc_id", "version", "at", "low", "high", "near", "far", "digit", "left", "right"]
GROUP_BYTES = 1 << 18
KNOWN, LEAD_BITS = 1 << 31, 8
BASE = 0x9E3779B97F4A7C15
CODES = np.random.default_rng(11).integers(0, 1 << 63, 256, dtype=np.uint64) * 2 + 1


def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base, dtype=np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


class Hashes:
    """Hashes of any substring of `blob`, modulo 2^64, from running sums."""

    def __init__(self, blob: bytes):
        codes = CODES[np.frombuffer(blob, dtype=np.uint8)]
        self.sums = np.concatenate([[np.uint64(0)], np.cumsum(codes * _powers(BASE, len(blob) or 1)[:len(blob)])])
        self.back = _powers(pow(BASE, -1, 1 << 64), len(blob) + 1)

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (self.sums[end] - self.sums[start]) * self.back[start]


def runs_of(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """Runs of windows that share an anchor: text number, start, end, place and hash of the
    anchor, and hash of the stretch from start to end. Sorted by text and start."""
    lengths = np.array([len(t) for t in texts], dtype=np.int64)
    ends = lengths.cumsum()
    hashes, n = Hashes(b"".join(texts)), int(ends[-1])
    if n < DEPTH:
        return tuple(np.empty(0, dtype=t) for t in [np.int64] * 4 + [np.uint64] * 2)
    place = np.arange(n - ANCHOR + 1)
    anchors = hashes.of(place, place + ANCHOR)
    # Least hash in each window, leftmost if tied: upper half hash, lower half position.
    least = (anchors & np.uint64(0xFFFFFFFF00000000)) | place.astype(np.uint64)
    span, reach = 1, DEPTH - ANCHOR + 1
    while 2 * span <= reach:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    least = np.minimum(least[:len(least) - (reach - span)], least[reach - span:])
    inside = np.ones(n + 1, dtype=bool)
    too_late = np.maximum(ends[:, None] - np.arange(DEPTH - 1) - 1, (ends - lengths)[:, None])
    inside[np.where(lengths[:, None] > 0, too_late, n)] = False
    start = np.flatnonzero(inside[:len(least)])
    at = (least[start] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.diff(at, prepend=-1))
    low, high = start[first], start[np.append(first[1:], len(start)) - 1] + DEPTH if len(start) else start
    text = np.searchsorted(ends, low, side="right")
    offset = (ends - lengths)[text]
    return (text, low - offset, high - offset, at[first] - offset, anchors[at[first]],
            hashes.of(low, high))


def _grouped(texts: list[bytes]) -> Iterator[tuple[int, list[bytes]]]:
    first, held = 0, 0
    for n, text in enumerate(texts):
        held += len(text)
        if held > GROUP_BYTES:
            yield first, texts[first:n + 1]
            first, held = n + 1, 0
    if first < len(texts):
        yield first, texts[first:]


def _once(table: pa.Table) -> pa.Table:
    """Sorted texts without the rows that repeat the one before."""
    keys = list(zip(table["doc_id"].to_pylist(), table["version"].to_pylist()))
    new = [n for n, key in enumerate(keys) if n == 0 or key != keys[n - 1]]
    return table if len(new) == len(keys) else table.take(new)


def _find_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every run of a batch of texts; runs that repeat within the batch as removed spans."""
    for batch in batches:
        table = _once(pa.Table.from_batches([batch]).sort_by([("doc_id", "ascending"), ("version", "ascending")]))
        texts = [t or b"" for t in table["text"].to_pylist()]
        parts = [(text + first, *rest) for first, group in _grouped(texts)
                 for text, *rest in [runs_of(group)]]
        if not parts:
            continue
        text, start, end, at, digit, stretch = (np.concatenate(c) for c in zip(*parts))
        both = digit * np.uint64(3) ^ stretch
        order = np.argsort(both, kind="stable")
        known = np.zeros(len(text), dtype=bool)
        known[order[1:]] = both[order[1:]] == both[order[:-1]]
        # Removed spans of a text that touch become one; any digit will do, so spread them.
        k = np.flatnonzero(known)
        opens = np.ones(len(k), dtype=bool)
        opens[1:] = (text[k[1:]] != text[k[:-1]]) | (start[k[1:]] > end[k[:-1]])
        opens = np.flatnonzero(opens)
        closes = np.append(opens[1:], len(k))[:len(opens)] - 1
        end[k[opens]] = end[k[closes]]
        digit[known] = both[known] ^ (text[known].astype(np.uint64) * np.uint64(BASE))
        kept = np.concatenate([np.flatnonzero(~known), k[opens]])
        ids = table.select(["doc_id", "version"]).take(pa.array(text[kept])).combine_chunks()
        # One number holds a row's place, to keep the largest shuffle small; see `_placed`.
        extent = np.where(known, end - start + KNOWN, (end - start << LEAD_BITS) + at - start)
        yield pa.RecordBatch.from_arrays(
            [pa.array(digit[kept].view(np.int64)), pa.array(stretch[kept].view(np.int64)),
             pa.concat_arrays(ids["doc_id"].chunks) if len(kept) else pa.array([], ids["doc_id"].type),
             pa.concat_arrays(ids["version"].chunks) if len(kept) else pa.array([], pa.int32()),
             pa.array(((start << 32) + extent)[kept])],
            ["digit", "stretch", "doc_id", "version", "place"])


def _placed(runs: DataFrame) -> DataFrame:
    """Unpack `place`: upper half the start, lower half the width and the anchor's distance.

    Where `KNOWN` is set the run is a removed span of any width, and its anchor is of no use.
    """
    start = F.shiftright("place", 32).cast("int")
    extent = F.col("place").bitwiseAND(F.lit(KNOWN - 1)).cast("int")
    known = F.col("place").bitwiseAND(F.lit(KNOWN)) != 0
    return runs.select(
        "digit", "stretch", "doc_id", "version", known.alias("known"), start.alias("start"),
        (start + F.when(known, extent).otherwise(F.shiftright(extent, LEAD_BITS))).alias("end"),
        (start + extent.bitwiseAND(F.lit((1 << LEAD_BITS) - 1))).alias("at"))


def _settled(rows: DataFrame, digit: list[str], whole: list[str]) -> DataFrame:
    """Mark copies and drop rows that stand alone.

    `rows` are partitioned by `digit`. Of those with equal `digit` and `whole` all but the first
    are `copy`, as are `known` ones. First ones stay only if their digit also occurs with
    another whole. Where a document's row repeats, the same place in each is first together.
    """
    by_digit = Window.partitionBy(*digit)
    by_whole = Window.partitionBy(*digit, *whole).orderBy(
        F.col("doc_id").asc_nulls_last(), "version", "start")
    return (rows.withColumn("copy", F.col("known") | (F.rank().over(by_whole) > 1))
            .withColumn("varied", F.min(F.struct(*whole)).over(by_digit)
                        != F.max(F.struct(*whole)).over(by_digit))
            .where("copy or varied").drop("varied"))


def _with_spans(texts: DataFrame, spans: DataFrame, how: str) -> DataFrame:
    """Texts with the listed spans of each; a text's spans take less room than itself."""
    lists = spans.groupBy("doc_id", "version").agg(F.collect_set("span").alias("spans"))
    lists = lists.withColumnsRenamed({"doc_id": "of", "version": "at_version"})
    return texts.join(lists, F.col("doc_id").eqNullSafe(F.col("of"))
                      & (F.col("version") == F.col("at_version")), how).drop("of", "at_version")


def _spell_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut listed runs at multiples of 16 windows, counted leftwards from their anchor.

    `near` and `far` are the distances from the last and first window of a piece to its anchor.
    `digit` stands for the text that all windows of the whole piece share; `left` and `right`
    are what this piece's own windows cover on either side of it.
    """
    for batch in batches:
        rows = []
        for doc_id, version, packed, spans in zip(*(batch[c].to_pylist() for c in batch.schema.names)):
            text = _unpacked(packed)
            for span in spans:
                at = span["at"]
                first, last = at - span["start"], at - span["end"] + DEPTH
                for low in range(last - last % PIECE, first + 1, PIECE):
                    high = min(low + PIECE - 1, DEPTH - ANCHOR)
                    near, far = max(last, low), min(first, high)
                    rows.append((doc_id, version, at, low, high, near, far,
                                 xxh3_128_digest(text[at - low:at - high + DEPTH]), text[at - far:at - low],
                                 text[at - high + DEPTH:at - near + DEPTH]))
                    if len(rows) == 50_000:
                        yield _edge_rows(rows, batch.schema)
                        rows = []
        if rows:
            yield _edge_rows(rows, batch.schema)


def _edge_rows(rows: list[tuple], of: pa.Schema) -> pa.RecordBatch:
    kinds = [of.field("doc_id").type, *[pa.int32()] * 6, *[pa.binary()] * 3]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], EDGE_COLUMNS)


def _shorter(pieces: DataFrame, length: int) -> DataFrame:
    """Cut pieces at multiples of `length`; what they come to share moves into the digit."""
    low = F.col("cut") * length
    high = F.least(low + (length - 1), F.col("high"))
    near, far = F.greatest("near", low), F.least("far", high)
    return pieces.withColumn("cut", F.explode(F.sequence(
        F.floor(F.col("near") / length).cast("int"), F.floor(F.col("far") / length).cast("int")))).select(
        "doc_id", "version", "at", low.alias("low"), high.alias("high"), near.alias("near"), far.alias("far"),
        F.concat(F.substring("left", F.length("left") - (low - F.col("low")) + 1, low - F.col("low")), "digit",
                 F.substring("right", F.lit(1), F.col("high") - high)).alias("digit"),
        F.substring("left", F.col("far") - far + 1, far - low).alias("left"),
        F.substring("right", F.col("high") - high + 1, high - near).alias("right"))


def _pack(texts: DataFrame) -> DataFrame:
    """Compress texts for the shuffles that bring them together with their spans."""

    @F.pandas_udf("binary")
    def pack(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        pressed = ZstdCompressor(level=6)
        for batch in batches:
            yield pd.Series([pressed.compress(t or b"") for t in batch], dtype=object)

    return texts.select("doc_id", "version", pack("text").alias("text"))


def _unpacked(packed: bytes) -> bytes:
    return ZstdDecompressor().decompress(packed)


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        n_removed, n_spans, digests = [], [], []
        sizes = []
        for packed, spans in zip(batch["text"].to_pylist(), batch["spans"].to_pylist()):
            text, kept, at, count = _unpacked(packed), hashlib.sha256(), 0, 0
            sizes.append(len(text))
            end, removed = -1, 0
            for span in sorted((s["start"], s["end"]) for s in spans or []):
                if span[0] > end:
                    kept.update(text[at:span[0]])
                    count, end = count + 1, span[0]
                removed += max(span[1] - end, 0)
                at = end = max(end, span[1])
            kept.update(text[at:])
            n_removed.append(removed)
            n_spans.append(count)
            digests.append(kept.hexdigest())
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(sizes, pa.int64()),
             pa.array(n_removed, pa.int64()), pa.array(n_spans, pa.int64()), pa.array(digests, pa.string())],
            ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])


def repeated_spans(texts: DataFrame) -> DataFrame:
    """Byte spans covered by a 100-byte string that also starts earlier.

    `texts` has `doc_id`, `version` and binary `text`. Earlier means a smaller id (null ids
    come last), then a smaller version, then a smaller position. Returns `doc_id`, `version`
    and `span` (start and end); spans may overlap.
    """
    kind = dict(texts.dtypes)["doc_id"]
    runs = texts.mapInArrow(_find_runs, f"digit long, stretch long, doc_id {kind}, version int, "
                                        "place long")
    first = stored(_settled(_placed(runs.repartition("digit")), ["digit"], ["stretch"]).select(
        "doc_id", "version", "copy", "start", "end", "at"), "runs")
    found = [first.where("copy").select("doc_id", "version", F.struct("start", "end").alias("span"))]
    edges = _with_spans(_pack(texts), first.where("not copy").select(
        "doc_id", "version", F.struct("start", "end", "at").alias("span")), "inner")
    left = edges.select("doc_id", "version", "text", "spans").mapInArrow(
        _spell_out, f"doc_id {kind}, version int, at int, low int, high int, near int, far int, "
                    "digit binary, left binary, right binary")
    for length in (PIECE, 4, 1):
        pieces = left if length == PIECE else _shorter(left, length)
        done = stored(_settled(
            pieces.repartition("low", "digit").withColumn("known", F.lit(False))
            .withColumn("start", F.col("at") - F.col("far")),
            ["low", "digit"], ["near", "far", "left", "right"]), "pieces")
        found.append(done.where("copy").select("doc_id", "version", F.struct(
            "start", (F.col("at") - F.col("near") + DEPTH).alias("end")).alias("span")))
        left = done.where("not copy").drop("copy", "known", "start")
    return reduce(DataFrame.unionByName, found)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """What is left of each text without its repeated bytes.

    `docs` has `doc_id` and `text`; a null text counts as an empty one. Every row returns:
    `doc_id`, `n_bytes`, `n_removed`, `n_spans` (maximal removed stretches) and `kept_sha256`,
    the checksum of the remaining bytes. Rows with equal ids and different texts are told
    apart by a checksum of their text; fully equal rows count as one document.
    """
    texts = docs.select("doc_id", F.hash("text").alias("version"), F.col("text").cast("binary").alias("text"))
    kind = dict(docs.dtypes)["doc_id"]
    return _with_spans(_pack(texts), repeated_spans(texts), "left").select("doc_id", "text", "spans").mapInArrow(
        _cut_out, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Every document's size, removed bytes and checksum after removing repeats."""
    return remove_repeats(documents(spark, root))
