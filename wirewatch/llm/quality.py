"""Document quality by attention over passages.

A document is a bag of passages of which only some may show that it is junk. Every passage
is encoded on its own; a gated attention layer, learned from document labels alone, weighs
the passages, and the score is read from their weighted mean.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wirewatch.llm.common import documents
from wirewatch.sources.tables import read_table

PASSAGE_BYTES = 1000
GROUP_BYTES = 4_000_000

# Byte classes whose pairs describe the texture of a passage; other bytes share class 0.
BYTE_CLASSES = ["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t\r",
                "\n", ".", ",;:", "!?", "|", "#*$%&@^~=+<>\\_", "\"'`()[]{}-/"]
CLASS_OF_BYTE = np.zeros(256, dtype=np.int64)
for _number, _members in enumerate(BYTE_CLASSES, start=1):
    CLASS_OF_BYTE[list(_members.encode())] = _number
CLASS_OF_BYTE[128:] = len(BYTE_CLASSES) + 1
N_CLASSES = len(BYTE_CLASSES) + 2
N_FEATURES = N_CLASSES * N_CLASSES + 2


def _groups(texts: list[bytes]) -> Iterator[list[bytes]]:
    group, held = [], 0
    for text in texts:
        if group and held + len(text) > GROUP_BYTES:
            yield group
            group, held = [], 0
        group.append(text)
        held += len(text)
    if group:
        yield group


def encode_passages(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Features of every passage of every text, and the number of passages per text.

    A passage is 1,000 bytes (the last one of a text is shorter). It is encoded as square
    roots of its byte-class pair shares, its length and how far it compresses. An empty
    text has one passage.
    """
    blob = b"\n".join(texts) + b"\n"
    lengths = np.array([len(t) + 1 for t in texts])
    counts = -(-lengths // PASSAGE_BYTES)
    sizes = np.full(counts.sum(), PASSAGE_BYTES)
    last = counts.cumsum() - 1
    sizes[last] = lengths - (counts - 1) * PASSAGE_BYTES
    classes = CLASS_OF_BYTE[np.frombuffer(blob, dtype=np.uint8)]
    cell = np.repeat(np.arange(len(sizes)) * N_CLASSES * N_CLASSES, sizes) + classes * N_CLASSES
    following = np.append(classes[1:], 0)
    following[lengths.cumsum() - 1] = 0
    cell += following
    pairs = np.bincount(cell, minlength=len(sizes) * N_CLASSES * N_CLASSES)
    ends = sizes.cumsum()
    packed = np.array([len(zlib.compress(blob[e - n:e], 1)) for e, n in zip(ends, sizes)])
    features = np.empty((len(sizes), N_FEATURES), dtype=np.float32)
    features[:, :-2] = np.sqrt(pairs.reshape(len(sizes), -1) / sizes[:, None])
    features[:, -2] = np.log1p(sizes) / np.log(PASSAGE_BYTES)
    features[:, -1] = packed / (sizes + 12)
    return features, counts


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class AttentionModel:
    """Encoder layer, gated attention and output layer, fitted by Adam on document labels."""

    def __init__(self, hidden: int = 24, gate: int = 12, seed: int = 7):
        draw = np.random.default_rng(seed).normal
        self.p = {
            "encode": draw(0, 0.3, (N_FEATURES, hidden)), "shift": np.zeros(hidden),
            "value": draw(0, 0.3, (hidden, gate)), "open": draw(0, 0.3, (hidden, gate)),
            "weigh": draw(0, 0.3, gate), "out": draw(0, 0.3, hidden), "bias": np.zeros(1)}

    def _forward(self, x: np.ndarray, counts: np.ndarray) -> dict[str, np.ndarray]:
        p, starts = self.p, counts.cumsum() - counts
        h = np.tanh(x @ p["encode"] + p["shift"])
        value, gate = np.tanh(h @ p["value"]), _sigmoid(h @ p["open"])
        energy = (value * gate) @ p["weigh"]
        weight = np.exp(energy - np.repeat(np.maximum.reduceat(energy, starts), counts))
        weight /= np.repeat(np.add.reduceat(weight, starts), counts)
        bag = np.add.reduceat(h * weight[:, None], starts)
        return {"h": h, "value": value, "gate": gate, "weight": weight, "bag": bag,
                "score": _sigmoid(bag @ p["out"] + p["bias"])}

    def score(self, x: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return self._forward(x, counts)["score"]

    def fit(self, x: np.ndarray, counts: np.ndarray, labels: np.ndarray, steps: int = 250,
            rate: float = 0.02, decay: float = 1e-4) -> AttentionModel:
        p, starts = self.p, counts.cumsum() - counts
        mean = {k: np.zeros_like(v) for k, v in p.items()}
        square = {k: np.zeros_like(v) for k, v in p.items()}
        for step in range(1, steps + 1):
            f = self._forward(x, counts)
            error = (f["score"] - labels) / len(labels)
            to_h = np.repeat(error[:, None] * p["out"], counts, axis=0)
            to_weight = (f["h"] * to_h).sum(1)
            usual = np.repeat(np.add.reduceat(f["weight"] * to_weight, starts), counts)
            to_energy = f["weight"] * (to_weight - usual)
            mixed = to_energy[:, None] * p["weigh"]
            to_value = mixed * f["gate"] * (1 - f["value"] ** 2)
            to_gate = mixed * f["value"] * f["gate"] * (1 - f["gate"])
            to_h = to_h * f["weight"][:, None] + to_value @ p["value"].T + to_gate @ p["open"].T
            to_h *= 1 - f["h"] ** 2
            slope = {"encode": x.T @ to_h, "shift": to_h.sum(0), "value": f["h"].T @ to_value,
                     "open": f["h"].T @ to_gate, "weigh": (f["value"] * f["gate"]).T @ to_energy,
                     "out": f["bag"].T @ error, "bias": error.sum(keepdims=True)}
            for k in p:
                g = slope[k] + decay * p[k]
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.999 * square[k] + 0.001 * g * g
                p[k] -= rate * (mean[k] / (1 - 0.9 ** step)) / (
                    np.sqrt(square[k] / (1 - 0.999 ** step)) + 1e-8)
        return self


def _as_bytes(texts: pd.Series) -> list[bytes]:
    return [b"" if t is None else t.encode() for t in texts]


def held_out(doc_id: str = "doc_id") -> Column:
    """One fifth of the ids, chosen by checksum, that no model may learn from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def fit_quality(docs: DataFrame, labels: DataFrame, max_documents: int = 4000,
                max_passages: int = 64) -> AttentionModel:
    """Learn from labelled documents outside the held-out fifth.

    At most `max_documents` of them, those with the smallest id hashes, are read, and at
    most `max_passages` passages of each, evenly spread; both bound the driver's memory.
    Ids labelled both ways count by their majority. Without labels every document scores
    by the untrained model's bias, as good.
    """
    chosen = (labels.select("doc_id", "quality").where("doc_id is not null and quality is not null")
              .where(~held_out()).groupBy("doc_id")
              .agg((F.avg("quality") >= 0.5).cast("int").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents))

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for quality, text in zip(batch["quality"], _as_bytes(batch["text"])):
                x, _ = encode_passages([text])
                kept = np.unique(np.linspace(0, len(x) - 1, max_passages).astype(int))
                yield pd.DataFrame({"quality": [quality], "x": [x[kept].tobytes()]})

    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .select("quality", "text").mapInPandas(encode, "quality int, x binary")
            .limit(2 * max_documents).collect())
    model = AttentionModel()
    if not rows:
        model.p["out"][:] = 0
        model.p["bias"][:] = 1
        return model
    rows.sort()
    bags = [np.frombuffer(r.x, dtype=np.float32).reshape(-1, N_FEATURES) for r in rows]
    return model.fit(np.concatenate(bags).astype(float), np.array([len(b) for b in bags]),
                     np.array([r.quality for r in rows], dtype=float))


def quality_score(model: AttentionModel, text: str = "text") -> Column:
    """Probability that the whole text is good; a null text counts as an empty one."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            parts = [model.score(*encode_passages(g)) for g in _groups(_as_bytes(batch))]
            yield pd.Series(np.concatenate(parts) if parts else np.empty(0))

    return score(F.col(text))


def document_quality(spark: SparkSession, root: str, keep_from: float = 0.3) -> DataFrame:
    """Quality of every document: `score` from 0 to 1 and `predicted`, 1 from `keep_from` up."""
    docs = documents(spark, root)
    model = fit_quality(docs, read_table(spark, root, "labels"))
    return (docs.select("doc_id", held_out().alias("held_out"), quality_score(model).alias("score"))
            .withColumn("predicted", (F.col("score") >= keep_from).cast("int")))
