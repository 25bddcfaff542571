"""Encoding text into subword pieces with its N best segmentations, and decoding it again.

All ways to cut a text into pieces form a lattice. A forward Viterbi pass gives the best
score from the start to every place. Searching backwards from the end, these scores are the
exact cost of what is still missing, so A* pops complete segmentations in order of score.

No piece continues across the start of a word, so the lattice of a text is a chain of small
ones, one per word with the spaces before it. Each is searched by itself, and the best
segmentations of a text change the words that lose least. The forward pass runs over all new
words of a batch at once and also keeps the second-best score, which tells what a word loses;
only the words worth changing are then searched backwards.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush, nsmallest
from itertools import chain

import numpy as np
import pandas as pd
import regex
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from wirewatch.llm.common import documents

BLANK = "▁"
WORDS = regex.compile(f"{BLANK}*[^{BLANK}]+|{BLANK}+")
MOST_WORDS = 150_000
WORDS_AT_ONCE = 8192
UNKNOWN_PENALTY = 10.0
LONGEST_AT_ONCE = 64
SLOT_BITS = 18
GROUP_CHARS = 1 << 18
HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
ENCODING = ("pieces array<int>, log_prob double, alternatives array<struct<"
            "log_prob:double,changes:array<struct<at:int,length:int,pieces:array<int>>>>>")


class WordNumbers(dict):
    """Numbers words as they are looked up first; `new` lists those not yet segmented."""

    def __init__(self):
        super().__init__()
        self.new: list[str] = []

    def __missing__(self, word: str) -> int:
        self.new.append(word)
        self[word] = number = len(self)
        return number


def piece_texts(model: SentencePieceProcessor) -> list[bytes]:
    """Text of every piece; control pieces have none."""
    texts = []
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i)
        nothing = model.is_control(i) or model.is_unknown(i) or model.is_unused(i)
        texts.append(bytes([int(piece[1:-1], 16)]) if model.is_byte(i) else
                     b"" if nothing else piece.replace(BLANK, " ").encode())
    return texts


def joined(texts: list[bytes], pieces: list[int]) -> str:
    """The pieces' text, without the space that encoding puts first."""
    return b"".join(map(texts.__getitem__, pieces))[1:].decode("utf-8", "surrogatepass")


class PieceModel:
    """Pieces of a model file with log-probabilities.

    Models trained by merging store ranks, not probabilities; by Zipf's law the piece of rank
    r is taken to have a probability in proportion to 1 / r.
    """

    def __init__(self, path: str):
        model = SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        plain = [i for i in range(size) if not (model.is_control(i) or model.is_unknown(i)
                                                or model.is_byte(i) or model.is_unused(i))]
        total = math.log(sum(1 / rank for rank in range(1, len(plain) + 1)))
        # (log-probability, ids) by text. Every prefix of a piece is a key too, with an empty
        # value if it is no piece, to end searches early.
        self.pieces: dict[str, tuple] = {}
        for rank, i in enumerate(plain, start=1):
            piece = model.id_to_piece(i)
            if BLANK in piece.lstrip(BLANK):
                raise ValueError(f"piece {piece!r} continues across the start of a word")
            for n in range(1, len(piece)):
                self.pieces.setdefault(piece[:n], ())
            self.pieces[piece] = -math.log(rank) - total, (i,)
        self.bytes = {int(model.id_to_piece(i)[1:-1], 16): i for i in range(size) if model.is_byte(i)}
        if len(self.bytes) < 256:
            raise ValueError("the model has no pieces for single bytes")
        self.text = piece_texts(model)
        self.unknown = -math.log(len(plain)) - total - UNKNOWN_PENALTY
        self.scores = np.full(size, self.unknown)
        for score, (i,) in filter(None, self.pieces.values()):
            self.scores[i] = score
        self.longest = max(map(len, self.pieces))
        self.characters = np.array([ord(p) for p in self.pieces if len(p) == 1], dtype=np.uint64)
        hashed = {}
        for piece, value in self.pieces.items():
            code = 0
            for c in piece:
                code = (code * int(HASH_BASE) + ord(c) + 1) % (1 << 64)
            hashed[code * int(HASH_BASE) % (1 << 64)] = value[1][0] if value else -1
        if len(hashed) < len(self.pieces):
            raise ValueError("two pieces have the same hash")
        # Sorted hashes, closed by a value above all, and where those with equal first bits start.
        self.hashes = np.array([*sorted(hashed), (1 << 64) - 1], dtype=np.uint64)
        self.hashed = np.array([hashed.get(code, -1) for code in self.hashes.tolist()], dtype=np.int32)
        self.slots = np.searchsorted(self.hashes, np.arange(1 << SLOT_BITS, dtype=np.uint64)
                                     << np.uint64(64 - SLOT_BITS))
        self.forget()

    def forget(self) -> None:
        """Drop all remembered words: number by word, then pieces, counts and losses."""
        self.words = WordNumbers()
        self.known, self.sizes, self.losses = _nothing()
        self.starts = np.empty(0, dtype=np.int64)

    def best_of_word(self, word: str, n_best: int) -> list[tuple[float, tuple[int, ...]]]:
        """Up to `n_best` segmentations of a word, best first: (log-probability, pieces)."""
        find, size = self.pieces.get, len(word)
        best = [0.0] + [-math.inf] * size
        into: list[list] = [[] for _ in best]
        for start in range(size):
            before, end = best[start], start + 1
            while end <= size and (piece := find(word[start:end])) is not None:
                if piece:
                    into[end].append((start, piece))
                    if before + piece[0] > best[end]:
                        best[end] = before + piece[0]
                end += 1
            if end == start + 1:
                spelt = [self.bytes[b] for b in word[start].encode("utf-8", "surrogatepass")]
                piece = (self.unknown * len(spelt), tuple(spelt))
                into[end].append((start, piece))
                best[end] = max(best[end], before + piece[0])
        # The n best ways from a place to the end are the first n that reach it, so no place is
        # left more often: ties in long runs of one letter stay cheap.
        found, left, order = [], [0] * (size + 1), 0
        agenda = [(-best[size], size, 0, 0.0, None)]
        while agenda and len(found) < n_best:
            total, place, _, behind, path = heappop(agenda)
            if not place:
                found.append((-total, _flat(path)))
            elif left[place] < n_best:
                left[place] += 1
                for start, (score, ids) in into[place]:
                    order += 1
                    so_far = behind + score
                    heappush(agenda, (-(so_far + best[start]), start, order, so_far, (ids, path)))
        return found

    def learn(self) -> None:
        """Find the best pieces of new words, and the loss of their second-best segmentation."""
        new = self.words.new
        short = [w for w in new if len(w) <= LONGEST_AT_ONCE]
        portions = [self._forward(short[n:n + WORDS_AT_ONCE]) for n in range(0, len(short), WORDS_AT_ONCE)]
        pieces, sizes, losses = (np.concatenate(c) for c in zip(_nothing(), *portions))
        for word in new:
            if len(word) > LONGEST_AT_ONCE:
                found = self.best_of_word(word, 2)
                pieces = np.append(pieces, np.array(found[0][1], dtype=np.int32))
                sizes = np.append(sizes, len(found[0][1]))
                losses = np.append(losses, found[0][0] - found[1][0] if len(found) > 1 else np.inf)
        starts = len(self.known) + sizes.cumsum() - sizes
        # Long words came last; put all in the order of their numbers.
        order = np.argsort([len(w) > LONGEST_AT_ONCE for w in new], kind="stable").argsort(kind="stable")
        self.known = np.append(self.known, pieces)
        self.starts = np.append(self.starts, starts[order])
        self.sizes, self.losses = np.append(self.sizes, sizes[order]), np.append(self.losses, losses[order])
        new.clear()

    def _forward(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Viterbi over many words: their pieces end to end, piece counts and losses.

        Words lie end to end with a gap of one, so that place `p` of the scores stands before
        character `p`. Each round moves all words one character on.
        """
        text = "\n".join(words) + "\n"
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        last = lengths.cumsum() + np.arange(len(words))
        first = last - lengths
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4").astype(np.uint64)
        codes[last] = 0x110000
        # All pieces anywhere in the words: start, length and number; most searches end early.
        spelt = np.flatnonzero((codes < 0x110000) & ~np.isin(codes, self.characters))
        edges = [(spelt, np.ones(len(spelt), dtype=np.int64), np.full(len(spelt), -1))]
        alive, value = np.flatnonzero(codes < 0x110000), np.uint64(0)
        for n in range(1, self.longest + 1):
            value = value * HASH_BASE + codes[alive + n - 1] + np.uint64(1)
            mixed = value * HASH_BASE  # spreads short texts as well
            slot = self.slots[mixed >> np.uint64(64 - SLOT_BITS)]
            while (late := self.hashes[slot] < mixed).any():
                slot += late
            hit = self.hashes[slot] == mixed
            alive, value, slot = alive[hit], value[hit], slot[hit]
            ids = self.hashed[slot]
            edges.append((alive[ids >= 0], np.full((ids >= 0).sum(), n), ids[ids >= 0]))
        start, length, ids = (np.concatenate(c) for c in zip(*edges))
        score = np.where(ids >= 0, self.scores[ids], self.unknown * _utf8_sizes(codes[start]))
        depth = start - np.repeat(first, lengths + 1)[start]
        order = np.argsort(depth, kind="stable")
        rounds = np.searchsorted(depth[order], np.arange(depth.max() + 2))
        best = np.full(len(codes), -np.inf)
        second, back = best.copy(), np.zeros(len(best), dtype=np.int64)
        best[first] = 0
        for low, high in zip(rounds, rounds[1:]):
            edge = order[low:high]  # from one depth, so no two lead to the same place
            here, to = start[edge], start[edge] + length[edge]
            one, two, was = best[here] + score[edge], second[here] + score[edge], best[to]
            second[to] = np.maximum(np.maximum(np.minimum(one, was), second[to]), two)
            best[to] = np.maximum(one, was)
            back[to] = np.where(one > was, edge, back[to])
        # Walk back from the ends of all words at once.
        place, word, found = last, np.arange(len(words)), []
        while len(place):
            edge = back[place]
            found.append((word, edge))
            going = start[edge] > first[word]
            place, word = start[edge[going]], word[going]
        word, edge = (np.concatenate(c) for c in zip(*found))
        order = np.argsort(start[edge], kind="stable")
        word, edge = word[order], edge[order]
        ids = ids[edge].astype(np.int32)
        if (ids < 0).any():
            parts = [[i] if i >= 0 else [self.bytes[b] for b in text[p].encode("utf-8", "surrogatepass")]
                     for i, p in zip(ids.tolist(), start[edge].tolist())]
            word = np.repeat(word, [len(part) for part in parts])
            ids = np.array(list(chain.from_iterable(parts)), dtype=np.int32)
        return ids, np.bincount(word, minlength=len(words)), best[last] - second[last]

    def encode_all(self, texts: list[str], n_best: int) -> Iterator[tuple]:
        """Best pieces of each text, their log-probability, and the runners-up."""
        if len(self.words) > MOST_WORDS:
            self.forget()
        words = [WORDS.findall(BLANK + t.replace(" ", BLANK)) if t else [] for t in texts]
        numbers = [np.fromiter(map(self.words.__getitem__, row), np.int64, len(row)) for row in words]
        self.learn()
        for row, at in zip(words, numbers):
            if not row:
                yield np.empty(0, dtype=np.int32), 0.0, []
                continue
            sizes = self.sizes[at]
            ends = sizes.cumsum()
            pieces = self.known[np.repeat(self.starts[at] - ends + sizes, sizes) + np.arange(ends[-1])]
            score = float(self.scores[pieces].sum())
            others = []
            if n_best > 1:
                losses = self.losses[at]
                cheap = np.argsort(losses, kind="stable")[:n_best - 1] if n_best > 2 else [losses.argmin()]
                found = [(int(ends[n] - sizes[n]), self.best_of_word(row[n], n_best)) for n in sorted(cheap)]
                others = [{"log_prob": score - loss, "changes": changes}
                          for loss, changes in runners_up(found, n_best - 1)]
            yield pieces, score, others

    def decode(self, pieces: list[int]) -> str:
        """Text of the pieces, without the space that encoding puts first."""
        return joined(self.text, pieces)


def _flat(path: tuple | None) -> tuple[int, ...]:
    pieces = []
    while path:
        ids, path = path
        pieces += ids
    return tuple(pieces)


def _nothing() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return np.empty(0, dtype=np.int32), np.empty(0, dtype=np.int64), np.empty(0)


def _utf8_sizes(codes: np.ndarray) -> np.ndarray:
    return 1 + (codes > 0x7F).astype(int) + (codes > 0x7FF) + (codes > 0xFFFF)


def runners_up(words: list, wanted: int) -> list[tuple[float, list[dict]]]:
    """The `wanted` least losses over the best segmentation, and what each one changes.

    `words` are those that lose least, with the number of pieces before each and its
    segmentations. A change names the first piece it replaces, how many, and the new pieces.
    Only the `wanted` cheapest single changes can take part; combinations come in order of loss.
    """
    single = nsmallest(wanted, ((found[0][0] - other[0], n, k) for n, (_, found) in enumerate(words)
                                for k, other in enumerate(found[1:], start=1)))
    best, agenda = [], [(loss, (i,)) for i, (loss, _, _) in enumerate(single)]
    heapify(agenda)
    while agenda and len(best) < wanted:
        loss, chosen = heappop(agenda)
        best.append((loss, sorted(single[i][1:] for i in chosen)))
        taken = {single[i][1] for i in chosen}
        for i in range(chosen[-1] + 1, len(single)):
            if single[i][1] not in taken:
                heappush(agenda, (loss + single[i][0], (*chosen, i)))
    return [(loss, [{"at": words[n][0], "length": len(words[n][1][0][1]), "pieces": list(words[n][1][k][1])}
                    for n, k in changes]) for loss, changes in best]


def text_groups(texts: Iterable[str | None]) -> Iterator[list[str]]:
    """All texts in order, in groups that end once they hold over GROUP_CHARS characters."""
    group, held = [], 0
    for text in texts:
        group.append(text or "")
        held += len(group[-1])
        if held > GROUP_CHARS:
            yield group
            group, held = [], 0
    if group:
        yield group


@lru_cache(2)
def _model(name: str) -> PieceModel:
    return PieceModel(SparkFiles.get(name))


def encoded(spark: SparkSession, model: str, n_best: int = 2, text: str = "text", check: bool = False) -> Column:
    """Best segmentation of the whole text and the next `n_best` - 1, as a struct.

    `model` is the path of a model file with byte pieces; executors get a copy. Null and empty
    texts have no pieces. Every text survives decoding but for the sign that pieces use for a
    space (U+2581), which comes back as one; `check` adds whether it did, as `restored`.
    """
    spark.sparkContext.addFile(model)
    name = os.path.basename(model)

    @F.pandas_udf(ENCODING + (",restored boolean" if check else ""))
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        pieces = _model(name)
        for batch in batches:
            # One answer a group: a worker never holds the pieces of a whole batch.
            for group in text_groups(batch):
                found = pd.DataFrame(pieces.encode_all(group, n_best), columns=["pieces", "log_prob", "alternatives"])
                if check:
                    found["restored"] = [pieces.decode(row) == text for row, text in zip(found["pieces"], group)]
                yield found

    return encode(F.col(text))


def decoded(spark: SparkSession, model: str, pieces: str = "pieces") -> Column:
    """Text of an array of pieces; a null array gives an empty text."""
    spark.sparkContext.addFile(model)
    name = os.path.basename(model)

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        texts = piece_texts(SentencePieceProcessor(model_file=SparkFiles.get(name)))
        for batch in batches:
            yield pd.Series([joined(texts, [] if p is None else p) for p in batch], dtype=object)

    return decode(F.col(pieces))


def default_model() -> str:
    """`piece_bpe_32k.model` in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_pieces(spark: SparkSession, root: str, model: str | None = None, n_best: int = 3) -> DataFrame:
    """Every document's pieces with the next best segmentations, and whether they decode to its text."""
    model = model or default_model()
    return (documents(spark, root).select("doc_id", encoded(spark, model, n_best, check=True).alias("e"))
            .select("doc_id", F.size("e.pieces").alias("n_pieces"), "e.*"))
