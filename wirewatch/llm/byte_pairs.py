"""Byte-pair encoding by backtracking over longest matches, and decoding by an offset table.

An Aho-Corasick automaton gives the longest token that starts at every byte of a piece. The
encoder takes it if merging would leave it beside the token before, which a table of pairs
tells; if not, it tries the token's shorter prefixes, and steps back when none is left. The one
chain of tokens whose neighbours all stay apart is what merging in rank order gives, and no
place is left twice, so the time is linear in the bytes.

Pieces are remembered with their tokens. The new ones of a group of texts are encoded at once,
each step moving every piece on by one trial.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wirewatch.llm.common import documents
from wirewatch.llm.token_counts import SPLIT_PATTERN, _byte_letters

# SPLIT_PATTERN for texts whose characters all lie below U+0100, where the standard library's
# faster patterns can name the letters, numbers and spaces.
LETTERS, NUMBERS, SPACES = "A-Za-zªµºÀ-ÖØ-öø-ÿ", "0-9²³¹¼-¾", r"\t-\r \x85\xa0"
LATIN_PATTERN = re.compile(
    f" ?[{LETTERS}]+|'(?:[stmd]|re|ve|ll)| ?[{NUMBERS}]+| ?[^{SPACES}{LETTERS}{NUMBERS}]+"
    f"|[{SPACES}]+(?![^{SPACES}])|[{SPACES}]+")
# No piece reaches across a space before a printing character.
SAFE_CUT = re.compile("[ ](?=[!-~])")
MOST_PIECES = 250_000
LONGEST_AT_ONCE = 64
PAIR_SLOT_BITS = 20
PAIR_SPREAD = np.uint64(0x9E3779B97F4A7C15)
GROUP_CHARS = 1 << 20
NEVER = 1 << 30


class PieceNumbers(dict):
    """Numbers pieces as they are met; `new` lists those not yet encoded."""

    def __init__(self, known: list[str]):
        super().__init__({piece: n for n, piece in enumerate(known)})
        self.new: list[str] = []

    def __missing__(self, piece: str) -> int:
        self.new.append(piece)
        self[piece] = number = len(self)
        return number


def gathered(values: np.ndarray, counts: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The values of some rows end to end, and their counts; row n holds `counts[n]` values."""
    starts, counts = (counts.cumsum() - counts)[rows], counts[rows]
    ends = counts.cumsum()
    return values[np.repeat(starts - ends + counts, counts) + np.arange(ends[-1] if len(ends) else 0)], counts


def is_latin(text: str) -> bool:
    """Whether all characters lie below U+0100."""
    try:
        return text.isascii() or bool(text.encode("latin-1"))
    except UnicodeEncodeError:
        return False


class BytePairEncoder:
    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            whole = json.load(file)
        model, split = whole["model"], whole["pre_tokenizer"]
        if model["type"] != "BPE" or split["type"] != "ByteLevel" or split["add_prefix_space"]:
            raise ValueError("only byte-level BPE vocabularies without a prefix space are supported")
        added = {t["content"]: t["id"] for t in whole["added_tokens"]}
        if any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in whole["added_tokens"]):
            raise ValueError("added tokens that depend on the text around them are not supported")
        self.added = added
        self.added_pattern = re.compile("|".join(map(re.escape, sorted(added, key=len, reverse=True))) or "(?!)")
        self.pattern = regex.compile(SPLIT_PATTERN)
        # Bytes are kept as characters of the same number, which the automaton can search.
        letters = {letter: chr(byte) for letter, byte in _byte_letters().items()}
        ids = {"".join(map(letters.__getitem__, t)): i for t, i in model["vocab"].items() if t not in added}
        size = max([*ids.values(), *added.values()]) + 1
        self.length, self.shorter = np.zeros(size, dtype=np.int64), np.full(size, -1, dtype=np.int32)
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for text, i in ids.items():
            self.length[i] = len(text)
            self.shorter[i] = next((ids[text[:n]] for n in range(len(text) - 1, 0, -1) if text[:n] in ids), -1)
            if len(text) > 1:
                self.automaton.add_word(text, i)
        self.automaton.make_automaton()
        self.single = np.array([ids[chr(byte)] for byte in range(256)] + [-1], dtype=np.int64)
        # Merges in the order of their pairs, and for every token the rank and parts of its own merge.
        pairs = [[ids["".join(map(letters.__getitem__, t))] for t in (pair if isinstance(pair, list) else pair.split(" "))]
                 for pair in model["merges"]]
        left, right = np.array(pairs, dtype=np.int64).reshape(-1, 2).T
        order = np.argsort(left << 32 | right)
        self.merges, self.ranks = np.append((left << 32 | right)[order], NEVER << 32), np.append(order, NEVER)
        self.made, self.first_part, self.last_part = (np.full(size, -1, dtype=np.int64) for _ in range(3))
        text_of = {i: text for text, i in ids.items()}
        made = [ids[text_of[a] + text_of[b]] for a, b in pairs]
        self.made[made], self.first_part[made], self.last_part[made] = np.arange(len(pairs)), left, right
        self.forget()

    def forget(self) -> None:
        """Drop all remembered pieces and pairs."""
        self.numbers = PieceNumbers(list(self.added))
        self.known = np.array(list(self.added.values()), dtype=np.int32)
        self.counts = np.ones(len(self.added), dtype=np.int64)
        self.pair_keys = np.full(1 << PAIR_SLOT_BITS, -1, dtype=np.int64)
        self.pair_fits = np.zeros(1 << PAIR_SLOT_BITS, dtype=bool)

    def compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether merging leaves each two tokens side by side.

        Undoes both tokens' merges, latest first. The parts that then touch must have no merge
        that comes before the one undone; of equal merges the one further left comes first.
        """
        fits, todo, before = np.ones(len(left), dtype=bool), np.arange(len(left)), np.full(len(left), NEVER)
        while len(todo):
            pair = left << 32 | right
            at = np.searchsorted(self.merges, pair)
            merges = (self.merges[at] == pair) & (self.ranks[at] < before)
            fits[todo[merges]] = False
            rank_left, rank_right = self.made[left], self.made[right]
            undo_left = rank_left > rank_right
            before = np.where(undo_left, rank_left, rank_right + 1)
            go_on = ~merges & (before > 0)
            left = np.where(undo_left, self.last_part[left], left)[go_on]
            right = np.where(undo_left, right, self.first_part[right])[go_on]
            todo, before = todo[go_on], before[go_on]
        return fits

    def fits(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """`compatible`, looked up in the table of pairs, which keeps the last pair of each slot."""
        pair = left.astype(np.int64) << 32 | right
        slot = (pair.astype(np.uint64) * PAIR_SPREAD >> np.uint64(64 - PAIR_SLOT_BITS)).astype(np.int64)
        found = self.pair_fits[slot]
        new = np.flatnonzero(self.pair_keys[slot] != pair)
        found[new] = self.compatible(pair[new] >> 32, pair[new] & 0xFFFFFFFF)
        self.pair_keys[slot[new]], self.pair_fits[slot[new]] = pair[new], found[new]
        return found

    def encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of all pieces end to end, and how many each piece has."""
        raw = [p if p.isascii() else p.encode("utf-8", "surrogatepass").decode("latin-1") for p in pieces]
        sizes = np.fromiter(map(len, raw), np.int64, len(raw))
        stop = sizes.cumsum() + np.arange(len(raw))
        # One place per byte and one after each piece, where no token starts.
        joined = "\u0100".join([*raw, ""])
        longest = self.single[np.frombuffer(joined.encode("utf-16-le"), dtype=np.uint16)]
        last, token = np.fromiter(chain.from_iterable(self.automaton.iter(joined)), np.int64).reshape(-1, 2).T
        longest[last + 1 - self.length[token]] = token  # later ends are longer tokens
        chosen, closed = np.full(len(longest), -1, dtype=np.int64), np.zeros(len(longest), dtype=bool)
        long, found = sizes > LONGEST_AT_ONCE, []
        for piece in np.flatnonzero(long):
            token = np.array(self._encode_long(longest[stop[piece] - sizes[piece]:stop[piece] + 1].tolist()))
            ends = self.length[token].cumsum()
            found.append((stop[piece] - sizes[piece] + ends - self.length[token], np.full(len(token), piece), token))
        place = (stop - sizes)[~long]
        token = longest[place]
        while len(place):
            before, end = chosen[place], place + self.length[token]
            good = ~closed[end]
            check = np.flatnonzero(good & (before >= 0))
            good[check] = self.fits(before[check], token[check])
            chosen[end[good]] = token[good]
            place = np.where(good, end, place)
            token = np.where(good, longest[place], self.shorter[token])
            stuck = ~good & (token < 0)  # no token fits there, so none may end there
            closed[place[stuck]] = True
            token = np.where(stuck, before, token)
            place = np.where(stuck, place - self.length[token], place)
            going = token >= 0
            place, token = place[going], token[going]
        # Walk back from the ends of all these pieces at once.
        place, piece = stop[~long], np.flatnonzero(~long)
        while len(place):
            token = chosen[place]
            going = token >= 0
            place, piece, token = place[going], piece[going], token[going]
            place = place - self.length[token]
            found.append((place, piece, token))
        place, piece, token = (np.concatenate(c) for c in zip(*found))
        return token[np.argsort(place)].astype(np.int32), np.bincount(piece, minlength=len(raw))

    def _encode_long(self, longest: list[int]) -> list[int]:
        """Tokens of one long piece, found a token at a time."""
        length, shorter, closed, pairs = self.length, self.shorter, set(), {}
        tokens, at, token = [], 0, longest[0]
        while at < len(longest) - 1:
            while token >= 0:
                if at + length[token] not in closed:
                    if not tokens:
                        break
                    pair = tokens[-1], token
                    if pair not in pairs:
                        pairs[pair] = bool(self.compatible(np.array([pair[0]]), np.array([token]))[0])
                    if pairs[pair]:
                        break
                token = int(shorter[token])
            if token < 0:
                closed.add(at)
                token = tokens.pop()
                at -= int(length[token])
            else:
                tokens.append(token)
                at += int(length[token])
                token = longest[at]
        return tokens

    def encode_all(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of all texts end to end, and how many each text has."""
        numbers, sizes = array("q"), []
        for text in texts:
            held, start = len(numbers), 0
            while start < len(text):
                cut = SAFE_CUT.search(text, start + GROUP_CHARS)
                end = cut.start() if cut else len(text)
                for piece in self._parts(text[start:end]):
                    numbers.extend(map(self.numbers.__getitem__, piece))
                start = end
            sizes.append(len(numbers) - held)
        if self.numbers.new:
            tokens, counts = self.encode_pieces(self.numbers.new)
            self.known, self.counts = np.append(self.known, tokens), np.append(self.counts, counts)
            self.numbers.new = []
        tokens, counts = gathered(self.known, self.counts, np.array(numbers))
        ends = np.concatenate([[0], counts.cumsum()])
        if len(self.counts) > MOST_PIECES:
            self.forget()
        return tokens, np.diff(ends[np.cumsum(sizes, dtype=np.int64)], prepend=0)

    def _parts(self, text: str) -> Iterator[list[str]]:
        """The pieces of a text; each added token in it is one."""
        pattern = LATIN_PATTERN if is_latin(text) else self.pattern
        at = 0
        if any(token in text for token in self.added):
            for token in self.added_pattern.finditer(text):
                yield pattern.findall(text[at:token.start()])
                yield [token[0]]
                at = token.end()
        yield pattern.findall(text[at:] if at else text)


class TokenTexts:
    """The texts of all tokens end to end, with their sizes."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            whole = json.load(file)
        letters, added = _byte_letters(), {t["content"]: t["id"] for t in whole["added_tokens"]}
        texts = {i: bytes(map(letters.__getitem__, t)) for t, i in whole["model"]["vocab"].items() if t not in added}
        texts |= {i: t.encode() for t, i in added.items()}
        texts = [texts.get(i, b"") for i in range(max(texts) + 1)]
        self.sizes = np.array(list(map(len, texts)), dtype=np.int64)
        self.bytes = np.frombuffer(b"".join(texts), dtype=np.uint8)

    def decode(self, ids: np.ndarray) -> str:
        """Text of the tokens; broken UTF-8 becomes U+FFFD."""
        found = [bytes(gathered(self.bytes, self.sizes, ids[start:start + GROUP_CHARS])[0])
                 for start in range(0, len(ids), GROUP_CHARS)]
        return b"".join(found).decode("utf-8", "replace")


@lru_cache(2)
def _encoder(name: str) -> BytePairEncoder:
    return BytePairEncoder(SparkFiles.get(name))


def _encoded(encoder: BytePairEncoder, texts: pa.Array) -> pa.Array:
    done, group, held = [], [], 0
    for text in texts:
        group.append(text.as_py() or "")
        held += len(group[-1])
        if held > GROUP_CHARS:
            done.append(encoder.encode_all(group))
            group, held = [], 0
    done.append(encoder.encode_all(group))
    tokens, counts = (np.concatenate(c) for c in zip(*done))
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], counts.cumsum()]), pa.int32()), tokens)


def _decoded(texts: TokenTexts, ids: pa.Array) -> pa.Array:
    return pa.array((texts.decode(row.values.to_numpy()) if row.is_valid else "" for row in ids), pa.string())


def token_ids(spark: SparkSession, vocabulary: str, text: str = "text") -> Column:
    """Token ids of the whole text, without added begin or end tokens.

    `vocabulary` is the path of a byte-level BPE file in JSON; executors get a copy. Strings of
    its added tokens count as those tokens. Null and empty texts have no tokens.
    """
    return round_trip(spark, vocabulary, text).getField("ids")


def round_trip(spark: SparkSession, vocabulary: str, text: str = "text") -> Column:
    """Token ids of the whole text as `ids`, and the text they decode to as `decoded`."""
    spark.sparkContext.addFile(vocabulary)
    name = os.path.basename(vocabulary)

    @F.arrow_udf("struct<ids:array<int>,decoded:string>")
    def recode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder, texts = _encoder(name), TokenTexts(SparkFiles.get(name))
        for batch in batches:
            ids = _encoded(encoder, batch)
            yield pa.StructArray.from_arrays([ids, _decoded(texts, ids)], ["ids", "decoded"])

    return recode(F.col(text))


def token_text(spark: SparkSession, vocabulary: str, ids: str = "ids") -> Column:
    """Text of an array of token ids; a null array gives an empty text."""
    spark.sparkContext.addFile(vocabulary)
    name = os.path.basename(vocabulary)

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        texts = TokenTexts(SparkFiles.get(name))
        for batch in batches:
            yield _decoded(texts, batch)

    return decode(F.col(ids))


def encoded_documents(spark: SparkSession, root: str, vocabulary: str | None = None) -> DataFrame:
    """Every document's number of tokens, with digests of its ids and of the text they decode to.

    The digests let a later run or another tokenizer be compared without storing the ids. The
    default vocabulary is `byte_bpe_50k.json` in the folder that TOKENIZER_DIR names.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    both = documents(spark, root).select("doc_id", round_trip(spark, vocabulary).alias("e")).select("doc_id", "e.*")
    return both.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
