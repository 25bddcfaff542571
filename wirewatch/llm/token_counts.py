"""Token counts of a byte-level BPE vocabulary, by compiled finite-state transducers.

Two deterministic transducers share the work. The first reads character classes and marks
where the vocabulary's split pattern starts a new piece. It has eleven states, so a chunk of
text acts as a map from entry state to exit state; all chunks are mapped at once, and a
parallel prefix scan over the maps gives every chunk its entry state. The second reads the
bytes of a piece, and each of its transitions carries the number of tokens that the byte adds
(merging may make it negative). Its states are compiled when text first reaches them.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wirewatch.llm.common import documents

CHUNK = 64
GROUP_CHARS = 1 << 19
MOST_STATES = 200_000
MOST_PIECES = 500_000

# The split pattern that the compiled piece transducer stands for.
SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")

LETTER, STMD, R, V, L, E, NUMBER, BLANK, SPACE, QUOTE, OTHER, END = range(12)
(NONE, AFTER_BLANK, AFTER_SPACE, IN_LETTERS, IN_NUMBERS, IN_OTHERS, AFTER_QUOTE, QUOTE_R, QUOTE_V,
 QUOTE_L, SHORT_FORM) = range(11)
STARTS_HERE, STARTS_BEFORE = 1, 2


def _piece_step(state: int, kind: int) -> tuple[int, int]:
    """Next state, and whether a piece starts at this character or at the one before."""
    if state == AFTER_QUOTE:
        short = {STMD: SHORT_FORM, R: QUOTE_R, V: QUOTE_V, L: QUOTE_L}
        if kind in short:
            return short[kind], 0
        if kind in (QUOTE, OTHER):
            return IN_OTHERS, 0
    if state in (QUOTE_R, QUOTE_V, QUOTE_L):
        if kind == (L if state == QUOTE_L else E):
            return SHORT_FORM, 0
        after, starts = _piece_step(IN_LETTERS, kind)
        return after, starts | STARTS_BEFORE
    if kind == END:
        return NONE, STARTS_HERE
    blank = state in (AFTER_BLANK, AFTER_SPACE)
    if kind in (BLANK, SPACE):
        return AFTER_BLANK if kind == BLANK else AFTER_SPACE, 0 if blank else STARTS_HERE
    run = IN_LETTERS if kind <= E else IN_NUMBERS if kind == NUMBER else IN_OTHERS
    if state == run:
        return run, 0
    if state == AFTER_BLANK:
        return run, STARTS_BEFORE
    if kind == QUOTE:
        run = AFTER_QUOTE
    return run, STARTS_HERE | (STARTS_BEFORE if blank else 0)


STEPS = np.array([[_piece_step(s, k) for s in range(11)] for k in range(12)], dtype=np.int64)
NEXT, STARTS = STEPS[:, :, 0].ravel(), STEPS[:, :, 1].ravel()


@lru_cache(1)
def _kinds() -> np.ndarray:
    """Class of every code point."""
    kinds = np.full(0x110000, OTHER, dtype=np.int64)
    everything = "".join(map(chr, range(0x110000)))
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\p{White_Space}+")):
        for match in regex.finditer(pattern, everything):
            kinds[match.start():match.end()] = kind
    for kind, letters in ((STMD, "stmd"), (R, "r"), (V, "v"), (L, "l"), (E, "e"), (BLANK, " "), (QUOTE, "'")):
        kinds[[ord(c) for c in letters]] = kind
    return kinds


def piece_starts(text: str, ends: np.ndarray) -> np.ndarray:
    """Where pieces start in joined texts; each text's separator, at `ends`, is one as well."""
    kinds = _kinds()[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4")]
    kinds[ends] = END
    chunks = np.pad(kinds, (0, -len(kinds) % CHUNK), constant_values=END).reshape(-1, CHUNK).T * 11
    maps = np.tile(np.arange(11), (chunks.shape[1], 1))
    for kind in chunks:
        maps = NEXT[kind[:, None] + maps]
    step = 1
    while step < len(maps):
        maps[step:] = np.take_along_axis(maps[step:], maps[:-step].copy(), axis=1)
        step *= 2
    state = np.concatenate([[NONE], maps[:-1, NONE]])
    marks = np.empty_like(chunks)
    for n, kind in enumerate(chunks):
        marks[n] = STARTS[kind + state]
        state = NEXT[kind + state]
    marks = marks.T.ravel()[:len(kinds)]
    starts = marks & STARTS_HERE > 0
    starts[:-1] |= marks[1:] & STARTS_BEFORE > 0
    return np.flatnonzero(starts)


def _byte_letters() -> dict[str, int]:
    """The printable letter that vocabulary files write for each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(rest)}


class TokenTransducer:
    """Counts the tokens of a piece.

    The last token of a prefix is the one suffix of it that is a token and stays apart from
    the last token before it. So a state only needs, for each place where a later token may
    still begin, the text since then, the last token before it and the tokens in between.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            whole = json.load(file)
        model, split = whole["model"], whole["pre_tokenizer"]
        if model["type"] != "BPE" or split["type"] != "ByteLevel" or split["add_prefix_space"]:
            raise ValueError("only byte-level BPE vocabularies without a prefix space are compiled")
        added = [t for t in whole["added_tokens"] if t["special"]]
        if any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in added):
            raise ValueError("special tokens that depend on the text around them are not compiled")
        self.special = regex.compile("|".join(regex.escape(t["content"]) for t in added) or r"(?!)")
        letters = _byte_letters()
        special = {t["content"] for t in added}
        self.tokens = {bytes(letters[c] for c in t) for t in model["vocab"] if t not in special}
        pairs = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        self.ranks = {tuple(bytes(letters[c] for c in t) for t in pair): n for n, pair in enumerate(pairs)}
        self.open = {t[:n] for t in self.tokens for n in range(1, len(t))}
        self.counts: dict[str, int] = {}
        self.clear()

    def clear(self) -> None:
        start = ((b"", None, 0),)
        self.states, self.numbers = [start], {start: 0}
        self.moves: dict[int, tuple[int, int]] = {}
        self.apart: dict[tuple[bytes, bytes], bool] = {}

    def stay_apart(self, a: bytes, b: bytes) -> bool:
        """Whether the tokens `a` and `b` next to each other are left as they are."""
        if (a, b) not in self.apart:
            text, ranks = a + b, self.ranks
            parts = [text[n:n + 1] for n in range(len(text))]
            while len(parts) > 1:
                rank, at = min((ranks.get(p, len(ranks)), n) for n, p in enumerate(zip(parts, parts[1:])))
                if rank == len(ranks):
                    break
                parts[at:at + 2] = [parts[at] + parts[at + 1]]
            self.apart[a, b] = parts == [a, b]
        return self.apart[a, b]

    def compile_move(self, state: int, byte: int) -> tuple[int, int]:
        places = [(since + bytes([byte]), last, n) for since, last, n in self.states[state]]
        token, added = next((since, n + 1) for since, last, n in places if since in self.tokens
                            and (last is None or self.stay_apart(last, since)))
        after = (*((since, last, n - added) for since, last, n in places if since in self.open),
                 (b"", token, 0))
        if after not in self.numbers:
            self.numbers[after] = len(self.states)
            self.states.append(after)
        self.moves[state << 8 | byte] = self.numbers[after], added
        return self.moves[state << 8 | byte]

    def count(self, piece: str) -> int:
        """Tokens of one piece, remembered for pieces that come again."""
        if len(self.states) > MOST_STATES:
            self.clear()
        state = total = 0
        for byte in piece.encode("utf-8", "surrogatepass"):
            state, added = self.moves.get(state << 8 | byte) or self.compile_move(state, byte)
            total += added
        if len(self.counts) >= MOST_PIECES:
            self.counts.clear()
        self.counts[piece] = total
        return total

    def count_all(self, texts: list[str]) -> np.ndarray:
        """Tokens of each text; a special token's string counts as that one token."""
        parts = [self.special.split(t) for t in texts]
        flat = [p for part in parts for p in part]
        ends = np.fromiter(map(len, flat), np.int64, len(flat)).cumsum() + np.arange(len(flat))
        joined = "\n".join(flat) + "\n"
        starts = piece_starts(joined, ends)
        places, known = starts.tolist(), self.counts.get
        pieces = [joined[a:b] for a, b in zip(places, places[1:] + [len(joined)])]
        tokens = np.array([n if (n := known(p)) is not None else self.count(p) for p in pieces], dtype=np.int64)
        tokens[np.searchsorted(starts, ends)] = 0
        sums = np.concatenate([[0], tokens.cumsum()])
        sizes = np.fromiter(map(len, parts), np.int64, len(parts))
        last = np.searchsorted(starts, ends[sizes.cumsum() - 1])
        return np.diff(sums[last], prepend=0) + sizes - 1


@lru_cache(2)
def _transducer(name: str) -> TokenTransducer:
    return TokenTransducer(SparkFiles.get(name))


def token_count(spark: SparkSession, vocabulary: str, text: str = "text") -> Column:
    """Number of tokens of the whole text, without added begin or end tokens.

    `vocabulary` is the path of a byte-level BPE file in JSON; executors get a copy. A null
    text counts as an empty one.
    """
    spark.sparkContext.addFile(vocabulary)
    name = os.path.basename(vocabulary)

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        transducer = _transducer(name)
        for batch in batches:
            counts, group, held = [], [], 0
            for text in batch:
                group.append(text or "")
                held += len(group[-1])
                if held > GROUP_CHARS:
                    counts.append(transducer.count_all(group))
                    group, held = [], 0
            if group:
                counts.append(transducer.count_all(group))
            yield pd.Series(np.concatenate(counts) if counts else [], dtype="int64")

    return count(F.col(text))


def document_tokens(spark: SparkSession, root: str, vocabulary: str | None = None,
                    limit: int = 1024) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it exceeds a context of `limit`.

    The default vocabulary is `byte_bpe_50k.json` in the folder that TOKENIZER_DIR names.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return (documents(spark, root).select(
        "doc_id", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"),
        token_count(spark, vocabulary).alias("n_tokens"))
        .withColumn("over_limit", F.col("n_tokens") > limit))
