"""Grouping spelling variants: words one edit apart, found by search schemes over suffix ranks.

If two words differ by one edit, one half of either is free of it. So a word is looked up twice:
its first half is matched exactly and the rest with one error, and the same for both words read
backwards. Words that share a half meet in one group. Each group indexes its vocabulary, the
words read forwards or backwards: the ranks of all suffixes between delimiters and the character
before each. Adding a character to a match turns one interval of ranks into another, for all
words of the group at once.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wirewatch.llm.common import documents, stored

# Latin letters; a word is a run of them.
WORD = r"[A-Za-zÀ-ÿ]+"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Rows of a group; a half that more words share is dealt to several groups.
GROUP_ROWS = 50_000
QUERIES_AT_ONCE = 4096


class SuffixRanks:
    """Index of a vocabulary of distinct words, searched from the last character to the first."""

    def __init__(self, words: list[str]):
        text = "\n".join(words) + "\n"
        codes = np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32)
        self.letters, symbols = np.unique(codes, return_inverse=True)  # the delimiter is symbol 0
        places, ends = np.arange(len(codes)), np.flatnonzero(symbols == 0)
        # Delimiters differ from each other, so no comparison of suffixes reaches the next word.
        rank = symbols + len(ends)
        rank[ends] = np.arange(len(ends))
        width = 1
        while True:
            later = np.where(places + width < len(rank), rank[np.minimum(places + width, len(rank) - 1)], 0)
            _, rank = np.unique(rank * (len(rank) + len(self.letters)) + later, return_inverse=True)
            if rank.max() == len(rank) - 1:
                break
            width *= 2
        suffixes = np.argsort(rank)
        before = symbols[suffixes - 1]
        # Sorted (character before, rank): a search in it turns a rank into that with the character.
        self.size = len(codes) + 1
        self.steps = np.sort(before * self.size + np.arange(len(codes)))
        self.first = self.steps[:len(ends)]  # ranks of whole words
        self.word = np.searchsorted(ends, suffixes[self.first])

    def extend(self, low: np.ndarray, high: np.ndarray, symbol: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ranks of the suffixes that start with `symbol` and go on as those in [low, high)."""
        return (np.searchsorted(self.steps, symbol * self.size + low),
                np.searchsorted(self.steps, symbol * self.size + high))


def one_error_after(words: list[str], halves: np.ndarray, queries: np.ndarray,
                    indexed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, other) of words one edit apart that agree in the query's first `halves` characters.

    `queries` and `indexed` are places in `words`, which are distinct; others come from `indexed`.
    """
    index = SuffixRanks([words[i][::-1] for i in indexed])
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    starts = lengths.cumsum() - lengths
    codes = np.frombuffer("".join(words).encode("utf-32-le"), dtype=np.uint32)
    spelt = np.searchsorted(index.letters, codes)
    # A character that no indexed word has gets a symbol that matches nothing.
    spelt[index.letters[np.minimum(spelt, len(index.letters) - 1)] != codes] = len(index.letters)
    found = []
    for k in range(0, len(queries), QUERIES_AT_ONCE):
        query = queries[k:k + QUERIES_AT_ONCE]
        at, low, high = np.zeros(len(query), np.int64), np.zeros(len(query), np.int64), np.full(len(query), len(indexed))
        erred: list[tuple] = []
        while len(query):
            free = at >= halves[query]
            if free.any():
                q, a, lo, hi = query[free], at[free], low[free], high[free]
                inside = a < lengths[q]
                own = np.where(inside, spelt[np.minimum(starts[q] + a, len(spelt) - 1)], -1)
                erred.append((q[inside], a[inside] + 1, lo[inside], hi[inside]))  # the other word lacks it
                for symbol in range(1, len(index.letters)):
                    with_lo, with_hi = index.extend(lo, hi, np.full(len(lo), symbol))
                    more = with_lo < with_hi
                    erred.append((q[more], a[more], with_lo[more], with_hi[more]))  # the other word has one more
                    more &= inside & (own != symbol)
                    erred.append((q[more], a[more] + 1, with_lo[more], with_hi[more]))  # another character
            going = (at < lengths[query]) & (low < high)
            query, at, low, high = query[going], at[going], low[going], high[going]
            low, high = index.extend(low, high, spelt[starts[query] + at])
            at = at + 1
        query, at, low, high = (np.concatenate(c) for c in zip(*erred))
        while len(query):
            done = at == lengths[query]
            # A whole word has the delimiter before it; of distinct words only one fits.
            whole = np.searchsorted(index.first, low[done])
            match = whole < np.searchsorted(index.first, high[done])
            found.append((query[done][match], index.word[whole[match]]))
            query, at, low, high = query[~done], at[~done], low[~done], high[~done]
            low, high = index.extend(low, high, spelt[starts[query] + at])
            going = low < high
            query, at, low, high = query[going], at[going] + 1, low[going], high[going]
    query, other = (np.concatenate(c) for c in zip(*found)) if found else (np.empty(0, np.int64),) * 2
    return tuple(np.unique(np.stack([query, indexed[other]]), axis=1))


def _links(rows: pd.DataFrame) -> pd.DataFrame:
    """For each word looked up in a group: how many others are near, and the most frequent one."""
    rows = rows.groupby("text", as_index=False).agg({"n": "first", "half": "max", "indexed": "max", "backwards": "first"})
    words, counts = rows["text"].tolist(), rows["n"].to_numpy()
    halves = rows["half"].to_numpy()
    query, other = one_error_after(words, np.maximum(halves, 0), np.flatnonzero(halves >= 0),
                                   np.flatnonzero(rows["indexed"]))
    if rows["backwards"].iloc[0]:
        words = [w[::-1] for w in words]
        # Pairs that agree in the first half of the query were found reading forwards.
        new = [not words[b].startswith(words[a][:len(words[a]) // 2]) for a, b in zip(query, other)]
        query, other = query[new], other[new]
    links = pd.DataFrame({"word": [words[i] for i in query], "n_near": 1, "near": [words[i] for i in other],
                          "near_n": counts[other]})
    links = links.sort_values(["word", "near_n", "near"], ascending=[True, False, True])
    best = links.groupby("word", as_index=False).agg({"n_near": "sum", "near": "first", "near_n": "first"})
    return best.astype({"word": object, "near": object})  # Arrow may cut text columns of pandas in chunks


def near_words(vocabulary: DataFrame, group_rows: int = GROUP_ROWS) -> DataFrame:
    """Per word with near ones: `n_near`, and the near word of largest `n`, the first of equal ones.

    `vocabulary` has distinct words with their counts `n`. Two words are near if one inserted,
    deleted or replaced character turns one into the other.
    """
    sides = []
    for backwards in (False, True):
        # A word is looked up by its own half and found by those of words one shorter or longer.
        own, *others = (F.floor((F.length("word") + more + int(backwards)) / 2).cast("int") for more in (0, -1, 1))
        sides.append(vocabulary.select(
            F.lit(backwards).alias("backwards"), (F.reverse("word") if backwards else F.col("word")).alias("text"),
            "n", own.alias("own"), F.explode(F.array_distinct(F.array(own, *others))).alias("size")))
    rows = sides[0].unionByName(sides[1]).select(
        "backwards", F.substring("text", F.lit(1), F.col("size")).alias("shared"), "text", "n",
        F.when(F.col("own") == F.col("size"), F.col("own")).otherwise(-1).alias("half"))
    # A half that very many words share has several groups: each indexes some words and looks up all.
    crowded = rows.groupBy("backwards", "shared").agg(F.count("*").alias("rows")).where(F.col("rows") > group_rows)
    parts = F.ceil(F.coalesce("rows", F.lit(1)) / group_rows).cast("int")
    placed = (rows.join(crowded, ["backwards", "shared"], "left").withColumn("parts", parts)
              .withColumn("home", F.pmod(F.xxhash64("text"), F.col("parts")).cast("int")))
    everywhere = F.sequence(F.lit(0), F.col("parts") - 1)
    dealt = placed.select("*", F.explode(F.when(F.col("half") >= 0, everywhere).otherwise(F.array("home"))).alias("part"))
    buckets = vocabulary.count() * 4 // group_rows + 8
    bucket = F.when(F.col("parts") > 1, F.xxhash64("shared", "part")).otherwise(F.pmod(F.xxhash64("shared"), F.lit(buckets)))
    links = (dealt.select("backwards", bucket.alias("bucket"), "text", "n", "half",
                          (F.col("part") == F.col("home")).alias("indexed"))
             .groupBy("backwards", "bucket").applyInPandas(_links, "word string, n_near long, near string, near_n long"))
    best = F.struct((-F.col("near_n")).alias("order"), "near")
    return links.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(best).alias("best")).select(
        "word", "n_near", "best.near", (-F.col("best.order")).alias("near_n"))


def word_occurrences(docs: DataFrame) -> DataFrame:
    """Every run of Latin letters in the texts, A-Z in lower case: columns `doc_id`, `word`."""
    return docs.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(WORD), 0)).alias("word")).select(
        "doc_id", F.translate("word", CAPITALS, SMALL).alias("word"))


def last_forms(forms: DataFrame) -> DataFrame:
    """Follow `form` from word to word: columns `word`, `root`. Chains must end.

    Every pass doubles the distance, so few are needed.
    """
    ways = stored(forms.where("form is not null").select("word", F.col("form").alias("root")), "forms")
    while True:
        further = ways.select(F.col("word").alias("root"), F.col("root").alias("next"))
        ways = stored(ways.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "forms")
        if ways.where("moved").isEmpty():
            return ways.drop("moved")
        ways = ways.drop("moved")


def spelling_variants(words: DataFrame, least_length: int = 5, least_count: int = 3, ratio: int = 2) -> DataFrame:
    """Words with their probable right form: columns `word`, `form`, `root`, `n`, `n_near`, `form_n`.

    `words` has a row per occurrence; null and short words and those that occur too rarely don't
    count. `form` is the most frequent near word if it occurs at least `ratio` (2 or more) times as
    often, else null; `root` is where the forms end, the word itself if it has none.
    """
    vocabulary = stored(words.where(F.length("word") >= least_length).groupBy("word").agg(F.count("*").alias("n"))
                        .where(F.col("n") >= least_count), "vocabulary")
    right = F.col("near_n") >= ratio * F.col("n")
    forms = stored(vocabulary.join(near_words(vocabulary), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(right, F.col("near")).alias("form"), F.when(right, F.col("near_n")).alias("form_n")), "variants")
    return forms.join(last_forms(forms), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def document_spellings(spark: SparkSession, root: str) -> DataFrame:
    """Spelling variants among the words of all documents."""
    return spelling_variants(word_occurrences(documents(spark, root)))
