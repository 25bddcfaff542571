"""Quality rules for documents: a table of thresholds compiled into one Spark projection."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wirewatch.llm.common import SPACE, WORD, documents

SYMBOLS = "#*$%&|<>"

# Frequent words of English, German, French and Spanish, in lower case.
STOP_WORDS = ("the of and to in that is was for as with on by at from a an are this it be or "
              "der die das und ist in den von zu mit im ein eine für auf nicht des dem sich "
              "le la les de des du un une et est que en dans pour qui sur pas par au il "
              "el los las del y que en un una por con para es se no lo como").split()


@dataclass(frozen=True)
class Threshold:
    """A ratio of two counts that must lie within bounds, both included."""

    name: str
    part: str
    whole: str
    least: float = 0.0
    most: float = float("inf")


THRESHOLDS = (
    Threshold("word_length", "word_chars", "n_words", 1.5, 15),
    Threshold("symbol_ratio", "n_symbols", "n_words", 0, 0.1),
    Threshold("stop_word_ratio", "n_stop_words", "n_words", 0.02),
    Threshold("repeated_line_ratio", "n_dup_lines", "n_lines", 0, 0.7),
)


def _with(value: Column, use) -> Column:
    """Compute `value` once and hand it to `use` (a let expression)."""
    return F.transform(F.array(value), use)[0]


def _repeated(windows: Column, width: int) -> Column:
    """Words covered by windows that occur twice or more, from the windows' hashes."""

    def starts(ordered: Column) -> Column:
        return F.array_sort(F.transform(
            F.filter(ordered, lambda w, i: (w.hash == F.get(ordered, i - 1).hash)
                     | (w.hash == F.get(ordered, i + 1).hash)), lambda w: w.at))

    def covered(at: Column) -> Column:
        steps = F.zip_with(at, F.slice(at, 2, F.greatest(F.size(at), F.lit(1))),
                           lambda a, b: F.least(F.coalesce(b - a, F.lit(width)), F.lit(width)))
        return F.aggregate(steps, F.lit(0), lambda total, n: total + n)

    pairs = F.arrays_zip(windows.alias("hash"), F.sequence(F.lit(1), F.size(windows)).alias("at"))
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(
        _with(F.array_sort(pairs), lambda ordered: _with(starts(ordered), covered)))


def _window_hashes(words: Column) -> Column:
    """One hash for each three words in a row."""
    return F.when(F.size(words) < 3, F.array().cast("array<bigint>")).otherwise(F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(words) - 3, F.lit(0))),
        lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2))))


def text_counts(docs: DataFrame) -> DataFrame:
    """Counts that the thresholds compare, as columns beside `doc_id`.

    `docs` has `doc_id` and `text`; a null text counts as an empty one. Each row is counted
    by itself and whole, in memory that grows with its own text only.
    """
    text = F.col("text")
    lines = F.filter(F.split("text", "\n", -1), lambda line: F.regexp_like(line, F.lit(WORD)))
    parts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).select(
        "doc_id", F.regexp_extract_all("text", F.lit(WORD), F.lit(0)).alias("words"),
        lines.alias("lines"),
        F.length(F.regexp_replace(text, f"{SPACE}+", "")).alias("word_chars"),
        F.length(F.regexp_replace(text, f"[^{SYMBOLS}]+", "")).alias("n_symbols"))
    return parts.select(
        "doc_id", *[c.cast("long").alias(name) for name, c in {
            "n_words": F.size("words"), "word_chars": F.col("word_chars"),
            "n_symbols": F.col("n_symbols"), "n_lines": F.size("lines"),
            "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
            "n_repeat_words": _with(
                F.col("words"), lambda words: _with(_window_hashes(words), lambda w: _repeated(w, 3))),
            "n_stop_words": F.size(F.filter("words", lambda w: w.isin(STOP_WORDS))),
        }.items()])


def passes(thresholds: tuple[Threshold, ...] = THRESHOLDS) -> Column:
    """One expression that is true where every ratio lies within its bounds.

    A ratio with nothing below the line passes.
    """
    def within(t: Threshold) -> Column:
        ratio = F.col(t.part) / F.nullif(F.col(t.whole), F.lit(0))
        return F.coalesce(ratio.between(t.least, t.most), F.lit(True))

    return reduce(Column.__and__, [within(t) for t in thresholds], F.lit(True))


def document_rules(spark: SparkSession, root: str, min_words: int = 50,
                   max_repeat_percent: int = 50) -> DataFrame:
    """Counts and verdict for every document.

    `base_failed` marks documents that are too short or mostly repeat themselves; `kept`
    those that pass the base check and every threshold.
    """
    counts = text_counts(documents(spark, root))
    failed = (F.col("n_words") < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    return counts.withColumn("base_failed", failed).withColumn("kept", ~failed & passes())
