"""Removal of boilerplate lines, known by the number of sites that they appear on.

A line that many sites share is a notice or a menu, not content. HyperLogLog sketches count
the sites of every line in one aggregation that merges them on the way; only lines whose
estimate is too close to the threshold are counted exactly. A page that many sites copy is
content too, so a group of near-duplicate pages counts as one page on one site.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from wirewatch.llm.common import SPACE, documents, stored
from wirewatch.llm.simhash import fingerprint, one_of_each_group

SKETCH_BITS = 12
SKETCH_ERROR = 1.04 / 2 ** (SKETCH_BITS / 2)


def page_lines(docs: DataFrame) -> DataFrame:
    """`row` (a number), `doc_id`, `site`, fingerprint and hashed `lines` of every page.

    Only lines that hold a word are listed.
    """
    worded = F.filter(F.split("text", "\n"), lambda line: F.regexp_like(line, F.lit(f"[^{SPACE[1:]}")))
    return docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.xxhash64("text").alias("version"), F.col("source").alias("site"),
                       fingerprint("text").alias("print"),
                       F.transform(worded, lambda line: F.xxhash64(line)).alias("lines"))


def spread_lines(lines: DataFrame, min_sites: int) -> DataFrame:
    """Hashes of the lines that appear on at least `min_sites` sites."""
    sketched = stored(
        lines.groupBy("line").agg(F.hll_sketch_agg("site", SKETCH_BITS).alias("sites"))
        .select("line", F.hll_sketch_estimate("sites").alias("sites"))
        .where(F.col("sites") >= min_sites * (1 - 4 * SKETCH_ERROR) - 1), "sketches")
    sure = F.col("sites") > min_sites * (1 + 4 * SKETCH_ERROR) + 1
    exact = (lines.select("line", "site").join(sketched.where(~sure).select("line"), "line").distinct()
             .groupBy("line").agg(F.count("site").alias("sites")).where(F.col("sites") >= min_sites))
    return sketched.where(sure).select("line").unionByName(exact.select("line"))


def without_lines(max_share: float, text: str = "text", lines: str = "lines") -> Column:
    """The text without the listed lines, or null if they hold more than `max_share` of it."""

    @F.pandas_udf("string")
    def strip(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for texts, listed in batches:
            rest = []
            for text, gone in zip(texts, listed):
                if text is None or gone is None or not len(gone):
                    rest.append(text)
                    continue
                gone = {int(n) % (1 << 64) for n in gone}
                kept = [line for line in text.split("\n")
                        if not line or xxh64_intdigest(line.encode(), 42) not in gone]
                left = "\n".join(kept)
                rest.append(left if len(text) - len(left) <= max_share * len(text) else None)
            yield pd.Series(rest, dtype=object)

    return strip(F.col(text), F.col(lines))


def remove_boilerplate(docs: DataFrame, min_sites: int = 10, max_share: float = 1) -> DataFrame:
    """All rows and columns of `docs`, with boilerplate lines taken out of `text`.

    `docs` has `doc_id`, `source` (the site) and `text`. A line is boilerplate if it appears
    on `min_sites` sites or more, where only one page of each near-duplicate group counts. It
    leaves every text, however short the rest; with a lower `max_share`, texts that would lose
    a larger part stay whole. Blank lines stay. Rows without a site count towards none but are
    cleaned too; null and empty texts return as they are, repeated rows each by itself.
    """
    pages = stored(page_lines(docs), "pages")
    counted = stored(pages.join(one_of_each_group(pages).hint("merge"), "row", "left_semi")
                     .select("site", F.explode("lines").alias("line")), "lines")
    # The text's hash tells rows without an id apart.
    found = (pages.select("doc_id", "version", F.explode("lines").alias("line"))
             .join(spread_lines(counted, min_sites), "line")
             .groupBy(F.col("doc_id").alias("of"), F.col("version").alias("of_version"))
             .agg(F.collect_set("line").alias("lines")))
    marked = docs.select(F.col("doc_id").alias("id"), F.xxhash64("text").alias("version"), F.struct("*").alias("row")).join(
        found, F.col("id").eqNullSafe(F.col("of")) & (F.col("version") == F.col("of_version")), "left")
    columns = [F.coalesce("rest", "row.text").alias("text") if c == "text" else F.col(f"row.`{c}`")
               for c in docs.columns]
    return marked.select("row", without_lines(max_share, "row.text").alias("rest")).select(*columns)


def documents_without_boilerplate(spark: SparkSession, root: str) -> DataFrame:
    """All documents with the lines that ten or more sources share taken out."""
    return remove_boilerplate(documents(spark, root))
