"""Near-duplicate vectors by an exact range join in metric space.

Unit vectors at cosine c lie sqrt(2 - 2c) apart, so links are pairs within a fixed distance.
Pivots split the vectors of a label into cells, one per nearest pivot. The triangle
inequality bounds how deep a linked pair can reach across a cell border: a vector is copied
to every cell whose border is within the distance, and each cell then finds all links of its
own vectors without looking at another one.

Equal vectors are compared once: one stands for all and carries their number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wirewatch.llm.common import connected_components, stored
from wirewatch.sources.tables import read_table

BLOCK_ROWS = 2048
SLACK = 1e-9


def unit_rows(vectors: pd.Series) -> np.ndarray:
    """Vectors as rows of unit length, in double precision."""
    rows = np.stack([np.asarray(v, dtype=float) for v in vectors])
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def choose_pivots(vectors: DataFrame, max_pivots: int) -> dict[object, np.ndarray]:
    """Unit pivots per group: one for about every `BLOCK_ROWS` vectors, `max_pivots` in all.

    Groups too small for a pivot of their own are one cell each and do not appear.
    """
    sizes = (vectors.groupBy("label").count().where(F.col("count") >= 2 * BLOCK_ROWS)
             .orderBy(F.desc("count"), "label").limit(max_pivots).collect())
    if not sizes:
        return {}
    fair = max_pivots / sum(r["count"] for r in sizes)
    share = min(1 / BLOCK_ROWS, fair)
    rows = (vectors.where(F.col("label").isin([r.label for r in sizes]))
            .where((F.xxhash64("row", F.lit("pivot")) / F.lit(2.0 ** 64) + 0.5) < share)
            .select("label", "row", "vector").limit(2 * max_pivots).collect())
    chosen: dict[object, list] = {}
    for row in sorted(rows, key=lambda r: r.row):
        chosen.setdefault((row.label, len(row.vector)), []).append(row.vector)
    return {label: unit_rows(pd.Series(found)) for label, found in chosen.items()}


def _cells(pivots: dict, reach: float):
    """Rows (label, cell, home, row, copies, vector) for the home cell and every one within reach."""

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for (label, size), part in batch.groupby(["label", batch["vector"].map(len)]):
                centres = pivots.get((label, size))
                if centres is None:
                    yield part.assign(cell=0, home=True)
                    continue
                apart = np.maximum(2 - 2 * unit_rows(part["vector"]) @ centres.T, 0)
                home = apart.argmin(axis=1)
                between = np.sqrt(np.maximum(2 - 2 * centres @ centres.T, SLACK))
                # Distance to the plane halfway between the nearest pivot and each other one.
                border = (apart - apart.min(axis=1, keepdims=True)) / (2 * between[home])
                near, cell = np.nonzero(border <= reach + SLACK)
                yield part.iloc[near].assign(cell=cell, home=home[near] == cell)

    return assign


def _block_links(min_cosine: float):
    """Links of each block of home vectors with every vector sent to the cell.

    Rows arrive sorted by block, home vectors first. A block's home vectors stay in memory;
    the others stream past in batches. Output per home vector: its number of links, copies of
    the other vectors included; plus enough links to keep linked vectors connected, at most
    one per row read.
    """

    def finish(block: dict) -> pd.DataFrame:
        rows = block["rows"]
        return pd.DataFrame({"row": rows, "links": block["links"], "other": rows[block["root"]]})

    def compare(block: dict, rows: np.ndarray, copies: np.ndarray, vectors: np.ndarray) -> pd.DataFrame:
        linked = block["vectors"] @ vectors.T >= min_cosine
        linked &= block["rows"][:, None] != rows[None, :]
        block["links"] += np.where(linked, copies, 0).sum(axis=1)
        some = linked.any(axis=0)
        linked, rows = linked[:, some], rows[some]
        if not len(rows):
            return pd.DataFrame({"row": rows, "links": 0, "other": rows})
        far = len(block["rows"])
        while True:
            root = block["root"]
            through = np.where(linked, root[:, None], far).min(axis=0)
            lower = np.minimum(root, np.where(linked, through[None, :], far).min(axis=1))
            parent = np.arange(far)
            np.minimum.at(parent, root, lower)
            merged = parent[root]
            while (parent[merged] != merged).any():
                merged = parent[merged]
            if (merged == root).all():
                break
            block["root"] = merged
        return pd.DataFrame({"row": rows, "links": 0, "other": block["rows"][through]})

    def links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        block: dict = {"key": None}
        for batch in batches:
            keys = ["label", "size", "cell", "block"]
            for key, part in batch.groupby(keys, sort=False):
                if key != block["key"]:
                    if block["key"] is not None:
                        yield finish(block)
                    block = {"key": key, "rows": np.empty(0, dtype=np.int64), "vectors": None,
                             "links": np.empty(0, dtype=np.int64), "root": np.empty(0, dtype=np.int64)}
                own = part[part["own"]]
                if len(own):
                    at, new = len(block["rows"]), unit_rows(own["vector"])
                    block["rows"] = np.concatenate([block["rows"], own["row"].to_numpy()])
                    block["vectors"] = new if at == 0 else np.concatenate([block["vectors"], new])
                    block["links"] = np.concatenate([block["links"], np.zeros(len(own), np.int64)])
                    block["root"] = np.concatenate([block["root"], np.arange(at, at + len(own))])
                rest = part[~part["own"]]
                for start in range(0, len(rest) if block["vectors"] is not None else 0, BLOCK_ROWS):
                    some = rest.iloc[start:start + BLOCK_ROWS]
                    yield compare(block, some["row"].to_numpy(), some["copies"].to_numpy(),
                                  unit_rows(some["vector"]))
        if block["key"] is not None:
            yield finish(block)

    return links


def link_vectors(vectors: DataFrame, min_cosine: float, max_pivots: int = 1024) -> DataFrame:
    """Links and connected groups of the vectors of each label.

    `vectors` has `vec_id`, `embedding` and `label`. Only vectors with equal labels and
    lengths are compared. Null labels and vectors that are null, empty, zero or hold null or
    non-finite components link with nothing. Every input row returns once, repeated rows
    included (they link with each other): `vec_id`, `n_links`, `component_id` (the smallest
    id reachable, null ids aside) and `kept` (true for a vector whose own id that is).
    """
    limit = F.lit(float("inf"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < limit))
    rows = stored(
        vectors.select("vec_id", "label", F.col("embedding").alias("vector"))
        .withColumn("usable", F.coalesce(F.col("label").isNotNull() & finite
                                         & F.exists("vector", lambda x: x != 0), F.lit(False)))
        .withColumn("row", F.monotonically_increasing_id()), "vectors")
    # Two hashes, 128 bits in all, lead from each vector to the one that stands for its copies.
    content = [F.xxhash64("label", "vector").alias("content"),
               F.xxhash64(F.lit(1), "vector", "label").alias("content_too")]
    usable = stored(rows.where("usable").groupBy("label", "vector").agg(
        F.min("row").alias("row"), F.count("*").alias("copies")), "distinct-vectors")
    pivots = choose_pivots(usable, max_pivots)
    kinds = dict(usable.dtypes)
    cells = usable.select("label", "row", "copies", "vector").mapInPandas(
        _cells(pivots, float(np.sqrt(2 - 2 * min_cosine))),
        f"label {kinds['label']}, row long, copies long, vector {kinds['vector']}, cell int, home boolean")
    cells = stored(cells.withColumn("size", F.size("vector")), "cells")

    # A dense cell is cut into blocks of home vectors; every block sees the whole cell.
    keys = ["label", "size", "cell"]
    blocks = cells.groupBy(*keys).agg(
        F.ceil(F.count_if("home") / BLOCK_ROWS).cast("int").alias("blocks"))
    spread = cells.join(blocks, keys)
    own = spread.where("home").select(
        *keys, F.pmod(F.xxhash64("row"), F.col("blocks")).cast("int").alias("block"),
        F.lit(True).alias("own"), "row", "copies", "vector")
    seen = spread.where("blocks > 0").select(
        *keys, F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"),
        F.lit(False).alias("own"), "row", "copies", "vector")
    found = stored(
        own.unionByName(seen).repartition(*keys, "block")
        .sortWithinPartitions(*keys, "block", F.desc("own"))
        .mapInPandas(_block_links(min_cosine), "row long, links long, other long"), "links")

    roots = connected_components(found.select(F.col("row").alias("a"), F.col("other").alias("b")))
    counts = found.groupBy("row").agg(F.sum("links").alias("n_links"))
    classes = (usable.select("row", "copies", *content).join(counts, "row", "left")
               .join(roots.withColumnRenamed("node", "row"), "row", "left")
               .select("content", "content_too", F.coalesce("root", "row").alias("root"),
                       (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    placed = (rows.where("usable").select("vec_id", *content).join(classes, ["content", "content_too"])
              .select("vec_id", "n_links", "root")
              .unionByName(rows.where("not usable").select(
                  "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("row").alias("root"))))
    lowest = placed.groupBy("root").agg(F.min("vec_id").alias("component_id"))
    return placed.join(lowest, "root").select(
        "vec_id", "n_links", "component_id",
        F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)).alias("kept"))


def near_duplicate_vectors(spark: SparkSession, root: str, min_cosine: float = 0.93) -> DataFrame:
    """Near-duplicate groups of all stored embeddings, within each label."""
    return link_vectors(read_table(spark, root, "embeddings"), min_cosine)
