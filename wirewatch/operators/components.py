"""Connected components of a graph that may have very large hubs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wirewatch.session import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest node reachable from every linked node: columns `node`, `root`.

    `edges` has two comparable columns `a` and `b`. Alternating large-star and small-star
    steps hang every node under its smallest neighbour until only stars are left; the
    number of edges never grows, and each step is two aggregations that combine on the map
    side. Both sides of each join grow with the graph, so they are merged, never broadcast. Self-links and repeated links are harmless; nodes without a link do not appear.
    """
    links = stored(
        edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct(), "links")
    seen = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low"))
        large = (both.join(lowest.hint("merge"), "a").where("b > a")
                 .select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct())
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = (large.join(lowest.hint("merge"), "a")
                 .select(F.explode(F.array(F.struct("a", F.col("low").alias("b")),
                                           F.struct(F.col("b").alias("a"), F.col("low").alias("b"))))
                         .alias("e")).select("e.*").where("a <> b").distinct())
        links = stored(small, "links")
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == seen:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen = state
