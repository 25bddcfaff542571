"""Mixing sources to target weights that change over the course of training.

Each source has a weight schedule over training time, from 0 to 1. Its integral is the
share of tokens that the source has had to deliver by any moment. Inverting that demand
gives every document the moment at which the mix has used up all documents before it; the
corpus sorted by these positions is the training order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wirewatch.llm.common import documents, stored, word_count

MAX_REPEATS = 3
BLOCKS_LOG2 = 12


def source_targets(sizes: DataFrame, weights: tuple[float, ...], tilts: tuple[float, ...]) -> DataFrame:
    """Words that the mix takes of each source: `source_size`, `target` and `tilt` by `origin`.

    Sources by code point, null last, take the `weights` in turn. Together they deliver as
    many words as all documents have; none delivers more than three times its own words,
    and what a capped source can't deliver is shared among the others by weight. So a
    target is min(level * weight, cap) for one common level. Counting the k sources with
    the least cap per weight as capped never overstates the level, and is exact for the
    right k: the level is the largest of these values.
    """
    # These windows see one row per source, not per document.
    by_name = Window.orderBy("origin")
    by_room = Window.orderBy(F.col("cap") / F.col("weight"), "origin")
    everything = Window.partitionBy()
    turn = F.row_number().over(by_name) - 1

    def in_turn(values: tuple[float, ...]) -> Column:
        return F.element_at(F.array(*[F.lit(float(v)) for v in values]),
                            (turn % len(values) + 1).cast("int"))

    capped = F.coalesce(F.sum("cap").over(by_room.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    open_weight = F.sum("weight").over(by_room.rowsBetween(0, Window.unboundedFollowing))
    return (sizes.withColumn("weight", in_turn(weights)).withColumn("tilt", in_turn(tilts))
            .withColumn("cap", MAX_REPEATS * F.col("source_size"))
            .withColumn("level", (F.sum("source_size").over(everything) - capped) / open_weight)
            .withColumn("level", F.max("level").over(everything))
            .select("origin", "source_size", "tilt",
                    F.least(F.col("level") * F.col("weight"), F.col("cap")).alias("target")))


def moment_of(share: Column, tilt: Column) -> Column:
    """Training time by which a source has delivered `share` of its target.

    Its weight runs from 1 - tilt to 1 + tilt times the average, so time t has seen
    (1 - tilt) t + tilt t^2 of the target; this is the inverse.
    """
    return 2 * share / ((1 - tilt) + F.sqrt((1 - tilt) * (1 - tilt) + 4 * tilt * share))


def mix_sources(docs: DataFrame, keep: list[str], weights: tuple[float, ...] = (1, 2, 3),
                tilts: tuple[float, ...] = (-0.5, 0, 0.5)) -> DataFrame:
    """Where each document stands in the training order, and how often.

    `docs` has `doc_id`, `source` and `text`; `keep` names the columns to carry along. Every
    row returns once: `document` (the kept columns), `size` (words; 0 for a null text),
    `source_size`, `target` (words that the mix takes of its source) and `positions`, one
    training time for each time that the mix takes the document, none if it is left out.

    `tilts`, strictly between -1 and 1, are taken in turn like the weights: a source with a
    negative one leads the start of training, with a positive one the end. A source is used
    in the order of a hash of its documents, whole passes first; so reruns agree, and its
    words miss the target by half a document at most. Repeated rows count each time.
    """
    order = F.xxhash64("doc_id", "text")
    rows = docs.select(
        F.struct(*keep).alias("document"), word_count("text").alias("size"), order.alias("turn"),
        F.struct(F.col("source").isNull().alias("unnamed"), F.coalesce("source", F.lit("")).alias("name"))
        .alias("origin"), F.shiftrightunsigned(order, 64 - BLOCKS_LOG2).alias("block"))
    # A source may hold most documents: sum it up by blocks of its order, then within each.
    blocks = stored(rows.groupBy("origin", "block").agg(F.sum("size").alias("block_size")), "blocks")
    targets = source_targets(blocks.groupBy("origin").agg(F.sum("block_size").alias("source_size")),
                             weights, tilts)
    earlier = Window.partitionBy("origin").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (blocks.withColumn("block_start", F.coalesce(F.sum("block_size").over(earlier), F.lit(0)))
              .join(targets, "origin").drop("block_size"))
    within = (Window.partitionBy("origin", "block").orderBy("turn", "size")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    passes = F.floor(F.col("target") / F.col("source_size"))
    middle = F.col("before") + F.col("size") / 2
    moments = F.transform(
        F.sequence(F.lit(0), F.col("copies") - 1),
        lambda n: moment_of(F.least((n * F.col("source_size") + middle) / F.col("target"), F.lit(1.0)),
                            F.col("tilt")))
    return (rows.join(starts, ["origin", "block"])
            .withColumn("before", F.col("block_start") + F.sum("size").over(within) - F.col("size"))
            .withColumn("copies", F.when(F.col("target") > 0, passes + F.when(
                middle < F.col("target") - passes * F.col("source_size"), 1).otherwise(0))
                .otherwise(0).cast("int"))
            .select("document", "size", "source_size", "target",
                    F.when(F.col("copies") > 0, moments)
                    .otherwise(F.array().cast("array<double>")).alias("positions")))


def training_order(mix: DataFrame) -> DataFrame:
    """The kept columns of each document as often as the mix takes it, sorted by position."""
    return (mix.select("document", F.explode("positions").alias("position"))
            .orderBy("position").select("document.*"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Every document's part in a mix of all sources, sorted by its first training position."""
    mix = mix_sources(documents(spark, root), ["doc_id"])
    return mix.select("document.doc_id", "size", "source_size", "target",
                      (F.size("positions") * F.col("size")).alias("taken"),
                      F.try_element_at("positions", F.lit(1)).alias("first_position")
                      ).orderBy("first_position", "doc_id")
