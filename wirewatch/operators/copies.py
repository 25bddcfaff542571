"""Exact copies: count them once, expand them back without a hot task.

Identical rows are interchangeable, so operators that must number them count them with an
aggregate (which Spark combines map-side: a group of a million copies costs one row per
task in the shuffle) and expand the counted rows afterwards. Expanding a huge group in the
task that holds it would make that task produce the whole group alone, so groups larger
than `block` copies are first cut into blocks of copy numbers, the blocks are spread over
tasks by a shuffle of one row per block, and each task expands its blocks. Groups of at
most `block` copies, the usual case, expand in place with no extra shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EXPAND_BLOCK = 4096


def count_copies(df: DataFrame, key: list[str] | None = None,
                 copies: str = "_copies") -> DataFrame:
    """One row per distinct row, with how many times it occurs.

    When rows equal in `key` are known to be copies (a source position identifies a
    record), grouping by the key alone is the same and hashes a few numbers instead of
    whole rows; the other columns are carried along unchanged.
    """
    if not key:
        return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(copies))
    others = [c for c in df.columns if c not in key]
    counted = df.groupBy(*key).agg(F.count(F.lit(1)).alias(copies),
                                   *[F.any_value(c).alias(c) for c in others])
    return counted.select(*df.columns, copies)


def expand_copies(counted: DataFrame, copies: str = "_copies", index: str = "_copy_no",
                  block: int = EXPAND_BLOCK, spread_by: list[str] | None = None) -> DataFrame:
    """One row per copy again, numbered 0 .. copies-1 in `index`; `copies` is kept.

    `spread_by` names columns that identify a group (all columns by default); blocks of
    one large group are spread over tasks by hashing them with the block number.
    """
    columns = counted.columns
    spread_by = spread_by or columns
    small = counted.where(F.col(copies) <= F.lit(block)).select(
        *columns, F.explode(F.sequence(F.lit(0).cast("bigint"),
                                       F.col(copies).cast("bigint") - 1)).alias(index))
    big = counted.where(F.col(copies) > F.lit(block))
    blocks = big.select(*columns, F.explode(F.sequence(
        F.lit(0).cast("bigint"),
        F.ceil(F.col(copies) / F.lit(block)).cast("bigint") - 1)).alias("_copy_block"))
    spread = blocks.repartition(F.xxhash64(*[F.col(c) for c in spread_by], F.col("_copy_block")))
    first = F.col("_copy_block") * F.lit(block)
    last = F.least(first + F.lit(block), F.col(copies).cast("bigint")) - 1
    large = spread.select(*columns, F.explode(F.sequence(first, last)).alias(index))
    return small.unionByName(large)
