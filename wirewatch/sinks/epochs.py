"""Parquet tables with one partition per micro-batch.

A micro-batch replaces its own partition (`epoch=<n>`) and no other, so replaying it after a
restart changes nothing. Spark puts the partition in place when all its files are written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wirewatch.session import exists


def write_epoch(rows: DataFrame, folder: str, epoch: int, *sort_by: str) -> None:
    """Write `rows` as the partition of micro-batch `epoch`, each file sorted by `sort_by`."""
    (rows.withColumn("epoch", F.lit(epoch).cast("bigint"))
     .sortWithinPartitions("epoch", *sort_by)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("epoch").parquet(folder))


def read_epochs(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """Rows of all micro-batches with their `epoch`; none if nothing has been written yet."""
    whole = T.StructType([*schema.fields, T.StructField("epoch", T.LongType())])
    if exists(spark, folder):
        return spark.read.schema(whole).parquet(folder)
    return spark.createDataFrame([], whole)
