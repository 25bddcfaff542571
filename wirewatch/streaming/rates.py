"""Counter rates per pod, kept current while metric samples stream in.

A sample counts at the few evaluation times whose range holds it. The stream keeps the samples
of each pod and evaluation time until samples for it would be too late. A new or late sample
thus brings back all samples of its evaluation times, and their rates are given out anew in
place of the old ones. What is kept depends on the allowed lateness, not on the stream's age.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from wirewatch.functions.labels import label, series_labels
from wirewatch.operators.metrics import RANGE_S, SERIES, STEP_S, eval_times, range_rates
from wirewatch.sinks.epochs import read_epochs, write_epoch

LATE_S = 7200
_US = 1_000_000
TIMES = "array<struct<at:bigint,counts:boolean>>"


def samples_in_range(samples: DataFrame, rates: dict[str, Column], late_s: int = LATE_S) -> DataFrame:
    """The samples behind each pod's rates at each evaluation time, as a streaming aggregate.

    `rates` tells by name which samples a rate is made of. Rows without a pod say which minutes
    any sample has reached: rates are only known up to the newest sample.
    """
    ts_us = F.unix_micros("ts")
    rate = F.coalesce(*[F.when(wanted, F.lit(name)) for name, wanted in rates.items()])
    minute = (F.floor(ts_us / F.lit(STEP_S * _US)) * F.lit(STEP_S * _US)).cast("bigint")
    times = F.transform(eval_times(ts_us, ts_us, ts_us + F.lit(RANGE_S * _US), STEP_S),
                        lambda t: F.struct(t.alias("at"), F.lit(True).alias("counts")))
    counted = F.when(F.col("metric").isNotNull() & ~F.isnan("value"), times)
    reached = F.array(F.struct(minute.alias("at"), F.lit(False).alias("counts")))
    single = (samples.select(rate.alias("metric"), series_labels(F.col("labels")).alias("labels"), "ts", "value")
              .select(*SERIES, "ts", "value", F.explode(
                  F.concat(reached, F.coalesce(counted, F.array().cast(TIMES)))).alias("time")))
    counts = F.col("time.counts")
    return (single.select(F.timestamp_micros("time.at").alias("eval_ts"),
                          F.when(counts, label(F.col("labels"), "pod")).alias("pod"),
                          F.when(counts, F.struct(*SERIES, "ts", "value")).alias("sample"))
            .withWatermark("eval_ts", f"{late_s + RANGE_S + 2 * STEP_S} seconds")
            .groupBy("eval_ts", "pod").agg(F.collect_set("sample").alias("samples")))


def pod_rates(groups: DataFrame, names: list[str]) -> DataFrame:
    """One row per evaluation time and pod: each rate summed over the pod's series."""
    single = groups.select("eval_ts", F.explode("samples").alias("sample")).select("eval_ts", "sample.*")
    sums = [F.sum(F.when(F.col("metric") == name, F.col("value"))).alias(name) for name in names]
    return range_rates(single).groupBy("eval_ts", label(F.col("labels"), "pod").alias("pod")).agg(*sums)


def keep_rates(samples: DataFrame, rates: dict[str, Column], folder: str, late_s: int = LATE_S,
               trigger: dict | None = None) -> StreamingQuery:
    """Start giving out rates under `folder` after every micro-batch.

    Started again with the same folder, it goes on where it stopped.
    """
    def give_out(groups: DataFrame, epoch: int) -> None:
        groups.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            reached = groups.where(F.col("pod").isNull()).select("eval_ts", "pod")
            write_epoch(pod_rates(groups, list(rates)).unionByName(reached, allowMissingColumns=True),
                        f"{folder}/rates", epoch, "eval_ts")
        finally:
            groups.unpersist()

    return (samples_in_range(samples, rates, late_s).writeStream
            .outputMode("update").foreachBatch(give_out)
            .option("checkpointLocation", f"{folder}/checkpoint")
            .trigger(**(trigger or {"processingTime": "15 seconds"})).start())


def current_rates(spark: SparkSession, folder: str, names: list[str]) -> DataFrame:
    """The rates as last given out, up to the newest sample; null where a pod lacks one."""
    schema = T.StructType([T.StructField("eval_ts", T.TimestampType()), T.StructField("pod", T.StringType()),
                           *[T.StructField(name, T.DoubleType()) for name in names]])
    given = read_epochs(spark, f"{folder}/rates", schema)
    newest = given.where(F.col("pod").isNull()).select(F.max("eval_ts")).scalar()
    latest = given.where(F.col("pod").isNotNull() & (F.col("eval_ts") <= newest)).groupBy("eval_ts", "pod").agg(
        F.max_by(F.struct(*names), "epoch").alias("rates"))
    return latest.select("eval_ts", "pod", "rates.*")
