"""Publish the top-100 alert feed whenever a micro-batch changes it.

The next snapshot needs only the last one and the ids the batch touched: an alert that is
not touched keeps its key, so it can only stay or drop out. At most `size` touched ids can
enter, so only the top `size` of them are looked up in the store (a repeat may revive an
alert that had left the feed, so their full rows come from the store). Every step works
on at most 2 x `size` rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wirewatch.operators.feed import DEFAULT_FEED_SIZE, feed_order, latest_alerts
from wirewatch.schemas import ALERT_COLUMNS, ALERT_SCHEMA

FEED_COLUMNS = ["rank", *ALERT_COLUMNS]


class FeedPublisher:
    def __init__(self, spark: SparkSession, store, root: str, size: int = DEFAULT_FEED_SIZE):
        self.spark = spark
        self.store = store
        self.root = root.rstrip("/")
        self.size = size

    def _versions(self) -> list[int]:
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.root)
        fs = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(path):
            return []
        names = [s.getPath().getName() for s in fs.listStatus(path)]
        return sorted(int(n[len("version="):]) for n in names if n.startswith("version="))

    def published(self) -> DataFrame:
        """Every published snapshot: version, rank and the alert's columns."""
        return self.spark.read.parquet(self.root)

    def _last(self) -> DataFrame | None:
        versions = self._versions()
        if not versions:
            return None
        snap = self.spark.read.parquet(self.root).where(F.col("version") == versions[-1])
        return snap.where(F.col("id").isNotNull()).select(*ALERT_COLUMNS)

    def _write(self, version: int, snapshot: DataFrame) -> None:
        rows = snapshot.select(*FEED_COLUMNS)
        if rows.isEmpty():
            empty = [tuple([None] * len(FEED_COLUMNS))]
            schema = "rank int, " + ", ".join(
                f"{f.name} {f.dataType.simpleString()}" for f in ALERT_SCHEMA.fields)
            rows = self.spark.createDataFrame(empty, schema)
        (rows.withColumn("version", F.lit(version).cast("bigint"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("version").parquet(self.root))

    @staticmethod
    def _keys(snapshot: DataFrame) -> list[tuple]:
        return [tuple(r) for r in snapshot.select("rank", "id", "ts_utc").orderBy("rank").collect()]

    def publish_initial(self) -> None:
        """Publish the feed of the table as it stands (version -1), once per output root."""
        if not self._versions():
            self._write(-1, latest_alerts(self.store.read(), self.size))

    def after_batch(self, epoch: int) -> None:
        """Publish the feed after `epoch` if its (rank, id, ts_utc) list changed."""
        last = self._last()
        touched = self.store.rows().where(F.col("epoch") == epoch).select("id", "ts_utc")
        top_ids = [r.id for r in touched.orderBy(*feed_order()).limit(self.size).collect()]
        current = self.store.read().where(F.col("id").isin(top_ids)).select(*ALERT_COLUMNS)
        if last is None:
            candidates = current
        else:
            candidates = last.where(~F.col("id").isin(top_ids)).unionByName(current)
        snapshot = latest_alerts(candidates, self.size)
        previous = [] if last is None else self._keys(latest_alerts(last, self.size))
        if self._keys(snapshot) != previous:
            self._write(epoch, snapshot)
