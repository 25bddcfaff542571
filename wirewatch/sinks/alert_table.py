"""The keyed alert table, kept as one Parquet partition per micro-batch.

Partition -1 holds the alerts stored before the first micro-batch, each other partition the
alerts of one micro-batch, one row per id. The table as it stands is their merge by id: first
payload by arrival, latest touch. Files are sorted by id, so looking up a few ids skips most
row groups. One writer at a time.

Reading merges all partitions. To fold those of a long stream into one, create a new table
from what `read` returns and go on with that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wirewatch.operators.alerts import first_per_id, merge_ranked, ranked_rows
from wirewatch.schemas import ALERT_SCHEMA
from wirewatch.sinks.epochs import read_epochs, write_epoch

STORED = -1


class AlertTable:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = ranked_rows(spark.createDataFrame([], ALERT_SCHEMA), None, 0).schema

    @property
    def checkpoint(self) -> str:
        """Where the stream that fills this table keeps its position.

        Another checkpoint would count micro-batches from 0 again and replace their alerts.
        Spark's readers skip folders that start with an underscore.
        """
        return f"{self.root}/_checkpoint"

    def create(self, stored: DataFrame) -> None:
        """Start the table from the `stored` alerts, unless it already has some."""
        if self.rows().where(F.col("epoch") == STORED).isEmpty():
            write_epoch(ranked_rows(stored, None, 0), self.root, STORED, "id")

    def write(self, epoch: int, ranked: DataFrame) -> None:
        """Merge one micro-batch's alerts (from `ranked_rows`), in place of what it wrote before."""
        write_epoch(first_per_id(ranked), self.root, epoch, "id")

    def rows(self) -> DataFrame:
        """Every micro-batch's alerts as written: `epoch`, `id`, `ts_utc`, `_row`, `_arrival`."""
        return read_epochs(self.spark, self.root, self.schema)

    def read(self) -> DataFrame:
        """The alert table as it stands, one row per id."""
        return merge_ranked(self.rows())
