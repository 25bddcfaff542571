"""End-to-end screening runs, batch and streaming, as named jobs.

Each job builds its outputs (alert table, archive, feed, stream checkpoint) under a fresh
folder from `work_root`: the cluster's shared checkpoint folder, or a temporary folder on
a local session. The stored alert table of the tables' folder is what they start from.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wirewatch.operators import alerts as alert_ops
from wirewatch.operators import messages as message_ops
from wirewatch.operators.feed_history import feed_changes
from wirewatch.operators.metrics import in_series
from wirewatch.operators.screening import suspicious
from wirewatch.plans import metrics
from wirewatch.plans.common import prepare, screened_transfers, watchlist
from wirewatch.schemas import MESSAGE_SCHEMA
from wirewatch.session import exists, work_root
from wirewatch.sinks.alert_table import AlertTable
from wirewatch.sinks.archive import read_lines
from wirewatch.sinks.messages import publish_to_topic
from wirewatch.sources import tables
from wirewatch.streaming import sources
from wirewatch.streaming.feed import FeedPublisher
from wirewatch.streaming.rates import LATE_S, current_rates, keep_rates
from wirewatch.streaming.screening import ScreeningRun, batch_run, run_to_end, start_stream


@dataclass
class Outputs:
    root: str

    @property
    def store(self) -> str:
        return f"{self.root}/alerts"

    @property
    def archive(self) -> str:
        return f"{self.root}/archive"

    @property
    def feed(self) -> str:
        return f"{self.root}/feed"


def _run(spark: SparkSession, root: str, outputs: Outputs, feed: bool = False) -> ScreeningRun:
    prepare(spark)
    store = AlertTable(spark, outputs.store)
    store.create(tables.alerts(spark, root))
    publisher = FeedPublisher(spark, store, outputs.feed) if feed else None
    if publisher is not None:
        publisher.publish_initial()
    return ScreeningRun(
        watchlist=watchlist(spark, root),
        read_roster=lambda: tables.read_table(spark, root, "agents"),
        store=store, archive_root=outputs.archive, feed=publisher)


def _decoded_messages(stream: DataFrame) -> DataFrame:
    decoded = message_ops.decode(stream)
    return decoded.select(*message_ops.DECODED_COLUMNS, F.coalesce("topic", F.lit("")).alias("topic"))


def screen_transfers_batch(spark: SparkSession, root: str) -> DataFrame:
    """Screen every landed transfer, merge alerts into the stored table, archive the rest.

    Returns the merged alert table, read back.
    """
    outputs = Outputs(work_root(spark, "screening-batch"))
    run = _run(spark, root, outputs)
    return batch_run(spark, tables.transfers(spark, root), run)


def _landed_stream(spark: SparkSession, root: str, outputs: Outputs) -> ScreeningRun:
    run = _run(spark, root, outputs)
    source = sources.transfer_file_stream(spark, tables.table_path(root, "transfers"))
    run_to_end(source, run)
    return run


def stream_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Alert table after streaming the landed transfer files to the end."""
    outputs = Outputs(work_root(spark, "screening-stream"))
    return _landed_stream(spark, root, outputs).store.read()


def stream_archive(spark: SparkSession, root: str) -> DataFrame:
    """Archived lines after streaming the landed transfer files to the end."""
    outputs = Outputs(work_root(spark, "screening-stream"))
    _landed_stream(spark, root, outputs)
    return read_lines(spark, outputs.archive).select(
        "archive_day", "object_name", "line_no", "line")


def _topic_run(spark: SparkSession, root: str, outputs: Outputs, feed: bool) -> ScreeningRun:
    run = _run(spark, root, outputs, feed=feed)
    stream = sources.message_file_stream(spark, tables.table_path(root, "transfer_messages"))
    run_to_end(_decoded_messages(stream), run)
    return run


def publish_transfers_to_topic(spark: SparkSession, root: str, brokers: str, topic: str) -> None:
    """Replay every landed transfer to a Kafka topic; a failed send fails the job."""
    prepare(spark)
    publish_to_topic(message_ops.encode(tables.transfers(spark, root)), brokers, topic)


def screen_topic(spark: SparkSession, brokers: str, topic: str, root: str, output: str,
                 starting: str = "latest", max_per_trigger: int = 1_000_000) -> StreamingQuery:
    """Start the screening service on a Kafka topic and return its running query.

    `root` holds the watchlist, roster and alert tables, `output` gets the alert table, the
    archive, the live feed and the stream's checkpoint. Started again with the same `output`,
    it goes on where it stopped.
    """
    outputs = Outputs(output)
    run = _run(spark, root, outputs, feed=True)
    stream = sources.topic_stream(spark, brokers, topic, starting, max_per_trigger)
    return start_stream(_decoded_messages(stream), run)


def screen_transfer_stream(spark: SparkSession, root: str) -> DataFrame:
    """Alert table after the streaming job has consumed the captured topic."""
    outputs = Outputs(work_root(spark, "topic-stream"))
    return _topic_run(spark, root, outputs, feed=False).store.read()


def alert_feed_stream(spark: SparkSession, root: str) -> DataFrame:
    """Every feed snapshot the streaming job published: version, rank, alert columns."""
    outputs = Outputs(work_root(spark, "feed-stream"))
    run = _topic_run(spark, root, outputs, feed=True)
    return run.feed.published().select("version", "rank", *[
        c for c in run.feed.published().columns if c not in ("version", "rank")])


def ingest_messages(spark: SparkSession, captured: str, output: str, starting: str = "latest",
                    max_files_per_trigger: int = sources.MOST_FILES) -> DataFrame:
    """Deliver captured topic messages under `output`, each once; returns all delivered so far.

    Called again with the same `output`, it goes on where it stopped. At the very first call,
    'latest' passes over the files that are already there, 'earliest' delivers them too.
    """
    if starting not in ("earliest", "latest"):
        raise ValueError("starting must be 'earliest' or 'latest'")
    stream = sources.message_file_stream(spark, captured, max_files_per_trigger)

    def deliver(messages: DataFrame) -> None:
        (messages.writeStream.format("parquet")
         .option("path", f"{output}/messages")
         .option("checkpointLocation", f"{output}/checkpoint")
         .trigger(availableNow=True).start().awaitTermination())

    if starting == "latest" and not exists(spark, f"{output}/started"):
        # The stream notes the files as read, but delivers none of their messages.
        deliver(stream.where(F.lit(False)))
        spark.range(1).write.mode("overwrite").parquet(f"{output}/started")
    deliver(stream)
    return spark.read.schema(MESSAGE_SCHEMA).parquet(f"{output}/messages")


def stream_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Every message of the captured topic, delivered once through a checkpointed stream."""
    prepare(spark)
    return ingest_messages(spark, tables.table_path(root, "transfer_messages"),
                           work_root(spark, "ingest"), "earliest")


LIVE_RATES = {"cpu_cores": (metrics.CPU, metrics.CONTAINER_MATCHERS), "network_rx": (metrics.NETWORK_RX, []),
              "network_tx": (metrics.NETWORK_TX, []), "disk_read": (metrics.DISK_READ, []),
              "disk_write": (metrics.DISK_WRITE, [])}


def live_metric_rates(spark: SparkSession, root: str, namespace: str = metrics.NAMESPACE,
                      late_s: int = LATE_S, output: str | None = None) -> DataFrame:
    """CPU, network and disk rates of each pod, after streaming the metric samples to the end.

    Called again with the same `output`, it adds only the samples that arrived since.
    """
    prepare(spark)
    output = output or work_root(spark, "live-rates")
    rates = {name: in_series(metric, [("namespace", "=", namespace), *matchers])
             for name, (metric, matchers) in LIVE_RATES.items()}
    samples = sources.metric_file_stream(spark, tables.table_path(root, "metric_samples"))
    keep_rates(samples, rates, output, late_s, {"availableNow": True}).awaitTermination()
    return current_rates(spark, output, list(rates))


def alert_feed_changes(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct feed snapshot when the landed batches are applied in batch_id order.

    Version -1 is the stored table's feed; each later version is a batch_id whose merge
    changed the feed's (rank, id, ts_utc) list. The snapshots are published in version order
    and returned as published.
    """
    outputs = Outputs(work_root(spark, "feed-history"))
    flagged = suspicious(screened_transfers(spark, root))
    touches = alert_ops.build_alerts(flagged, None).select("batch_id", "id", "ts_utc")
    stored = tables.alerts(spark, root).select("id", "ts_utc")
    changes = feed_changes(spark, stored, touches, outputs.root)
    changes.orderBy("version", "rank").write.parquet(outputs.feed)
    return spark.read.parquet(outputs.feed)


TOPIC_MESSAGES_SQL = """
SELECT key, value, topic, "partition", "offset", "timestamp", timestampType
FROM transfer_messages
"""
