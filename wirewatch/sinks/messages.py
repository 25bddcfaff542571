"""Publish encoded transfer messages to a Kafka topic or to a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame


def publish_to_topic(messages: DataFrame, brokers: str, topic: str,
                     options: dict[str, str] | None = None) -> None:
    """Send every message (key, value) to `topic`. A failed send fails the job."""
    writer = (messages.select("key", "value").write.format("kafka")
              .option("kafka.bootstrap.servers", brokers).option("topic", topic))
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    writer.save()


def publish_to_folder(messages: DataFrame, path: str) -> None:
    """Append every message to a folder that a file stream can read as the topic."""
    messages.select("key", "value").write.mode("append").parquet(path)
