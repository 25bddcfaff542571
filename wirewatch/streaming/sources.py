"""Streaming sources: the transfer topic, or files holding the same columns.

Production reads Kafka. Offline runs (and tests) read Parquet files with the Kafka
source's columns, or landed transfer files; the jobs downstream see the same DataFrame
either way. A checkpoint keeps the read position, so a restart resumes where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wirewatch.schemas import LANDED_TRANSFER_SCHEMA, MESSAGE_SCHEMA, METRIC_SAMPLE_SCHEMA

# Files per micro-batch, so that a first start on a full folder does not read it all at once.
MOST_FILES = 1000


def streamable_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts: a single file becomes a one-file glob."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile():
        trimmed = path.rstrip("/")
        return f"{trimmed[:-1]}[{trimmed[-1]}]"
    return path


def topic_stream(spark: SparkSession, brokers: str, topic: str, starting: str = "latest",
                 max_per_trigger: int | None = None,
                 options: dict[str, str] | None = None) -> DataFrame:
    """Subscribe to a Kafka topic: key, value, topic, partition, offset, timestamp, type."""
    if starting not in ("earliest", "latest"):
        raise ValueError("starting must be 'earliest' or 'latest'")
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", brokers)
              .option("subscribe", topic)
              .option("startingOffsets", starting))
    if max_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_per_trigger))
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load().select(*MESSAGE_SCHEMA.fieldNames())


def file_stream(spark: SparkSession, path: str, schema: StructType,
                max_files_per_trigger: int = MOST_FILES) -> DataFrame:
    """Parquet files read as a stream, oldest first and every row once. A file is never split."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", str(max_files_per_trigger))
            .parquet(streamable_path(spark, path)))


def message_file_stream(spark: SparkSession, path: str, max_files_per_trigger: int = MOST_FILES) -> DataFrame:
    """Captured topic messages in Parquet files."""
    return file_stream(spark, path, MESSAGE_SCHEMA, max_files_per_trigger)


def transfer_file_stream(spark: SparkSession, path: str, max_files_per_trigger: int = MOST_FILES) -> DataFrame:
    """Landed transfer files."""
    return file_stream(spark, path, LANDED_TRANSFER_SCHEMA, max_files_per_trigger)


def metric_file_stream(spark: SparkSession, path: str, max_files_per_trigger: int = MOST_FILES) -> DataFrame:
    """Scraped metric samples in Parquet files."""
    return file_stream(spark, path, METRIC_SAMPLE_SCHEMA, max_files_per_trigger)
