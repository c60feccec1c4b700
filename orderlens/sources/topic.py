"""The order topic as a stream or as a bounded read.

The ingest consumes DataFrames with the topic's columns: ``value`` plus the
delivery order ``(published_at, msg_partition, msg_offset)``.  A broker
gives them directly; a folder of parquet segments or of JSON-lines files
can stand in for one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.schemas import TOPIC


def read_kafka_stream(spark: SparkSession, servers: str, topic: str,
                      max_per_trigger: int = 10_000) -> DataFrame:
    """A broker topic from the earliest offset, at most ``max_per_trigger`` records per batch.

    Needs the Spark Kafka connector on the classpath.
    """
    raw = (spark.readStream.format("kafka")
           .option("kafka.bootstrap.servers", servers).option("subscribe", topic)
           .option("startingOffsets", "earliest")
           .option("maxOffsetsPerTrigger", str(max_per_trigger)).load())
    return raw.select(
        F.col("partition").cast("int").alias("msg_partition"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("published_at"),
        F.col("value").cast("string").alias("value"),
    )


def read_segment_stream(spark: SparkSession, folder: str, max_files_per_trigger: int = 1) -> DataFrame:
    """A folder of parquet topic segments, oldest first, a few files per batch."""
    return (spark.readStream.schema(TOPIC)
            .option("maxFilesPerTrigger", str(max_files_per_trigger)).parquet(folder))


def _line_source(lines: DataFrame) -> DataFrame:
    return lines.select(
        F.col("_metadata.file_modification_time").alias("published_at"),
        F.col("_metadata.file_name").alias("source_file"),
        F.col("_metadata.file_block_start").alias("msg_partition"),
        F.col("value"),
    )


def read_lines_stream(spark: SparkSession, folder: str, max_files_per_trigger: int = 1) -> DataFrame:
    """A folder of JSON-lines files, one message per line, oldest file first.

    Line order stands in for the delivery order: ``published_at`` is the
    file's modification time and ``msg_partition`` the split's start within
    the file; :func:`number_lines`, applied to each micro-batch, adds a
    ``msg_offset`` that rises with the line inside a split.
    """
    lines = (spark.readStream.option("maxFilesPerTrigger", str(max_files_per_trigger))
             .text(folder))
    return _line_source(lines)


def number_lines(batch: DataFrame) -> DataFrame:
    """Add ``msg_offset``, increasing with the line within each file split of a batch."""
    return batch.withColumn("msg_offset", F.monotonically_increasing_id())


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The same JSON-lines folder as a bounded read."""
    return number_lines(_line_source(spark.read.text(folder)))
