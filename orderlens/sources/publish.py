"""Encoding orders as JSON messages and publishing them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Timestamps are written in UTC with microseconds and an explicit offset, so a
# republished event decodes to the same instant and never conflicts, and the
# text does not depend on the session time zone.
JSON_TIMESTAMP = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def order_json(*fields: Column) -> Column:
    return F.to_json(F.struct(*fields), {"timestampFormat": JSON_TIMESTAMP, "timeZone": "UTC"})


def ledger_as_messages(ledger: DataFrame) -> DataFrame:
    """One JSON order message per ledger row.

    The ledger keeps no quantity, so ``quantity`` is 1 and ``unit_price``
    equals ``total_amount``; the message decodes back to the same payload.
    """
    value = order_json(
        F.col("event_id"), F.col("product"), F.col("category"), F.col("status"),
        F.lit(1).alias("quantity"), F.col("total_amount").alias("unit_price"),
        F.col("total_amount"), F.col("event_timestamp").alias("timestamp"),
    )
    return ledger.select("event_id", value.alias("value"))


def publish_to_folder(messages: DataFrame, folder: str) -> None:
    """Write messages to a folder of parquet segments; the write commits or fails whole."""
    messages.write.mode("append").parquet(folder)


def publish_to_kafka(messages: DataFrame, servers: str, topic: str) -> None:
    """Publish messages to a broker topic with full acknowledgement.

    Needs the Spark Kafka connector on the classpath.
    """
    (messages.select(F.col("event_id").alias("key"), "value").write.format("kafka")
     .option("kafka.bootstrap.servers", servers).option("topic", topic)
     .option("kafka.acks", "all").save())
