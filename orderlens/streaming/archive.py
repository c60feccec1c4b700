"""The raw archive as its own stream, independent of the ledger ingest.

Every delivered order is kept once per event ID with all its wire fields,
valid or not; the first delivery wins and an archived ID is never
rewritten.  Messages without a usable event ID are skipped and counted.
Each micro-batch appends only IDs the archive does not hold, so a retried
batch or a replay under a new checkpoint adds nothing twice.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderlens.operators.archive import ARCHIVE_FIELDS, append_new, archive_rows, unusable_count
from orderlens.operators.ledger import DELIVERY_ORDER
from orderlens.operators.orders import decode_orders
from orderlens.schemas import ORDER_COLUMNS
from orderlens.sources.writers import overwrite_partitions

ARCHIVE = ", ".join(f"{name} {ORDER_COLUMNS.get(name, 'timestamp')}" for name in ("event_id", *ARCHIVE_FIELDS))


@dataclass(frozen=True)
class ArchiveTables:
    root: str

    @property
    def orders_path(self) -> str:
        return f"{self.root}/orders"

    @property
    def skipped_path(self) -> str:
        return f"{self.root}/skipped"

    def create(self, spark: SparkSession) -> "ArchiveTables":
        spark.createDataFrame([], ARCHIVE).write.mode("append").parquet(self.orders_path)
        return self

    def orders(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(ARCHIVE).parquet(self.orders_path)


def archive_batch(spark: SparkSession, messages: DataFrame, batch_id: int, tables: ArchiveTables,
                  order: tuple[str, ...] = DELIVERY_ORDER, stream: str = "batch") -> None:
    """Append the batch's not yet archived IDs; record how many messages had no usable ID."""
    decoded = decode_orders(messages).drop("value").cache()
    try:
        append_new(tables.orders(spark), archive_rows(decoded, order)).write.mode("append").parquet(tables.orders_path)
        skipped = unusable_count(decoded).select(
            F.lit(stream).alias("stream"), F.lit(batch_id).cast("long").alias("batch_id"), "unusable_messages")
        overwrite_partitions(skipped, tables.skipped_path, "stream", "batch_id")
    finally:
        decoded.unpersist()


def start_archive(spark: SparkSession, messages: DataFrame, tables: ArchiveTables, checkpoint: str,
                  trigger: dict | None = None) -> StreamingQuery:
    """Run :func:`archive_batch` on every micro-batch of a streaming topic."""
    stream = hashlib.sha1(checkpoint.encode()).hexdigest()[:12]

    def handle(batch: DataFrame, batch_id: int) -> None:
        archive_batch(spark, batch, batch_id, tables, stream=stream)

    writer = messages.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"processingTime": "10 seconds"})).start()
