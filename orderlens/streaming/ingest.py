"""Exactly-once ingest of order messages into the ledger and the minute rollup.

The ledger is the only truth; the rollup follows from it.  Each batch
runs four steps, so a batch retried after a crash at any point, or replayed
under a replaced checkpoint, converges to the same tables:

1. decode and validate; quarantine rejected deliveries under the batch ID;
2. look up the batch's IDs in the ledger, once, and quarantine conflicting payloads;
3. append the new events to the ledger, partitioned by event date and marked
   with the batch that brought them (a retried batch finds nothing new);
4. store what the batch's ledger rows add to the rollup.

Nothing is ever replaced in the ledger.  Rollup additions follow from the
ledger rows of one batch and have partitions of their own, so a batch that
runs again writes the same ones once more.  Readers add them up, as of now or
of an earlier time, and never need the ledger.

There is no watermark: late events revise their window whatever their age.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from orderlens.config import ALL_DIMENSION
from orderlens.functions.time import collected, utc_date
from orderlens.operators.ledger import (
    DELIVERY_ORDER, FEW_IDS, among, conflicting_deliveries, delivered_events, likely_among, matched_events, stored_hashes,
)
from orderlens.operators.orders import decode_orders, payloads
from orderlens.operators.rollups import rollup_additions, summed_additions, with_window_date
from orderlens.schemas import LEDGER, PAYLOAD_COLUMNS, REVENUE
from orderlens.sources.writers import append_by, committed, overwrite_partitions

LEDGER_STORED = T.StructType(LEDGER.fields + [
    T.StructField("known_at", T.TimestampType()), T.StructField("stream", T.StringType()),
    T.StructField("batch_id", T.LongType()), T.StructField("event_date", T.DateType())])
STATS = ("deliveries long, rejected long, conflicts long, ingested_at timestamp, published_until timestamp, "
         "stream string, batch_id long")
ADDITIONS = (f"window_start timestamp, dimension string, dimension_value string, known_at timestamp, order_count long, "
             f"completed_order_count long, completed_revenue {REVENUE.simpleString()}, failed_order_count long, "
             "updated_at timestamp, window_date date, stream string, batch_id long")
CONFLICT_COLUMNS = (
    "msg_partition", "msg_offset", "published_at", "event_id", "event_timestamp", "product",
    "category", "status", "total_amount", "accepted_event_timestamp", "accepted_product",
    "accepted_category", "accepted_status", "accepted_total_amount",
)


@dataclass(frozen=True)
class IngestTables:
    """Where an ingest keeps its tables.

    ``base_ledger`` optionally names a read-only ledger snapshot the ledger
    continues from; the effective ledger is that snapshot plus every event
    appended under ``root``.
    """

    root: str
    base_ledger: str | None = None

    @property
    def ledger_path(self) -> str:
        return f"{self.root}/ledger"

    @property
    def rollup_path(self) -> str:
        return f"{self.root}/minute_rollup"

    @property
    def rejected_path(self) -> str:
        return f"{self.root}/quarantine/rejected"

    @property
    def conflicts_path(self) -> str:
        return f"{self.root}/quarantine/conflicts"

    @property
    def stats_path(self) -> str:
        return f"{self.root}/batch_stats"

    def create(self, spark: SparkSession) -> "IngestTables":
        """Create the tables where they are missing; the rollup starts with the base ledger's events."""
        if not committed(spark, self.ledger_path):
            spark.createDataFrame([], LEDGER_STORED).write.mode("append") \
                .partitionBy("event_date").parquet(self.ledger_path)
        if not committed(spark, self.rollup_path):
            store_additions(self.entries(spark), self, "base", 0)
        if not committed(spark, self.stats_path):
            spark.createDataFrame([], STATS).write.mode("append").partitionBy("stream", "batch_id").parquet(self.stats_path)
        return self

    def appended(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(LEDGER_STORED).parquet(self.ledger_path)

    def entries(self, spark: SparkSession) -> DataFrame:
        """The effective ledger with the batch that brought each event (null: the snapshot) and when it became known."""
        own = self.appended(spark)
        if not self.base_ledger:
            return own
        base = spark.read.parquet(self.base_ledger).select(
            *[F.col(f.name) for f in LEDGER.fields], F.col("ingested_at").alias("known_at"),
            utc_date("event_timestamp").alias("event_date"))
        return own.unionByName(base, allowMissingColumns=True)

    def ledger(self, spark: SparkSession) -> DataFrame:
        """The effective ledger with its ``event_date`` column."""
        return self.entries(spark).drop("known_at", "stream", "batch_id")

    def rollup(self, spark: SparkSession) -> DataFrame:
        """The minute rollup with its ``window_date`` column."""
        return summed_additions(spark.read.schema(ADDITIONS).parquet(self.rollup_path))

    def minutes(self, spark: SparkSession, now: datetime | None = None) -> DataFrame:
        """The overall minute series that detection scores, read from the rollup as of ``now``.

        An event counts from when its accepted delivery was published, or from
        when it was stored if it came with the base ledger.
        """
        stored = spark.read.schema(ADDITIONS).parquet(self.rollup_path).filter(F.col("dimension") == ALL_DIMENSION)
        if now is not None:
            stored = stored.filter(F.col("known_at") <= F.lit(now))
        return stored.groupBy("window_start").agg(
            F.sum("order_count").alias("n"), F.sum("failed_order_count").alias("f"), F.sum("completed_revenue").cast("double").alias("v"))

    def read_until(self, spark: SparkSession) -> datetime | None:
        """Publish time of the latest delivery that a finished batch has read."""
        return collected(spark.read.schema(STATS).parquet(self.stats_path).agg(F.max("published_until")).first()[0])

    def batch_stats(self, spark: SparkSession) -> DataFrame:
        """Deliveries, rejections, conflicts and committed events of every batch.

        Committed events are counted on the ledger, so a batch that was
        retried after its append still shows all that it brought.
        """
        brought = self.appended(spark).groupBy("stream", "batch_id").agg(F.count(F.lit(1)).alias("committed"))
        return spark.read.schema(STATS).parquet(self.stats_path).join(brought, ["stream", "batch_id"], "left") \
            .fillna(0, ["committed"])


@dataclass(frozen=True)
class BatchResult:
    """Counts of one run of a batch; ``committed`` are the events that this run added."""

    batch_id: int
    deliveries: int
    rejected: int
    conflicts: int
    committed: int


def write_additions(additions: DataFrame, tables: IngestTables, stream: str, batch_id: int) -> None:
    """Write rollup additions (with window_date) to partitions of one batch's own.

    The first write to a table is a plain one, which leaves the marker that
    the table is complete; replacing partitions leaves none.
    """
    columns = [column.split() for column in ADDITIONS.split(", ")]
    rows = additions.select("*", F.lit(stream).alias("stream"), F.lit(batch_id).cast("long").alias("batch_id"))
    rows = rows.select(*(F.col(name).cast(kind) for name, kind in columns)).hint("rebalance", "window_date")
    partitions = ("window_date", "stream", "batch_id")
    if committed(rows.sparkSession, tables.rollup_path):
        overwrite_partitions(rows, tables.rollup_path, *partitions)
    else:
        rows.write.mode("append").partitionBy(*partitions).parquet(tables.rollup_path)


def store_additions(events: DataFrame, tables: IngestTables, stream: str, batch_id: int) -> None:
    """Store what one batch's events add to the rollup."""
    write_additions(with_window_date(rollup_additions(events)), tables, stream, batch_id)


def unfinished_batches(spark: SparkSession, tables: IngestTables, known: DataFrame) -> list[tuple[str, int]]:
    """Batches that brought some of the ``known`` ledger rows but crashed before they ended."""
    names = ["stream", "batch_id"]
    finished = spark.read.schema(STATS).parquet(tables.stats_path).select(*names)
    brought = known.select(*names).filter("stream IS NOT NULL").distinct()
    return [tuple(row) for row in brought.join(finished, names, "left_anti").collect()]


def refresh_windows(spark: SparkSession, tables: IngestTables, batches: list[tuple[str, int]]) -> None:
    """Store what the ledger rows of some batches add to the rollup."""
    entries = tables.entries(spark)
    for stream, batch_id in batches:
        events = entries.filter((F.col("stream") == F.lit(stream)) & (F.col("batch_id") == F.lit(batch_id)))
        store_additions(events, tables, stream, batch_id)


def ingest_batch(spark: SparkSession, messages: DataFrame, batch_id: int, tables: IngestTables,
                 ingested_at: datetime | None = None,
                 order: tuple[str, ...] = DELIVERY_ORDER,
                 after_ledger_append: Callable[[int], None] | None = None,
                 stream: str = "batch") -> BatchResult:
    """Ingest one batch of topic messages; safe to retry with the same ``batch_id``.

    Quarantine and statistics rows are keyed by ``(stream, batch_id)``, so a
    retried batch replaces its own rows and a stream restarted under a new
    checkpoint (whose batch IDs start again at 0) keeps the older ones.
    ``after_ledger_append`` is called between steps 3 and 4 (a hook for
    monitoring or fault injection).
    """
    stamp = ingested_at or datetime.now(timezone.utc)
    batch = (F.lit(stream).alias("stream"), F.lit(batch_id).cast("long").alias("batch_id"))
    kept: list[DataFrame] = []

    def keep(df: DataFrame) -> DataFrame:
        kept.append(df.persist(StorageLevel.MEMORY_AND_DISK))
        return kept[-1]

    def look_up(rows: DataFrame, ids: DataFrame, key: str, n: int) -> DataFrame:
        """The rows whose ``key`` is in ``ids`` (``n`` at most); most others are left out before any rows move."""
        few = n <= FEW_IDS
        if not few:  # kept, or else Spark would look the IDs up before it leaves rows out
            rows = keep(likely_among(rows, ids, key, n))
        return among(rows, ids, key, few)

    try:
        # Step 1: rejected deliveries, unchanged, under the batch's ID.
        decoded = keep(decode_orders(messages))
        deliveries, n_rejected, until = decoded.agg(
            F.count(F.lit(1)), F.count_if(~F.col("is_valid")), F.max("published_at")).first()
        overwrite_partitions(decoded.filter(~F.col("is_valid")).select(*messages.columns, *batch),
                             tables.rejected_path, "stream", "batch_id")

        # Step 2: conflicts against the stored payloads of the batch's IDs. Hashes
        # tell which IDs have any; whole payloads are compared only for those.
        valid = payloads(decoded.filter("is_valid"), keep=order)
        delivered = keep(delivered_events(valid, order))
        entries = tables.entries(spark)
        known = keep(look_up(stored_hashes(entries, "stream", "batch_id"), delivered, "id", deliveries))
        unfinished = unfinished_batches(spark, tables, known)
        events = keep(matched_events(delivered, known))
        disputed = events.filter("disputed")
        n_disputed = disputed.count()
        accepted = disputed.filter("is_new").select(*PAYLOAD_COLUMNS).unionByName(
            look_up(entries.select(*PAYLOAD_COLUMNS), disputed.filter("NOT is_new"), "event_id", n_disputed))
        conflicts = keep(conflicting_deliveries(look_up(valid, disputed, "event_id", n_disputed), accepted).select(
            *CONFLICT_COLUMNS, *batch))
        n_conflicts = conflicts.count()
        overwrite_partitions(conflicts, tables.conflicts_path, "stream", "batch_id")

        # Step 3: the ledger's files were listed before the append, so the new
        # events stay the same even if a lost executor's share is computed again.
        fresh = events.filter("is_new").select(
            *PAYLOAD_COLUMNS, F.lit(stamp).alias("ingested_at"), F.col(f"first_{order[0]}").alias("known_at"), *batch,
            utc_date("event_timestamp").alias("event_date"))
        n_committed = fresh.count()
        append_by(fresh, tables.ledger_path, "event_date")
        if after_ledger_append is not None:
            after_ledger_append(batch_id)

        # Step 4: add the batch's events to their windows, and those of crashed batches that it met.
        refresh_windows(spark, tables, sorted({(stream, batch_id), *unfinished}))

        stats = spark.range(1).select(*batch, F.lit(deliveries).cast("long").alias("deliveries"),
                                      F.lit(n_rejected).cast("long").alias("rejected"),
                                      F.lit(n_conflicts).cast("long").alias("conflicts"),
                                      F.lit(stamp).alias("ingested_at"), F.lit(until).cast("timestamp").alias("published_until"))
        overwrite_partitions(stats, tables.stats_path, "stream", "batch_id")
        return BatchResult(batch_id, deliveries, n_rejected, n_conflicts, n_committed)
    finally:
        for df in kept:
            df.unpersist()


def start_ingest(spark: SparkSession, messages: DataFrame, tables: IngestTables, checkpoint: str,
                 trigger: dict | None = None,
                 order: tuple[str, ...] = DELIVERY_ORDER,
                 after_ledger_append: Callable[[int], None] | None = None,
                 prepare: Callable[[DataFrame], DataFrame] | None = None) -> StreamingQuery:
    """Run :func:`ingest_batch` on every micro-batch of a streaming topic.

    ``trigger`` is passed to ``DataStreamWriter.trigger`` (default every 10
    seconds).  The checkpoint records which offsets were handled; the ledger
    makes a replay after a stop, or under a new checkpoint, count nothing
    twice.  ``prepare`` is applied to each micro-batch first (for instance to
    number the lines of a file source).
    """
    stream = hashlib.sha1(checkpoint.encode()).hexdigest()[:12]

    def handle(batch: DataFrame, batch_id: int) -> None:
        if prepare is not None:
            batch = prepare(batch)
        ingest_batch(spark, batch, batch_id, tables, order=order,
                     after_ledger_append=after_ledger_append, stream=stream)

    writer = messages.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"processingTime": "10 seconds"}))
    return writer.start()

