"""Ingest jobs over a topic table and a stored ledger.

The bounded jobs here apply exactly the rules of the stream ingest to the
whole topic at once: each lower-cased event ID contributes the payload of
its earliest valid delivery in ``(published_at, msg_partition, msg_offset)``
order, unless the ledger already holds it; later deliveries with another
payload are conflicts.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators import archive as archive_ops
from orderlens.operators import backlog, delivery, faults, reports
from orderlens.operators.ledger import (
    DELIVERY_ORDER, accepted_payloads, conflicting_deliveries, first_deliveries, new_events,
)
from orderlens.operators.recovery import daily_recovery
from orderlens.operators.orders import decode_orders, decoded_payloads, distinct_deliveries, payloads
from orderlens.functions.metrics import additive_measures, ratio
from orderlens.functions.time import TimeRange, instant, utc_date
from orderlens.schemas import PAYLOAD_COLUMNS, REVENUE, ROLLUP_COLUMNS
from orderlens.sources.publish import ledger_as_messages, order_json, publish_to_folder
from orderlens.sources.tables import job_dir, read_table, read_topic, table_path
from orderlens.streaming.ingest import IngestTables, ingest_batch
from orderlens.streaming.retention import expire_events


def _ledger(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "ledger_events")


def _first(spark: SparkSession, tables: str) -> DataFrame:
    """Each event's earliest valid delivery; copies of a message cannot change it."""
    return first_deliveries(decoded_payloads(read_topic(spark, tables)))


def backfill(spark: SparkSession, tables: str, root: str | None = None,
             ingested_at: datetime | None = None) -> IngestTables:
    """Ingest the whole topic as one bounded batch on top of the stored ledger.

    New events are appended to a ledger partitioned by event date under
    ``root``, every touched window of the rollup is recomputed, and rejected
    and conflicting deliveries are quarantined.
    """
    store = IngestTables(root or job_dir(spark, "ingest"), table_path(tables, "ledger_events")).create(spark)
    ingest_batch(spark, read_topic(spark, tables), 0, store, ingested_at=ingested_at)
    return store


def backfill_order_batch(spark: SparkSession, tables: str) -> DataFrame:
    """The final ledger after ingesting the whole topic in one bounded read."""
    return backfill(spark, tables).ledger(spark).select(*PAYLOAD_COLUMNS)


def refresh_minute_rollup(spark: SparkSession, tables: str) -> DataFrame:
    """The stored minute rollup after the ingest revised every touched window."""
    store = backfill(spark, tables)
    return store.rollup(spark).select(*ROLLUP_COLUMNS)


def new_events_for_ledger(spark: SparkSession, tables: str) -> DataFrame:
    """Valid events on the topic whose IDs the ledger does not hold yet."""
    fresh = new_events(_first(spark, tables), _ledger(spark, tables))
    return fresh.select(*PAYLOAD_COLUMNS, "first_published_at")


def _decoded(spark: SparkSession, tables: str, *columns: str) -> DataFrame:
    """The topic decoded and narrowed to ``columns`` and the message's key, one row per message."""
    return distinct_deliveries(decode_orders(read_topic(spark, tables)), *columns)


def conflicting_deliveries_job(spark: SparkSession, tables: str) -> DataFrame:
    """Valid deliveries whose payload contradicts the accepted payload of their ID."""
    valid = distinct_deliveries(decoded_payloads(read_topic(spark, tables)), *PAYLOAD_COLUMNS, *DELIVERY_ORDER)
    accepted = accepted_payloads(first_deliveries(valid), _ledger(spark, tables))
    return conflicting_deliveries(valid, accepted).select(
        "msg_partition", "msg_offset", "event_id", "event_timestamp", "status", "total_amount",
        "accepted_status", "accepted_total_amount")


def rejected_deliveries(spark: SparkSession, tables: str, quarantine: str | None = None) -> DataFrame:
    """Every delivery that fails parsing or validation, unchanged, written to quarantine."""
    decoded = decode_orders(read_topic(spark, tables))
    rejected = decoded.filter(~F.col("is_valid")).select(
        "msg_partition", "msg_offset", "published_at", "value").distinct()
    path = quarantine or job_dir(spark, "rejected")
    rejected.write.mode("append").parquet(path)
    return spark.read.parquet(path)


def archive_raw_orders(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """Every delivered order once per event ID with all wire fields, first delivery winning.

    Stored append-only; the count of messages without a usable ID is stored
    beside it.  Only the earliest delivery of an ID counts, so copies of a
    message cannot change the archive.
    """
    decoded = decode_orders(read_topic(spark, tables))
    path = root or job_dir(spark, "archive")
    archive_ops.archive_rows(decoded).write.mode("append").parquet(f"{path}/orders")
    archive_ops.unusable_count(decoded).write.mode("append").parquet(f"{path}/unusable")
    return spark.read.parquet(f"{path}/orders")


def redelivery_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Per publish day, how many valid deliveries repeated an already delivered event."""
    return delivery.redelivery_profile(_decoded(spark, tables, "published_at", "is_valid", *PAYLOAD_COLUMNS))


def hourly_ingest_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Per publish hour: deliveries, rejected, newly committed events and conflicts."""
    decoded = _decoded(spark, tables, "published_at", "is_valid", *PAYLOAD_COLUMNS)
    return delivery.hourly_ingest_stats(decoded, _ledger(spark, tables))


def late_revised_windows(spark: SparkSession, tables: str) -> DataFrame:
    """Overall minutes revised by events published an hour or more after they closed."""
    ledger = _ledger(spark, tables)
    return delivery.late_revised_windows(new_events(_first(spark, tables), ledger), ledger)


def archive_ledger_gap(spark: SparkSession, tables: str) -> DataFrame:
    """Event IDs held by only one of the two consumers: the raw archive or the ledger."""
    decoded = decode_orders(read_topic(spark, tables))
    archive = archive_ops.archive_rows(decoded)
    valid = payloads(decoded.filter("is_valid"), keep=DELIVERY_ORDER)
    ledger = _ledger(spark, tables).select(*PAYLOAD_COLUMNS)
    final = accepted_payloads(first_deliveries(valid), ledger)
    topic_ids = decoded.select(F.lower("event_id").alias("event_id")).filter(
        F.col("event_id").isNotNull()).distinct()
    return delivery.consumer_gap(archive, final, topic_ids)


def publish_order_messages(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    """Ledger events encoded as JSON order messages that decode to the same payload."""
    path = folder or job_dir(spark, "published")
    publish_to_folder(ledger_as_messages(_ledger(spark, tables)), path)
    return spark.read.parquet(path)


def events_as_order_messages(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    """The shared events table as order messages, joined to parts for product and category.

    Each row is also written as a JSON message value for the ingest jobs.
    """
    events = read_table(spark, tables, "events")
    parts = read_table(spark, tables, "part").select("p_partkey", "p_name", "p_type")
    key = F.from_json(F.col("props"), "k bigint", {"mode": "PERMISSIVE"}).getField("k")
    digest = F.md5(F.col("event_id").cast("string"))
    uuid = F.concat_ws("-", digest.substr(1, 8), digest.substr(9, 4), digest.substr(13, 4),
                       digest.substr(17, 4), digest.substr(21, 12))
    quantity = (F.lit(1) + F.pmod(F.col("event_id"), F.lit(4))).cast("int")
    price = F.col("value").try_cast("decimal(12,2)")
    orders = events.select(
        uuid.alias("event_id"),
        F.col("event_id").cast("string").alias("order_id"),
        F.col("user_id").cast("string").alias("customer_id"),
        key.alias("_k"),
        F.when(F.col("event_type") == "error", "failed")
        .when(F.col("event_type") == "signup", "pending").otherwise("completed").alias("status"),
        quantity.alias("quantity"),
        price.alias("unit_price"),
        (quantity * price).try_cast("decimal(12,2)").alias("total_amount"),
        F.when(F.col("ts").isNotNull(),
               F.concat(F.date_format(F.col("ts").cast("timestamp_ntz"), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"),
                        F.lit("+00:00"))).alias("timestamp"),
    )
    joined = orders.join(parts, orders["_k"] == parts["p_partkey"], "left").select(
        "event_id", "order_id", "customer_id", F.col("p_name").alias("product"),
        F.col("p_type").alias("category"), "status", "quantity", "unit_price", "total_amount",
        "timestamp")
    path = folder or job_dir(spark, "events_as_messages")
    joined.select(order_json(*[F.col(c) for c in joined.columns]).alias("value")) \
        .write.mode("append").text(path)
    return joined


def _valid(spark: SparkSession, tables: str, *fields: str) -> DataFrame:
    """Payloads of all valid deliveries with their delivery order and further fields."""
    return payloads(decode_orders(read_topic(spark, tables)).filter("is_valid"), keep=(*DELIVERY_ORDER, *fields))


def rejection_reasons(spark: SparkSession, tables: str) -> DataFrame:
    """Which rules reject deliveries, per publish day, to find the producer fault behind a rise."""
    return faults.reasons_by_day(decode_orders(read_topic(spark, tables))).select("day", "reason", "deliveries", "only_reason", "share")


def conflict_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Events with conflicting deliveries, and the payload fields in which their deliveries differ."""
    return faults.conflict_summary(_valid(spark, tables), _ledger(spark, tables))


def failed_order_recovery(spark: SparkSession, tables: str) -> DataFrame:
    """Per day, the value of failed orders and how much of it customers bought within a day."""
    return daily_recovery(first_deliveries(_valid(spark, tables, "customer_id"), fields=(*PAYLOAD_COLUMNS[1:], "customer_id")))


def ingest_backlog(spark: SparkSession, tables: str, start: str = "2026-03-07T00:00:00Z", end: str = "2026-03-09T00:00:00Z") -> DataFrame:
    """Per minute, events published, stored and still waiting, to tell a lagging ingest from a quiet shop."""
    published = _valid(spark, tables).groupBy("event_id").agg(F.min("published_at").alias("published"))
    stored = _ledger(spark, tables).select(F.lower("event_id").alias("event_id"), F.col("ingested_at").alias("stored"))
    return backlog.ingest_backlog(spark, published.join(stored, "event_id", "left"), TimeRange.of(start, end))


def payment_method_daily_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Per day and payment method: valid deliveries, and the orders, revenue and failure rate of their events."""
    key = (utc_date("event_timestamp").alias("day"), F.col("payment_method"))
    valid = _valid(spark, tables, "payment_method")
    events = first_deliveries(valid, fields=(*PAYLOAD_COLUMNS[1:], "payment_method"))
    measures = ("valid_deliveries", "order_count", "completed_revenue", "failed_order_count")
    counted = valid.groupBy(*key).agg(F.count(F.lit(1)).alias("valid_deliveries"))
    measured = events.groupBy(*key).agg(*additive_measures())
    both = counted.unionByName(measured.drop("completed_order_count"), allowMissingColumns=True).groupBy("day", "payment_method").agg(
        *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in measures))
    return both.select("day", "payment_method", "valid_deliveries", "order_count", F.col("completed_revenue").cast(REVENUE),
                       ratio("failed_order_count", "order_count").alias("failed_order_rate"))


def expire_ledger_events(spark: SparkSession, tables: str, cutoff: str = "2026-03-07T23:00:00Z", root: str | None = None) -> DataFrame:
    """The ledger without old events that no replay of the topic can bring back."""
    path = root or job_dir(spark, "expiry")
    stored = IngestTables(f"{path}/before", table_path(tables, "ledger_events")).create(spark)
    kept = expire_events(spark, stored, _valid(spark, tables), instant(cutoff), f"{path}/after")
    return kept.ledger(spark).drop("event_date")


def refresh_dashboard_reports(spark: SparkSession, tables: str, now: str = "2026-03-16T00:00:00Z", root: str | None = None) -> DataFrame:
    """After an ingest, totals and rankings of the last 1, 6 and 24 hours from the stored rollup.

    Each range's revenue series and overall minutes are stored beside them.
    """
    path, end = root or job_dir(spark, "reports"), instant(now)
    rollup = backfill(spark, tables, f"{path}/orders").rollup(spark)
    for hours, bins in ((1, 60), (6, 72), (24, 96)):
        rng = TimeRange.of(end - timedelta(hours=hours), end)
        reports.revenue_series(spark, rollup, rng, timedelta(hours=hours) / bins).write.parquet(f"{path}/revenue/hours={hours}")
        reports.for_dimension(reports.in_range(rollup, rng), "all").write.parquet(f"{path}/minutes/hours={hours}")
    reports.ranked_totals(spark, rollup, end, (1, 6, 24)).write.parquet(f"{path}/totals")
    return spark.read.parquet(f"{path}/totals").select(
        "range_hours", "dimension", "dimension_value", "order_count", "completed_order_count", "completed_revenue",
        "failed_order_count", "average_order_value", "failed_order_rate", "rank", "last_updated")
