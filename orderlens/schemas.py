"""Schemas of the messages and stored tables."""

from __future__ import annotations

from pyspark.sql import types as T

# Columns of a decoded order message, with their Spark types.
ORDER_COLUMNS = {
    "event_id": "string", "order_id": "string", "customer_id": "string", "customer_name": "string",
    "city": "string", "product": "string", "category": "string", "payment_method": "string",
    "status": "string", "timestamp": "string", "quantity": "int",
    "unit_price": "decimal(12,2)", "total_amount": "decimal(12,2)",
}

# A message of the order topic.
TOPIC = T.StructType([
    T.StructField("msg_partition", T.IntegerType()),
    T.StructField("msg_offset", T.LongType()),
    T.StructField("published_at", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

# The six fields that identify an event's payload.
PAYLOAD_COLUMNS = ("event_id", "event_timestamp", "product", "category", "status", "total_amount")

LEDGER = T.StructType([
    T.StructField("event_id", T.StringType(), False),
    T.StructField("event_timestamp", T.TimestampType(), False),
    T.StructField("product", T.StringType(), False),
    T.StructField("category", T.StringType(), False),
    T.StructField("status", T.StringType(), False),
    T.StructField("total_amount", T.DecimalType(12, 2), False),
    T.StructField("ingested_at", T.TimestampType(), False),
])

REVENUE = T.DecimalType(24, 2)

ROLLUP_KEY = ("window_start", "dimension", "dimension_value")
ROLLUP_MEASURES = ("order_count", "completed_order_count", "completed_revenue", "failed_order_count")
ROLLUP_COLUMNS = ROLLUP_KEY + (
    "order_count", "completed_order_count", "completed_revenue", "failed_order_count",
    "average_order_value", "failed_order_rate", "updated_at",
)

VERDICT_KEY = ("window_start", "detector", "detector_version")
VERDICT_COLUMNS = VERDICT_KEY + (
    "status", "unit", "observed_value", "baseline_value", "threshold",
    "baseline_windows", "baseline_orders", "current_orders", "explanation",
    "first_flagged_at", "evaluated_at",
)

VERDICT = T.StructType([
    T.StructField("window_start", T.TimestampType()),
    T.StructField("detector", T.StringType()),
    T.StructField("detector_version", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("unit", T.StringType()),
    T.StructField("observed_value", T.DoubleType()),
    T.StructField("baseline_value", T.DoubleType()),
    T.StructField("threshold", T.DoubleType()),
    T.StructField("baseline_windows", T.IntegerType()),
    T.StructField("baseline_orders", T.LongType()),
    T.StructField("current_orders", T.LongType()),
    T.StructField("explanation", T.StringType()),
    T.StructField("first_flagged_at", T.TimestampType()),
    T.StructField("evaluated_at", T.TimestampType()),
])

HEARTBEAT = T.StructType([
    T.StructField("last_successful_run", T.TimestampType()),
    T.StructField("detector_version", T.StringType()),
])
