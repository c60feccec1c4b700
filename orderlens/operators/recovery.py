"""What failed orders cost, and how much of it customers bought after all."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.config import DAY
from orderlens.functions.metrics import is_completed, is_failed, ratio
from orderlens.functions.time import utc_date, window_index
from orderlens.schemas import REVENUE


def with_recovery(events: DataFrame, within_seconds: int = DAY) -> DataFrame:
    """Failed events with ``recovered``: whether the customer later bought the same product in time.

    Time is cut into steps of ``within_seconds``.  A purchase also counts in
    the step before its own, so each failed event finds the next purchase
    within one step of one customer and product, and however busy a customer
    is, events are never paired with each other.
    """
    step = window_index("event_timestamp", within_seconds)
    failed = events.filter(is_failed()).withColumn(
        "_step", F.when(F.col("customer_id").isNull(), F.xxhash64("event_id")).otherwise(step))
    bought = events.filter(is_completed() & F.col("customer_id").isNotNull()).withColumn(
        "_step", F.explode(F.array(step, step - 1)))
    at = F.unix_micros("event_timestamp")
    later = Window.partitionBy("customer_id", "product", "_step").orderBy("_at").rangeBetween(1, Window.unboundedFollowing)
    found = failed.unionByName(bought).withColumn("_at", at).withColumn(
        "_next", F.min(F.when(is_completed(), F.col("_at"))).over(later))
    recovered = F.col("customer_id").isNotNull() & (F.col("_next") - F.col("_at") <= within_seconds * 1_000_000)
    return found.filter(is_failed()).withColumn("recovered", F.coalesce(recovered, F.lit(False))).drop("_step", "_at", "_next")


def daily_recovery(events: DataFrame) -> DataFrame:
    """Failed and recovered orders and their value, per UTC day of the failed event."""
    value = lambda amount: F.coalesce(F.sum(amount), F.lit(0)).cast(REVENUE)
    days = with_recovery(events).groupBy(utc_date("event_timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("failed_orders"), value("total_amount").alias("failed_value"),
        F.count_if("recovered").alias("recovered_orders"),
        value(F.when(F.col("recovered"), F.col("total_amount"))).alias("recovered_value"))
    return days.withColumn("recovery_rate", ratio("recovered_orders", "failed_orders"))
