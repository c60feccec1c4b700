"""Reporting jobs over the ledger: rollups, summaries, rankings, pages and series.

Each job filters the ledger to its range first (so the filter reaches the
parquet scan), rolls up only the dimensions it needs, and then applies the
reporting operator to that rollup, exactly as it would to the stored one.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.config import DAY, HOUR, MINUTE
from orderlens.functions.time import TimeRange, utc_date
from orderlens.operators import reports
from orderlens.operators.ledger import first_deliveries
from orderlens.operators.orders import decode_orders, decoded_payloads, distinct_deliveries
from orderlens.operators.rollups import order_metrics, window_rollup
from orderlens.schemas import REVENUE, ROLLUP_COLUMNS, ORDER_COLUMNS
from orderlens.sources.tables import job_dir, read_table, read_topic
from orderlens.sources.writers import store_rollup

# Report range used when a job is run without bounds: the last stored day of
# the ledger snapshot, with ``now`` at its end.
REPORT_START = "2026-03-08T00:00:00Z"
REPORT_END = "2026-03-09T00:00:00Z"
REPORT_NOW = "2026-03-09T00:00:00Z"


def _ledger_in_range(spark: SparkSession, tables: str, rng: TimeRange) -> DataFrame:
    return read_table(spark, tables, "ledger_events").filter(rng.contains("event_timestamp"))


def decode_order_messages(spark: SparkSession, tables: str) -> DataFrame:
    """Every topic message decoded into typed order fields, a UTC time and validity."""
    fields = list(ORDER_COLUMNS)
    decoded = decode_orders(read_topic(spark, tables))
    return distinct_deliveries(decoded, *fields, "event_timestamp", "is_valid")


def minute_rollup(spark: SparkSession, tables: str, store: str | None = None) -> DataFrame:
    """The ledger rolled up into UTC minutes, overall and per category and product.

    The rollup is stored partitioned by window date (under ``store``, or a
    new folder of the shared checkpoint area) and read back.
    """
    rollup = window_rollup(read_table(spark, tables, "ledger_events"), MINUTE)
    path = store or job_dir(spark, "minute_rollup")
    store_rollup(rollup, path)
    return spark.read.parquet(path).select(*ROLLUP_COLUMNS)


def hourly_rollup(spark: SparkSession, tables: str) -> DataFrame:
    """The same rollup at one-hour grain."""
    return window_rollup(read_table(spark, tables, "ledger_events"), HOUR)


def range_summary(spark: SparkSession, tables: str, start: str = REPORT_START,
                  end: str = REPORT_END) -> DataFrame:
    """Totals and weighted ratios of a range, with last update and currency."""
    rng = TimeRange.of(start, end)
    rollup = window_rollup(_ledger_in_range(spark, tables, rng), MINUTE, dimensions=())
    return reports.range_summary(rollup, rng)


def _breakdown(spark, tables, dimension, start, end, limit, offset) -> DataFrame:
    rng = TimeRange.of(start, end)
    reports.check_page(limit, offset)
    rollup = window_rollup(_ledger_in_range(spark, tables, rng), MINUTE,
                           dimensions=(dimension,), overall=False)
    return reports.ranked_breakdown(reports.dimension_breakdown(rollup, dimension, rng), limit, offset)


def category_breakdown(spark: SparkSession, tables: str, start: str = REPORT_START,
                       end: str = REPORT_END, limit: int = 100, offset: int = 0) -> DataFrame:
    """Categories ranked by completed revenue over a range, one page."""
    return _breakdown(spark, tables, "category", start, end, limit, offset)


def top_products_by_revenue(spark: SparkSession, tables: str, start: str = REPORT_START,
                            end: str = REPORT_END, limit: int = 100, offset: int = 0) -> DataFrame:
    """Products ranked by completed revenue over a range: the first page."""
    return _breakdown(spark, tables, "product", start, end, limit, offset)


def product_breakdown_page(spark: SparkSession, tables: str, start: str = REPORT_START,
                           end: str = REPORT_END, limit: int = 50, offset: int = 100) -> DataFrame:
    """A later page of the product ranking, with ranks continuing across pages."""
    return _breakdown(spark, tables, "product", start, end, limit, offset)


def window_page(spark: SparkSession, tables: str, start: str = REPORT_START,
                end: str = REPORT_END, limit: int = 100, offset: int = 0) -> DataFrame:
    """The newest overall minute windows of a range, one page."""
    rng = TimeRange.of(start, end)
    rollup = window_rollup(_ledger_in_range(spark, tables, rng), MINUTE, dimensions=())
    return reports.window_page(rollup, rng, "all", None, limit, offset)


def busiest_value(ledger: DataFrame, dimension: str) -> str | None:
    """The value of ``dimension`` with the most events, ties to the smallest value.

    Only the single winning value reaches the driver.
    """
    top = (ledger.groupBy(dimension).count()
           .orderBy(F.col("count").desc(), F.col(dimension).asc()).limit(1).collect())
    return top[0][dimension] if top else None


def _busiest_window_page(spark, tables, dimension, start, end, limit, offset) -> DataFrame:
    rng = TimeRange.of(start, end)
    ledger = read_table(spark, tables, "ledger_events")
    value = busiest_value(ledger, dimension)
    events = ledger.filter(rng.contains("event_timestamp"))
    if value is not None:
        events = events.filter(F.col(dimension) == F.lit(value))
    rollup = window_rollup(events, MINUTE, dimensions=(dimension,), overall=False)
    if value is None:
        rollup = rollup.limit(0)
        value = ""
    return reports.window_page(rollup, rng, dimension, value, limit, offset)


def hot_product_window_page(spark: SparkSession, tables: str, start: str = REPORT_START,
                            end: str = REPORT_END, limit: int = 200, offset: int = 0) -> DataFrame:
    """Minute windows of the busiest product over a range, newest first."""
    return _busiest_window_page(spark, tables, "product", start, end, limit, offset)


def hot_category_window_page(spark: SparkSession, tables: str, start: str = REPORT_START,
                             end: str = REPORT_END, limit: int = 200, offset: int = 0) -> DataFrame:
    """Minute windows of the busiest category over a range, newest first."""
    return _busiest_window_page(spark, tables, "category", start, end, limit, offset)


def revenue_series(spark: SparkSession, tables: str, start: str = REPORT_START,
                   end: str = REPORT_END, step_minutes: int = 15) -> DataFrame:
    """Completed revenue in equal bins from the range start, gaps as zero, peak marked."""
    rng = TimeRange.of(start, end)
    rollup = window_rollup(_ledger_in_range(spark, tables, rng), MINUTE, dimensions=())
    return reports.revenue_series(spark, rollup, rng, timedelta(minutes=step_minutes))


def outcome_mix(spark: SparkSession, tables: str, start: str = REPORT_START,
                end: str = REPORT_END) -> DataFrame:
    """Completed, failed and pending counts and shares of a range."""
    return reports.outcome_mix(range_summary(spark, tables, start, end))


def freshness_status(spark: SparkSession, tables: str, start: str = REPORT_START,
                     end: str = REPORT_END, now: str | datetime = REPORT_NOW) -> DataFrame:
    """Whether the range has data, and whether it is fresh or stale at ``now``."""
    return reports.freshness(range_summary(spark, tables, start, end), now)


def daily_kpis(spark: SparkSession, tables: str) -> DataFrame:
    """A range summary for every UTC day of the ledger."""
    days = window_rollup(read_table(spark, tables, "ledger_events"), DAY, dimensions=())
    return days.select(
        utc_date("window_start").alias("day"), "order_count", "completed_order_count",
        "completed_revenue", "failed_order_count", "average_order_value", "failed_order_rate",
        F.col("updated_at").alias("last_updated"))


def daily_category_kpis(spark: SparkSession, tables: str) -> DataFrame:
    """The daily KPIs per category: one row per UTC day and exact category value with events."""
    days = window_rollup(read_table(spark, tables, "ledger_events"), DAY, dimensions=("category",),
                         overall=False)
    return days.select(
        utc_date("window_start").alias("day"), F.col("dimension_value").alias("category"), "order_count",
        "completed_order_count", "completed_revenue", "failed_order_count", "average_order_value",
        "failed_order_rate", F.col("updated_at").alias("last_updated"))


def dimension_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Per dimension of the minute rollup: summed measures and distinct values.

    The three rows must agree: every order and rupee is counted once in each.
    """
    rollup = window_rollup(read_table(spark, tables, "ledger_events"), MINUTE)
    return rollup.groupBy("dimension").agg(
        F.sum("order_count").alias("order_count"),
        F.sum("completed_order_count").alias("completed_order_count"),
        F.sum("failed_order_count").alias("failed_order_count"),
        F.sum("completed_revenue").cast(REVENUE).alias("completed_revenue"),
        F.countDistinct("dimension_value").alias("value_count"),
    )


def _valid_deliveries(spark: SparkSession, tables: str) -> DataFrame:
    decoded = decode_orders(read_topic(spark, tables)).filter(F.col("is_valid"))
    return distinct_deliveries(decoded, "payment_method", "status", "total_amount")


def delivery_metrics_overall(spark: SparkSession, tables: str) -> DataFrame:
    """Six order metrics over all valid deliveries, repeats included."""
    return order_metrics(_valid_deliveries(spark, tables))


def delivery_metrics_by_payment_method(spark: SparkSession, tables: str) -> DataFrame:
    """Six order metrics per payment method over valid deliveries, repeats included."""
    metrics = order_metrics(_valid_deliveries(spark, tables), "payment_method")
    return metrics.withColumn("completed_revenue",
                              F.coalesce("completed_revenue", F.lit(0).cast(REVENUE)))


def top_products_from_messages(spark: SparkSession, tables: str,
                               start: str = "2026-03-09T00:00:00Z",
                               end: str = "2026-03-16T00:00:00Z", top: int = 10) -> DataFrame:
    """Which products earned the most completed revenue in a week, from raw messages.

    Messages are decoded and validated, each event counts once with the
    payload of its earliest valid delivery, and the events of the range are
    ranked by completed revenue.
    """
    rng = TimeRange.of(start, end, max_span=timedelta(days=31))
    events = first_deliveries(decoded_payloads(read_topic(spark, tables)))
    in_week = events.filter(rng.contains("event_timestamp"))
    totals = in_week.groupBy("product").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.coalesce(F.sum(F.when(F.col("status") == "completed", F.col("total_amount"))), F.lit(0))
        .cast(REVENUE).alias("completed_revenue"),
        F.count_if(F.col("status") == "failed").alias("failed_order_count"),
    )
    order = [F.col("completed_revenue").desc(), F.col("product").asc()]
    page = reports.paginate(totals, order, top, 0, position="rank")
    return page.select("product", "order_count", "completed_revenue", "failed_order_count", "rank")


