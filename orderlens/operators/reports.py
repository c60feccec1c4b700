"""Range summaries, breakdowns, pages and series over a rollup.

Every operator takes a rollup DataFrame (stored or just computed) and
returns a small DataFrame.  Bad arguments raise ``ValueError`` before any
Spark work starts.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderlens.config import (
    ALL_DIMENSION, CURRENCY, DIMENSIONS, FRESHNESS_LIMIT_SECONDS,
    MAX_PAGE_LIMIT, MAX_PAGE_OFFSET,
)
from orderlens.functions.metrics import with_ratios
from orderlens.functions.time import TimeRange, instant, seconds_between
from orderlens.schemas import REVENUE, ROLLUP_MEASURES
from orderlens.sources.tables import shared_dir

MEASURE_COLUMNS = (
    "order_count", "completed_order_count", "completed_revenue", "failed_order_count",
    "average_order_value", "failed_order_rate",
)


def check_page(limit: int, offset: int) -> None:
    if not 1 <= limit <= MAX_PAGE_LIMIT:
        raise ValueError(f"limit must be 1 to {MAX_PAGE_LIMIT}")
    if not 0 <= offset <= MAX_PAGE_OFFSET:
        raise ValueError(f"offset must be 0 to {MAX_PAGE_OFFSET}")


def in_range(rollup: DataFrame, rng: TimeRange) -> DataFrame:
    """Rollup rows whose window starts in ``[start, end)``.

    A stored rollup partitioned by ``window_date`` is also pruned by date.
    """
    cond = rng.contains("window_start")
    if "window_date" in rollup.columns:
        cond = cond & rng.dates("window_date")
    return rollup.filter(cond)


def for_dimension(rollup: DataFrame, dimension: str, value: str | None = None) -> DataFrame:
    """Rows of one dimension, and optionally of one exact value."""
    if dimension != ALL_DIMENSION and dimension not in DIMENSIONS:
        raise ValueError(f"unknown dimension {dimension!r}")
    if value is not None:
        if dimension == ALL_DIMENSION:
            raise ValueError("a value filter needs a category or product dimension")
    cond = F.col("dimension") == F.lit(dimension)
    if value is not None:
        cond = cond & (F.col("dimension_value") == F.lit(value))
    return rollup.filter(cond)


def _totals(df: DataFrame, *keys: str) -> DataFrame:
    """Summed measures and the latest update per key (or overall), ratios from sums."""
    agg = df.groupBy(*keys).agg(
        *[F.coalesce(F.sum(m), F.lit(0)).cast("long").alias(m)
          for m in ROLLUP_MEASURES if m != "completed_revenue"],
        F.coalesce(F.sum("completed_revenue"), F.lit(0)).cast(REVENUE).alias("completed_revenue"),
        F.max("updated_at").alias("last_updated"),
    )
    return with_ratios(agg)


def range_summary(rollup: DataFrame, rng: TimeRange) -> DataFrame:
    """One row of totals and weighted ratios of the overall rows in range.

    Exactly one row even when nothing matches: zero counts, null ratios and
    a null ``last_updated``.
    """
    rows = for_dimension(in_range(rollup, rng), ALL_DIMENSION)
    return _totals(rows).select(
        F.lit(rng.start).alias("range_start"), F.lit(rng.end).alias("range_end"),
        *MEASURE_COLUMNS, "last_updated", F.lit(CURRENCY).alias("currency"),
    )


def dimension_breakdown(rollup: DataFrame, dimension: str, rng: TimeRange) -> DataFrame:
    """The same measures per value of a category or product dimension."""
    if dimension not in DIMENSIONS:
        raise ValueError(f"breakdown needs one of {DIMENSIONS}")
    rows = for_dimension(in_range(rollup, rng), dimension)
    return _totals(rows, "dimension_value").select("dimension_value", *MEASURE_COLUMNS, "last_updated")


def paginate(df: DataFrame, order: Sequence[Column], limit: int, offset: int = 0,
             position: str | None = None) -> DataFrame:
    """Rows ``offset + 1`` to ``offset + limit`` of ``df`` in ``order``, with ``has_more``.

    One extra row is read to set ``has_more``.  Spark plans the sort as a
    per-partition top-k merged on one task, so only ``offset + limit + 1``
    rows per partition ever move.  ``order`` must be total for stable pages.
    """
    check_page(limit, offset)
    ordered = df.orderBy(*order)
    page = (ordered.offset(offset) if offset else ordered).limit(limit + 1)
    pos = F.row_number().over(Window.orderBy(*order))
    page = page.withColumn("_pos", pos)
    page = page.withColumn("has_more", F.max("_pos").over(Window.partitionBy()) > limit)
    page = page.filter(F.col("_pos") <= limit)
    if position:
        page = page.withColumn(position, (F.col("_pos") + offset).cast("int"))
    return page.drop("_pos")


def ranked_breakdown(breakdown: DataFrame, limit: int = 100, offset: int = 0) -> DataFrame:
    """A page of a breakdown by revenue descending, then value ascending.

    ``rank`` continues across pages; ``has_failures`` flags any failed order.
    """
    order = [F.col("completed_revenue").desc(), F.col("dimension_value").asc()]
    page = paginate(breakdown, order, limit, offset, position="rank")
    return page.withColumn("has_failures", F.col("failed_order_count") > 0).select(
        "dimension_value", *MEASURE_COLUMNS, "last_updated", "rank", "has_failures", "has_more")


def window_page(rollup: DataFrame, rng: TimeRange, dimension: str = ALL_DIMENSION,
                value: str | None = None, limit: int = 100, offset: int = 0) -> DataFrame:
    """Rollup rows of a range, newest first, then by value; one page."""
    rows = for_dimension(in_range(rollup, rng), dimension, value)
    order = [F.col("window_start").desc(), F.col("dimension_value").asc()]
    page = paginate(rows, order, limit, offset)
    return page.select("window_start", "dimension", "dimension_value", *MEASURE_COLUMNS,
                       F.col("updated_at").alias("last_updated"), "has_more")


def revenue_series(spark: SparkSession, rollup: DataFrame, rng: TimeRange,
                   step: timedelta = timedelta(minutes=15)) -> DataFrame:
    """Completed revenue re-binned into equal steps from the range start.

    Bins start at the range start, not the epoch; gaps are zeros; every bin
    equal to the largest is marked as the peak.  A range with no events at
    all gives no rows.  The output has one row per bin, so the final window
    over it is bounded by the range and step, not by the data.
    """
    step_s = int(step.total_seconds())
    span_s = int((rng.end - rng.start).total_seconds())
    if step_s <= 0 or step_s % 60 or span_s % step_s:
        raise ValueError("step must be whole minutes and divide the range")
    n_bins = span_s // step_s
    rows = for_dimension(in_range(rollup, rng), ALL_DIMENSION)
    binned = rows.groupBy(
        (F.floor(seconds_between(F.col("window_start"), F.lit(rng.start)) / step_s))
        .cast("long").alias("bin_index")
    ).agg(F.sum("completed_revenue").alias("revenue"), F.sum("order_count").alias("orders"))
    bins = spark.range(n_bins).withColumnRenamed("id", "bin_index")
    series = bins.join(binned, "bin_index", "left")
    whole = Window.partitionBy()
    series = series.select(
        F.col("bin_index").cast("int").alias("bin_index"),
        F.timestamp_micros(F.lit(int(rng.start.timestamp() * 1_000_000))
                           + F.col("bin_index") * F.lit(step_s * 1_000_000)).alias("bin_start"),
        F.coalesce(F.col("revenue"), F.lit(0)).cast(REVENUE).alias("completed_revenue"),
        F.coalesce(F.sum("orders").over(whole), F.lit(0)).alias("_orders"),
    )
    series = series.withColumn(
        "is_peak", F.col("completed_revenue") == F.max("completed_revenue").over(whole))
    return series.filter(F.col("_orders") > 0).drop("_orders")


def outcome_mix(summary: DataFrame) -> DataFrame:
    """Completed, failed and pending counts and shares of a range summary.

    Pending is the remainder, at least 0; shares are 0 when there are no orders.
    """
    pending = F.greatest(
        F.col("order_count") - F.col("completed_order_count") - F.col("failed_order_count"),
        F.lit(0))
    rows = F.array(
        F.struct(F.lit("completed").alias("outcome"), F.col("completed_order_count").alias("n")),
        F.struct(F.lit("failed").alias("outcome"), F.col("failed_order_count").alias("n")),
        F.struct(F.lit("pending").alias("outcome"), pending.alias("n")),
    )
    mix = summary.select("order_count", F.inline(rows))
    return mix.select(
        "outcome", F.col("n").cast("long").alias("order_count"),
        F.when(F.col("order_count") > 0, F.col("n") / F.col("order_count"))
        .otherwise(F.lit(0.0)).alias("share"),
    )


def freshness(summary: DataFrame, now: str | datetime,
              limit_seconds: int = FRESHNESS_LIMIT_SECONDS) -> DataFrame:
    """No data, stale or fresh, from a summary's ``last_updated`` at ``now``."""
    age = seconds_between(F.lit(instant(now)), F.col("last_updated"))
    return summary.select(
        "last_updated", age.alias("age_seconds"),
        F.when(F.col("last_updated").isNull(), "no_data")
        .when(age > limit_seconds, "stale").otherwise("fresh").alias("state"),
    )


def full_ranks(rows: DataFrame, groups: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Add ``rank``, the place of every row within its group, however many rows a group has.

    Rows are dealt out in ranges of the order and numbered there; the sizes
    of the earlier ranges give the rest.  The ranges are written once, as
    another run might draw them elsewhere.
    """
    shared_dir(rows.sparkSession)
    dealt = rows.repartitionByRange(*groups, *order).withColumn("_part", F.spark_partition_id()).checkpoint()
    before = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = dealt.groupBy(*groups, "_part").agg(F.count(F.lit(1)).alias("_n")).select(
        *groups, "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    place = F.row_number().over(Window.partitionBy(*groups, "_part").orderBy(*order))
    return dealt.withColumn("_place", place).join(offsets, [*groups, "_part"]).withColumn(
        "rank", (F.col("_place") + F.col("_before")).cast("int")).drop("_part", "_place", "_before")


def ranked_totals(spark: SparkSession, rollup: DataFrame, now: datetime, hours: Sequence[int]) -> DataFrame:
    """Totals of every category and product over the last hours before ``now``, for several ranges from one read.

    Ranked by revenue within each range and dimension.  The overall row is
    there for every range, also for an empty one.
    """
    recent = rollup.filter((F.col("window_start") >= F.lit(now - timedelta(hours=max(hours)))) & (F.col("window_start") < F.lit(now)))
    reached = F.filter(F.array(*map(F.lit, hours)), lambda h: F.unix_seconds("window_start") >= int(now.timestamp()) - h * 3600)
    rows = recent.select(F.explode(reached).alias("range_hours"), "dimension", "dimension_value", *ROLLUP_MEASURES, "updated_at")
    empty = spark.createDataFrame([(h, ALL_DIMENSION, "", 0, 0, Decimal(0), 0) for h in hours], StructType(
        [rows.schema[name] for name in rows.columns[:-1]]))
    totals = rows.unionByName(empty, allowMissingColumns=True).groupBy("range_hours", "dimension", "dimension_value").agg(
        *(F.sum(name).cast(rows.schema[name].dataType).alias(name) for name in ROLLUP_MEASURES), F.max("updated_at").alias("last_updated"))
    return full_ranks(with_ratios(totals), ("range_hours", "dimension"), (F.col("completed_revenue").desc(), F.col("dimension_value").asc()))
