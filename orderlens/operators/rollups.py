"""Event-time window rollups and their incremental maintenance."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.config import ALL_DIMENSION, DIMENSIONS, KNOWN_STEP
from orderlens.functions.metrics import additive_measures, with_ratios
from orderlens.functions.time import floor_time, utc_date
from orderlens.schemas import REVENUE, ROLLUP_COLUMNS, ROLLUP_KEY, ROLLUP_MEASURES


def expand_dimensions(events: DataFrame, dimensions: Sequence[str] = DIMENSIONS,
                      overall: bool = True) -> DataFrame:
    """One row per event and dimension: ``('all', '')`` plus one per named column.

    Never sum across dimensions: each event is counted once in each.
    """
    pairs = ([F.struct(F.lit(ALL_DIMENSION).alias("dimension"), F.lit("").alias("dimension_value"))]
             if overall else [])
    pairs += [F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("dimension_value"))
              for d in dimensions]
    return events.select("*", F.inline(F.array(*pairs)))


def window_rollup(events: DataFrame, grain_seconds: int = 60,
                  dimensions: Sequence[str] = DIMENSIONS, overall: bool = True,
                  updated: str | None = "ingested_at") -> DataFrame:
    """Four additive measures and two ratios per (window, dimension, value).

    Windows are UTC, half-open and aligned to the epoch; empty windows have
    no row.  All dimensions come out of one scan, one row expansion and one
    shuffle; partial aggregation absorbs the hot overall key before the
    shuffle.  ``updated_at`` is the latest ``updated`` time of the row's
    events.
    """
    timed = events.withColumn("window_start", floor_time("event_timestamp", grain_seconds))
    rows = expand_dimensions(timed, dimensions, overall)
    aggs = additive_measures()
    aggs.append((F.max(updated) if updated else F.lit(None).cast("timestamp")).alias("updated_at"))
    return with_ratios(rows.groupBy(*ROLLUP_KEY).agg(*aggs)).select(*ROLLUP_COLUMNS)


def with_window_date(rollup: DataFrame) -> DataFrame:
    """Add the UTC date of the window, the rollup table's partition column."""
    return rollup.withColumn("window_date", utc_date("window_start"))


def rollup_additions(events: DataFrame, known_at: str = "known_at", grain_seconds: int = 60) -> DataFrame:
    """What events add to each rollup key, to be stored and summed when read.

    Overall rows also tell when their events became known, rounded up to
    KNOWN_STEP seconds, so the overall series can be read as of any such time.
    """
    step = F.lit(KNOWN_STEP * 1_000_000)
    known = F.timestamp_micros(F.ceil(F.unix_micros(known_at) / step) * step)
    rows = expand_dimensions(events.withColumn("window_start", floor_time("event_timestamp", grain_seconds)))
    return rows.groupBy(*ROLLUP_KEY, F.when(F.col("dimension") == ALL_DIMENSION, known).alias("known_at")).agg(
        *additive_measures(), F.max("ingested_at").alias("updated_at"))


def summed_additions(additions: DataFrame) -> DataFrame:
    """The rollup that stored additions amount to, with their ``window_date``.

    Rows are dealt out by the rollup's key alone, so that a join on it needn't move them again.
    """
    sums = [F.sum(m).cast(additions.schema[m].dataType).alias(m) for m in ROLLUP_MEASURES]
    return with_ratios(additions.repartition(*ROLLUP_KEY).groupBy("window_date", *ROLLUP_KEY).agg(*sums, F.max("updated_at").alias("updated_at"))) \
        .select(*ROLLUP_COLUMNS, "window_date")


def merge_rollups(stored: DataFrame, delta: DataFrame, now: datetime) -> DataFrame:
    """Fold a delta rollup into a stored one.

    Measures of matching keys are added, new keys are inserted, ratios are
    recomputed from the sums, and ``updated_at`` becomes ``now`` only on keys
    the delta touches.  A union and one aggregation: one shuffle, no join.
    """
    cols = list(ROLLUP_KEY) + list(ROLLUP_MEASURES)
    both = stored.select(*cols, "updated_at", F.lit(False).alias("_touched")).unionByName(
        delta.select(*cols, F.lit(None).cast("timestamp").alias("updated_at"),
                     F.lit(True).alias("_touched")))
    merged = both.groupBy(*ROLLUP_KEY).agg(
        *[F.sum(m).alias(m) for m in ROLLUP_MEASURES if m != "completed_revenue"],
        F.sum("completed_revenue").cast(REVENUE).alias("completed_revenue"),
        F.max("_touched").alias("_touched"),
        F.max("updated_at").alias("_stored_updated_at"),
    )
    merged = merged.withColumn(
        "updated_at", F.when(F.col("_touched"), F.lit(now)).otherwise(F.col("_stored_updated_at")))
    return with_ratios(merged).select(*ROLLUP_COLUMNS)


def order_metrics(orders: DataFrame, *dimensions: str) -> DataFrame:
    """Six metrics straight from orders, by any columns or none, with no deduplication.

    Without any order, the ungrouped row has 0 orders and null for all else.
    """
    found = with_ratios(orders.groupBy(*dimensions).agg(*additive_measures()))
    known = lambda name: F.when(F.col("order_count") > 0, F.col(name)).alias(name)
    return found.select(*dimensions, "order_count", *map(known, (
        "completed_order_count", "completed_revenue", "average_order_value", "failed_order_count", "failed_order_rate")))
