"""Exact nearest-rank percentiles of integer values per group, without sorting a group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _holding_rank(counts: DataFrame, keys: list[str], value: str) -> DataFrame:
    """The rows of ``counts`` whose share of the values, in ascending order, holds ``rank``.

    ``rank`` comes out counted from the start of that row.
    """
    before = F.sum("count").over(Window.partitionBy(*keys).orderBy(value)) - F.col("count")
    placed = counts.withColumn("rank", F.col("rank") - before)
    return placed.filter((F.col("rank") >= 1) & (F.col("rank") <= F.col("count")))


def exact_percentiles(df: DataFrame, group: str, value: str, percents: tuple[int, ...],
                      width: int = 1_000_000) -> DataFrame:
    """``(group, percent, value)`` rows: the value at position ``ceil(percent * n / 100)``, at least 1.

    Values are first counted in bins of ``width``, then one by one in the bins
    that hold a percentile.  Both counts are combined before the shuffle, so a
    task orders bins or distinct values of one bin, never a group's rows.
    """
    binned = df.select(group, F.col(value).alias("value"), F.floor(F.col(value) / width).alias("bin"))
    bins = binned.groupBy(group, "bin").count()
    total = F.sum("count").over(Window.partitionBy(group))
    ranked = bins.withColumn("total", total).withColumn("percent", F.explode(F.array(*map(F.lit, percents))))
    ranked = ranked.withColumn("rank", F.greatest(F.lit(1), F.ceil(F.col("percent") * F.col("total") / 100)))
    found = _holding_rank(ranked, [group, "percent"], "bin").select(group, "percent", "bin", "rank")
    near = binned.join(found, [group, "bin"]).groupBy(group, "percent", "rank", "value").count()
    return _holding_rank(near, [group, "percent"], "value").select(group, "percent", "value")
