"""Order measures and the ratios derived from them.

Ratios are always computed from summed numerators and denominators, never by
averaging ratios, and a zero divisor gives null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.schemas import REVENUE


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """``numerator / denominator`` as a double, null when the divisor is 0 or null."""
    num = F.col(numerator) if isinstance(numerator, str) else numerator
    den = F.col(denominator) if isinstance(denominator, str) else denominator
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def is_completed(status: str = "status") -> Column:
    return F.col(status) == "completed"


def is_failed(status: str = "status") -> Column:
    return F.col(status) == "failed"


def additive_measures(status: str = "status", amount: str = "total_amount") -> list[Column]:
    """The four additive measures of a group of events.

    Every one is a plain sum or count, so Spark combines them map-side before
    the shuffle and a hot group costs no more than any other.
    """
    return [
        F.count(F.lit(1)).alias("order_count"),
        F.count_if(is_completed(status)).alias("completed_order_count"),
        F.coalesce(F.sum(F.when(is_completed(status), F.col(amount))), F.lit(0))
        .cast(REVENUE).alias("completed_revenue"),
        F.count_if(is_failed(status)).alias("failed_order_count"),
    ]


def with_ratios(df: DataFrame) -> DataFrame:
    """Add average order value and failure rate from the additive measures."""
    return df.withColumn(
        "average_order_value", ratio("completed_revenue", "completed_order_count")
    ).withColumn("failed_order_rate", ratio("failed_order_count", "order_count"))
