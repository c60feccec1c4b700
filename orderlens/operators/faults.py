"""Why deliveries are rejected, and how repeated deliveries of an event differ."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.metrics import ratio
from orderlens.functions.orders import rejection_reasons
from orderlens.functions.time import utc_date
from orderlens.operators.ledger import DELIVERY_ORDER
from orderlens.schemas import PAYLOAD_COLUMNS

PAYLOAD_FIELDS = PAYLOAD_COLUMNS[1:]


def reasons_by_day(decoded: DataFrame) -> DataFrame:
    """Per UTC publish day and reason: rejected deliveries, those with no other reason, and their share of the day's."""
    reasons = F.when(~F.col("is_valid"), rejection_reasons()).otherwise(F.array().cast("array<string>"))
    # A null reason stands for the delivery itself, so one grouping also counts the day.
    listed = decoded.select(utc_date("published_at").alias("day"), reasons.alias("_all")).select(
        "day", (F.size("_all") == 1).alias("_only"), F.explode(F.array_append("_all", F.lit(None))).alias("reason"))
    counted = listed.groupBy("day", "reason").agg(F.count(F.lit(1)).alias("deliveries"), F.count_if("_only").alias("only_reason"))
    of_day = F.max(F.when(F.col("reason").isNull(), F.col("deliveries"))).over(Window.partitionBy("day"))
    return counted.withColumn("share", ratio(F.col("deliveries"), of_day)).filter(F.col("reason").isNotNull())


def conflict_summary(valid: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per event with conflicting deliveries: how many, how many payloads were seen, and which fields differ.

    Deliveries collapse to distinct payloads before the first shuffle, so an
    event delivered very often costs no more than any other.
    """
    order = F.struct(*DELIVERY_ORDER)
    seen = valid.select(*PAYLOAD_COLUMNS, F.lit(1).alias("_n"), order.alias("_at"), F.lit(False).alias("_stored"))
    stored = ledger.select(*PAYLOAD_COLUMNS, F.lit(0).alias("_n"), F.lit(None).cast(seen.schema["_at"].dataType).alias("_at"),
                           F.lit(True).alias("_stored"))
    versions = seen.unionByName(stored).groupBy(*PAYLOAD_COLUMNS).agg(
        F.sum("_n").alias("_n"), F.min("_at").alias("_at"), F.max("_stored").alias("_stored"))
    accepted = F.min(F.struct((~F.col("_stored")).alias("later"), F.col("_at"), F.col("_n")))
    differing = F.array_compact(F.array(*(F.when(F.min(name) != F.max(name), name) for name in PAYLOAD_FIELDS)))
    return versions.groupBy("event_id").agg(
        (F.sum("_n") - accepted["_n"]).alias("conflicting_count"), F.count(F.lit(1)).alias("payload_count"),
        differing.alias("differing_fields")).filter(F.col("conflicting_count") > 0)
