"""Profiles of the topic: redelivery, late arrivals, hourly ingest counts, consumer gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.config import HOUR, MINUTE
from orderlens.functions.time import floor_time, seconds_between, utc_date
from orderlens.operators.ledger import (
    accepted_payloads, conflicting_deliveries, first_deliveries, new_events,
)
from orderlens.operators.orders import payloads


def redelivery_profile(decoded: DataFrame) -> DataFrame:
    """Per UTC publish day: messages, valid deliveries, first deliveries and repeats.

    A repeat is any valid delivery after the first of its lower-cased ID, in
    ``(published_at, msg_partition, msg_offset)`` order, whatever its payload.
    """
    day = utc_date("published_at")
    per_day = decoded.groupBy(day.alias("day")).agg(
        F.count(F.lit(1)).alias("messages"), F.count_if("is_valid").alias("valid_deliveries"))
    valid = payloads(decoded.filter("is_valid"), keep=("published_at", "msg_partition", "msg_offset"))
    firsts = first_deliveries(valid, fields=()).groupBy(
        utc_date("first_published_at").alias("day")).agg(F.count(F.lit(1)).alias("first_deliveries"))
    out = per_day.join(firsts, "day", "left").fillna(0, ["first_deliveries"])
    out = out.withColumn("repeats", F.col("valid_deliveries") - F.col("first_deliveries"))
    return out.select(
        "day", "messages", "valid_deliveries", F.col("first_deliveries").cast("long"), "repeats",
        F.when(F.col("valid_deliveries") > 0, F.col("repeats") / F.col("valid_deliveries"))
        .alias("repeat_rate"))


def hourly_ingest_stats(decoded: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per publish hour: deliveries, rejected deliveries, committed events and conflicts.

    Equivalent to ingesting each hour as one batch in time order on top of
    the ledger, computed in one plan from four map-side-combined counts.
    """
    hour = floor_time("published_at", HOUR)
    counts = decoded.groupBy(hour.alias("batch_start")).agg(
        F.count(F.lit(1)).alias("deliveries"), F.count_if(~F.col("is_valid")).alias("rejected"))
    valid = payloads(decoded.filter("is_valid"), keep=("published_at", "msg_partition", "msg_offset"))
    first = first_deliveries(valid)
    committed = new_events(first, ledger).groupBy(
        floor_time("first_published_at", HOUR).alias("batch_start")).agg(
        F.count(F.lit(1)).alias("committed"))
    conflicts = conflicting_deliveries(valid, accepted_payloads(first, ledger)).groupBy(
        floor_time("published_at", HOUR).alias("batch_start")).agg(
        F.count(F.lit(1)).alias("conflicts"))
    out = counts.join(committed, "batch_start", "left").join(conflicts, "batch_start", "left")
    return out.fillna(0, ["committed", "conflicts"]).select(
        "batch_start", "deliveries", "rejected", F.col("committed").cast("long"),
        F.col("conflicts").cast("long"))


def late_revised_windows(new: DataFrame, ledger: DataFrame, late_after_seconds: int = HOUR) -> DataFrame:
    """Overall minute windows revised by events published long after the window closed.

    ``new`` holds the ingest's new events with ``first_published_at``.  An
    event is late when published at or after its window end plus
    ``late_after_seconds``.  Ledger counts are taken only for the affected
    windows (a semi join), so the ledger side is pruned before its shuffle.
    """
    w = new.withColumn("window_start", floor_time("event_timestamp", MINUTE)).withColumn(
        "window_end", F.col("window_start") + F.expr(f"INTERVAL {MINUTE} SECONDS"))
    is_late = F.col("first_published_at") >= F.col("window_end") + F.expr(
        f"INTERVAL {late_after_seconds} SECONDS")
    per_window = w.groupBy("window_start").agg(
        F.count_if(is_late).alias("late_events"),
        F.max(F.when(is_late, F.col("first_published_at"))).alias("_last_publish"),
        F.count(F.lit(1)).alias("_new_events"),
    ).filter(F.col("late_events") > 0)
    before = ledger.select(floor_time("event_timestamp", MINUTE).alias("window_start")).join(
        per_window.select("window_start"), "window_start", "left_semi").groupBy(
        "window_start").agg(F.count(F.lit(1)).alias("orders_before"))
    out = per_window.join(before, "window_start", "left").fillna(0, ["orders_before"])
    window_end = F.col("window_start") + F.expr(f"INTERVAL {MINUTE} SECONDS")
    return out.select(
        "window_start", "late_events",
        seconds_between(F.col("_last_publish"), window_end).alias("max_delay_seconds"),
        F.col("orders_before").cast("long"),
        (F.col("orders_before") + F.col("_new_events")).cast("long").alias("orders_after"))


def consumer_gap(archive: DataFrame, ledger: DataFrame, topic_ids: DataFrame) -> DataFrame:
    """IDs held by exactly one of the raw archive and the ledger.

    The ledger is restricted to IDs that occur on the topic (``topic_ids``),
    since events stored before the topic began never reached the archive.
    """
    led = ledger.select("event_id").join(topic_ids, "event_id", "left_semi") \
        .withColumn("_in_ledger", F.lit(True))
    arc = archive.select("event_id", F.col("status").alias("archived_status")) \
        .withColumn("_in_archive", F.lit(True))
    both = arc.join(led, "event_id", "full")
    return both.filter(F.col("_in_ledger").isNull() | F.col("_in_archive").isNull()).select(
        "event_id",
        F.when(F.col("_in_ledger").isNull(), "archive_only").otherwise("ledger_only").alias("kind"),
        "archived_status")
