"""How far the stored ledger lags behind the topic, minute by minute."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.config import MINUTE
from orderlens.functions.time import TimeRange


def ingest_backlog(spark: SparkSession, events: DataFrame, rng: TimeRange, grain_seconds: int = MINUTE) -> DataFrame:
    """Events published, stored and waiting per minute of a range, and the longest wait at its end.

    events: published (the first delivery) and stored (null: not yet).  An
    event is counted once in the minute it arrives and once in the minute it
    leaves, however long it waits.  Running sums over the minutes give the
    backlog.  The earliest event that still waits comes from a minimum over
    all events that leave later.
    """
    start, step = int(rng.start.timestamp()) * 1_000_000, grain_seconds * 1_000_000
    n = int((rng.end - rng.start).total_seconds()) // grain_seconds
    minute = lambda micros: F.greatest(F.lit(-1), F.least(F.lit(n), F.floor((micros - F.lit(start)) / F.lit(step)))).cast("long")
    published, stored = F.unix_micros("published"), F.unix_micros("stored")
    marks = events.select(F.inline(F.array(
        F.struct(minute(published).alias("i"), F.lit(1).alias("came"), F.lit(0).alias("kept"), F.lit(0).alias("gone"),
                 F.lit(None).cast("long").alias("since")),
        F.struct(F.coalesce(minute(stored), F.lit(n).cast("long")).alias("i"), F.lit(0).alias("came"), F.when(stored.isNotNull(), 1).otherwise(0).alias("kept"),
                 F.lit(0).alias("gone"), F.lit(None).cast("long").alias("since")),
        F.struct(F.coalesce(minute(F.when(stored.isNotNull(), F.greatest(published, stored))), F.lit(n).cast("long")).alias("i"), F.lit(0).alias("came"),
                 F.lit(0).alias("kept"), F.lit(1).alias("gone"), published.alias("since")))))
    per_minute = marks.groupBy("i").agg(*(F.sum(c).alias(c) for c in ("came", "kept", "gone")), F.min("since").alias("since"))
    every = spark.range(-1, n + 1).withColumnRenamed("id", "i").join(per_minute, "i", "left").fillna(0, ["came", "kept", "gone"])
    # One row per minute of the range, whatever the number of events.
    so_far = Window.orderBy("i")
    later = Window.orderBy("i").rowsBetween(1, Window.unboundedFollowing)
    end = F.lit(start) + (F.col("i") + 1) * F.lit(step)
    swept = every.withColumn("backlog", F.sum(F.col("came") - F.col("gone")).over(so_far)).withColumn("since", F.min("since").over(later))
    return swept.filter((F.col("i") >= 0) & (F.col("i") < n)).select(
        F.timestamp_micros(end - F.lit(step)).alias("minute_start"), F.col("came").alias("published_events"),
        F.col("kept").alias("stored_events"), "backlog",
        F.when(F.col("backlog") > 0, (end - F.col("since")) / F.lit(1e6)).alias("oldest_wait_seconds"))
