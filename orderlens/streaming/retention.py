"""Expiry of old ledger events, while the rollup keeps every total.

Nothing is removed in place.  An expiry writes new tables under another
root, and the ingest goes on with those under its old checkpoint.  Until then
the old tables are whole, so a crash at any step loses no event; run the
expiry again under a new root.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.schemas import LEDGER, ROLLUP_KEY, ROLLUP_MEASURES
from orderlens.streaming.ingest import ADDITIONS, IngestTables, refresh_windows, unfinished_batches, write_additions


def expire_events(spark: SparkSession, tables: IngestTables, deliverable: DataFrame, cutoff: datetime, root: str) -> IngestTables:
    """Tables under ``root`` without the events from before ``cutoff`` that can't be delivered again.

    deliverable: lower-cased event_id of every valid delivery that the topic
    still holds.  Events with such an ID stay, so that a replay finds them.
    Expired events go to ``<root>/expired`` first.  The rollup is carried over
    with its additions merged, so late events still add to full totals.
    """
    refresh_windows(spark, tables, unfinished_batches(spark, tables, tables.entries(spark)))
    ledger = tables.ledger(spark).select(*(field.name for field in LEDGER.fields))
    is_old = F.col("event_timestamp") < F.lit(cutoff)
    ids = deliverable.select(F.col("event_id").alias("_id")).distinct()
    old = ledger.filter(is_old)
    gone, replayable = (old.join(ids, F.lower("event_id") == F.col("_id"), how) for how in ("left_anti", "left_semi"))
    gone.write.parquet(f"{root}/expired")
    ledger.filter(~is_old).unionByName(replayable).write.parquet(f"{root}/retained")
    merged = spark.read.schema(ADDITIONS).parquet(tables.rollup_path).groupBy("window_date", *ROLLUP_KEY, "known_at").agg(
        *(F.sum(name).alias(name) for name in ROLLUP_MEASURES), F.max("updated_at").alias("updated_at"))
    kept = IngestTables(root, f"{root}/retained")
    write_additions(merged, kept, "base", 0)
    return kept.create(spark)
