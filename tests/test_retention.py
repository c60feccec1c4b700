"""Expired events, late additions to their windows, and rankings over many tasks."""

from datetime import datetime, timezone

from pyspark.sql import functions as F

from orderlens.operators.reports import full_ranks, ranked_totals
from orderlens.streaming.ingest import IngestTables, ingest_batch
from orderlens.streaming.retention import expire_events
from tests.test_streaming import first_batch, messages, order


def test_late_events_add_to_windows_of_expired_ones(spark, scratch):
    tables = IngestTables(f"{scratch}/old").create(spark)
    ingest_batch(spark, messages(spark, first_batch()), 0, tables)
    ids = [row.event_id for row in tables.ledger(spark).orderBy("event_id").collect()]
    cutoff, still_there = datetime(2026, 12, 1, tzinfo=timezone.utc), spark.createDataFrame([(ids[0],)], "event_id string")
    kept = expire_events(spark, tables, still_there, cutoff, f"{scratch}/new")
    assert [row.event_id for row in kept.ledger(spark).collect()] == ids[:1]
    assert spark.read.parquet(f"{scratch}/new/expired").count() == len(ids) - 1
    total = lambda store: store.rollup(spark).filter("dimension = 'all'").agg(F.sum("order_count")).first()[0]
    assert total(kept) == total(tables) == len(ids)
    late = [order(event_id="7b8c9d0e-1f2a-4b3c-8d4e-6f7a8b9c0d1e", ts="2026-09-25T12:00:40Z")]
    ingest_batch(spark, messages(spark, late, 50), 1, kept)
    ingest_batch(spark, messages(spark, late, 50), 0, kept, stream="replay")
    assert total(kept) == len(ids) + 1
    again = expire_events(spark, kept, kept.ledger(spark), cutoff, f"{scratch}/again")
    assert spark.read.parquet(f"{scratch}/again/expired").count() == 0 and total(again) == len(ids) + 1


def test_ranks_across_tasks(spark):
    rows = spark.range(3000).select((F.col("id") % 2).alias("g"), (F.col("id") % 7).alias("v"), F.col("id").alias("name")).repartition(6)
    found = full_ranks(rows, ["g"], [F.col("v").desc(), F.col("name").asc()]).collect()
    for g in (0, 1):
        ordered = sorted((r for r in found if r.g == g), key=lambda r: (-r.v, r.name))
        assert [r["rank"] for r in ordered] == list(range(1, 1501))


def test_an_empty_range_has_its_overall_row(spark, scratch):
    rollup = IngestTables(scratch).create(spark).rollup(spark)
    found = ranked_totals(spark, rollup, datetime(2026, 3, 1, tzinfo=timezone.utc), (1, 6)).orderBy("range_hours").collect()
    assert [(r.range_hours, r.dimension, r.order_count, r.completed_revenue, r.failed_order_rate, r["rank"]) for r in found] == [
        (1, "all", 0, 0, None, 1), (6, "all", 0, 0, None, 1)]
