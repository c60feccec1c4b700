"""The stream ingest on small made-up batches: replay, late data, conflicts, crash and restart."""

from __future__ import annotations

import json
import os
import subprocess
import sys
from datetime import datetime, timedelta, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from orderlens.operators.audit import reconcile
from orderlens.schemas import TOPIC
from orderlens.sources.topic import number_lines, read_lines_stream, read_segment_stream
from orderlens.streaming.ingest import IngestTables, ingest_batch, start_ingest

BASE = datetime(2026, 9, 25, 12, 0, tzinfo=timezone.utc)
ID = "6f1e8b2a-3c4d-4e5f-8a9b-0c1d2e3f4a5b"


def order(event_id=ID, status="completed", quantity=2, price=100, total=None, ts="2026-09-25T12:00:30Z",
          **extra):
    # A made-up order for the test; product and category as in the small fixtures.
    o = {"event_id": event_id, "product": "Mouse", "category": "Electronics", "status": status,
         "quantity": quantity, "unit_price": price, "total_amount": quantity * price if total is None else total,
         "timestamp": ts}
    o.update(extra)
    return json.dumps(o)


def messages(spark, values, start_offset=0, published=BASE):
    rows = [(0, start_offset + i, published + timedelta(seconds=i), v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, TOPIC)


def overall(spark, store):
    rows = store.rollup(spark).filter("dimension = 'all'").orderBy("window_start").collect()
    return [(r.window_start.minute, r.order_count, r.completed_order_count, r.completed_revenue,
             r.failed_order_count, r.average_order_value) for r in rows]


def _store(spark, scratch):
    return IngestTables(f"{scratch}/tables").create(spark)


def first_batch():
    other = "0a1b2c3d-4e5f-4a6b-8c7d-9e0f1a2b3c4d"
    third = "1b2c3d4e-5f6a-4b7c-9d8e-0f1a2b3c4d5e"
    return [order(event_id=ID.upper()), order(event_id=ID.upper()), order(event_id=other, status="failed"),
            order(event_id=third, status="pending", ts="2026-09-25T12:01:00Z"),
            order(event_id="2c3d4e5f-6a7b-4c8d-8e9f-1a2b3c4d5e6f", total=201)]


def test_replay_and_late_data(spark, scratch):
    store = _store(spark, scratch)
    r1 = ingest_batch(spark, messages(spark, first_batch()), 0, store)
    assert (r1.deliveries, r1.rejected, r1.committed, r1.conflicts) == (5, 1, 3, 0)
    assert overall(spark, store) == [(0, 2, 1, Decimal("200.00"), 1, 200.0), (1, 1, 0, Decimal("0.00"), 0, None)]
    before = store.rollup(spark).select("window_start", "dimension", "dimension_value", "updated_at").collect()
    # The same batch again, and again under a new batch ID (a replaced checkpoint): nothing changes.
    ingest_batch(spark, messages(spark, first_batch()), 0, store)
    r3 = ingest_batch(spark, messages(spark, first_batch()), 1, store)
    assert r3.committed == 0
    assert store.rollup(spark).select("window_start", "dimension", "dimension_value", "updated_at").collect() == before
    # A repeat and a late order for 600 written in another zone.
    late = [order(), order(event_id="3d4e5f6a-7b8c-4d9e-8f0a-2b3c4d5e6f7a", quantity=1, price=600,
                           ts="2026-09-25T17:30:59+05:30")]
    r4 = ingest_batch(spark, messages(spark, late, 100, BASE + timedelta(days=3)), 2, store)
    assert r4.committed == 1
    assert overall(spark, store)[0] == (0, 3, 2, Decimal("800.00"), 1, 400.0)
    totals = store.rollup(spark).groupBy("dimension").agg(F.sum("order_count"), F.sum("completed_revenue")).collect()
    assert {(r[1], r[2]) for r in totals} == {(4, Decimal("800.00"))}
    assert reconcile(store.ledger(spark), store.rollup(spark).drop("window_date")).count() == 0


def test_conflicts_are_quarantined_not_stored(spark, scratch):
    store = _store(spark, scratch)
    ingest_batch(spark, messages(spark, [order()]), 0, store)
    r = ingest_batch(spark, messages(spark, [order(status="failed"), order(event_id=ID, city="Elsewhere")], 10), 1, store)
    assert (r.committed, r.conflicts) == (0, 1)
    assert store.ledger(spark).first().status == "completed"
    q = spark.read.parquet(store.conflicts_path).collect()
    assert [(x.status, x.accepted_status) for x in q] == [("failed", "completed")]
    # Within one batch, the earliest delivery wins and the later one conflicts.
    other = "4e5f6a7b-8c9d-4e0f-9a1b-3c4d5e6f7a8b"
    r = ingest_batch(spark, messages(spark, [order(event_id=other, status="failed"), order(event_id=other)], 20), 2, store)
    assert (r.committed, r.conflicts) == (1, 1)
    assert store.ledger(spark).filter(F.col("event_id") == other).first().status == "failed"


def test_retry_after_crash_between_ledger_and_rollup(spark, scratch):
    store = _store(spark, scratch)

    def crash(_batch):
        raise RuntimeError("made-up crash for the test")

    with pytest.raises(RuntimeError):
        ingest_batch(spark, messages(spark, first_batch()), 0, store, after_ledger_append=crash)
    assert store.ledger(spark).count() == 3
    ingest_batch(spark, messages(spark, first_batch()), 0, store)
    assert store.ledger(spark).count() == 3
    assert [s.committed for s in store.batch_stats(spark).collect()] == [3]
    assert reconcile(store.ledger(spark), store.rollup(spark).drop("window_date")).count() == 0


def _write_segment(spark, folder, values, start, stamp):
    path = f"{folder}/seg-{start:05d}"
    messages(spark, values, start).coalesce(1).write.parquet(path)
    for f in os.listdir(path):
        if f.startswith("part-"):
            target = f"{folder}/seg-{start:05d}.parquet"
            os.rename(f"{path}/{f}", target)
            os.utime(target, (stamp, stamp))


def test_stream_restarts_with_kept_and_new_checkpoint(spark, scratch):
    topic = f"{scratch}/topic"
    os.makedirs(topic)
    _write_segment(spark, topic, first_batch(), 0, 1_700_000_000)
    store = _store(spark, scratch)
    q = start_ingest(spark, read_segment_stream(spark, topic), store, f"{scratch}/ckpt",
                     trigger={"availableNow": True})
    q.awaitTermination()
    _write_segment(spark, topic, first_batch() + [order(event_id="5f6a7b8c-9d0e-4f1a-8b2c-4d5e6f7a8b9c")],
                   100, 1_700_000_100)
    q = start_ingest(spark, read_segment_stream(spark, topic), store, f"{scratch}/ckpt",
                     trigger={"availableNow": True})
    q.awaitTermination()
    assert store.ledger(spark).count() == 4
    q = start_ingest(spark, read_segment_stream(spark, topic), store, f"{scratch}/ckpt-new",
                     trigger={"availableNow": True})
    q.awaitTermination()
    assert store.ledger(spark).count() == 4
    # Four batches over both checkpoints, each with one rejected message.
    stats = store.batch_stats(spark).collect()
    assert len(stats) == 4 and sum(s.rejected for s in stats) == 4
    assert sorted(s.committed for s in stats) == [0, 0, 1, 3]


def test_line_files_keep_line_order(spark, scratch):
    topic = f"{scratch}/lines"
    os.makedirs(topic)
    other = "6a7b8c9d-0e1f-4a2b-9c3d-5e6f7a8b9c0d"
    with open(f"{topic}/h00.jsonl", "w") as f:
        f.write("\n".join([order(event_id=other, status="failed"), "not-json", order(event_id=other)]) + "\n")
    os.utime(f"{topic}/h00.jsonl", (1_700_000_000, 1_700_000_000))
    store = _store(spark, scratch)
    q = start_ingest(spark, read_lines_stream(spark, topic, 1), store, f"{scratch}/ckpt",
                     trigger={"availableNow": True}, prepare=number_lines)
    q.awaitTermination()
    assert [(r.status) for r in store.ledger(spark).collect()] == ["failed"]
    assert spark.read.parquet(store.conflicts_path).count() == 1


def test_new_checkpoint_heals_a_crash_before_the_rollup_append(spark, scratch, monkeypatch):
    store = _store(spark, scratch)
    ingest_batch(spark, messages(spark, first_batch()), 0, store, stream="old")
    late = [order(event_id="7b8c9d0e-1f2a-4b3c-8d4e-6f7a8b9c0d1e", ts="2026-09-25T12:00:40Z")]

    def crash(*_args):
        raise RuntimeError("made-up crash before the windows are appended")

    with monkeypatch.context() as patched:
        patched.setattr("orderlens.streaming.ingest.refresh_windows", crash)
        with pytest.raises(RuntimeError):
            ingest_batch(spark, messages(spark, late, 50), 1, store, stream="old")
    ingest_batch(spark, messages(spark, first_batch() + late), 0, store, stream="new")
    assert reconcile(store.ledger(spark), store.rollup(spark).drop("window_date")).count() == 0
    assert overall(spark, store)[0][1] == 3


def test_new_tables_start_with_the_windows_of_the_base_ledger(spark, scratch):
    old = _store(spark, scratch)
    ingest_batch(spark, messages(spark, first_batch()), 0, old)
    old.ledger(spark).drop("event_date").write.parquet(f"{scratch}/base")
    store = IngestTables(f"{scratch}/next", f"{scratch}/base").create(spark)
    assert overall(spark, store) == overall(spark, old)


OUTSIDE_UTC = """
import sys
from pyspark.sql import SparkSession
from orderlens.operators.audit import reconcile
from orderlens.streaming.ingest import IngestTables, ingest_batch
from tests.test_streaming import first_batch, messages, order
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
         .config("spark.sql.shuffle.partitions", "2").getOrCreate())
store = IngestTables(sys.argv[1]).create(spark)
ingest_batch(spark, messages(spark, first_batch()), 0, store)
late = [order(event_id="7b8c9d0e-1f2a-4b3c-8d4e-6f7a8b9c0d1e", ts="2026-09-25T12:00:40Z")]
ingest_batch(spark, messages(spark, late, 50), 1, store)
assert reconcile(store.ledger(spark), store.rollup(spark).drop("window_date")).count() == 0
assert store.rollup(spark).filter("dimension = 'all'").agg({"order_count": "sum"}).first()[0] == 4
"""


def test_rollup_follows_the_ledger_in_a_process_outside_utc(scratch):
    env = {**os.environ, "TZ": "Asia/Kolkata", "PYTHONPATH": os.pathsep.join(sys.path)}
    subprocess.run([sys.executable, "-c", OUTSIDE_UTC, f"{scratch}/tables"], env=env, check=True, timeout=300)
