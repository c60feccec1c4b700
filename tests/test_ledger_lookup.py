"""Looking up a batch's event IDs in the ledger by short keys and payload hashes."""

from __future__ import annotations

from datetime import datetime, timezone
from decimal import Decimal

from orderlens.operators.ledger import among, delivered_events, likely_among, matched_events, stored_hashes
from orderlens.schemas import LEDGER as STORED, TOPIC
from orderlens.streaming import ingest

T = datetime(2026, 3, 1, tzinfo=timezone.utc)
LEDGER = "event_id string, event_timestamp timestamp, product string, category string, status string, total_amount decimal(12,2)"
IDS = [f"6f1e8b2a-3c4d-4e5f-8a9b-0c1d2e3f4a5{i}" for i in range(5)]


def order(event_id, status="completed"):
    return event_id, T, "p", "c", status, Decimal("1.00")


def lookup(spark, deliveries, few):
    # Made-up orders; the third stored ID is no UUID, the fourth was never delivered.
    ledger = spark.createDataFrame([order(IDS[0]), order(IDS[1]), order("older-id"), order(IDS[4])], LEDGER)
    rows = [(*order(*d), T, 0, i) for i, d in enumerate(deliveries)]
    valid = spark.createDataFrame(rows, f"{LEDGER}, published_at timestamp, msg_partition int, msg_offset long")
    delivered = delivered_events(valid)
    return delivered, among(stored_hashes(ledger), delivered, "id", few)


def test_new_known_and_disputed_events(spark):
    deliveries = [(IDS[0],), (IDS[1], "failed"), (IDS[2], "failed"), (IDS[2],), (IDS[3],), (IDS[3],)]
    for few in (True, False):
        found = matched_events(*lookup(spark, deliveries, few)).collect()
        assert {r.event_id: (r.status, r.is_new, r.disputed) for r in found} == {
            IDS[0]: ("completed", False, False), IDS[1]: ("failed", False, True),
            IDS[2]: ("failed", True, True), IDS[3]: ("completed", True, False)}


def test_the_ledger_stays_in_place_for_a_few_ids(spark):
    _, known = lookup(spark, [(IDS[0],)], few=True)
    plan = known._jdf.queryExecution().sparkPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_most_rows_with_other_ids_are_left_out(spark):
    rows = spark.range(20_000).selectExpr("unhex(md5(cast(id AS string))) AS id", "id AS n")
    found = {r.n for r in likely_among(rows, rows.where("n < 1000"), "id", 1000).collect()}
    assert set(range(1000)) <= found and len(found) < 1000 + 19_000 / 8


def test_many_conflicts_leave_most_of_the_ledger_in_place(spark, tmp_path, monkeypatch):
    # Made-up orders: 8,000 stored, 200 of them sent again, every second one with another status.
    as_uuid = "regexp_replace(md5(cast(id AS string)), '(.{8})(.{4})(.{4})(.{4})(.{12})', '$1-$2-$3-$4-$5') AS event_id"
    ids = spark.range(8000).selectExpr("id", as_uuid)
    ids.selectExpr("event_id", "timestamp'2026-03-01 00:00:00Z' AS event_timestamp", "'p' AS product", "'c' AS category", "'completed' AS status",
                   "cast(1 AS decimal(12,2)) AS total_amount", "timestamp'2026-03-01 00:00:00Z' AS ingested_at") \
        .select(*STORED.names).write.parquet(f"{tmp_path}/base")
    sent = ids.where("id < 200").selectExpr(
        "0 AS msg_partition", "id AS msg_offset", "timestamp'2026-03-02 00:00:00Z' AS published_at",
        "to_json(named_struct('event_id', event_id, 'product', 'p', 'category', 'c', 'status', if(id % 2 = 0, 'failed', 'completed'), "
        "'quantity', 1, 'unit_price', 1, 'total_amount', 1, 'timestamp', '2026-03-01T00:00:00Z')) AS value").select(*TOPIC.names)
    moved = []

    def counted(rows, ids, key, few):
        moved.append((few, rows.count()))
        return among(rows, ids, key, few)

    monkeypatch.setattr(ingest, "FEW_IDS", 50)
    monkeypatch.setattr(ingest, "among", counted)
    tables = ingest.IngestTables(f"{tmp_path}/tables", f"{tmp_path}/base").create(spark)
    found = ingest.ingest_batch(spark, sent, 0, tables)
    assert (found.deliveries, found.rejected, found.conflicts, found.committed) == (200, 0, 100, 0)
    assert len(moved) == 3 and all(not few and n < 8000 / 8 for few, n in moved)
