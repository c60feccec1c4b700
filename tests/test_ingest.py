"""Decoding, ledger accounting and the raw archive against plain-Python statements of the rules."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from orderlens.operators.orders import decode_orders
from orderlens.plans import ingest, reporting
from orderlens.sources.tables import read_table
from tests import brute


def _utc(v):
    if v is None:
        return None
    return v.replace(tzinfo=dt.timezone.utc) if v.tzinfo is None else v.astimezone(dt.timezone.utc)


def _messages(spark, tables):
    rows = read_table(spark, tables, "order_messages").dropDuplicates(["msg_partition", "msg_offset"]).collect()
    return [(r.msg_partition, r.msg_offset, _utc(r.published_at), r.value) for r in rows]


def _ledger(spark, tables):
    return [(r.event_id, _utc(r.event_timestamp), r.product, r.category, r.status, r.total_amount)
            for r in read_table(spark, tables, "ledger_events").collect()]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request):
    from tests.conftest import data_root
    return f"{data_root()}/{request.param}"


def test_decode_matches_rules(spark, tables):
    got = {(r.msg_partition, r.msg_offset): r for r in reporting.decode_order_messages(spark, tables).collect()}
    msgs = _messages(spark, tables)
    assert len(got) == len(msgs)
    for part, off, _, value in msgs:
        exp = brute.decode(value)
        r = got[(part, off)]
        for k in ("event_id", "product", "category", "status", "quantity", "unit_price",
                  "total_amount", "is_valid"):
            assert getattr(r, k) == exp[k], (k, value)
        assert _utc(r.event_timestamp) == exp["event_timestamp"], value


def test_backfill_matches_rules(spark, tables):
    accepted, new, conflicts = brute.ingest(_messages(spark, tables), _ledger(spark, tables))
    got = {r.event_id: (r.event_id, _utc(r.event_timestamp), r.product, r.category, r.status, r.total_amount)
           for r in ingest.backfill_order_batch(spark, tables).collect()}
    assert got == accepted
    fresh = {r.event_id: _utc(r.first_published_at) for r in ingest.new_events_for_ledger(spark, tables).collect()}
    assert fresh == {k: pub for k, (_, pub) in new.items()}
    got_conf = sorted((r.msg_partition, r.msg_offset, r.accepted_status, r.accepted_total_amount)
                      for r in ingest.conflicting_deliveries_job(spark, tables).collect())
    assert got_conf == sorted((p, o, a[4], a[5]) for p, o, _, a in conflicts)


def test_hourly_stats_add_up(spark, tables):
    _, new, conflicts = brute.ingest(_messages(spark, tables), _ledger(spark, tables))
    stats = ingest.hourly_ingest_stats(spark, tables).collect()
    assert sum(r.committed for r in stats) == len(new)
    assert sum(r.conflicts for r in stats) == len(conflicts)
    assert sum(r.deliveries for r in stats) == len(_messages(spark, tables))


def test_rejected_are_exactly_invalid_messages(spark, tables):
    invalid = {(p, o) for p, o, _, v in _messages(spark, tables) if not brute.decode(v)["is_valid"]}
    got = {(r.msg_partition, r.msg_offset) for r in ingest.rejected_deliveries(spark, tables).collect()}
    assert got == invalid


def test_archive_keeps_first_usable_delivery(spark, tables):
    first = {}
    for part, off, pub, value in sorted(_messages(spark, tables), key=lambda m: (m[2], m[0], m[1])):
        o = brute.decode(value)
        if o["event_id"] is not None and brute.UUID.fullmatch(o["event_id"]):
            first.setdefault(o["event_id"].lower(), o)
    got = {r.event_id: r for r in ingest.archive_raw_orders(spark, tables).collect()}
    assert set(got) == set(first)
    for k, o in first.items():
        assert (got[k].status, got[k].total_amount, got[k].city) == (o["status"], o["total_amount"], o["city"])


def test_published_messages_decode_to_the_same_payload(spark, sf0001):
    published = ingest.publish_order_messages(spark, sf0001)
    decoded = decode_orders(published).select("is_valid", "event_id", "event_timestamp", "product",
                                              "category", "status", "total_amount")
    ledger = read_table(spark, sf0001, "ledger_events").select(
        "event_id", "event_timestamp", "product", "category", "status", "total_amount")
    assert decoded.filter("not is_valid").count() == 0
    assert decoded.drop("is_valid").exceptAll(ledger).count() == 0
    assert ledger.exceptAll(decoded.drop("is_valid")).count() == 0


def test_tricky_text_round_trips(spark):
    # Made-up names with quotes, tabs, backslashes and Unicode, for the round trip only.
    rows = [("0f8fad5b-d9cb-469f-a165-70867728950e", dt.datetime(2026, 3, 1, 1, 2, 3, 456789, tzinfo=dt.timezone.utc),
             'Mug "A"\t\\ ☕ café', "  Kitchen ", "completed", Decimal("0.00"))]
    ledger = spark.createDataFrame(rows, "event_id string, event_timestamp timestamp, product string, "
                                         "category string, status string, total_amount decimal(12,2)")
    from orderlens.sources.publish import ledger_as_messages
    back = decode_orders(ledger_as_messages(ledger)).first()
    assert back.is_valid and back.product == rows[0][2] and back.category == rows[0][3]
    assert _utc(back.event_timestamp) == rows[0][1]


def test_decode_edge_cases(spark):
    # Made-up messages covering the parser's edge cases.
    good = ('{"event_id":"0F8FAD5B-D9CB-469F-A165-70867728950E","product":"","category":"c",'
            '"status":"completed","quantity":2,"unit_price":"1.005","total_amount":2.02,'
            '"timestamp":"2026-03-01T05:30:00+05:30"}')
    cases = [
        good,
        good.replace('"quantity":2', '"quantity":"2"'),
        good.replace('"quantity":2', '"quantity":2.0'),
        good.replace('"product":""', '"Product":""'),
        good.replace("2026-03-01T05:30:00+05:30", "12:00:00"),
        good.replace("2026-03-01T05:30:00+05:30", "2026-03-01"),
        good.replace("2026-03-01T05:30:00+05:30", "2026-03-01T10:00Z"),
        good.replace("0F8FAD5B-D9CB-469F-A165-70867728950E", "0F8FAD5B-D9CB-469F-A165-70867728950E\\n"),
        good.replace('"total_amount":2.02', '"total_amount":"1e11"'),
        "[" + good + "]", "null", "", "not-json", good[:40], good.replace('"', "'"),
    ]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(cases)], "i int, value string")
    got = {r.i: r for r in decode_orders(df).collect()}
    for i, v in enumerate(cases):
        exp = brute.decode(v)
        assert got[i].is_valid == exp["is_valid"], v
        assert got[i].unit_price == exp["unit_price"], v
        assert _utc(got[i].event_timestamp) == exp["event_timestamp"], v
    assert [got[i].is_valid for i in range(len(cases))] == [
        True, False, False, False, False, True, False, False, False, False, False, False, False,
        False, True]
    assert _utc(got[0].event_timestamp) == dt.datetime(2026, 3, 1, 0, 0, tzinfo=dt.timezone.utc)


def test_small_ledger_helpers(spark):
    from orderlens.operators.audit import events_in_manifest
    from orderlens.operators.ledger import distinct_events, known_payloads
    t = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    ddl = ("event_id string, event_timestamp timestamp, product string, category string, status string, "
           "total_amount decimal(12,2)")
    ledger = spark.createDataFrame([("a", t, "p", "c", "completed", Decimal("1.00")),
                                    ("b", t, "p", "c", "failed", Decimal("2.00"))], ddl)
    batch = spark.createDataFrame([("a", t, "p", "c", "completed", Decimal("1.00")),
                                   ("a", t, "p", "c", "completed", Decimal("1.00")),
                                   ("z", t, "p", "c", "pending", Decimal("3.00"))], ddl)
    assert [r.event_id for r in known_payloads(ledger, batch).collect()] == ["a"]
    assert distinct_events(batch).count() == 2
    manifest = spark.createDataFrame([("B",), ("q",)], "event_id string")
    assert [r.event_id for r in events_in_manifest(ledger, manifest).collect()] == ["b"]


def test_repeated_reads_of_messages_change_nothing(spark, sf0001, scratch):
    # Every message appears twice in a copy of the tables, as if the topic table were loaded twice.
    import shutil
    from orderlens.plans import ingest as ingest_plans
    from orderlens.plans import reporting as reporting_plans
    twice = f"{scratch}/twice"
    topic = read_table(spark, sf0001, "order_messages")
    topic.unionByName(topic).write.parquet(f"{twice}/order_messages.parquet")
    shutil.copy(f"{sf0001}/ledger_events.parquet", f"{twice}/ledger_events.parquet")
    jobs = [reporting_plans.decode_order_messages, reporting_plans.delivery_metrics_by_payment_method,
            reporting_plans.delivery_metrics_overall, reporting_plans.top_products_from_messages,
            ingest_plans.redelivery_profile, ingest_plans.hourly_ingest_stats,
            ingest_plans.conflicting_deliveries_job, ingest_plans.rejected_deliveries,
            ingest_plans.backfill_order_batch, ingest_plans.new_events_for_ledger]
    for job in jobs:
        once, doubled = job(spark, sf0001), job(spark, twice)
        assert once.exceptAll(doubled).count() == 0 and doubled.exceptAll(once).count() == 0, job.__name__
