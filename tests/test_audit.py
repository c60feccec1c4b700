"""Topic-based audits and profiles against plain-Python statements of the same rules."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict
from decimal import Decimal

import pytest
from orderlens.plans import ingest, reporting
from orderlens.sources.tables import read_table
from tests import brute
from tests.test_ingest import _ledger, _messages, _utc


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request):
    from tests.conftest import data_root
    return f"{data_root()}/{request.param}"


@pytest.fixture(scope="module")
def world(spark, tables):
    msgs = _messages(spark, tables)
    accepted, new, conflicts = brute.ingest(msgs, _ledger(spark, tables))
    archive = {}
    for part, off, pub, value in sorted(msgs, key=lambda m: (m[2], m[0], m[1])):
        o = brute.decode(value)
        if o["event_id"] is not None and brute.UUID.fullmatch(o["event_id"]):
            archive.setdefault(o["event_id"].lower(), o)
    sends = [(r.event_id, r.run_id, r.status, r.total_amount)
             for r in read_table(spark, tables, "send_log").collect()]
    return msgs, accepted, new, archive, sends


def test_redelivery_profile(spark, tables, world):
    msgs = world[0]
    per_day = defaultdict(lambda: [0, 0, 0])
    seen = set()
    for part, off, pub, value in sorted(msgs, key=lambda m: (m[2], m[0], m[1])):
        day = pub.date()
        per_day[day][0] += 1
        o = brute.decode(value)
        if o["is_valid"]:
            per_day[day][1] += 1
            if o["event_id"].lower() not in seen:
                seen.add(o["event_id"].lower())
                per_day[day][2] += 1
    got = {r.day: (r.messages, r.valid_deliveries, r.first_deliveries) for r in
           ingest.redelivery_profile(spark, tables).collect()}
    assert got == {d: tuple(v) for d, v in per_day.items()}


def test_late_revised_windows(spark, tables, world):
    _, _, new, _, _ = world
    ledger = _ledger(spark, tables)

    def minute(t):
        return t.replace(second=0, microsecond=0)

    before = defaultdict(int)
    for p in ledger:
        before[minute(p[1])] += 1
    late = defaultdict(list)
    added = defaultdict(int)
    for p, pub in new.values():
        w = minute(p[1])
        added[w] += 1
        if pub >= w + dt.timedelta(minutes=1, hours=1):
            late[w].append(pub)
    got = {_utc(r.window_start): r for r in ingest.late_revised_windows(spark, tables).collect()}
    assert set(got) == set(late)
    for w, pubs in late.items():
        r = got[w]
        end = w + dt.timedelta(minutes=1)
        assert r.late_events == len(pubs)
        assert r.max_delay_seconds == pytest.approx((max(pubs) - end).total_seconds())
        assert (r.orders_before, r.orders_after) == (before[w], before[w] + added[w])


def test_archive_ledger_gap(spark, tables, world):
    msgs, accepted, _, archive, _ = world
    on_topic = {brute.decode(v)["event_id"].lower() for *_, v in msgs if brute.decode(v)["event_id"]}
    ledger_ids = set(accepted) & on_topic
    exp = {i: "archive_only" for i in set(archive) - ledger_ids}
    exp.update({i: "ledger_only" for i in ledger_ids - set(archive)})
    got = {r.event_id: r.kind for r in ingest.archive_ledger_gap(spark, tables).collect()}
    assert got == exp


def test_delivery_metrics(spark, tables, world):
    msgs = world[0]
    valid = [brute.decode(v) for *_, v in msgs]
    valid = [o for o in valid if o["is_valid"]]
    groups = defaultdict(list)
    for o in valid:
        groups[o["payment_method"]].append(o)
    got = {r.payment_method: r for r in reporting.delivery_metrics_by_payment_method(spark, tables).collect()}
    assert set(got) == set(groups)
    for k, os_ in groups.items():
        done = [o["total_amount"] for o in os_ if o["status"] == "completed"]
        r = got[k]
        assert (r.order_count, r.completed_order_count, r.completed_revenue) == (
            len(os_), len(done), sum(done, Decimal(0)))
        assert r.failed_order_count == sum(o["status"] == "failed" for o in os_)
        if done:
            assert r.average_order_value == pytest.approx(float(sum(done)) / len(done))
    total = reporting.delivery_metrics_overall(spark, tables).first()
    assert total.order_count == len(valid)
