"""Jobs built from other jobs: each equals the composition it stands for."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from orderlens.plans import detection, ingest, reporting
from tests import brute
from tests.test_ingest import _ledger, _messages


def _hour(t):
    return t.replace(minute=0, second=0, microsecond=0)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_hourly_ingest_stats_per_hour(spark, name):
    from tests.conftest import data_root
    tables = f"{data_root()}/{name}"
    msgs = _messages(spark, tables)
    _, new, conflicts = brute.ingest(msgs, _ledger(spark, tables))
    pub = {(p, o): t for p, o, t, _ in msgs}
    deliveries, rejected = Counter(), Counter()
    for p, o, t, v in msgs:
        deliveries[_hour(t)] += 1
        rejected[_hour(t)] += not brute.decode(v)["is_valid"]
    committed = Counter(_hour(t) for _, t in new.values())
    conflicted = Counter(_hour(pub[(p, o)]) for p, o, *_ in conflicts)
    got = {r.batch_start.replace(tzinfo=dt.timezone.utc): (r.deliveries, r.rejected, r.committed, r.conflicts)
           for r in ingest.hourly_ingest_stats(spark, tables).collect()}
    assert got == {h: (deliveries[h], rejected[h], committed[h], conflicted[h]) for h in deliveries}


def test_dashboard_snapshot_equals_its_parts(spark, sf001):
    snap = detection.dashboard_snapshot(spark, sf001).first()
    summary = reporting.range_summary(spark, sf001).first()
    mix = {r.outcome: r.order_count for r in reporting.outcome_mix(spark, sf001).collect()}
    series = reporting.revenue_series(spark, sf001).agg(F.max("completed_revenue")).first()[0]
    health = detection.detector_health(spark, sf001).first()
    fresh = reporting.freshness_status(spark, sf001).first()
    assert (snap.order_count, snap.completed_revenue, snap.average_order_value, snap.failed_order_rate) == \
        (summary.order_count, summary.completed_revenue, summary.average_order_value, summary.failed_order_rate)
    assert snap.pending_orders == mix["pending"]
    assert snap.peak_revenue == series
    assert (snap.detector_state, snap.flagged_count) == (health.state, health.flagged_count)
    assert snap.freshness_state == fresh.state


def test_detection_on_the_clock_first_tick_equals_one_run(spark, sf0001):
    ticked = detection.start_detection_on_clock(spark, sf0001, ticks=1, every_seconds=2,
                                                first_now=detection.RUN_AT)
    once = detection.run_anomaly_detection(spark, sf0001)
    assert ticked.exceptAll(once).count() == 0 and once.exceptAll(ticked).count() == 0


def test_detection_ticks_see_the_ledger_grow(spark, sf0001):
    ticked = detection.start_detection_on_clock(spark, sf0001, ticks=3, every_seconds=1, step_seconds=1,
                                                first_now="2026-03-08T12:00:00Z")
    # Ticks one second apart cover the same horizon, and each sees at least what the one before
    # saw, so the last tick re-scores every window the earlier ticks scored.
    first = dt.datetime(2026, 3, 8, 12, tzinfo=dt.timezone.utc)
    stamps = [r.evaluated_at.replace(tzinfo=dt.timezone.utc) for r in ticked.collect()]
    assert first + timedelta(seconds=2) in stamps
    assert not {first, first + timedelta(seconds=1)} & set(stamps)


def test_detection_on_the_clock_revises_verdicts_by_default(spark, sf001):
    key = ("window_start", "detector", "detector_version")
    first = detection.start_detection_on_clock(spark, sf001, ticks=1, every_seconds=1)
    ticked = detection.start_detection_on_clock(spark, sf001, every_seconds=1)
    before = {tuple(r[k] for k in key): r for r in first.collect() if r.evaluated_at == dt.datetime(2026, 3, 8, 8)}
    after = {tuple(r[k] for k in key): r for r in ticked.collect()}
    # Orders that arrived late, between the ticks, count in the baselines of windows already scored.
    revised = sum(after[k].baseline_orders > r.baseline_orders for k, r in before.items())
    assert revised > 0, (len(before), len(after))
    assert {dt.datetime(2026, 3, 8, 8), dt.datetime(2026, 3, 8, 16), dt.datetime(2026, 3, 9)} <= \
        {r.evaluated_at for r in after.values()}
