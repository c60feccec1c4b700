"""Reporting jobs against their DuckDB statements, and the reporting operators on small rows."""

from __future__ import annotations

from datetime import datetime, timezone
from decimal import Decimal

import pytest

from orderlens.functions.time import TimeRange
from orderlens.operators import reports
from orderlens.operators.rollups import window_rollup
from orderlens.plans import reference_sql, reporting
from tests.oracle import assert_matches_sql

REPORTING_JOBS = [
    "minute_rollup", "hourly_rollup", "range_summary", "category_breakdown",
    "top_products_by_revenue", "product_breakdown_page", "window_page",
    "hot_product_window_page", "hot_category_window_page", "revenue_series", "outcome_mix", "freshness_status",
    "daily_kpis", "daily_category_kpis", "dimension_totals",
]


def _utc(*args):
    return datetime(*args, tzinfo=timezone.utc)


LEDGER_DDL = ("event_id string, event_timestamp timestamp, product string, category string, "
              "status string, total_amount decimal(12,2), ingested_at timestamp")


def _ledger(spark, rows):
    return spark.createDataFrame(rows, LEDGER_DDL)


def test_summary_weights_ratios_and_empty_range(spark):
    # Four orders in one minute, two in the next; ratios come from sums.
    t0 = _utc(2026, 9, 25, 12, 0, 10)
    t1 = _utc(2026, 9, 25, 12, 1, 10)
    rows = [
        ("a", t0, "A", "E", "completed", Decimal("100.00"), t0),
        ("b", t0, "A", "E", "failed", Decimal("5.00"), t0),
        ("c", t0, "A", "E", "pending", Decimal("5.00"), t0),
        ("d", t0, "B' OR 1=1 --", "E", "failed", Decimal("5.00"), t0),
        ("e", t1, "A", "E", "completed", Decimal("300.00"), t1),
        ("f", t1, "A", "E", "completed", Decimal("300.00"), t1),
    ]
    rollup = window_rollup(_ledger(spark, rows), 60)
    rng = TimeRange.of("2026-09-25T12:00:00Z", "2026-09-25T12:02:00Z")
    s = reports.range_summary(rollup, rng).collect()[0]
    assert (s.order_count, s.completed_order_count, s.failed_order_count) == (6, 3, 2)
    assert s.completed_revenue == Decimal("700.00")
    assert s.average_order_value == pytest.approx(700 / 3)
    assert s.failed_order_rate == pytest.approx(2 / 6)
    same = TimeRange.of("2026-09-25T17:30:00+05:30", "2026-09-25T17:32:00+05:30")
    assert reports.range_summary(rollup, same).collect()[0].order_count == 6
    empty = reports.range_summary(rollup, TimeRange.of("2026-09-26T00:00:00Z", "2026-09-26T01:00:00Z"))
    e = empty.collect()[0]
    assert (e.order_count, e.completed_revenue, e.average_order_value, e.last_updated) == \
        (0, Decimal("0.00"), None, None)
    mix = {r.outcome: (r.order_count, r.share) for r in reports.outcome_mix(empty).collect()}
    assert mix == {"completed": (0, 0.0), "failed": (0, 0.0), "pending": (0, 0.0)}
    mix = {r.outcome: r.order_count for r in reports.outcome_mix(reports.range_summary(rollup, rng)).collect()}
    assert mix == {"completed": 3, "failed": 2, "pending": 1}


def test_pages_rank_across_pages_and_has_more(spark):
    t0 = _utc(2026, 9, 25, 12, 0, 10)
    rows = [(f"id{i}", t0, f"P{i % 3}", "C", "completed", Decimal(10 * (i % 3)), t0) for i in range(9)]
    rollup = window_rollup(_ledger(spark, rows), 60)
    rng = TimeRange.of("2026-09-25T12:00:00Z", "2026-09-25T13:00:00Z")
    b = reports.dimension_breakdown(rollup, "product", rng)
    p1 = reports.ranked_breakdown(b, limit=2, offset=0).orderBy("rank").collect()
    p2 = reports.ranked_breakdown(b, limit=2, offset=2).orderBy("rank").collect()
    assert [(r.dimension_value, r.rank, r.has_more) for r in p1] == [("P2", 1, True), ("P1", 2, True)]
    assert [(r.dimension_value, r.rank, r.has_more) for r in p2] == [("P0", 3, False)]
    assert p2[0].average_order_value == 0.0


@pytest.mark.parametrize("start,end", [
    ("2026-09-25T12:00:00", "2026-09-25T13:00:00Z"),      # naive bound
    ("2026-09-25T12:00:30Z", "2026-09-25T13:00:00Z"),     # not on a minute
    ("2026-09-25T12:00:00Z", "2026-09-25T12:00:00Z"),     # empty
    ("2026-08-01T00:00:00Z", "2026-09-25T00:00:00Z"),     # over 31 days
])
def test_bad_ranges_are_refused(start, end):
    with pytest.raises(ValueError):
        TimeRange.of(start, end)


@pytest.mark.parametrize("limit,offset", [(0, 0), (501, 0), (10, -1), (10, 100_001)])
def test_bad_pages_are_refused(limit, offset):
    with pytest.raises(ValueError):
        reports.check_page(limit, offset)


def test_value_filter_on_overall_dimension_is_refused(spark):
    df = spark.createDataFrame([], "window_start timestamp, dimension string, dimension_value string")
    with pytest.raises(ValueError):
        reports.for_dimension(df, "all", "x")
    with pytest.raises(ValueError):
        reports.for_dimension(df, "city")


def test_revenue_series_bins_from_range_start(spark):
    t = _utc(2026, 9, 25, 12, 7, 0)
    rows = [("a", t, "A", "C", "completed", Decimal("40.00"), t),
            ("b", _utc(2026, 9, 25, 12, 59, 0), "A", "C", "pending", Decimal("1.00"), t)]
    rollup = window_rollup(_ledger(spark, rows), 60)
    rng = TimeRange.of("2026-09-25T12:05:00Z", "2026-09-25T13:05:00Z")
    from datetime import timedelta
    s = reports.revenue_series(spark, rollup, rng, timedelta(minutes=5)).orderBy("bin_index").collect()
    assert len(s) == 12
    assert s[0].bin_start == datetime(2026, 9, 25, 12, 5) and s[0].completed_revenue == Decimal("40.00")
    assert [r.bin_index for r in s if r.is_peak] == [0]
    none = TimeRange.of("2026-09-26T12:00:00Z", "2026-09-26T13:00:00Z")
    assert reports.revenue_series(spark, rollup, none, timedelta(minutes=5)).count() == 0


def test_freshness_states(spark):
    df = spark.createDataFrame(
        [(None,), (datetime(2026, 3, 8, 23, 58),), (datetime(2026, 3, 8, 23, 57, 59),)],
        "last_updated timestamp")
    got = [r.state for r in reports.freshness(df, "2026-03-09T00:00:00Z").collect()]
    assert got == ["no_data", "fresh", "stale"]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_events_as_order_messages_matches_sql(spark, tables):
    from orderlens.plans import ingest
    from tests.conftest import data_root
    path = f"{data_root()}/{tables}"
    assert_matches_sql(ingest.events_as_order_messages(spark, path),
                       reference_sql("events_as_order_messages"), path)


def test_events_as_order_messages_feed_the_ingest(spark, sf0001, scratch):
    from orderlens.operators.orders import decode_orders
    from orderlens.plans import ingest
    ingest.events_as_order_messages(spark, sf0001, folder=f"{scratch}/messages")
    decoded = decode_orders(spark.read.text(f"{scratch}/messages"))
    assert decoded.count() == spark.read.parquet(f"{sf0001}/events.parquet").count()
    assert decoded.filter("is_valid").count() > 0
