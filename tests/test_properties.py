"""Properties of the rollup: any split of the events, merged, equals the rollup of the whole."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from orderlens.operators.audit import reconcile
from orderlens.operators.rollups import merge_rollups, window_rollup

T0 = datetime(2026, 9, 25, 12, 0, tzinfo=timezone.utc)
DDL = ("event_id string, event_timestamp timestamp, product string, category string, status string, "
       "total_amount decimal(12,2), ingested_at timestamp")

events = st.lists(st.tuples(
    st.integers(0, 180),                                   # seconds after T0
    st.sampled_from(["A", "a", " A", "B", ""]),            # product, with case and space variants
    st.sampled_from(["C", "c"]),
    st.sampled_from(["completed", "pending", "failed"]),
    st.integers(0, 10_000),                                 # amount in paise
    st.booleans(),                                          # in the first part or the second
), min_size=1, max_size=40)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=events)
def test_merged_parts_equal_whole(spark, rows):
    data = [(f"id{i}", T0 + timedelta(seconds=s), p, c, st_, Decimal(a) / 100, T0 + timedelta(hours=1 + part))
            for i, (s, p, c, st_, a, part) in enumerate(rows)]
    df = spark.createDataFrame(data, DDL)
    first = window_rollup(df.filter("ingested_at < '2026-09-25 13:30:00'"), 60)
    second = window_rollup(df.filter("ingested_at >= '2026-09-25 13:30:00'"), 60)
    merged = merge_rollups(first, second, T0 + timedelta(days=1))
    assert reconcile(df, merged).count() == 0
    whole = window_rollup(df, 60)
    assert reconcile(df, whole).count() == 0
