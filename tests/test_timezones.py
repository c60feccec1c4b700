"""Results do not depend on the session time zone (windows and dates are UTC by construction)."""

from __future__ import annotations

import pytest

from orderlens.plans import detection, ingest, reporting


@pytest.mark.parametrize("job", [reporting.minute_rollup, reporting.hourly_rollup, reporting.daily_kpis,
                                 reporting.revenue_series, reporting.decode_order_messages,
                                 detection.score_hourly_windows, detection.replay_detection_history,
                                 ingest.hourly_ingest_stats, ingest.publish_order_messages])
def test_same_result_in_any_session_zone(spark, sf0001, job):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = sorted(map(repr, job(spark, sf0001).collect()))
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        shifted = sorted(map(repr, job(spark, sf0001).collect()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert utc == shifted
