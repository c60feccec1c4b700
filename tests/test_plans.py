"""Physical plans: filters reach the scan, pages are top-k, no Python runs in the hot path."""

from __future__ import annotations

import pytest

from orderlens.plans import detection, ingest, reporting


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [reporting.range_summary, reporting.category_breakdown,
                                 reporting.window_page, reporting.revenue_series])
def test_range_filter_reaches_the_scan(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert "PushedFilters: [IsNotNull(event_timestamp), GreaterThanOrEqual(event_timestamp" in plan


@pytest.mark.parametrize("job", [reporting.top_products_by_revenue, reporting.product_breakdown_page,
                                 reporting.window_page, detection.anomaly_page])
def test_pages_are_top_k(spark, sf001, job):
    assert "TakeOrderedAndProject" in _plan(job(spark, sf001))


@pytest.mark.parametrize("job", [reporting.top_products_from_messages, reporting.minute_rollup,
                                 ingest.conflicting_deliveries_job, ingest.hourly_ingest_stats,
                                 detection.score_product_hourly_windows, detection.replay_detection_history,
                                 ])
def test_no_python_in_the_plan(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan and "MapInPandas" not in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(reporting.range_summary(spark, sf001))
    assert "ReadSchema: struct<event_timestamp:timestamp,status:string,total_amount:decimal(12,2),ingested_at:timestamp>" in plan


def test_message_is_parsed_once(spark, sf001):
    plan = _plan(reporting.top_products_from_messages(spark, sf001))
    assert plan.count("from_json(") == 1


def test_stored_rollup_range_prunes_date_partitions(spark, sf001, scratch):
    from orderlens.functions.time import TimeRange
    from orderlens.operators import reports
    from orderlens.operators.rollups import window_rollup
    from orderlens.sources.tables import read_table
    from orderlens.sources.writers import store_rollup
    store_rollup(window_rollup(read_table(spark, sf001, "ledger_events"), 60), f"{scratch}/rollup")
    stored = spark.read.parquet(f"{scratch}/rollup")
    rng = TimeRange.of("2026-03-08T00:00:00Z", "2026-03-09T00:00:00Z")
    plan = _plan(reports.range_summary(stored, rng))
    assert "PartitionFilters: [isnotnull(window_date" in plan
    assert "window_date#" in plan and ">= 2026-03-08" in plan


@pytest.mark.parametrize("job,keys", [(detection.score_minute_windows, "_bucket"),
                                      (detection.score_product_hourly_windows, "product")])
def test_trailing_window_is_partitioned_by_series_and_bucket(spark, sf001, job, keys):
    plan = _plan(job(spark, sf001))
    exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning(" in line]
    assert any("_bucket" in line and keys in line for line in exchanges)
    assert "SinglePartition" not in plan
