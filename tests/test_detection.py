"""Detector formulas, verdict merging, the detection horizon and the replay of hourly runs."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone
from decimal import Decimal

import pytest
from orderlens.schemas import VERDICT

T12 = datetime(2026, 9, 25, 12, 0, tzinfo=timezone.utc)


def _series(spark, rows):
    return spark.createDataFrame(rows, "window_start timestamp, n long, f long, v double")


HISTORY = [(T12 - timedelta(minutes=m), 20, 1, 1000.0) for m in range(1, 11)]


def _verdict(window, status, flagged_at=None, version="statistical-v1"):
    return (window, "failure_rate_spike", version, status, "fraction", 0.5, 0.1, 0.3, 10, 200, 20,
            "x", flagged_at, window)


def _ledger_rows(minutes, start, per_minute, failed_at=(), ingested_lag=timedelta(seconds=5)):
    rows = []
    for m in range(minutes):
        t = start + timedelta(minutes=m, seconds=1)
        for i in range(per_minute):
            status = "failed" if (m in failed_at and i < per_minute * 0.8) else "completed"
            rows.append((f"{m:04d}-{i:04d}", t, "p", "c", status, Decimal("100.00"), t + ingested_lag))
    return rows


LEDGER_DDL = ("event_id string, event_timestamp timestamp, product string, category string, "
              "status string, total_amount decimal(12,2), ingested_at timestamp")


def test_verdict_store_is_created_once(spark, scratch):
    from orderlens.streaming.detection import VerdictStore
    initial = spark.createDataFrame([_verdict(T12, "normal")], VERDICT)
    store = VerdictStore(f"{scratch}/v").create(spark, initial)
    store.create(spark, initial)
    assert store.verdicts(spark).count() == 1
