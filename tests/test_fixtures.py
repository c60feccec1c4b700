"""Small fixtures with published expected figures: validation metrics and the demo history."""

from __future__ import annotations

import json
import uuid
from datetime import datetime, timedelta, timezone
from decimal import Decimal

import pytest
from orderlens.operators.orders import decode_orders
from orderlens.operators.rollups import order_metrics

T0 = datetime(2026, 9, 25, 12, 0, tzinfo=timezone.utc)


def test_validation_and_order_metrics(spark):
    # Made-up messages: one base order (2 at 100), copies with other statuses, and four bad ones.
    base = {"event_id": "6f1e8b2a-3c4d-4e5f-8a9b-0c1d2e3f4a5b", "product": "Mouse", "category": "Electronics",
            "status": "completed", "quantity": 2, "unit_price": 100, "total_amount": 200,
            "timestamp": "2026-09-25T12:00:00Z"}
    msgs = [json.dumps(base), json.dumps({**base, "status": "failed"}), json.dumps({**base, "status": "pending"}),
            json.dumps({**base, "total_amount": 201}), json.dumps({**base, "timestamp": "bad"}),
            json.dumps({**base, "status": "unknown"}), "not-json"]
    decoded = decode_orders(spark.createDataFrame([(m,) for m in msgs], "value string"))
    assert decoded.filter("not is_valid").count() == 4
    m = order_metrics(decoded.filter("is_valid")).first()
    assert (m.order_count, m.completed_order_count, m.completed_revenue, m.average_order_value) == \
        (3, 1, Decimal("200.00"), 200.0)
    assert m.failed_order_rate == pytest.approx(1 / 3)
    empty = order_metrics(decoded.filter("false")).first()
    assert (empty.order_count, empty.completed_revenue, empty.average_order_value) == (0, None, None)


PRICES = [1499, 3499, 4999, 1299, 2199, 2999, 1999, 6999]


def demo_ledger(spark):
    rows = []
    for minute in range(21):
        for i in range(40):
            t = T0 + timedelta(minutes=minute, seconds=i)
            if minute < 20:
                qty, price = 1 + i % 4, PRICES[i % 8]
                status = "failed" if i % 10 == 0 else "pending" if i % 10 == 1 else "completed"
            else:
                qty, price = 2, 30000
                status = "failed" if i < 24 else "completed"
            rows.append((str(uuid.uuid5(uuid.NAMESPACE_URL, f"demo-{minute}-{i}")), t, f"p{i % 8}", "c",
                         status, Decimal(qty * price), t + timedelta(seconds=2)))
    return spark.createDataFrame(rows, "event_id string, event_timestamp timestamp, product string, "
                                       "category string, status string, total_amount decimal(12,2), "
                                       "ingested_at timestamp")


def _minute_rows(minute: datetime, orders: int, failed: int, revenue: int, tag: str):
    # Made-up orders: `failed` failures, ten completed orders sharing `revenue`, the rest pending.
    rows = []
    for i in range(orders):
        status = "failed" if i < failed else "completed" if i < failed + 10 else "pending"
        amount = Decimal(revenue) / 10 if status == "completed" else Decimal("1.00")
        t = minute + timedelta(seconds=i % 60, microseconds=i)
        rows.append((f"{tag}-{minute:%H%M}-{i}", t, "p", "c", status, amount, t))
    return rows


def _ledger(spark, spec, tag):
    rows = []
    for minute, orders, failed, revenue in spec:
        rows += _minute_rows(minute, orders, failed, revenue, tag)
    return spark.createDataFrame(rows, "event_id string, event_timestamp timestamp, product string, "
                                       "category string, status string, total_amount decimal(12,2), "
                                       "ingested_at timestamp")
