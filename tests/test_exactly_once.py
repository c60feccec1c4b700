"""Property: any batching and retrying of the same deliveries gives the same ledger and rollup."""

from __future__ import annotations

import json
import tempfile
from datetime import datetime, timedelta, timezone

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from orderlens.operators.audit import reconcile
from orderlens.schemas import TOPIC
from orderlens.streaming.ingest import IngestTables, ingest_batch
from tests import brute

T0 = datetime(2026, 9, 25, 12, 0, tzinfo=timezone.utc)
IDS = ["6f1e8b2a-3c4d-4e5f-8a9b-0c1d2e3f4a5b", "0a1b2c3d-4e5f-4a6b-8c7d-9e0f1a2b3c4d",
       "1b2c3d4e-5f6a-4b7c-9d8e-0f1a2b3c4d5e"]

delivery = st.tuples(
    st.sampled_from(range(len(IDS))),
    st.sampled_from(["completed", "failed", "pending"]),
    st.integers(0, 3),                     # minute of the event
    st.booleans(),                         # ID upper-cased
    st.booleans(),                         # same instant written with +05:30
    st.booleans(),                         # junk instead of an order
)


def _value(idx, status, minute, upper, zoned, junk):
    if junk:
        return "not-json"
    t = T0 + timedelta(minutes=minute, seconds=5)
    ts = (t + timedelta(hours=5, minutes=30)).strftime("%Y-%m-%dT%H:%M:%S+05:30") if zoned \
        else t.strftime("%Y-%m-%dT%H:%M:%SZ")
    # A made-up order for the test.
    return json.dumps({"event_id": IDS[idx].upper() if upper else IDS[idx], "product": "p", "category": "c",
                       "status": status, "quantity": 1, "unit_price": 10, "total_amount": 10, "timestamp": ts})


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(deliveries=st.lists(delivery, min_size=1, max_size=12),
       cuts=st.lists(st.integers(1, 11), max_size=3, unique=True),
       retry=st.booleans())
def test_any_batching_gives_the_same_ledger(spark, deliveries, cuts, retry):
    msgs = [(0, i, T0 + timedelta(hours=1, seconds=i), _value(*d)) for i, d in enumerate(deliveries)]
    accepted, _, _ = brute.ingest(msgs, [])
    store = IngestTables(tempfile.mkdtemp(prefix="orderlens-prop-")).create(spark)
    bounds = [0] + sorted(c for c in cuts if c < len(msgs)) + [len(msgs)]
    for b, (lo, hi) in enumerate(zip(bounds, bounds[1:])):
        batch = spark.createDataFrame(msgs[lo:hi], TOPIC)
        ingest_batch(spark, batch, b, store)
        if retry:
            ingest_batch(spark, batch, b, store)
    got = {r.event_id: (r.event_id, r.event_timestamp.replace(tzinfo=timezone.utc), r.product, r.category,
                        r.status, r.total_amount) for r in store.ledger(spark).collect()}
    assert got == accepted
    assert reconcile(store.ledger(spark), store.rollup(spark).drop("window_date")).count() == 0 \
        if accepted else True
