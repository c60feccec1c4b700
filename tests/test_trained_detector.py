"""Trained spike models: held-out quality, no look ahead, and the comparison's figures."""

from datetime import datetime, timedelta, timezone

import numpy as np
from orderlens.operators import trained_detector as trained

START = datetime(2026, 3, 1, tzinfo=timezone.utc)
SERIES = "window_start timestamp, n long, f long, v double"
LABELS = "window_start timestamp, detector string, is_anomaly boolean"


def test_precision_and_recall_side_by_side(spark):
    rows = [("d", True, True, "normal"), ("d", True, True, "flagged"), ("d", True, False, "no_verdict"),
            ("d", False, True, "normal"), ("d", False, False, "insufficient_data")]
    found = trained.side_by_side(spark.createDataFrame(
        rows, "detector string, is_anomaly boolean, predicted boolean, statistical_status string"))
    assert {r.method: (r.labels, r.anomalies, r.flagged, r.found, r.precision, r.recall) for r in found.collect()} == {
        "trained": (5, 3, 3, 2, 2 / 3, 2 / 3), "statistical": (5, 3, 1, 1, 1.0, 1 / 3)}
