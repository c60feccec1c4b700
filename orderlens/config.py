"""Defaults shared by the operators.  Every one is also a parameter."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

# Order statuses accepted by validation, exactly as written on the wire.
ORDER_STATUSES = ("completed", "pending", "failed")

# Rollup dimensions: the overall row uses dimension 'all' with value ''.
ALL_DIMENSION = "all"
DIMENSIONS = ("category", "product")

CURRENCY = "INR"

# Range and paging limits of the reporting operators.
MAX_RANGE = timedelta(days=31)
MAX_PAGE_LIMIT = 500
MAX_PAGE_OFFSET = 100_000

# A rollup older than this is stale; a heartbeat older than that is stale.
FRESHNESS_LIMIT_SECONDS = 120
HEARTBEAT_LIMIT_SECONDS = 90

# Seconds between the times as of which a stored rollup can be read.
KNOWN_STEP = 30

MINUTE = 60
HOUR = 3600
DAY = 86400


@dataclass(frozen=True)
class DetectorConfig:
    """Thresholds of the two spike detectors.

    The baseline of a window is the set of existing windows of the same
    series in the preceding ``lookback_windows`` grains; missing windows are
    not zeros.
    """

    version: str = "statistical-v1"
    lookback_windows: int = 60
    min_baseline_windows: int = 5
    min_baseline_orders: int = 100
    min_current_orders: int = 10
    failure_floor: float = 0.15
    failure_sigmas: float = 3.0
    revenue_ratio: float = 1.5
    revenue_sigmas: float = 3.0


@dataclass(frozen=True)
class HorizonConfig:
    """Which windows a detection run scores.

    Windows from ``floor_minute(now) - span`` to ``now - settle`` are scored,
    inclusive at both ends; the settle time is one grain plus an allowance
    for events still in flight.
    """

    span: timedelta = timedelta(hours=24)
    settle: timedelta = timedelta(minutes=3)
