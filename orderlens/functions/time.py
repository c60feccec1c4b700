"""Time arithmetic that does not depend on the session time zone.

Windows are UTC and half-open.  Truncation works on epoch microseconds, so an
hour or a day is the same whatever ``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlens.config import MAX_RANGE


def floor_time(ts: Column | str, grain_seconds: int) -> Column:
    """Start of the UTC window of ``grain_seconds`` that holds ``ts``."""
    micros = F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)
    step = F.lit(grain_seconds * 1_000_000)
    return F.timestamp_micros(micros - F.pmod(micros, step))


def window_index(ts: Column | str, grain_seconds: int) -> Column:
    """Number of whole grains since the epoch: a sortable window ordinal."""
    micros = F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)
    return F.floor(micros / F.lit(grain_seconds * 1_000_000)).cast("long")


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of an instant."""
    micros = F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)
    return F.date_from_unix_date(F.floor(micros / F.lit(86_400_000_000)).cast("int"))


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds, as a double with microsecond precision."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)


def instant(value: str | datetime) -> datetime:
    """A zone-aware UTC ``datetime`` from ISO text or a ``datetime``.

    Naive values are refused: a bound without a zone is ambiguous.
    """
    if isinstance(value, str):
        text = value.strip()
        if text.endswith(("Z", "z")):
            text = text[:-1] + "+00:00"
        try:
            value = datetime.fromisoformat(text)
        except ValueError as exc:
            raise ValueError(f"not an ISO-8601 instant: {value!r}") from exc
    if value.tzinfo is None or value.utcoffset() is None:
        raise ValueError(f"instant needs a time zone: {value!r}")
    return value.astimezone(timezone.utc)


def collected(value: datetime | None) -> datetime | None:
    """A timestamp collected from Spark as a UTC instant.

    PySpark returns naive datetimes in the local time of the Python process.
    """
    return None if value is None else value.astimezone(timezone.utc)


def floor_minute(value: datetime) -> datetime:
    return value.replace(second=0, microsecond=0)


@dataclass(frozen=True)
class TimeRange:
    """A validated half-open UTC range ``[start, end)`` on minute boundaries."""

    start: datetime
    end: datetime

    @classmethod
    def of(cls, start: str | datetime | None = None, end: str | datetime | None = None,
           now: str | datetime | None = None, default_span: timedelta = timedelta(hours=24),
           max_span: timedelta = MAX_RANGE) -> "TimeRange":
        """Validate bounds; the default end is the next minute boundary after ``now``."""
        if end is None:
            if now is None:
                raise ValueError("an end or a now is needed")
            end = floor_minute(instant(now)) + timedelta(minutes=1)
        end = instant(end)
        start = end - default_span if start is None else instant(start)
        for bound in (start, end):
            if bound.second or bound.microsecond:
                raise ValueError(f"range bounds must sit on a minute: {bound.isoformat()}")
        if start >= end:
            raise ValueError("range start must be before its end")
        if end - start > max_span:
            raise ValueError(f"range longer than {max_span}")
        return cls(start, end)

    def contains(self, ts: Column | str) -> Column:
        col = F.col(ts) if isinstance(ts, str) else ts
        return (col >= F.lit(self.start)) & (col < F.lit(self.end))

    def dates(self, col: Column | str) -> Column:
        """Predicate on a UTC date column covering the range, for partition pruning."""
        c = F.col(col) if isinstance(col, str) else col
        last = (self.end - timedelta(microseconds=1)).date()
        return (c >= F.lit(self.start.date())) & (c <= F.lit(last))
