"""Parsing and validity rules of an order message."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlens.config import ORDER_STATUSES
from orderlens.schemas import ORDER_COLUMNS

# A UUID in 8-4-4-4-12 hexadecimal digits, either case, any version, and
# nothing before or after it (\z also refuses a trailing newline).
UUID_PATTERN = r"\A[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\z"

# Accepted event times: a date, or a date and a time with seconds, 'T' or a
# space between, an optional fraction, and an optional 'Z' or +hh:mm offset.
# A bare date takes no offset.
TIMESTAMP_PATTERN = (
    r"\A\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?)?\z"
)

NUMBER_PATTERN = r"\A[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"


def id_bytes(event_id: str) -> Column:
    """The 16 bytes of a lower-case UUID, under half the size of its text; null for any other text."""
    text = F.col(event_id)
    return F.when(text.rlike(UUID_PATTERN) & (text == F.lower(text)), F.unhex(F.translate(text, "-", "")))


def id_text(id_column: str) -> Column:
    """The lower-case UUID that :func:`id_bytes` has shortened."""
    digits = F.lower(F.hex(id_column))
    return F.concat_ws("-", *(F.substring(digits, start, n) for start, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))))


def event_time(text: Column) -> Column:
    """The UTC instant of an order's timestamp text, or null.

    Text without an offset is UTC; a bare date is its midnight.  Time-only
    text, epoch numbers and anything else are null, whatever the session
    time zone.  One regular expression gates the shape; the zone and the
    missing time are then found by position, without further matching.
    """
    n = F.length(text)
    zone_len = (F.when(F.substring(text, -1, 1) == "Z", F.lit(1))
                .when(F.substring(text, -6, 1).isin("+", "-") & (F.substring(text, -3, 1) == ":"), F.lit(6))
                .otherwise(F.lit(0)))
    local = F.substring(text, F.lit(1), n - zone_len)
    zone = F.when(zone_len > 0, F.substring(text, n - zone_len + 1, zone_len)).otherwise(F.lit("Z"))
    with_time = F.when(F.length(local) == 10, F.concat(local, F.lit("T00:00:00"))).otherwise(local)
    return F.when(text.rlike(TIMESTAMP_PATTERN), F.concat(with_time, zone).try_cast("timestamp"))


def valid_event_id(event_id: Column) -> Column:
    return event_id.rlike(UUID_PATTERN)


def is_number(text: Column) -> Column:
    """Whether text is a plain decimal number, perhaps with an exponent, and nothing else."""
    return text.rlike(NUMBER_PATTERN)


def rejection_reasons() -> Column:
    """Names of the fields for which a decoded order is rejected, or just 'unreadable'.

    A message that gave no field at all is unreadable. The total is only held against quantity
    and price where all three are known.
    """
    expected_total = F.col("quantity") * F.col("unit_price")
    fine = {
        "event_id": valid_event_id(F.col("event_id")),
        "timestamp": F.col("event_timestamp").isNotNull(),
        "product": F.col("product").isNotNull(),
        "category": F.col("category").isNotNull(),
        "status": F.col("status").isin(*ORDER_STATUSES),
        "quantity": F.col("quantity") > 0,
        "unit_price": F.col("unit_price") >= 0,
        "total_amount": F.coalesce(F.col("total_amount") == expected_total, F.col("total_amount").isNotNull()),
    }
    found = F.array_compact(F.array(*(F.when(~F.coalesce(ok, F.lit(False)), name) for name, ok in fine.items())))
    is_empty = F.coalesce(*(F.col(name).cast("string") for name in ORDER_COLUMNS)).isNull()
    return F.when(is_empty, F.array(F.lit("unreadable"))).otherwise(found)
