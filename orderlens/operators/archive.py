"""The raw archive: every delivered order once per event ID, valid or not."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.orders import valid_event_id
from orderlens.operators.ledger import DELIVERY_ORDER, first_deliveries

# Wire fields kept by the archive; the timestamp text is replaced by the
# parsed UTC instant.
ARCHIVE_FIELDS = (
    "order_id", "customer_id", "customer_name", "city", "product", "category",
    "quantity", "unit_price", "total_amount", "payment_method", "status", "event_timestamp",
)
ARCHIVE_COLUMNS = ("event_id",) + ARCHIVE_FIELDS


def usable(decoded: DataFrame) -> DataFrame:
    """Decoded messages whose event ID is a well-formed UUID."""
    return decoded.filter(F.coalesce(valid_event_id(F.col("event_id")), F.lit(False)))


def unusable_count(decoded: DataFrame) -> DataFrame:
    """How many messages carry no usable event ID (one row)."""
    ok = F.coalesce(valid_event_id(F.col("event_id")), F.lit(False))
    return decoded.agg(F.count_if(~ok).alias("unusable_messages"))


def archive_rows(decoded: DataFrame, order: tuple[str, ...] = DELIVERY_ORDER) -> DataFrame:
    """One row per lower-cased ID with the wire fields of its earliest usable delivery.

    Business validity is not checked; later deliveries, even with changed
    fields, change nothing.
    """
    rows = usable(decoded).withColumn("event_id", F.lower("event_id"))
    first = first_deliveries(rows, order=order, fields=ARCHIVE_FIELDS)
    return first.select(*ARCHIVE_COLUMNS)


def append_new(archive: DataFrame, batch_rows: DataFrame) -> DataFrame:
    """Rows of a batch whose ID the archive does not hold: an archived ID is never rewritten."""
    return batch_rows.join(archive.select("event_id"), "event_id", "left_anti")
