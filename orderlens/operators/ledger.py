"""Exactly-once accounting of deliveries against the ledger.

A delivery's payload is accepted for its event ID when the ID is not stored
yet and the delivery is the earliest valid one in
``(published_at, msg_partition, msg_offset)`` order.  Later deliveries with
the same payload are duplicates; with another payload they are conflicts,
which are quarantined and never stored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.orders import id_bytes, id_text
from orderlens.schemas import PAYLOAD_COLUMNS

DELIVERY_ORDER = ("published_at", "msg_partition", "msg_offset")
_PAYLOAD_FIELDS = PAYLOAD_COLUMNS[1:]

#: Up to so many rows, event IDs are sent to every task, so that the ledger they are looked up in needn't move.
FEW_IDS = 50_000

#: Up to so many event IDs are marked in a bitmap that every task gets, of BITS_PER_ID bits each: 100 MB at most.
MOST_MARKED, BITS_PER_ID = 50_000_000, 16


def payload_hash() -> Column:
    """A hash of the accounting fields besides the ID; equal for equal payloads."""
    return F.xxhash64(*_PAYLOAD_FIELDS)


def delivered_events(payloads: DataFrame, order: tuple[str, ...] = DELIVERY_ORDER) -> DataFrame:
    """One row per event ID of valid deliveries: ``id`` (its bytes), the earliest payload and its order columns.

    ``lowest`` and ``highest`` are the bounds of its deliveries' payload hashes.
    """
    fields = (*order, *_PAYLOAD_FIELDS)
    found = payloads.select(id_bytes("event_id").alias("id"), payload_hash().alias("_hash"), *fields).groupBy("id").agg(
        F.min(F.struct(*fields)).alias("_first"), F.min("_hash").alias("lowest"), F.max("_hash").alias("highest"))
    return found.select("id", "lowest", "highest", *[F.col(f"_first.{c}").alias(c) for c in _PAYLOAD_FIELDS],
                        *[F.col(f"_first.{c}").alias(f"first_{c}") for c in order])


def among(rows: DataFrame, ids: DataFrame, key: str, few: bool) -> DataFrame:
    """The rows whose ``key`` is in ``ids``; if those are ``few``, the rows stay where they are."""
    wanted = ids.select(key)
    return rows.join(F.broadcast(wanted) if few else wanted, key, "left_semi")


def likely_among(rows: DataFrame, ids: DataFrame, key: str, n: int) -> DataFrame:
    """All rows whose ``key`` is in ``ids`` (``n`` at most) and one in 16 of the others, none of which are moved."""
    if not 0 < n <= MOST_MARKED:
        return rows
    mark = F.pmod(F.xxhash64(key), F.lit(BITS_PER_ID * n)) + 1
    place = (F.bitmap_bucket_number(mark).alias("_map"), F.bitmap_bit_position(mark).cast("int").alias("_bit"))
    # Dealt out by map first: else each task would send a part of every map.
    maps = ids.select(*place).repartition("_map").groupBy("_map").agg(F.bitmap_construct_agg("_bit").alias("_bits"))
    byte = F.conv(F.hex(F.substring("_bits", F.shiftright("_bit", 3) + 1, F.lit(1))), 16, 10).cast("int")
    return rows.select("*", *place).join(F.broadcast(maps), "_map").where(F.getbit(byte, F.col("_bit") % 8) == 1).select(*rows.columns)


def stored_hashes(ledger: DataFrame, *columns: str) -> DataFrame:
    """The ledger as ``id``, the hash of its payload and some ``columns``.

    Rows under other IDs than lower-case UUIDs are left out, since no delivery can match them.
    """
    return ledger.select(id_bytes("event_id").alias("id"), payload_hash().alias("stored"), *columns).where("id IS NOT NULL")


def matched_events(delivered: DataFrame, known: DataFrame) -> DataFrame:
    """Delivered events with ``event_id``, ``is_new`` and ``disputed``: a delivery contradicts the accepted payload."""
    stored = known.groupBy("id").agg(F.min("stored").alias("stored"))
    accepted = F.coalesce("stored", payload_hash())
    return delivered.join(stored, "id", "left").select(
        id_text("id").alias("event_id"), *delivered.columns[3:], F.col("stored").isNull().alias("is_new"),
        ((F.col("lowest") != accepted) | (F.col("highest") != accepted)).alias("disputed"))


def first_deliveries(payloads: DataFrame, order: tuple[str, ...] = DELIVERY_ORDER,
                     key: str = "event_id", fields: tuple[str, ...] = _PAYLOAD_FIELDS) -> DataFrame:
    """One row per ``key``: the ``fields`` of its earliest delivery in ``order``.

    ``min`` over a struct led by the delivery order is combined map-side, so
    an ID delivered millions of times collapses before the shuffle.  The
    order columns come out prefixed with ``first_``.
    """
    first = F.min(F.struct(*[F.col(c) for c in order + tuple(fields)])).alias("_first")
    return payloads.groupBy(key).agg(first).select(
        key,
        *[F.col(f"_first.{c}").alias(c) for c in fields],
        *[F.col(f"_first.{c}").alias(f"first_{c}") for c in order],
    )


def distinct_events(payloads: DataFrame) -> DataFrame:
    """Repeated deliveries of the same payload collapsed to one row per payload."""
    return payloads.select(*PAYLOAD_COLUMNS).distinct()


def known_payloads(ledger: DataFrame, batch: DataFrame) -> DataFrame:
    """Stored payloads of the IDs in ``batch`` (a semi join on the ID).

    When the batch is small, adaptive execution broadcasts its IDs after
    measuring them, so the ledger is scanned but never shuffled.
    """
    return ledger.join(batch.select("event_id").distinct(), "event_id", "left_semi")


def new_events(first: DataFrame, ledger: DataFrame) -> DataFrame:
    """Events whose ID the ledger does not hold yet (anti join on the ID)."""
    return first.join(ledger.select("event_id"), "event_id", "left_anti")


def accepted_payloads(first: DataFrame, ledger: DataFrame) -> DataFrame:
    """The accepted payload of every ID: the stored one, else the earliest delivery."""
    stored = ledger.select(*PAYLOAD_COLUMNS)
    return stored.unionByName(new_events(first, ledger).select(*PAYLOAD_COLUMNS))


def conflicting_deliveries(payloads: DataFrame, accepted: DataFrame) -> DataFrame:
    """Valid deliveries whose payload contradicts the accepted one of their ID.

    Returns the delivery's columns plus ``accepted_*`` copies of the accepted
    payload.  Invalid deliveries are not payloads, so they never conflict.
    """
    acc = accepted.select("event_id", *[F.col(c).alias(f"accepted_{c}") for c in _PAYLOAD_FIELDS])
    joined = payloads.alias("d").join(acc.alias("a"), "event_id")
    same = F.lit(True)
    for c in _PAYLOAD_FIELDS:
        same = same & F.col(f"d.{c}").eqNullSafe(F.col(f"a.accepted_{c}"))
    return joined.filter(~same)

