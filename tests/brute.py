"""Plain-Python statements of the decoding and ledger rules, for checking the Spark jobs.

They loop over rows one at a time and are only meant for small tables.
"""

from __future__ import annotations

import json
import re
from datetime import datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

UUID = re.compile(r"[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}")
TS = re.compile(r"(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}:\d{2})(\.\d+)?)?(Z|[+-]\d{2}:\d{2})?")
STRINGS = ("event_id", "order_id", "customer_id", "customer_name", "city", "product", "category",
           "payment_method", "status", "timestamp")


def _load(text):
    if text is None:
        return None
    try:
        obj = json.loads(text)
    except ValueError:
        if text.startswith("{'"):
            try:
                obj = json.loads(text.replace('"', "\u0000").replace("'", '"').replace("\u0000", "'"))
            except ValueError:
                return None
        else:
            return None
    return obj if isinstance(obj, dict) else None


def _string(v):
    if v is None or isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":")) if isinstance(v, (dict, list)) else \
        ("true" if v is True else "false" if v is False else str(v))


def _amount(v):
    if v is None or isinstance(v, bool):
        return None
    try:
        d = Decimal(v.replace(",", "") if isinstance(v, str) else repr(v))
    except (InvalidOperation, ValueError):
        return None
    if not d.is_finite():
        return None
    d = d.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    return d if abs(d) < Decimal(10) ** 10 else None


def _quantity(v):
    if isinstance(v, bool) or not isinstance(v, int) or not -2**31 <= v < 2**31:
        return None
    return v


def event_time(text):
    if text is None:
        return None
    m = TS.fullmatch(text)
    if not m:
        return None
    day, clock, frac, zone = m.groups()
    try:
        t = datetime.fromisoformat(f"{day}T{clock or '00:00:00'}{(frac or '')[:7]}")
    except ValueError:
        return None
    if zone and zone != "Z":
        sign = 1 if zone[0] == "+" else -1
        t -= sign * timedelta(hours=int(zone[1:3]), minutes=int(zone[4:6]))
    return t.replace(tzinfo=timezone.utc)


def decode(value):
    obj = _load(value) or {}
    o = {k: _string(obj.get(k)) for k in STRINGS}
    o["quantity"] = _quantity(obj.get("quantity"))
    o["unit_price"] = _amount(obj.get("unit_price"))
    o["total_amount"] = _amount(obj.get("total_amount"))
    o["event_timestamp"] = event_time(o["timestamp"])
    o["is_valid"] = bool(
        o["event_id"] is not None and UUID.fullmatch(o["event_id"])
        and o["event_timestamp"] is not None and o["product"] is not None
        and o["category"] is not None and o["status"] in ("completed", "pending", "failed")
        and o["quantity"] is not None and o["quantity"] > 0
        and o["unit_price"] is not None and o["unit_price"] >= 0
        and o["total_amount"] is not None and o["total_amount"] == o["quantity"] * o["unit_price"])
    return o


def payload(o):
    return (o["event_id"].lower(), o["event_timestamp"], o["product"], o["category"], o["status"],
            o["total_amount"])


def ingest(messages, ledger):
    """Final ledger, new events and conflicts, delivery by delivery in topic order.

    ``messages``: (msg_partition, msg_offset, published_at, value);
    ``ledger``: payload tuples.
    """
    accepted = {p[0]: p for p in ledger}
    new, conflicts = {}, []
    for part, off, pub, value in sorted(messages, key=lambda m: (m[2], m[0], m[1])):
        o = decode(value)
        if not o["is_valid"]:
            continue
        p = payload(o)
        if p[0] not in accepted:
            accepted[p[0]] = p
            new[p[0]] = (p, pub)
        elif accepted[p[0]] != p:
            conflicts.append((part, off, p, accepted[p[0]]))
    return accepted, new, conflicts
