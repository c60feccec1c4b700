"""Decoding, validation and projection of raw order messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from orderlens.functions.orders import event_time, is_number, rejection_reasons
from orderlens.schemas import ORDER_COLUMNS, PAYLOAD_COLUMNS

# Options of the JSON reader: single-quoted objects are accepted; any
# malformed record gives null fields rather than an error.
JSON_OPTIONS = {"mode": "PERMISSIVE", "allowSingleQuotes": "true"}

# The key of an object after each message that shows where the reader stopped. It
# holds a hash of the message, which a message can't hold itself.
END = "_end"


def decode_orders(messages: DataFrame, value: str = "value") -> DataFrame:
    """Parse each message into its order fields, a UTC event time and ``is_valid``.

    Keys match case-sensitively.  A missing key, a JSON null, or a value
    that does not parse into its type gives a null field; a message that is
    not exactly one JSON object gives null everywhere.  Input columns are kept, except
    those the decoded fields replace.
    """
    replaced = {*ORDER_COLUMNS, "event_timestamp", "is_valid", "_order"}
    kept = [F.col(c) for c in messages.columns if c not in replaced]
    # The reader ignores text after the value it wants.  In a list with one
    # more object, a message is one object only if exactly both are found.
    # Amounts are read as text, since the reader takes "1,0" for 10.
    fields = ", ".join(f"{name} {'string' if kind.startswith('decimal') else kind}" for name, kind in ORDER_COLUMNS.items())
    mark = F.xxhash64(F.col(value).cast("string"))
    listed = F.from_json(F.concat(F.lit("["), F.col(value).cast("string"), F.lit(f',{{"{END}":'), mark.cast("string"), F.lit("}]")),
                         f"array<struct<{fields}, {END} bigint>>", JSON_OPTIONS)
    only = F.transform(F.array(listed), lambda found: F.when((F.size(found) == 2) & (found[1][END] == mark), found[0]))
    # The parse sits in a one-row generator: filters on the decoded fields
    # cannot be pushed below it, so each message is parsed exactly once
    # instead of once per field a pushed-down predicate mentions.
    parsed = messages.select(*kept, F.explode(only).alias("_order"))
    typed = []
    for name, kind in ORDER_COLUMNS.items():
        field = F.col(f"_order.{name}")
        typed.append((F.when(is_number(field), field.try_cast(kind)) if kind.startswith("decimal") else field).alias(name))
    decoded = parsed.select(*kept, *typed).withColumn("event_timestamp", event_time(F.col("timestamp")))
    return decoded.withColumn("is_valid", F.size(rejection_reasons()) == 0)


def distinct_deliveries(decoded: DataFrame, *columns: str) -> DataFrame:
    """Decoded messages narrowed to ``columns`` and the message's key, repeated reads of a message collapsed.

    A repeated read is equal in every column, so the raw text never moves.
    """
    key = ("msg_partition", "msg_offset")
    return decoded.select(*key, *[c for c in columns if c not in key]).distinct()


def payloads(valid: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The six accounting fields of valid deliveries, with the ID lower-cased.

    Two deliveries carry the same event when these six fields are equal; a
    changed city, customer or ID case, or the same instant written in another
    zone, does not matter.
    """
    cols = [F.lower("event_id").alias("event_id")] + [F.col(c) for c in PAYLOAD_COLUMNS[1:]]
    return valid.select(*cols, *[F.col(c) for c in keep])


def decoded_payloads(messages: DataFrame) -> DataFrame:
    """Valid deliveries of a topic as payloads with their delivery order key."""
    decoded = decode_orders(messages)
    valid = decoded.filter(F.col("is_valid"))
    return payloads(valid, keep=("published_at", "msg_partition", "msg_offset"))
