"""Small document tables for the text operators, made up for the tests."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id string, TEXT string, position int, keep string, node int"

WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi rho sigma tau".split()


def prose(seed: int, n: int) -> str:
    """n random words, in lines of about ten."""
    rng = random.Random(seed)
    return "".join(rng.choice(WORDS) + str(rng.randrange(50)) + ("\n" if rng.random() < 0.1 else " ") for _ in range(n))


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """(doc_id, text) or (doc_id, text, source) rows among further columns whose names clash with those of operators."""
    full = [(row[0], row[1], "en", row[2] if len(row) > 2 else "web", None, "other", "OTHER", 7, None, 1) for row in rows]
    return spark.createDataFrame(full, SCHEMA)


def odd_rows() -> list[tuple]:
    """Null, empty, blank, very long, repeated and tied texts, and a null id."""
    return [
        (1, None), (2, ""), (3, " \t\n\x0b "), (4, "one"), (5, prose(5, 30_000)), (6, prose(6, 200)), (7, prose(6, 200)),
        (7, prose(6, 200)), (None, prose(8, 60)), (8, "Zażółć 😀 gęślą jaźń <|endoftext|> ͏  x\r\n\r\n  y"), (9, "\n\n\n"),
    ]


def results(table: DataFrame, *columns: str) -> list[tuple]:
    rows = (table.select(*columns) if columns else table).collect()
    return sorted((tuple(row) for row in rows), key=repr)
