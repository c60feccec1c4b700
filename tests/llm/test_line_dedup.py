import hashlib
from collections import defaultdict

import pytest

from orderlens.llm.line_dedup import drop_repeated_lines
from orderlens.llm.queries import lines_without_repeats
from tests.llm.samples import documents, odd_rows

BLANK = " \t\n\x0b\x0c\r"


def key(line: str) -> str:
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(BLANK))


def brute(rows, least, keep_first=False):
    """Kept text, lines and dropped lines per row."""
    holders = defaultdict(set)
    for row in {(i, t) for i, t in rows if t is not None}:
        for line in row[1].split("\n"):
            holders[key(line)].add(row)
    repeated = {k for k, found in holders.items() if k and len(found) >= least}
    first = {}
    for row in sorted({(i, t) for i, t in rows if t is not None}, key=lambda r: (-2**63 if r[0] is None else r[0])):
        for at, line in enumerate(row[1].split("\n")):
            first.setdefault(key(line), (row, at))
    kept = []
    for i, text in rows:
        lines = [] if text is None else text.split("\n")
        stay = [x for at, x in enumerate(lines) if key(x) not in repeated or keep_first and first[key(x)] == ((i, text), at)]
        kept.append((i, None if text is None else "\n".join(stay), max(len(lines), 1), len(lines) - len(stay)))
    return sorted(kept, key=repr)


@pytest.mark.parametrize("keep_first", [False, True])
def test_drops_lines_of_many_documents(spark, keep_first):
    rows = odd_rows() + [(100 + i, f"  Shared LINE\t\nown {i}\n\nshared line\nÀ shared") for i in range(12)] + [(i, "pair\nPAIR") for i in (300, 301)]
    for least in (2, 10):
        found = drop_repeated_lines(documents(spark, rows), least, keep_first)
        got = sorted(((r[0], r[1], r["n_lines"], r["n_dropped"]) for r in found.collect()), key=repr)
        assert got == brute(rows, least, keep_first)


def test_a_common_line_may_span_many_ranges(spark):
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        rows = [(i, "everywhere\n" + ("rare" if i % 200 == 0 else str(i)) + "\neverywhere") for i in range(1500)]
        for keep_first in (False, True):
            got = sorted(((r[0], r[1], r["n_lines"], r["n_dropped"]) for r in drop_repeated_lines(documents(spark, rows), 10, keep_first).collect()), key=repr)
            assert got == brute(rows, 10, keep_first)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)


def test_empty_table(spark):
    assert drop_repeated_lines(documents(spark, []), 2).collect() == []


def test_stored_documents(spark, sf001):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()]
    expected = sorted((i, n, dropped, hashlib.sha256((text or "").encode()).hexdigest()) for i, text, n, dropped in brute(rows, 10))
    assert sorted(map(tuple, lines_without_repeats(spark, sf001).collect())) == expected
