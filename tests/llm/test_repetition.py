import re
from collections import Counter

import numpy as np
import pytest

from orderlens.llm.repetition import MIN_REPEAT, judge_repetition, longest_repeats
from tests.llm.samples import documents, odd_rows, prose


def longest_elsewhere(words):
    """By comparing all pairs of positions."""
    n = len(words)
    common = np.zeros((n + 1, n + 1), int)
    for i in range(n - 1, -1, -1):
        for j in range(n - 1, i, -1):
            common[i, j] = common[j, i] = common[i + 1, j + 1] + 1 if words[i] == words[j] else 0
    return common.max(axis=1)[:n].tolist()


@pytest.mark.parametrize("kinds", [1, 2, 5, 60])
def test_longest_repeats(kinds):
    rng = np.random.default_rng(kinds)
    counts = np.array([0, 1, 40, 7, 0, 90, 2])
    codes = rng.integers(0, kinds, counts.sum())
    expected = [x for start, n in zip(np.cumsum(counts) - counts, counts) for x in longest_elsewhere(codes[start:start + n].tolist())]
    assert longest_repeats(codes, counts).tolist() == expected


def union(spans):
    return len({i for start, length in spans for i in range(start, start + length)})


def brute(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    lines, seen = 0, set()
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            lines += line in seen
            seen.add(line)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), lines,
            union((i, 3) for i, w in enumerate(windows) if often[w] > 1))


def test_counts_of_odd_and_stored_documents(spark, sf001):
    stored = [(r.doc_id + 100, r.text) for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()]
    rows = odd_rows() + stored + [(50, "a b c a b c a b c\nx y\nx y\n x y"), (51, "# *| $%&<> #")]
    found = judge_repetition(documents(spark, rows)).collect()
    assert sorted((tuple(r)[:6] for r in found), key=repr) == sorted(((i, *brute(t)) for i, t in rows), key=repr)


def test_limits_on_repeats(spark):
    text = prose(1, 300)
    part = " ".join(text.split()[:40])
    rows = [(1, text), (2, text + text), (3, " ".join([text, part, "x", part])), (4, "short")]
    found = {r.doc_id: r for r in judge_repetition(documents(spark, rows)).collect()}
    assert {i: r.kept for i, r in found.items()} == {1: True, 2: False, 3: False, 4: False}
    assert found[2].longest_repeat == 300 and found[3].covered_words == 120 and MIN_REPEAT == 5
    assert judge_repetition(documents(spark, [])).collect() == []
