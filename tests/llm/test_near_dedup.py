import random

import numpy as np
import pytest

from orderlens.llm.near_dedup import components, drop_near_duplicates, near_duplicates, super_min_hash
from tests.llm.samples import documents, odd_rows, prose


def shingle_set(text):
    words = [w for w in (text or "").encode().lower().split()]
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} if len(words) >= 5 else {tuple(words)} if words else set()


def brute(rows):
    """The smallest linked id of every id, by comparing all pairs."""
    ids = sorted({i for i, _ in rows})
    parent = {i: i for i in ids}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    sets = [(i, shingle_set(t)) for i, t in rows]
    for at, (i, a) in enumerate(sets):
        for j, b in sets[:at]:
            if a and b and 0.75 <= len(a) / len(b) <= 1 / 0.75 and 100 * len(a & b) >= 75 * len(a | b):
                parent[max(root(i), root(j))] = min(root(i), root(j))
    return sorted({(i, len(s), root(i)) for i, s in sets})


def edited(text, seed, n):
    rng = random.Random(seed)
    words = text.split()
    for _ in range(n):
        words[rng.randrange(len(words))] = f"edit{rng.random()}"
    return " ".join(words)


def check(spark, rows):
    found = near_duplicates(documents(spark, rows)).collect()
    assert len(found) == len(rows)
    assert sorted({(r.doc_id, r.n_shingles, r.component_id) for r in found}) == brute(rows)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_odd_rows(spark):
    check(spark, [row for row in odd_rows() if row[0] is not None])
    [lone] = near_duplicates(documents(spark, [(None, "a b c")])).collect()
    assert (lone.component_id, lone.kept) == (None, True)


def test_groups_of_loosely_similar_documents(spark):
    base = prose(1, 150)
    rows = [(i, edited(base, i, i % 9)) for i in range(250)] + [(500 + i, prose(i, 100)) for i in range(100)]
    check(spark, rows)


def test_links_at_the_threshold_and_short_texts(spark):
    words = [f"w{i}" for i in range(40)]
    rows = [(i, " ".join(words[: 15 + i])) for i in range(20)] + [(50, "A b"), (51, "a  B"), (52, "a b c"), (53, "")]
    check(spark, rows)


def test_stored_documents(spark, sf001):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()]
    check(spark, rows)


def test_empty_table_and_dropping(spark):
    assert near_duplicates(documents(spark, [])).collect() == []
    docs = documents(spark, [(3, prose(1, 90)), (2, prose(1, 90)), (4, None)])
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.select("doc_id").collect()) == [2, 4]


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(300)] + [(1000, 1001), (1001, 1001)], "a long, b long").repartition(8)
    assert sorted(map(tuple, components(links).collect())) == [(i, 0) for i in range(301)] + [(1000, 1000), (1001, 1000)]


@pytest.mark.parametrize("size", [3, 40, 400])
def test_signatures_estimate_similarity(size):
    rng = np.random.default_rng(size)
    errors = []
    for _ in range(60):
        elements = rng.integers(0, 2**63, 2 * size).astype(np.uint64)
        one, other = elements[: size + size // 3], elements[size // 3 :]
        a, b = super_min_hash(np.concatenate([one, other]), np.array([len(one), len(other)]))
        errors.append((a == b).mean() - len(np.intersect1d(one, other)) / (2 * size))
    assert abs(np.mean(errors)) < 0.02
