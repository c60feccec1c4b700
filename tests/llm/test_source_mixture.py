import re

import pytest

from orderlens.llm.queries import mixture_by_source
from orderlens.llm.source_mixture import cyclic_weights, mix_sources, source_targets, take_mix
from tests.llm.samples import documents, odd_rows, prose, results


def water_level(sizes, weights, most=3.0):
    """Targets by bisection on words per weight."""
    total, low, high = sum(sizes), 0.0, 1e12
    for _ in range(200):
        level = (low + high) / 2
        low, high = (level, high) if sum(min(level * w, most * s) for s, w in zip(sizes, weights)) < total else (low, level)
    return [min(high * w, most * s) for s, w in zip(sizes, weights)]


@pytest.mark.parametrize("sizes", [[100, 100, 100, 1], [5, 5000, 7, 0, 60, 60], [10], [0, 0]])
def test_targets_share_the_total(spark, sizes):
    weights = [5.0, 2.0, 1.0, 5.0, 2.0, 1.0][: len(sizes)]
    rows = spark.createDataFrame([(f"s{i}", s, w) for i, (s, w) in enumerate(zip(sizes, weights))], "source string, source_size long, weight double")
    found = [r.target for r in source_targets(rows).orderBy("source").collect()]
    assert found == pytest.approx(water_level(sizes, weights), abs=1e-6)


def test_weights_follow_code_points(spark):
    docs = documents(spark, [(1, "", "b"), (2, "", "Z"), (3, "", None), (4, "", "é"), (5, "", "a"), (6, "", "a")])
    assert [tuple(r) for r in cyclic_weights(docs).collect()] == [("Z", 5.0), ("a", 2.0), ("b", 1.0), ("é", 5.0), (None, 2.0)]


def check(found):
    by_source = {}
    for r in found:
        assert 0 <= r.copies * r.size <= 3 * r.size
        by_source.setdefault(r.source, []).append(r)
    for rows in by_source.values():
        assert sum(r.size for r in rows) == rows[0].source_size
        assert abs(sum(r.copies * r.size for r in rows) - rows[0].target) <= max(r.size for r in rows)


def test_each_source_comes_near_its_target(spark):
    rows = [(i, prose(i, 1 + i % 97), f"s{i % 3}" if i % 4 else None) for i in range(400)] + odd_rows()
    docs = documents(spark, rows)
    weights = cyclic_weights(docs)
    found = mix_sources(docs, weights)
    check(found.collect())
    assert found.count() == len(rows)
    assert results(found) == results(mix_sources(docs.repartition(5), weights))
    taken = take_mix(docs, weights)
    assert taken.columns == docs.columns
    assert taken.count() == found.agg({"copies": "sum"}).first()[0]


def test_expected_copies_are_kept(spark):
    docs = documents(spark, [(i, "word " * (1 + i % 3), "a" if i < 30 else "b") for i in range(60)])
    weights = spark.createDataFrame([("a", 3.0), ("b", 2.0)], "source string, weight double")
    runs = [mix_sources(docs, weights, seed=seed).where("source = 'a'").collect() for seed in range(12)]
    share = sum(r.copies for run in runs for r in run) / (12 * 30)
    assert share == pytest.approx(1.2, abs=0.05)


def test_stored_documents(spark, sf001):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    found = mixture_by_source(spark, sf001).collect()
    check(found)
    assert {r.doc_id: r.size for r in found} == {i: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in texts.items()}


def test_empty_table(spark):
    docs = documents(spark, [])
    assert take_mix(docs, cyclic_weights(docs)).collect() == []
