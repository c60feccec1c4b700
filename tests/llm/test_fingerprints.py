import numpy as np
import xxhash

from orderlens.llm.fingerprints import fingerprint_documents, lexicon, likeness
from tests.llm.samples import documents, odd_rows, prose


def test_lexicon_is_a_band_of_document_frequencies(spark):
    rows = [(i, f"Common common w{i % 10} own{i}") for i in range(100)] + [(200, None)]
    assert lexicon(documents(spark, rows), 0.05, 0.5).tolist() == sorted(xxhash.xxh64_intdigest(f"w{i}") for i in range(10))


def test_only_the_lexicon_is_collected(spark, monkeypatch):
    docs, collected = documents(spark, [(i, f"common w{i % 10} own{i}") for i in range(100)]), []
    collect = type(docs).collect
    monkeypatch.setattr(type(docs), "collect", lambda self: collected.append(collect(self)) or collected[-1])
    assert len(lexicon(docs, 0.05, 0.5)) == 10
    assert sum(map(len, collected)) <= 11


def test_equal_texts_and_edits(spark):
    rows = [(i, prose(i, 30 + i * 5)) for i in range(100)] + [(1000 + i, prose(i, 30 + i * 5)[: (30 + i * 5) * 4] + " changed") for i in range(100)]
    found = fingerprint_documents(documents(spark, rows + odd_rows()))
    prints = {r.doc_id: r.fingerprint for r in found.collect()}
    assert prints[6] == prints[7] and prints[1] == prints[2] == prints[3] == ""
    pairs = spark.createDataFrame([(prints[i], prints[1000 + i], prints[(i + 1) % 100]) for i in range(100)] + [("", "", prints[4])], "a string, b string, c string")
    near, far = np.array(pairs.select(likeness("a", "b"), likeness("a", "c")).collect()).T
    assert near[-1] == 1 and far[-1] == 0
    assert near[:-1].mean() > 0.3 > 0.25 > far[:-1].mean()
    assert ((near >= 0) & (near <= 1)).all()


def test_empty_table(spark):
    assert fingerprint_documents(documents(spark, [])).collect() == []
