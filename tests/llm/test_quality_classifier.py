import numpy as np
import pyarrow as pa

from orderlens.llm.quality_classifier import N_FEATURES, fit_classifier, fit_trees, keep_good, statistics
from orderlens.llm.queries import document_quality
from tests.llm.samples import documents, odd_rows, prose


def area(scores, labels):
    """Chance that a good document scores above a bad one."""
    good, bad = scores[labels == 1], scores[labels == 0]
    return ((good[:, None] > bad).mean() + (good[:, None] == bad).mean() / 2)


def test_trees_learn_an_interaction():
    rng = np.random.default_rng(0)
    rows = rng.random((4000, 5))
    labels = ((rows[:, 1] > 0.5) ^ (rows[:, 3] > 0.3)).astype(float)
    trees = fit_trees(rows[:3000], labels[:3000])
    one_by_one = np.array([trees.score(row[None])[0] for row in rows[3000:]])
    assert np.array_equal(trees.score(rows[3000:]), one_by_one)
    assert area(one_by_one, labels[3000:]) > 0.98


def test_statistics_don_t_depend_on_neighbours():
    texts = [row[1] for row in odd_rows()]
    together = statistics(pa.array(texts, pa.string()))
    assert together.shape == (len(texts), N_FEATURES) and np.isfinite(together).all()
    assert np.allclose(together, np.concatenate([statistics(pa.array([text], pa.string())) for text in texts]))
    assert np.array_equal(together[0], together[1])


def test_drops_documents_like_bad_ones(spark):
    rows = [(i, prose(i, 80) if i % 2 else prose(i, 80).upper().replace(" ", "!! ")) for i in range(300)]
    labels = spark.createDataFrame([(i, i % 2, 0) for i in range(250)] + [(7, None, 0), (9999, 1, 0)], "doc_id long, label int, toxic int")
    docs = documents(spark, rows + odd_rows())
    trees = fit_classifier(docs, labels)
    kept = keep_good(docs, trees)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.select("doc_id").collect() if r.doc_id and r.doc_id >= 250} == set(range(251, 300, 2))
    assert keep_good(documents(spark, []), trees).collect() == []


def test_held_out_documents(spark, sf001):
    found = document_quality(spark, sf001).join(spark.read.parquet(f"{sf001}/labels.parquet"), "doc_id").where("held_out").collect()
    scores, labels = np.array([r.score for r in found]), np.array([r.quality for r in found])
    assert area(scores, labels) > 0.95
    assert np.mean([r.predicted == r.quality for r in found]) > 0.93
