from orderlens.llm.next_document import next_runs, with_next_text
from tests.llm.samples import documents


def test_sparse_runs_are_followed_by_the_next(spark):
    ids = [i * i * 1000 for i in range(300)]
    found = next_runs(spark.createDataFrame([(i,) for i in ids * 2], "run long").repartition(5))
    assert sorted(map(tuple, found.collect())) == list(zip(ids, ids[1:] + ids[:1]))


def test_every_document_meets_the_next(spark):
    rows = [(i * i * 7 - 50, f"text {i}") for i in range(200)] + [(6, None), (6, "b"), (None, "last"), (None, "at the very end")]
    ordered = sorted(((i is None, i, text or "") for i, text in rows), key=lambda row: (row[0], row[1] or 0, row[2]))
    expected = [(i, text, following) for (_, i, text), (*_, following) in zip(ordered, ordered[1:] + ordered[:1])]
    found = with_next_text(documents(spark, rows).repartition(7)).collect()
    assert sorted(map(tuple, found), key=repr) == sorted(expected, key=repr)


def test_one_document_and_none(spark):
    assert with_next_text(documents(spark, [(5, "alone")])).collect() == [(5, "alone", "alone")]
    assert with_next_text(documents(spark, [])).collect() == []
