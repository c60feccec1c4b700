"""Documents that pass from one text operator to the next, with repeated and odd rows among them."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import training_tokens
from orderlens.llm.bpe import with_token_ids
from orderlens.llm.near_dedup import drop_near_duplicates
from orderlens.llm.quality_classifier import fit_classifier, keep_good
from tests.llm.samples import documents, odd_rows, prose


def test_one_row_stays_of_each_group(spark):
    text = prose(1, 300)
    rows = [(4, text), (4, text), (9, text + " more"), (2, prose(2, 40)), (2, prose(2, 40)), (None, text), (None, prose(3, 40)), (6, None), (6, None)]
    docs = documents(spark, rows).repartition(3)
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((row[0] or 0, row[1]) for row in kept.collect() if row[0] != 6) == sorted([(4, text), (2, prose(2, 40)), (0, text), (0, prose(3, 40))])
    assert [row[1] for row in kept.collect() if row[0] == 6] == [None]


@pytest.mark.parametrize("rows", [[], [(1, "some text"), (2, None)]])
def test_without_labels_every_document_scores_alike(spark, rows):
    docs = documents(spark, rows)
    trees = fit_classifier(docs, spark.createDataFrame([], "doc_id long, label int"))
    assert keep_good(docs, trees, 0.5).count() == len(rows)
    assert keep_good(docs, trees, 0.51).count() == 0


def test_other_columns_stay_beside_the_ids(spark, tokenizer_file):
    docs = documents(spark, odd_rows()).repartition(2)
    encoded = with_token_ids(docs, tokenizer_file)
    assert encoded.columns == [name for name in docs.columns if name != "text"] + ["ids"]
    found = sorted((row[0] or 0, row[1], row[5], len(row[-1]) > 0) for row in encoded.collect())
    assert found == sorted((i or 0, "en", "OTHER", bool(text)) for i, text in odd_rows())


def test_stages_pass_small_batches_to_python(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows]), pa.array([batch.nbytes])], names=["rows", "size"])

    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(setting)
    texts = spark.range(0, 9000, 1, 1).select(F.repeat(F.lit("a"), 1000).alias("text"))
    try:
        training_tokens(spark, documents(spark, odd_rows()), "")
        found = texts.mapInArrow(sizes, "rows long, size long").collect()
    finally:
        spark.conf.set(setting, before)
    assert sum(row["rows"] for row in found) == 9000
    assert max(row["size"] for row in found) < 3_000_000
