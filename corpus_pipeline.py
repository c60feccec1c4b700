"""Turns a folder's documents into training tokens, in stages.

Each stage is (name, function of (spark, docs, tables)). Its result is written as Parquet and
read again as the documents of the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.bpe import with_token_ids
from orderlens.llm.frames import in_small_batches, narrow
from orderlens.llm.line_dedup import drop_repeated_lines
from orderlens.llm.near_dedup import drop_near_duplicates
from orderlens.llm.quality_classifier import keep_good
from orderlens.llm.queries import MIN_QUALITY, tokenizer_file, trained_classifier
from orderlens.llm.source_mixture import cyclic_weights, take_mix
from orderlens.sources.tables import job_dir, read_table


def good_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that the quality classifier doesn't reject."""
    in_small_batches(spark)
    return keep_good(docs, trained_classifier(docs, read_table(spark, tables, "labels")), MIN_QUALITY)


def first_lines(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Each line found in ten documents or more stays only where it is first."""
    in_small_batches(spark)
    kept = drop_repeated_lines(docs, keep_first=True).drop("n_lines", "n_dropped")
    return kept.withColumn("n_chars", F.length("text").cast("long"))


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near duplicates."""
    in_small_batches(spark)
    return drop_near_duplicates(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents repeated or left out so that the sources' words come near their targets."""
    in_small_batches(spark)
    return take_mix(docs, cyclic_weights(docs))


def training_tokens(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Token ids of every document."""
    in_small_batches(spark)
    encoded = with_token_ids(narrow(docs, "doc_id", "source", "lang", "text"), tokenizer_file())
    return encoded.withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("quality classifier", good_documents),
    ("line dedup", first_lines),
    ("near dedup", one_of_each_group),
    ("source mixture", mixed_sources),
    ("token encoding", training_tokens),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the documents in tables; each result stays in a new shared folder."""
    docs, folder = read_table(spark, tables, "documents"), job_dir(spark, "corpus")
    for i, (name, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{i}-{name.replace(' ', '-')}"
        stage(spark, docs, tables).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
