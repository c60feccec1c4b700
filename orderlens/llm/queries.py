"""Jobs that apply the text operators to a folder of tables: documents, labels, pages, embeddings.

Each takes (spark, tables) and returns one row per input row, with digests of long results.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.bpe import decode_documents, encode_documents
from orderlens.llm.centroid_clustering import cluster_vectors
from orderlens.llm.frames import checkpointed, narrow
from orderlens.llm.line_dedup import drop_repeated_lines
from orderlens.llm.near_dedup import near_duplicates
from orderlens.llm.quality_classifier import Trees, fit_classifier, quality_score
from orderlens.llm.repetition import judge_repetition
from orderlens.llm.secret_scan import KINDS, scan_secrets
from orderlens.llm.source_mixture import cyclic_weights, mix_sources
from orderlens.llm.url_filter import UNWANTED_WORDS, filter_urls, rule_table, site_rules, word_rules
from orderlens.llm.web_archive import captures, read_records, with_referred, write_archive
from orderlens.sources.tables import job_dir, read_table

#: Documents score as good from here on. Low, since a good document lost costs more than a bad one kept.
MIN_QUALITY = 0.3

SITES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(doc_id: Column) -> Column:
    """A fifth of all ids, which no classifier learns from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def trained_classifier(docs: DataFrame, labels: DataFrame) -> Trees:
    """The quality classifier, fitted on labelled documents that aren't held out."""
    known = narrow(labels, "doc_id", "quality").where(~held_out(F.col("doc_id"))).withColumnRenamed("quality", "label")
    return fit_classifier(docs, known)


def lines_without_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """Drops lines found in ten documents or more, everywhere; what stays comes as a digest."""
    kept = drop_repeated_lines(narrow(read_table(spark, tables, "documents"), "doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def mixture_by_source(spark: SparkSession, tables: str) -> DataFrame:
    """How many words the mix takes of each document, with sources weighing 5, 2 and 1 in turn."""
    docs = read_table(spark, tables, "documents")
    return mix_sources(docs, cyclic_weights(docs)).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Scores every document with a classifier that has not seen the held-out fifth."""
    docs = narrow(read_table(spark, tables, "documents"), "doc_id", "text")
    trees = trained_classifier(docs, read_table(spark, tables, "labels"))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), quality_score(F.col("text"), trees).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= MIN_QUALITY).cast("int"))


def judged_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Allows or blocks every page by site rules, then by unwanted words in its host."""
    rules = rule_table(spark, [*site_rules(SITES), *word_rules(UNWANTED_WORDS)])
    pages = filter_urls(narrow(read_table(spark, tables, "pages"), "page_id", "url"), rules)
    site = F.when(~F.startswith("rule", F.lit("*")), F.col("rule"))
    return pages.select("page_id", "host", "path", site.alias("rule"), "verdict")


def token_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Encodes every document and decodes it again; ids and texts come as digests."""
    encoded = encode_documents(read_table(spark, tables, "documents"), tokenizer_file())
    return decode_documents(encoded, tokenizer_file()).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))


def repetition_rules(spark: SparkSession, tables: str) -> DataFrame:
    """Judges every document by its length and by repetition within it."""
    return judge_repetition(read_table(spark, tables, "documents"))


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """The near-duplicate component of every document, and which one of each to keep."""
    return near_duplicates(read_table(spark, tables, "documents"))


def secret_findings(spark: SparkSession, tables: str) -> DataFrame:
    """Counts and places of secrets in every document."""
    scanned = scan_secrets(read_table(spark, tables, "documents"))
    place = lambda found: F.concat_ws(":", found["kind"], found["start"], found["end"])
    known = F.filter("secrets", lambda found: found["kind"] != "entropy")
    count = lambda kind: F.size(F.filter("secrets", lambda found: found["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return scanned.select("doc_id", *(count(kind) for kind in KINDS),
                          F.sha2(F.array_join(F.transform(known, place), ","), 256).alias("base_sha256"),
                          F.array_join(F.transform("secrets", place), ",").alias("spans"))


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Writes every page to a web archive and reads from it how each was stored."""
    folder = job_dir(spark, "web-archive")
    write_archive(read_table(spark, tables, "pages"), folder)
    # Written without payloads, since revisits and what they refer to are both looked up in it.
    found = with_referred(checkpointed(captures(read_records(spark, folder)).drop("payload", "http", "request")))
    whole = lambda name: F.coalesce(F.col(f"referred.{name}"), F.col(name)).alias(name)
    page = lambda metadata: F.col(metadata)["page-id"].cast("long")
    return found.select(page("metadata").alias("page_id"), whole("payload_bytes"), whole("payload_digest"), "record_type",
                        page("referred.metadata").alias("refers_to"))


def clustered_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The nearest of 40 centroids for every embedding; centroids come as digests."""
    found = cluster_vectors(read_table(spark, tables, "embeddings"))
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia",
                        F.sha2(F.array_join("centroid", ","), 256).alias("centroid_sha256"))
