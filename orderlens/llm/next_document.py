"""Every document beside the one that follows it by id, with one shuffle of the texts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.frames import checkpointed, narrow

#: Ids in a run of documents that one window orders.
RUN_IDS = 512


def next_runs(runs: DataFrame) -> DataFrame:
    """(run, next_run) for every distinct run; after the last comes the first.

    Runs are dealt out in ranges and ordered within them, so only one row per range is ordered in one task.
    """
    dealt = checkpointed(runs.select("run").distinct().repartitionByRange("run").withColumn("part", F.spark_partition_id()))
    in_order, every = Window.orderBy("part"), Window.orderBy("part").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    parts = dealt.groupBy("part").agg(F.min("run").alias("first")).select(
        "part", F.coalesce(F.lead("first").over(in_order), F.min("first").over(every)).alias("next_first"))
    following = F.lead("run").over(Window.partitionBy("part").orderBy("run"))
    return dealt.join(parts, "part").select("run", F.coalesce(following, "next_first").alias("next_run"))


def with_next_text(docs: DataFrame) -> DataFrame:
    """(doc_id, text, next_text) for every document, in order of doc_id, ties by text.

    Null texts are empty. Documents without a doc_id come last; after the last document comes
    the first, which may be the same. Documents are ordered within runs of ids, and a copy of the next run's first
    document stands at the end of each.
    """
    of_run = F.floor(F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1)) / RUN_IDS)
    runs = narrow(docs, "doc_id", "text").select(
        of_run.alias("run"), F.lit(False).alias("is_copy"), F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.coalesce("text", F.lit("")).alias("text"))
    firsts = runs.groupBy("run").agg(F.min(F.struct("unnamed", "doc_id", "text")).alias("first"))
    copies = next_runs(runs).join(firsts.withColumnRenamed("run", "next_run"), "next_run").select("run", F.lit(True).alias("is_copy"), "first.*")
    order = Window.partitionBy("run").orderBy("is_copy", "unnamed", "doc_id", "text")
    return runs.unionByName(copies).withColumn("next_text", F.lead("text").over(order)).where(~F.col("is_copy")).select("doc_id", "text", "next_text")
