"""Mixing sources to target weights by dependent rounding.

Every document of a source gets the same expected number of copies. The whole part is taken
as it is; the fractions are rounded in pairs (the pivotal method): mass moves from one document
of a pair to the other, in a random direction that keeps both expectations, until one of them
holds 0 or 1 copies. Mass is counted in words, so a source's total stays on target. Pairs form
within small groups of a source; each group leaves one fraction at most, and the leftovers meet
in ever fewer groups, as a tree, until one is left and drawn.

Random numbers come from hashes of ids and a seed, so reruns agree whatever the partitioning.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.frames import WORD, checkpointed, narrow, positional

#: Documents in a group of the first level, about, and groups that meet in one on the next.
GROUP_ROWS = 10_000
FAN_IN = 1_000


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, max_copies: float = 3.0) -> DataFrame:
    """(source, source_size, target) from (source, source_size, weight).

    Targets share the total size by weight. A source stops at max_copies times its size, and
    what it can't take is shared by weight among the others, until none is above its limit.
    """
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    per_weight = 0.0
    while True:
        capped = F.col("weight") * per_weight >= F.col("source_size") * max_copies
        full, open_weight = sources.agg(
            F.sum(F.when(capped, F.col("source_size") * max_copies)), F.sum(F.when(~capped, F.col("weight")))).first()
        level = (total - (full or 0.0)) / open_weight if open_weight else per_weight
        if level <= per_weight:
            break
        per_weight = level
    target = F.least(F.col("weight") * per_weight, F.col("source_size") * max_copies)
    return sources.select("source", "source_size", target.cast("double").alias("target"))


def _settle(seed: int, last: bool):
    """Rounds the fractions of one group of a source; all but one become whole."""

    def settle(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["draw", "doc_id", "size"], ignore_index=True)
        part, size = group["part"].to_numpy().copy(), group["size"].to_numpy()
        random = np.random.default_rng([seed, abs(int(group["draw"].iloc[0]))]).random(len(group) + 1)
        held = -1
        for i in np.flatnonzero((part > 0) & (part < 1)):
            if held < 0:
                held = i
                continue
            # Words that can move from the held document to this one, and the other way.
            there = min(part[held] * size[held], (1 - part[i]) * size[i])
            back = min((1 - part[held]) * size[held], part[i] * size[i])
            moved = there if random[i] * (there + back) < back else -back
            new_held, new_i = part[held] - moved / size[held], part[i] + moved / size[i]
            part[held], part[i] = (0.0 if new_held < 1e-9 else 1.0 if new_held > 1 - 1e-9 else new_held,
                                   0.0 if new_i < 1e-9 else 1.0 if new_i > 1 - 1e-9 else new_i)
            if part[held] in (0.0, 1.0):
                held = i if 0 < part[i] < 1 else -1
        if last and held >= 0:
            part[held] = float(random[-1] < part[held])
        group["part"] = part
        return group

    return settle


def copies_for_targets(docs: DataFrame, targets: DataFrame, seed: int = 0) -> DataFrame:
    """(doc_id, size, source_size, target, copies) for (doc_id, source, size) and source_targets.

    Documents without words get no copies. A null source is a source of its own.
    """
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    wanted = (
        docs.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).drop("of")
        .withColumn("draw", F.xxhash64(F.lit(seed), "doc_id", "size"))
        .withColumn("whole", F.when(F.col("size") > 0, F.floor(ratio)).otherwise(0))
        .withColumn("part", F.when(F.col("size") > 0, ratio - F.floor(ratio)).otherwise(0.0))
    )
    columns = ["doc_id", "source", "size", "source_size", "target", "whole", "draw", "part"]
    rows = wanted.select(*columns)
    groups = max(1, math.ceil(docs.count() / GROUP_ROWS))
    settled = []
    while True:
        group = F.pmod(F.col("draw"), F.lit(groups)).alias("group")
        rows = checkpointed(rows.groupBy("source", group).applyInPandas(_settle(seed, groups == 1), rows.schema))
        if groups == 1:
            settled.append(rows)
            break
        is_open = (F.col("part") > 0) & (F.col("part") < 1)
        settled.append(rows.where(~is_open))
        rows = rows.where(is_open)
        groups = math.ceil(groups / FAN_IN)
    result = settled[0]
    for more in settled[1:]:
        result = result.unionByName(more)
    return result.select("doc_id", "source", "size", "source_size", "target",
                         (F.col("whole") + F.col("part")).cast("int").alias("copies"))


def mix_sources(docs: DataFrame, weights: DataFrame, max_copies: float = 3.0, seed: int = 0) -> DataFrame:
    """How many copies of each document the mix takes.

    docs: doc_id, source, text. weights: source, weight, one row per source; sources without a
    row are left out. Returns doc_id, source, size (words), source_size, target (words of the
    source in the mix) and copies, at most max_copies rounded up.
    """
    sized = checkpointed(narrow(docs, "doc_id", "source", "text").select("doc_id", "source", word_count(F.col("text")).alias("size")))
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    of = weights.select(F.col("source").alias("of"), "weight")
    weighed = checkpointed(sizes.join(of, F.col("source").eqNullSafe(F.col("of"))).select("source", "source_size", "weight"))
    return copies_for_targets(sized, source_targets(weighed, max_copies), seed)


def take_mix(docs: DataFrame, weights: DataFrame, max_copies: float = 3.0, seed: int = 0) -> DataFrame:
    """The documents, with all their columns, each as often as the mix takes it.

    Rows with equal doc_id, source and size share their copies out evenly.
    """
    key = ["doc_id", "source", "size"]
    taken = mix_sources(docs, weights, max_copies, seed).groupBy(*key).agg(F.sum("copies").alias("copies"), F.count("*").alias("rows"))
    taken = taken.toDF("of_id", "of_source", "of_size", "copies", "rows")
    inner, column = positional(docs)
    size = word_count(column["text"])
    joined = inner.withColumn("size", size).join(taken, column["doc_id"].eqNullSafe(F.col("of_id")) & column["source"].eqNullSafe(F.col("of_source"))
                        & (F.col("size") == F.col("of_size")))
    place = F.row_number().over(Window.partitionBy("of_id", "of_source", "of_size").orderBy(column["text"]))
    own = F.floor((F.col("copies") + F.col("rows") - place) / F.col("rows")).cast("int")
    return joined.withColumn("own", own).where("own > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("own")))) \
        .select(*inner.columns).toDF(*docs.columns)


def cyclic_weights(docs: DataFrame, cycle: tuple[float, ...] = (5.0, 2.0, 1.0)) -> DataFrame:
    """(source, weight): weights that repeat along the sources in code-point order, null last."""
    sources = narrow(docs, "source").distinct().orderBy(F.asc_nulls_last("source"))
    numbered = sources.rdd.zipWithIndex().map(lambda pair: (pair[0][0], cycle[pair[1] % len(cycle)]))
    return sources.sparkSession.createDataFrame(numbered, "source string, weight double")
