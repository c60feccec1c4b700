"""Near duplicates by SuperMinHash, banding, exact verification and union-find.

Two documents are linked if their sets of five-word shingles have a Jaccard similarity of the
threshold or more; linked documents form components. The steps:

1. Each document gets a SuperMinHash signature. Documents with equal sets become one.
2. Bands of the signature are buckets. Documents that share one are candidates.
3. A document whose shingles are mostly its own can't be linked and drops out. This bound is
   exact, and it keeps large groups of loosely similar documents from being compared in pairs.
4. In every bucket, all are compared with the member that has the fewest shingles of its own.
   Confirmed links form components.
5. Members of a bucket that are still outside its main component are compared with all others
   in it. They meet in blocks of bounded size, which yield links but never pairs.

A pair at the threshold misses every bucket with a chance of 3e-7; links are confirmed on
the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.llm.frames import checkpointed, coded_words, mixed, narrow, positional, slices, starts_of, sums_by_run

SHINGLE_WORDS = 5
BANDS, BAND_ROWS = 40, 4
SLOTS = BANDS * BAND_ROWS
#: Shingles on either side of a block of documents that are compared with each other, about.
BLOCK_SHINGLES = 500_000
#: The percentage of the union that the intersection must reach.
THRESHOLD = 75


def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct shingles of every text, sorted, and shingles per text.

    Shorter texts are one shingle; texts without words have none. A-Z count as a-z.
    """
    distinct, codes, counts = coded_words(texts, lower=True)
    of_word = np.fromiter((xxhash.xxh64_intdigest(word) for word in distinct.to_pylist()), np.uint64, len(distinct))
    words = of_word[codes] if len(codes) else np.zeros(0, np.uint64)
    starts = starts_of(counts)
    width = np.minimum(counts, SHINGLE_WORDS)
    n_windows = np.where(counts > 0, counts - width + 1, 0)
    owner = np.repeat(np.arange(len(texts)), n_windows)
    first = np.arange(len(owner)) - np.repeat(starts_of(n_windows)[:-1], n_windows) + starts[:-1][owner]
    hashes = mixed(width[owner].astype(np.uint64), 1)
    for i in range(SHINGLE_WORDS):
        inside = width[owner] > i
        hashes[inside] = mixed(hashes[inside] ^ words[first[inside] + i], 2)
    order = np.argsort(hashes, kind="stable")
    order = order[np.argsort(owner[order], kind="stable")]
    owner, hashes = owner[order], hashes[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (hashes[1:] != hashes[:-1])
    return hashes[new], np.bincount(owner[new], minlength=len(texts))


def super_min_hash(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """A signature of SLOTS values for each set: per slot, the least rank that an element draws.

    Every element deals its ranks 0, 1, ... to the slots by a random permutation of its own. All
    elements deal one rank at a time; a set is finished once no later rank can lower a slot.
    """
    owner = np.repeat(np.arange(len(counts)), counts)
    lowest = np.full(len(counts) * SLOTS, np.inf)
    deal = np.tile(np.arange(SLOTS, dtype=np.uint8), (len(hashes), 1))
    row = np.arange(len(hashes))
    for rank in range(SLOTS):
        draw = mixed(hashes, 3 + rank)
        at = rank + ((draw >> np.uint64(40)) * np.uint64(SLOTS - rank) >> np.uint64(24)).astype(np.int64)
        slot = deal[row, at]
        deal[row, at] = deal[row, rank]
        np.minimum.at(lowest, owner * SLOTS + slot, rank + (draw & np.uint64(2**40 - 1)).astype(np.float64) / 2**40)
        highest = lowest.reshape(-1, SLOTS).max(axis=1)
        going = (highest > rank + 1)[owner]
        if not going.any():
            break
        if not going.all():
            hashes, owner, row = hashes[going], owner[going], row[going]
    return lowest.reshape(-1, SLOTS)


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, at = batch.column(0), 0
        for part in slices(batch.column(1)):
            hashes, counts = shingles(part)
            lowest = super_min_hash(hashes, counts).view(np.uint64).reshape(-1, BANDS, BAND_ROWS)
            bands = np.broadcast_to(mixed(np.arange(BANDS, dtype=np.uint64), 4), lowest.shape[:2]).copy()
            for i in range(BAND_ROWS):
                bands = mixed(bands ^ lowest[:, :, i], 5)
            starts = starts_of(counts)
            yield pa.RecordBatch.from_arrays([
                ids.slice(at, len(part)), pa.array(counts.astype(np.int64)),
                pa.array(sums_by_run(mixed(hashes, 6), starts).view(np.int64)),
                pa.array(sums_by_run(mixed(hashes, 7), starts).view(np.int64)),
                pa.ListArray.from_arrays(pa.array(np.arange(len(part) + 1, dtype=np.int32) * BANDS), pa.array(bands.ravel().view(np.int64))),
            ], ["doc_id", "n_shingles", "set_a", "set_b", "bands"])
            at += len(part)


@F.arrow_udf(T.ArrayType(T.LongType()))
def shingle_set(texts: pa.Array) -> pa.Array:
    """The distinct shingles of every text, as hashes."""
    parts = []
    for part in slices(texts):
        hashes, counts = shingles(part)
        parts.append(pa.ListArray.from_arrays(pa.array(starts_of(counts).astype(np.int32)), pa.array(hashes.view(np.int64))))
    return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int64()))


def _forests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Union-find over the links of one task: every node with the smallest node of its tree."""
    parent: dict[int, int] = {}

    def root(node: int) -> int:
        while parent.setdefault(node, node) != node:
            parent[node] = node = parent[parent[node]]
        return node

    for links in batches:
        for a, b in zip(links["a"].to_pylist(), links["b"].to_pylist()):
            a, b = root(a), root(b)
            parent[max(a, b)] = min(a, b)
    nodes = list(parent)
    yield pa.record_batch([pa.array(nodes, pa.int64()), pa.array([root(node) for node in nodes], pa.int64())], ["a", "b"])


def components(links: DataFrame) -> DataFrame:
    """(node, component): for each node of the links (a, b), the smallest node it is connected with.

    Tasks contract their own links by union-find. A node that several tasks hold links their
    trees; this repeats until each node has one tree. The trees are written before they are read
    twice, so that the work behind the links runs once.
    """
    links = links.select(F.col("a").cast("long"), F.col("b").cast("long"))
    while True:
        trees = checkpointed(links.mapInArrow(_forests, "a long, b long"))
        lows = trees.groupBy("a").agg(F.min("b").alias("low"), F.max("b").alias("high"))
        lows = checkpointed(lows)
        up = lows.select(F.col("a").alias("low"), F.col("low").alias("lower"))
        jumped = lows.join(up, "low", "left").select("a", F.coalesce("lower", "low").alias("b"), "low", "high")
        if not jumped.where((F.col("low") != F.col("high")) | (F.col("b") != F.col("low"))).limit(1).count():
            return lows.select(F.col("a").alias("node"), F.col("low").alias("component"))
        joined = trees.join(lows.where("low != high").select("a", "low"), "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = jumped.select("a", "b").unionByName(joined.distinct())


def _may_link(a: str, b: str) -> Column:
    """Whether sizes and shared shingles allow the threshold."""
    common = F.least(f"{a}.shared", f"{b}.shared")
    return (100 + THRESHOLD) * common >= THRESHOLD * (F.col(f"{a}.n") + F.col(f"{b}.n"))


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose full shingle sets reach the threshold."""
    one = sets.select(F.col("node").alias("a"), F.col("shingles").alias("of_a"))
    other = sets.select(F.col("node").alias("b"), F.col("shingles").alias("of_b"))
    both = F.size(F.array_intersect("of_a", "of_b"))
    return pairs.join(one, "a").join(other, "b").where(
        100 * both >= THRESHOLD * (F.size("of_a") + F.size("of_b") - both)).select("a", "b")


def near_duplicate_links(docs: DataFrame, signed: DataFrame) -> DataFrame:
    """Links (a, b) that connect every component of different sets. signed: node, n, bands."""
    members = signed.select("node", "n", F.explode("bands").alias("bucket"))
    shared_buckets = members.groupBy("bucket").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high")
    crowded = checkpointed(members.join(shared_buckets.select("bucket"), "bucket", "left_semi"))
    texts = docs.join(crowded.select(F.col("node").alias("doc_id")).distinct(), "doc_id", "left_semi")
    sets = checkpointed(texts.select(F.col("doc_id").alias("node"), shingle_set("text").alias("shingles")))

    own = (
        sets.select("node", F.explode("shingles").alias("shingle"))
        .groupBy("shingle").agg(F.min("node").alias("node"), F.max("node").alias("other")).where("node = other")
        .groupBy("node").agg(F.count("*").alias("own"))
    )
    shared = F.col("n") - F.coalesce("own", F.lit(0))
    active = checkpointed(crowded.join(own, "node", "left").select("bucket", "node", "n", shared.alias("shared"))
                          .where(100 * F.col("shared") >= THRESHOLD * F.col("n")))

    plainest = active.groupBy("bucket").agg(F.min(F.struct((-F.col("shared") / F.col("n")).alias("rank"), "node", "n", "shared")).alias("c")) \
        .select("bucket", "c.node", "c.n", "c.shared")
    stars = active.alias("x").join(plainest.alias("y"), "bucket").where((F.col("x.node") != F.col("y.node")) & _may_link("x", "y"))
    links = checkpointed(_confirmed(stars.select(F.col("x.node").alias("a"), F.col("y.node").alias("b")).distinct(), sets))

    placed = checkpointed(active.join(components(links), "node", "left").withColumn("component", F.coalesce("component", "node")))
    return links.unionByName(_links_across(placed, sets))


def _links_across(placed: DataFrame, sets: DataFrame) -> DataFrame:
    """Links between members of a bucket in different components; one of several to the same component.

    placed: bucket, node, n, shared, component.
    """
    main = placed.groupBy("bucket").agg(
        F.min("component").alias("low"), F.max("component").alias("high"),
        F.min(F.struct((-F.col("shared") / F.col("n")).alias("rank"), "component")).getField("component").alias("main")).where("low < high")
    apart = checkpointed(placed.join(main.select("bucket", "main"), "bucket"))
    outside = apart.where("component != main").groupBy("node", "n", "component").agg(F.min("main").alias("home"))
    sizes = outside.groupBy("home").agg(F.ceil(F.sum("n") / BLOCK_SHINGLES).alias("blocks"))
    outside = checkpointed(outside.join(sizes, "home").withColumn("block", F.pmod(F.xxhash64("node"), "blocks")))

    met = apart.where("component != main").select("bucket", "node").join(outside.select("node", "home", "block"), "node")
    others = met.select("bucket", "home", "block").distinct().join(apart.select("bucket", "node", "n", "component"), "bucket") \
        .select("home", "block", "node", "n", "component").distinct()
    parts = others.groupBy("home", "block").agg(F.ceil(F.sum("n") / BLOCK_SHINGLES).alias("parts"))
    key = ["home", "block", "part"]
    ones = outside.select("home", "block", "node", "component").join(parts, ["home", "block"]) \
        .withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))).join(sets, "node")
    others = others.join(parts, ["home", "block"]).withColumn("part", F.pmod(F.xxhash64("node"), "parts")).join(sets, "node")
    # Aliases, since both sides hold columns of the same tables.
    columns = [F.col(name).alias(name) for name in (*key, "node", "component", "shingles")]
    return ones.select(*columns).groupBy(*key).cogroup(others.select(*columns).groupBy(*key)).applyInArrow(_block_links, "a long, b long")


def _block_links(ones: pa.Table, others: pa.Table) -> pa.Table:
    """Confirmed links from ones to others, by counting common shingles over an index of ones."""
    links: dict[tuple[int, int], int] = {}
    held = ones["shingles"].combine_chunks()
    sizes, flat = held.value_lengths().to_numpy(), held.flatten().to_numpy()
    order = np.argsort(flat, kind="stable")
    indexed, holder = flat[order], np.repeat(np.arange(len(ones)), sizes)[order]
    node, component = ones["node"].to_numpy(), ones["component"].to_numpy()
    for other, of, found in zip(others["node"].to_pylist(), others["component"].to_pylist(), others["shingles"]):
        shingles = found.values.to_numpy()
        first, last = np.searchsorted(indexed, shingles, "left"), np.searchsorted(indexed, shingles, "right")
        n = last - first
        at = np.repeat(first - np.concatenate([[0], np.cumsum(n)[:-1]]), n) + np.arange(n.sum())
        both = np.bincount(holder[at], minlength=len(ones))
        for i in np.flatnonzero((100 * both >= THRESHOLD * (sizes + len(shingles) - both)) & (component != of)):
            links.setdefault((int(node[i]), int(of)), int(other))
    return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array(list(links.values()), pa.int64())})


def near_duplicates(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every document, repeated rows included.

    component_id is the smallest doc_id that links reach, and kept marks the document that has
    it. Rows that share a doc_id count as one document. Texts without words link with nothing.
    Rows without a doc_id take the component of an equal set if there is one, else null.
    """
    docs = narrow(docs, "doc_id", "text").withColumn("doc_id", F.col("doc_id").cast("long"))
    signed = checkpointed(docs.mapInArrow(_signatures, "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>"))
    same = ["set_a", "set_b", "n_shingles"]
    sets = signed.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("node"), F.any_value("bands").alias("bands"))
    nodes = sets.where("node is not null").select("node", F.col("n_shingles").alias("n"), "bands")
    links = near_duplicate_links(docs, nodes)
    equal = signed.where("n_shingles > 0").select(*same, "doc_id").join(sets.select(*same, "node"), same) \
        .where("doc_id != node").select(F.col("doc_id").alias("a"), F.col("node").alias("b"))
    found = components(reduce(DataFrame.unionByName, [links, equal]))
    result = signed.select("doc_id", *same).join(sets.select(*same, "node"), same, "left") \
        .withColumn("node", F.coalesce("doc_id", "node")).join(found, "node", "left") \
        .select("doc_id", "n_shingles", F.coalesce("component", "node").alias("component_id"))
    return result.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document, with all its columns, of each group that near_duplicates finds.

    Of rows that share a doc_id, the first by text stays. Rows without a doc_id all stay.
    """
    kept = near_duplicates(docs).where("kept and doc_id is not null").select(F.col("doc_id").alias("kept_id")).distinct()
    inner, column = positional(docs)
    doc_id = column["doc_id"].cast("long")
    same = Window.partitionBy("kept_id").orderBy(column["text"])
    named = inner.join(kept, doc_id == F.col("kept_id")).withColumn("copy", F.row_number().over(same)).where("copy = 1")
    return named.select(*inner.columns).union(inner.where(doc_id.isNull())).toDF(*docs.columns)
