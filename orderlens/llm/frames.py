"""Helpers shared by the text operators: exact column access, word codes and hashing in tasks."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.sources.tables import shared_dir

#: What separates words: space, tab, line feed, vertical tab, form feed, carriage return.
WORD = r"[^\x20\x09-\x0D]+"

#: Rows that Spark passes to Python at once, see in_small_batches.
BATCH_SIZE = "2m"

#: Bytes of text that a task works on at once, so that its temporary arrays stay small.
SLICE_BYTES = 500_000


def positional(table: DataFrame) -> tuple[DataFrame, dict[str, Column]]:
    """The table with columns renamed by position, and its original names' columns.

    Names that repeat or differ only in case stay distinct this way; toDF(*table.columns)
    gives the original names back.
    """
    names = [f"c{i}" for i in range(len(table.columns))]
    found: dict[str, Column] = {}
    for original, name in zip(table.columns, names):
        found.setdefault(original, F.col(name))
    return table.toDF(*names), found


def narrow(table: DataFrame, *names: str) -> DataFrame:
    """Only the named columns, matched exactly."""
    inner, column = positional(table)
    return inner.select(*(column[name].alias(name) for name in names))


def in_small_batches(spark: SparkSession) -> None:
    """From now on the session passes rows to Python in batches of about BATCH_SIZE.

    Spark's own limit is 64 MB. Such a batch is held by the JVM and by a worker for every task,
    outside of the heap, and workers keep much of that memory afterwards.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_SIZE)


def lower_ascii(text: Column) -> Column:
    """A-Z lower-cased; every other character stays."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def slices(texts: pa.Array) -> Iterator[pa.Array]:
    """The texts as bytes (null: empty), in runs of about SLICE_BYTES; a longer text comes alone.

    After the last one, memory that Arrow keeps for later goes back to the system, since a
    worker may stay idle for long.
    """
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    start = 0
    while start < len(texts):
        end = int(np.searchsorted(offsets, offsets[start] + SLICE_BYTES, side="right")) - 1
        end = min(max(end, start + 1), len(texts))
        yield texts.slice(start, end - start)
        start = end
    pa.default_memory_pool().release_unused()


def coded_words(texts: pa.Array, lower: bool = False) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Distinct words of the texts, the code of each word in reading order, and words per text."""
    split = [text.lower().split() if lower else text.split() for text in texts.to_pylist()]
    words = pa.array(chain.from_iterable(split), pa.binary()).dictionary_encode()
    return words.dictionary, words.indices.to_numpy(), np.fromiter(map(len, split), np.int64, len(split))


def starts_of(counts: np.ndarray) -> np.ndarray:
    """Where each run of the given lengths starts, and the end of the last."""
    return np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)


def mixed(values: np.ndarray, seed: int) -> np.ndarray:
    """64-bit hash of 64-bit values (the finalizer of splitmix64)."""
    x = values + np.uint64(seed * 0x9E3779B97F4A7C15 % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def sums_by_run(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The sum of each run; 0 for an empty one. Unsigned sums wrap around."""
    total = np.concatenate([np.zeros(1, values.dtype), np.cumsum(values, dtype=values.dtype)])
    return total[starts[1:]] - total[starts[:-1]]


def checkpointed(table: DataFrame) -> DataFrame:
    """The table as written to the session's shared checkpoint folder, without its lineage."""
    shared_dir(table.sparkSession)
    return table.checkpoint()
