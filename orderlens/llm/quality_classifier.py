"""A quality classifier: boosted trees over histograms of document statistics.

The statistics are counts of byte classes, words and lines, taken straight from a column's
bytes. Trees are fitted on a bounded sample of labelled documents and stored as flat arrays,
which score a whole batch at once, level by level.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.llm.frames import narrow, positional, slices, sums_by_run

#: Labelled documents to fit on, at most. Taken by hash, so the sample doesn't favour any id.
MAX_TRAINING_ROWS = 20_000

#: Byte classes that are counted, each as a share of the text.
CLASSES = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "lower": b"abcdefghijklmnopqrstuvwxyz",
    "digit": b"0123456789",
    "space": b" \t\v\f\r",
    "line": b"\n",
    "stop": b".,;:?'\"()-",
    "shout": b"!",
    "symbol": b"#*$%&|<>@^~=+_\\/{}[]",
    "high": bytes(range(128, 256)),
}
N_FEATURES = len(CLASSES) + 6


def statistics(texts: pa.Array) -> np.ndarray:
    """A row of N_FEATURES numbers for each text (null: as empty)."""
    parts = [np.zeros((0, N_FEATURES))]
    for part in slices(texts):
        offsets = np.frombuffer(part.buffers()[1], np.int64)[part.offset : part.offset + len(part) + 1]
        data = part.buffers()[2]
        text = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data else np.zeros(0, np.uint8)
        starts = offsets - offsets[0]
        length = np.diff(starts).astype(np.float64)
        counts = []
        for members in CLASSES.values():
            member = np.zeros(256, np.int64)
            member[list(members)] = 1
            counts.append(sums_by_run(member[text], starts).astype(np.float64))
        white = np.isin(text, list(b" \t\n\v\f\r"))
        first, last = np.zeros((2, len(text)), bool)
        first[1:], last[:-1] = white[:-1], white[1:]
        first[starts[:-1][length > 0]] = last[starts[1:][length > 0] - 1] = True
        at = np.flatnonzero(first & ~white)
        word_length = np.flatnonzero(last & ~white) - at + 1
        word_starts = np.searchsorted(at, starts)
        words = np.diff(word_starts).astype(np.float64)
        # Two bytes and the length tell most words apart well enough to measure variety.
        wide = np.append(text, 0).astype(np.int64)
        kind = (wide[at] * 256 + wide[at + 1] * (word_length > 1)) * 256 + np.minimum(word_length, 255)
        owner = np.repeat(np.arange(len(part)), np.diff(word_starts))
        distinct = np.bincount(np.unique(owner * 2**24 + kind) // 2**24, minlength=len(part))
        squares = sums_by_run(word_length.astype(np.int64) ** 2, word_starts).astype(np.float64)
        size, n = np.maximum(length, 1), np.maximum(words, 1)
        parts.append(np.column_stack([
            *(count / size for count in counts), np.log1p(length), np.log1p(words), length / n,
            np.sqrt(squares / n), distinct / n, counts[4] / n,
        ]))
    return np.concatenate(parts)


@dataclass(frozen=True)
class Trees:
    """Complete binary trees as arrays: node i has the children 2i + 1 and 2i + 2."""

    feature: np.ndarray  # trees x inner nodes
    threshold: np.ndarray
    value: np.ndarray  # trees x leaves
    base: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of statistics."""
        total = np.full(len(rows), self.base)
        every = np.arange(len(rows))
        inner = self.feature.shape[1]
        for feature, threshold, value in zip(self.feature, self.threshold, self.value):
            node = np.zeros(len(rows), np.int64)
            while len(node) and node[0] < inner:
                node = 2 * node + 1 + (rows[every, feature[node]] > threshold[node])
            total += value[node - inner]
        return 1 / (1 + np.exp(-total))


def fit_trees(rows: np.ndarray, labels: np.ndarray, n_trees: int = 60, depth: int = 4, bins: int = 64,
              rate: float = 0.15, penalty: float = 1.0) -> Trees:
    """Gradient boosting on log loss; splits are chosen from histograms of gradients.

    Without rows there are no trees, and every text scores 0.5.
    """
    if not len(rows):
        return Trees(np.zeros((0, 2**depth - 1), np.int64), np.zeros((0, 2**depth - 1)), np.zeros((0, 2**depth)), 0.0)
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in rows.T]
    binned = np.column_stack([np.searchsorted(edge, column) for edge, column in zip(edges, rows.T)])
    share = np.clip(labels.mean(), 0.001, 0.999)
    base = float(np.log(share / (1 - share)))
    total = np.full(len(rows), base)
    inner, n_features = 2**depth - 1, rows.shape[1]
    trees = []
    for _ in range(n_trees):
        chance = 1 / (1 + np.exp(-total))
        gradient, weight = labels - chance, chance * (1 - chance)
        feature, threshold = np.zeros(inner, np.int64), np.full(inner, np.inf)
        node = np.zeros(len(rows), np.int64)
        for level in range(depth):
            first, width = 2**level - 1, 2**level
            sums = np.zeros((2, n_features, width * bins))
            for f in range(n_features):
                at = (node - first) * bins + binned[:, f]
                sums[0, f] = np.bincount(at, gradient, width * bins)
                sums[1, f] = np.bincount(at, weight, width * bins)
            left = sums.reshape(2, n_features, width, bins).cumsum(axis=3)
            whole = left[..., -1:]
            gain = (left[0] ** 2 / (left[1] + penalty) + (whole[0] - left[0]) ** 2 / (whole[1] - left[1] + penalty)
                    - whole[0] ** 2 / (whole[1] + penalty))
            for f in range(n_features):
                gain[f, :, len(edges[f]):] = 0
            best = gain.transpose(1, 0, 2).reshape(width, -1).argmax(axis=1)
            for i, (f, cut) in enumerate(zip(best // bins, best % bins)):
                if gain[f, i, cut] > 1e-6:
                    feature[first + i], threshold[first + i] = f, edges[f][cut]
            node = 2 * node + 1 + (rows[np.arange(len(rows)), feature[node]] > threshold[node])
        leaf = node - inner
        value = rate * np.bincount(leaf, gradient, inner + 1) / (np.bincount(leaf, weight, inner + 1) + penalty)
        total += value[leaf]
        trees.append((feature, threshold, value))
    return Trees(*(np.array(part) for part in zip(*trees)), base)


@F.arrow_udf(T.ArrayType(T.DoubleType()))
def statistics_of(texts: pa.Array) -> pa.Array:
    rows = statistics(texts)
    return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * N_FEATURES, pa.int32()), pa.array(rows.ravel()))


def fit_classifier(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS, **settings) -> Trees:
    """Trees fitted on documents with a label.

    docs: doc_id, text. labels: doc_id, label (0 or 1; null is left out). Uses every labelled
    document up to about max_rows, then a sample of that size by hash.
    """
    labels = narrow(labels, "doc_id", "label").where(F.col("label").isNotNull()).dropDuplicates(["doc_id"])
    n = labels.count()
    sample = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(2**32)) < int(2**32 * min(1.0, max_rows / max(n, 1))))
    found = narrow(docs, "doc_id", "text").join(sample, "doc_id").select("doc_id", statistics_of("text").alias("row"), "label")
    rows = sorted(found.collect())  # max_rows short rows at most, about
    return fit_trees(np.array([row["row"] for row in rows]).reshape(-1, N_FEATURES), np.array([float(row["label"]) for row in rows]), **settings)


def quality_score(text: Column, trees: Trees) -> Column:
    """The probability that the whole text is of good quality; null texts score as empty ones."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(trees.score(statistics(texts)))

    return score(text)


def keep_good(docs: DataFrame, trees: Trees, min_score: float = 0.3) -> DataFrame:
    """The documents, with all their columns, that score min_score or more."""
    inner, column = positional(docs)
    return inner.where(quality_score(column["text"], trees) >= min_score).toDF(*docs.columns)
