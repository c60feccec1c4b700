"""Quality rules on repetition within a text, from a suffix array over its words.

The suffixes of a text are sorted by doubling; neighbours' longest common prefixes give, for
every position, the longest run of words from there that the text holds elsewhere too. These
runs together cover every maximal repeated substring. The rules limit the share of words they
cover and the longest of them.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.llm.frames import coded_words, narrow, slices, starts_of, sums_by_run

#: Repeats shorter than this many words are ordinary phrases.
MIN_REPEAT = 5

SYMBOLS = re.compile(rb"[#*$%&|<>]")

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "covered_words", "longest_repeat")


def longest_repeats(codes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For each word, the longest run of words from there that starts elsewhere in its text too.

    codes: word codes of all texts in a row. counts: words per text.
    """
    n = len(codes)
    if not n:
        return np.zeros(0, np.int64)
    owner = np.repeat(np.arange(len(counts)), counts)
    end = np.repeat(starts_of(counts)[1:], counts)
    _, group, size = np.unique(owner * (int(codes.max()) + 1) + codes, return_inverse=True, return_counts=True)
    # The rank of a suffix by its first 2^level words: how many suffixes come before its equals.
    ranks = [starts_of(size)[group]]
    while (tied := np.flatnonzero(np.bincount(ranks[-1], minlength=n)[ranks[-1]] > 1)).size:
        rank, after = ranks[-1], tied + 2 ** (len(ranks) - 1)
        # A suffix that ends there comes before its equals.
        key = rank[tied] * (n + 1) + np.where(after < end[tied], rank[np.minimum(after, n - 1)] + 1, 0)
        order = np.argsort(key)
        key, before = key[order], rank[tied[order]]
        place = np.arange(len(tied))
        key_start = np.maximum.accumulate(np.where(np.diff(key, prepend=-1) != 0, place, 0))
        rank_start = np.maximum.accumulate(np.where(np.diff(before, prepend=-1) != 0, place, 0))
        finer = rank.copy()
        finer[tied[order]] = before + key_start - rank_start
        ranks.append(finer)
    suffixes = np.empty(n, np.int64)
    suffixes[ranks[-1]] = np.arange(n)
    left, right = suffixes[:-1].copy(), suffixes[1:].copy()
    common = np.zeros(n - 1, np.int64)
    for level in range(len(ranks) - 1, -1, -1):
        open_ = (left < n) & (right < n)
        same = np.zeros(n - 1, bool)
        same[open_] = ranks[level][left[open_]] == ranks[level][right[open_]]
        common[same] += 2**level
        left[same] += 2**level
        right[same] += 2**level
    longest = np.zeros(n, np.int64)
    longest[suffixes[1:]] = common
    longest[suffixes[:-1]] = np.maximum(longest[suffixes[:-1]], common)
    return longest


def covered(starts: np.ndarray, length: np.ndarray, n: int) -> np.ndarray:
    """Which of n words lie in a span; spans never leave the text that they start in."""
    change = np.zeros(n + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + length, -1)
    return np.cumsum(change[:-1]) > 0


def _counts(texts: pa.Array) -> np.ndarray:
    distinct, codes, n_words = coded_words(texts)
    starts = starts_of(n_words)
    chars = pc.utf8_length(distinct.cast(pa.string())).to_numpy().astype(np.int64)
    longest = longest_repeats(codes.astype(np.int64), n_words)
    windows, repeats = np.flatnonzero(longest >= 3), np.flatnonzero(longest >= MIN_REPEAT)
    in_window = covered(windows, np.full(len(windows), 3), len(codes))
    in_repeat = covered(repeats, longest[repeats], len(codes))
    symbols, dup_lines, longest_repeat = [], [], []
    for i, text in enumerate(texts.to_pylist()):
        symbols.append(len(SYMBOLS.findall(text)))
        lines = [line for line in text.split(b"\n") if line.strip()]
        dup_lines.append(len(lines) - len(set(lines)))
        longest_repeat.append(longest[starts[i]:starts[i + 1]].max(initial=0))
    return np.column_stack([n_words, sums_by_run(chars[codes] if len(codes) else np.zeros(0, np.int64), starts), symbols, dup_lines,
                            sums_by_run(in_window.astype(np.int64), starts), sums_by_run(in_repeat.astype(np.int64), starts),
                            longest_repeat]).astype(np.int64)


@F.arrow_udf(T.StructType([T.StructField(name, T.LongType()) for name in COUNTS]))
def repetition_counts(texts: pa.Array) -> pa.Array:
    """COUNTS of every text; null counts as empty."""
    rows = np.concatenate([np.zeros((0, len(COUNTS)), np.int64), *map(_counts, slices(texts))])
    return pa.StructArray.from_arrays([pa.array(column) for column in rows.T], names=list(COUNTS))


def judge_repetition(docs: DataFrame, max_covered: float = 0.3, max_repeat: int = 100, min_words: int = 50) -> DataFrame:
    """(doc_id, counts, base_failed, kept) for every document.

    base_failed: fewer than min_words words, or over half of them in repeated windows of three.
    kept: not base_failed, at most max_covered of the words in repeats of MIN_REPEAT words or
    more, and none of these longer than max_repeat words. Null texts have no words.
    """
    counted = narrow(docs, "doc_id", "text").select("doc_id", repetition_counts("text").alias("of")).select("doc_id", "of.*")
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    within = (F.col("covered_words") <= max_covered * F.col("n_words")) & (F.col("longest_repeat") <= max_repeat)
    return counted.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & within)
