"""Document fingerprints by I-Match: hashes of the terms that a document shares with lexicons.

The lexicon holds the terms whose inverse document frequency lies within a band; terms outside
it are too common or too rare to tell documents apart. A fingerprint hashes the sorted distinct
lexicon terms of a document within many random subsets of the lexicon, so an edit changes only
the hashes of subsets that hold an edited term. Subsets come in rates, each half as dense as the
one before; a document uses the two rates at which its subsets hold about one term.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.llm.frames import coded_words, mixed, narrow, slices

#: The band: shares of all documents that hold a term. A document has few hundred distinct terms
#: on average, so that many divided by MIN_SHARE bounds the lexicon, whatever the corpus's size.
MIN_SHARE, MAX_SHARE = 1 / 1000, 1 / 4

SUBSETS = 32
DIGITS = 8


def _pairs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the distinct terms, and the sorted distinct (text, term) pairs as two arrays."""
    terms, codes, counts = coded_words(texts, lower=True)
    width = max(len(terms), 1)
    pairs = np.unique(np.repeat(np.arange(len(texts)), counts) * width + codes)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, terms.to_pylist()), np.uint64, len(terms))
    return hashes, pairs // width, pairs % width


def lexicon(docs: DataFrame, min_share: float = MIN_SHARE, max_share: float = MAX_SHARE) -> np.ndarray:
    """Sorted hashes of the terms that between min_share and max_share of all documents hold.

    Terms are counted and summed in tasks, as hashes to keep the shuffle small. Only those in the
    band are collected, and their number is bounded whatever the corpus's size.
    """
    texts = narrow(docs, "text")

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(0)):
                hashes, _, codes = _pairs(part)
                yield pa.record_batch({"term": hashes.view(np.int64), "documents": np.bincount(codes, minlength=len(hashes)).astype(np.int32)})

    n = texts.count()
    totals = texts.mapInArrow(counted, "term long, documents int").groupBy("term").agg(F.sum("documents").alias("documents"))
    within = totals.where(F.col("documents").between(max(2.0, n * min_share), max(2.0, n * max_share)))
    return np.sort(np.array([row.term for row in within.collect()], np.int64).view(np.uint64))


def _fingerprints(texts: pa.Array, terms_in_band: np.ndarray) -> list[str]:
    hashes, owner, codes = _pairs(texts)
    if not len(codes):
        return [""] * len(texts)
    listed = np.isin(hashes, terms_in_band)[codes]
    # Documents without a listed term use all their terms.
    listed |= np.bincount(owner, listed, len(texts))[owner] == 0
    owner, codes = owner[listed], codes[listed]
    used, codes = np.unique(codes, return_inverse=True)
    hashes = hashes[used]
    n_terms = np.bincount(owner, minlength=len(texts))
    rate = np.floor(np.log2(np.maximum(n_terms, 1))).astype(np.int64)
    of_term = rate[owner].astype(np.int8)
    words = np.zeros((2, SUBSETS, len(texts)), np.uint64)
    for subset in range(SUBSETS):
        # A term is in the subset of a rate if its draw is below 2^-rate.
        draw = mixed(hashes, subset + 1)
        depth = (63 - np.floor(np.log2(np.maximum(draw, np.uint64(1)).astype(np.float64)))).astype(np.int8)[codes]
        inside = np.flatnonzero(depth >= of_term)
        value = mixed(draw[codes[inside]], SUBSETS + 1)
        np.add.at(words[0, subset], owner[inside], value)
        sparser = depth[inside] > of_term[inside]
        np.add.at(words[1, subset], owner[inside[sparser]], value[sparser])
    words = words.transpose(2, 0, 1) >> np.uint64(64 - 4 * DIGITS)
    rows = words.reshape(len(texts), -1).tolist()
    return ["" if not n else f"{r:02d}" + "".join(f"{word:0{DIGITS}x}" for word in row) for n, r, row in zip(n_terms.tolist(), rate.tolist(), rows)]


def fingerprint(text: Column, terms_in_band: np.ndarray) -> Column:
    """The fingerprint of a whole text: its rate, then a hash per subset at that rate and the next.

    Equal texts have equal fingerprints; texts without words, and null, have an empty one.
    """

    @F.arrow_udf("string")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([found for part in slices(texts) for found in _fingerprints(part, terms_in_band)], pa.string())

    return of(text)


def _likeness(one: str | None, other: str | None) -> float:
    if not one or not other:
        return float(one == other)
    if one == other:
        return 1.0
    width = SUBSETS * DIGITS
    by_rate = [{int(f[:2]) + i: f[2 + i * width : 2 + (i + 1) * width] for i in (0, 1)} for f in (one, other)]
    same = filled = 0
    for rate in by_rate[0].keys() & by_rate[1].keys():
        for at in range(0, width, DIGITS):
            a, b = by_rate[0][rate][at : at + DIGITS], by_rate[1][rate][at : at + DIGITS]
            if a != "0" * DIGITS or b != "0" * DIGITS:
                filled += 1
                same += a == b
    return same / filled if filled else 0.0


@F.arrow_udf(T.DoubleType())
def likeness(ones: pa.Array, others: pa.Array) -> pa.Array:
    """The share of subsets with equal hashes, 0 to 1, of those in which either text has a term."""
    return pa.array(map(_likeness, ones.to_pylist(), others.to_pylist()), pa.float64())


def fingerprint_documents(docs: DataFrame, terms_in_band: np.ndarray | None = None) -> DataFrame:
    """(doc_id, fingerprint) for every document; the lexicon comes from docs unless given."""
    terms_in_band = lexicon(docs) if terms_in_band is None else terms_in_band
    return narrow(docs, "doc_id", "text").select("doc_id", fingerprint(F.col("text"), terms_in_band).alias("fingerprint"))
