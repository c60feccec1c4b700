"""Lines that repeat across documents, found by a sorted pass over line hashes.

Line hashes are spread by range over (hash, document) and sorted by document and position
within a task, so one pass sees the documents of a line in order and needs constant memory.
A very common line spans several ranges; the tasks count its documents apart, and the counts
of the lines at the edges of ranges are summed. What comes back is a compressed bitmap of the
lines to keep for each document that loses any, never text.

Rows with equal doc_id and text count as one document; a null doc_id is an id of its own.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.llm.frames import checkpointed, lower_ascii, narrow, positional

#: The lowest id stands for null, so that joins on ids are plain.
NO_ID = -(2**63)


def document_key(doc_id: Column, text: Column) -> list[Column]:
    """What makes a document: its id, and a hash of its text in case that ids repeat."""
    return [F.coalesce(doc_id.cast("long"), F.lit(NO_ID)).alias("id"), F.xxhash64(text).alias("version")]


def line_hashes(docs: DataFrame, min_chars: int = 1) -> DataFrame:
    """A row for each line that has at least min_chars once stripped and lower-cased."""
    key = lower_ascii(F.btrim(F.col("line"), F.lit(" \t\n\x0b\x0c\r")))
    return (
        narrow(docs, "doc_id", "text").where(F.col("text").isNotNull())
        .select(*document_key(F.col("doc_id"), F.col("text")), F.posexplode(F.split("text", "\n")).alias("position", "line"))
        .select(key.alias("key"), "id", "version", "position").where(F.length("key") >= min_chars)
        .select(F.xxhash64("key").alias("hash"), F.xxhash64(F.lit(1), "key").alias("more"), "id", "version", "position")
    )


def _groups(rows: np.ndarray, before: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Where each line key begins, and in how many documents it is. before: the row just before these."""
    new_key = np.concatenate([[True], (rows[1:, :2] != rows[:-1, :2]).any(axis=1)])
    new_document = np.concatenate([[before is None or (rows[0, :4] != before[:4]).any()],
                                   (rows[1:, :4] != rows[:-1, :4]).any(axis=1)])
    begin = np.flatnonzero(new_key)
    return begin, np.add.reduceat(new_document.astype(np.int64), begin)


def _rows(batch: pa.RecordBatch) -> np.ndarray:
    return np.stack([column.to_numpy().astype(np.int64) for column in batch.columns], axis=1)


def _edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The first line of a task's first and last key, and in how many documents of the task each is."""
    edges: list[list[int]] = []
    before = None
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = _rows(batch)
        begin, documents = _groups(rows, before)
        for group in sorted({0, len(begin) - 1}):
            line = rows[begin[group]].tolist()
            if edges and edges[-1][:2] == line[:2]:
                edges[-1][5] += int(documents[group])
            else:
                edges = [*edges[:1], [*line, int(documents[group])]]
        before = rows[-1]
    names = ("hash", "more", "id", "version", "position", "documents")
    yield pa.RecordBatch.from_pydict({name: pa.array([edge[i] for edge in edges], pa.int64())
                                      for i, name in enumerate(names)})


def repeated_lines(docs: DataFrame, min_documents: int, keep_first: bool = False, min_chars: int = 1) -> DataFrame:
    """Lines (id, version, position) whose key is in at least min_documents documents.

    keep_first leaves out the first occurrence of each such key, by document id and position.
    """
    ranged = line_hashes(docs, min_chars).repartitionByRange("hash", "more", "id", "version")
    # Both passes below must see the same ranges.
    lines = checkpointed(ranged.sortWithinPartitions("hash", "more", "id", "version", "position"))
    edges: dict[tuple[int, int], list] = {}
    # At most two rows for each partition.
    for row in lines.mapInArrow(_edges, "hash long, more long, id long, version long, position long, documents long").collect():
        edges.setdefault((row.hash, row.more), []).append((row[2:5], row.documents))
    #: Keys that lie in several ranges: their first line and all their documents.
    spread = {key: (min(line for line, _ in parts), sum(n for _, n in parts))
              for key, parts in edges.items() if len(parts) > 1}

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Holds back a batch's last key only while it is in too few documents."""
        held, repeated_key = np.empty((0, 5), np.int64), None
        for batch in batches:
            rows = np.concatenate([held, _rows(batch)])
            if not len(rows):
                continue
            begin, documents = _groups(rows)
            repeated = documents >= min_documents
            dropped_first = np.full(len(begin), keep_first)
            for group in {0, len(begin) - 1}:
                key = tuple(rows[begin[group], :2].tolist())
                if key in spread:
                    first, n = spread[key]
                    repeated[group] = n >= min_documents
                    dropped_first[group] &= tuple(rows[begin[group], 2:].tolist()) == tuple(first)
                elif key == repeated_key:
                    repeated[group], dropped_first[group] = True, False
            held = rows[:0] if repeated[-1] else rows[begin[-1]:].copy()
            repeated_key = tuple(rows[-1, :2].tolist()) if repeated[-1] else None
            drop = np.repeat(repeated, np.diff([*begin, len(rows)]))
            drop[begin[dropped_first]] = False
            found = rows[drop, 2:]
            yield pa.RecordBatch.from_pydict({"id": found[:, 0], "version": found[:, 1],
                                              "position": found[:, 2].astype(np.int32)})

    return lines.mapInArrow(stream, "id long, version long, position int")


def keep_bitmaps(dropped: DataFrame) -> DataFrame:
    """(id, version, n_dropped, keep): a compressed bitmap of the lines that stay.

    Lines after the bitmap's end stay. Documents without a row keep everything.
    """

    @F.arrow_udf("binary")
    def packed(lists: pa.Array) -> pa.Array:
        bitmaps = []
        for row in range(len(lists)):
            positions = lists[row].values.to_numpy()
            keep = np.ones(positions.max() // 8 * 8 + 8, bool)
            keep[positions] = False
            bitmaps.append(zlib.compress(np.packbits(keep).tobytes()))
        return pa.array(bitmaps, pa.binary())

    return (
        dropped.groupBy("id", "version").agg(F.collect_set("position").alias("positions"))
        .select("id", "version", F.size("positions").cast("long").alias("n_dropped"), packed("positions").alias("keep"))
    )


@F.arrow_udf(T.StringType())
def kept_lines(texts: pa.Array, bitmaps: pa.Array) -> pa.Array:
    """The text without the lines whose bit is 0."""
    kept = []
    for text, bitmap in zip(texts, bitmaps):
        text, bitmap = text.as_py(), bitmap.as_py()
        if text is not None and bitmap is not None:
            lines = text.split("\n")
            bits = np.unpackbits(np.frombuffer(zlib.decompress(bitmap), np.uint8))
            lost = set(np.flatnonzero(bits == 0).tolist())
            text = "\n".join(line for i, line in enumerate(lines) if i not in lost)
        kept.append(text)
    return pa.array(kept, pa.string())


def drop_repeated_lines(docs: DataFrame, min_documents: int = 10, keep_first: bool = False,
                        min_chars: int = 1) -> DataFrame:
    """The documents with all their columns, without lines found in min_documents documents or more.

    Adds n_lines (before) and n_dropped as the last columns. Null texts stay null and count as
    one empty line; empty lines always stay.
    """
    bitmaps = keep_bitmaps(repeated_lines(docs, min_documents, keep_first, min_chars))
    inner, column = positional(docs)
    text = column["text"]
    joined = inner.select("*", *document_key(column["doc_id"], text)).join(bitmaps, ["id", "version"], "left")
    at = docs.columns.index("text")
    kept = [kept_lines(text, F.col("keep")) if i == at else F.col(name) for i, name in enumerate(inner.columns)]
    n_lines = F.coalesce(F.size(F.split(text, "\n")), F.lit(1)).cast("long")
    return joined.select(*kept, n_lines, F.coalesce("n_dropped", F.lit(0).cast("long"))).toDF(
        *docs.columns, "n_lines", "n_dropped")
