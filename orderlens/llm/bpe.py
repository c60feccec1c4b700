"""Byte-pair encoding of whole texts and decoding back, with a table of distinct words.

A text is cut into words by the tokenizer's own pattern. Each distinct word is encoded once
in a task, its ids go into a table, and the ids of a text come from that table by the
position of its words. Decoding looks up each id's bytes in the table of pieces. No row
leaves its partition, so neither direction shuffles.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from orderlens.llm.frames import narrow, positional, slices, starts_of

#: Scripts whose letters and digits are the same in every Unicode version in use. Other texts
#: are cut by the tokenizer itself, which is slower.
STABLE = regex.compile(
    "[\u0000-ԯ֐-׿ؠ-ۿऀ-ॿ฀-๿Ḁ-⁯₠-⯿"
    "　-ㄯ㐀-䶵一-鿕가-힣ﬀ-ﬆ＀-￯\U0001f300-\U0001f64f]+"
)

#: Kinds of characters that words are made of. UNSTABLE ones are outside of STABLE.
OTHER, LETTER, DIGIT, SPACE, UNSTABLE = range(5)
#: What follows the apostrophe in endings that are words of their own.
ENDINGS = ("s", "t", "re", "ve", "m", "ll", "d")

#: Distinct words that a Python worker remembers at most; it then starts a new table.
TABLE_WORDS = 100_000

#: Texts that are encoded or decoded at once.
SLICE_ROWS = 200


@lru_cache(maxsize=1)
def kinds_of_characters() -> np.ndarray:
    """The kind of every code point."""
    kinds = np.full(0x110000, UNSTABLE, np.uint8)
    every = "".join(map(chr, range(len(kinds))))
    for run in STABLE.finditer(every):
        kinds[run.start() : run.end()] = OTHER
    for pattern, kind in ((r"\p{L}+", LETTER), (r"\p{N}+", DIGIT), (r"\s+", SPACE)):
        for run in regex.finditer(pattern, every):
            part = kinds[run.start() : run.end()]
            part[part != UNSTABLE] = kind
    return kinds


def word_starts(characters: np.ndarray, kinds: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Marks the characters that begin a word of byte-level BPE; first marks those that begin a text.

    A word is a run of one kind, with the single space before it if there is one. Longer white
    space is a word without its last character. An apostrophe that begins a word takes an ending.
    """
    n = len(characters)
    space = kinds == SPACE
    changes = np.ones(n, bool)
    changes[1:] = kinds[1:] != kinds[:-1]
    starts = changes.copy()
    starts[1:] &= space[1:] | (characters[:-1] != ord(" "))
    starts[:-1] |= space[:-1] & ~space[1:] & ~first[1:]
    starts |= first

    quotes = np.flatnonzero(starts & (characters == ord("'")))
    padded, begins = np.append(characters, np.zeros(2, characters.dtype)), np.append(first, [True, True])
    for ending in ENDINGS:
        found = quotes
        for i, letter in enumerate(ending, 1):
            found = found[(padded[found + i] == ord(letter)) & ~begins[found + i]]
        starts[found + 1] = False
        after = found + len(ending) + 1
        starts[after[after < n]] = True
    return starts


class WordTable:
    """Ids of the distinct words met so far."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.added = regex.compile("(" + "|".join(map(regex.escape, sorted(added, key=len, reverse=True))) + ")")
        self.has_added = bool(added)
        self.special = frozenset(added)
        self.forget()

    def forget(self) -> None:
        self.codes: dict[str, int] = {}
        self.ids = pa.array([], pa.list_(pa.int32()))

    def cut(self, text: str) -> list[str]:
        """The words of one text by the tokenizer's own rules, special tokens included."""
        parts = self.added.split(text) if self.has_added else [text]
        return list(chain.from_iterable(
            [part] if part in self.special else [part[start:end] for _, (start, end) in self.tokenizer.pre_tokenizer.pre_tokenize_str(part)]
            for part in parts))

    def words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """The words of all texts in order, and how many each text has."""
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = texts.buffers()[2].slice(offsets[0], offsets[-1] - offsets[0]) if offsets[-1] > offsets[0] else pa.py_buffer(b"")
        joined = str(data, "utf-8")
        characters = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        kinds = kinds_of_characters()[characters]
        if (kinds == UNSTABLE).any() or (self.has_added and self.added.search(joined)):
            if len(texts) > 1:
                halves = [self.words(half) for half in (texts.slice(0, len(texts) // 2), texts.slice(len(texts) // 2))]
                return pa.concat_arrays([words for words, _ in halves]), np.concatenate([counts for _, counts in halves])
            found = self.cut(joined)
            return pa.array(found, pa.large_string()), np.array([len(found)])

        place = np.flatnonzero((np.frombuffer(data, np.uint8) & 0xC0) != 0x80)
        bounds = offsets - offsets[0]
        first = np.zeros(len(characters), bool)
        first[np.searchsorted(place, bounds[:-1][np.diff(bounds) > 0])] = True
        starts = np.append(place[word_starts(characters, kinds, first)], len(data))
        words = pa.Array.from_buffers(pa.large_string(), len(starts) - 1, [None, pa.py_buffer(starts.astype(np.int64)), data])
        return words, np.diff(np.searchsorted(starts, bounds))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Ids of every text, given as large strings without nulls."""
        if len(self.codes) > TABLE_WORDS:
            self.forget()
        found, counts = self.words(texts)
        words = found.dictionary_encode()
        distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        if new := [word for word in distinct if word not in self.codes]:
            encodings = self.tokenizer.encode_batch_fast(new, add_special_tokens=False)
            self.codes.update(zip(new, range(len(self.codes), len(self.codes) + len(new))))
            self.ids = pa.concat_arrays([self.ids, pa.array([encoding.ids for encoding in encodings], self.ids.type)])
        places = np.fromiter(map(self.codes.__getitem__, distinct), np.int64, len(distinct))
        ids = self.ids.take(pa.array(places[words.indices.to_numpy()]))
        return pa.ListArray.from_arrays(ids.offsets.take(pa.array(starts_of(counts))), ids.values)


@lru_cache(maxsize=1)
def word_table(definition: str) -> WordTable:
    """The table that a Python worker keeps from batch to batch."""
    return WordTable(definition)


@lru_cache(maxsize=1)
def piece_table(definition: str) -> pa.Array:
    """Bytes of every id; ids that the vocabulary leaves out have none."""
    # Byte-level vocabularies write each byte as one printable character.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in printable]
    byte_of = {chr(byte): byte for byte in printable} | {chr(256 + i): byte for i, byte in enumerate(others)}
    described = json.loads(definition)
    pieces = {i: bytes(byte_of[c] for c in piece) for piece, i in described["model"]["vocab"].items()
              if all(c in byte_of for c in piece)}
    pieces |= {token["id"]: token["content"].encode() for token in described["added_tokens"]}
    return pa.array([pieces.get(i, b"") for i in range(max(pieces) + 1)], pa.large_binary())


def with_token_ids(table: DataFrame, tokenizer_file: str) -> DataFrame:
    """The table with an array ids in place of its column text, null text without ids.

    Tasks pass rows on a few hundred kilobytes at a time, so long texts never wait for a whole batch.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    inner, column = positional(table)
    others = [field for field in inner.schema if field.name != inner.select(column["text"]).columns[0]]
    schema = T.StructType([*others, T.StructField("ids", T.ArrayType(T.IntegerType()))])

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_ROWS):
                rows = batch.slice(start, SLICE_ROWS)
                done = 0
                for part in slices(rows.column(len(others))):
                    ids = word_table(definition).encode(part.cast(pa.large_string()))
                    passed = rows.slice(done, len(part))
                    yield pa.RecordBatch.from_arrays([*passed.columns[:-1], ids], names=schema.names)
                    done += len(part)

    names = [name for name, field in zip(table.columns, inner.schema) if field in others]
    return inner.select(*(field.name for field in others), column["text"]).mapInArrow(encoded, schema).toDF(*names, "ids")


def _joined(pieces: pa.Array, lists: pa.ListArray) -> pa.Array:
    """The pieces of each list's ids as one text."""
    offsets = lists.offsets.to_numpy()
    found = pieces.take(lists.values.slice(offsets[0], offsets[-1] - offsets[0]))
    ends = np.frombuffer(found.buffers()[1], np.int64)[offsets - offsets[0]] if len(found) else np.zeros(len(offsets), np.int64)
    missing = pa.array(lists.is_null().to_numpy(zero_copy_only=False))
    texts = pa.Array.from_buffers(pa.large_binary(), len(lists), [None, pa.py_buffer(ends), found.buffers()[2] or pa.py_buffer(b"")])
    try:
        texts = texts.cast(pa.string())
    except pa.ArrowInvalid:  # ids that end within a character
        texts = pa.array([text.decode(errors="replace") for text in texts.to_pylist()], pa.string())
    return pc.if_else(missing, pa.scalar(None, pa.string()), texts)


def text_of(ids: Column, tokenizer_file: str) -> Column:
    """The text that the ids stand for, special tokens included (null: null)."""
    definition = Path(tokenizer_file).read_text(encoding="utf-8")

    @F.arrow_udf("string")
    def decode(lists: pa.Array) -> pa.Array:
        pieces = piece_table(definition)
        texts = [_joined(pieces, lists.slice(start, SLICE_ROWS)) for start in range(0, len(lists), SLICE_ROWS)]
        return pa.chunked_array(texts, pa.string()).combine_chunks()

    return decode(ids)


def encode_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """One row (doc_id, ids) per document, repeated rows included. Null text has no ids."""
    return with_token_ids(narrow(docs, "doc_id", "text"), tokenizer_file)


def decode_documents(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """encode_documents undone: (doc_id, ids, text)."""
    return narrow(encoded, "doc_id", "ids").withColumn("text", text_of(F.col("ids"), tokenizer_file))
