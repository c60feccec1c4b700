"""Secrets in texts: known forms, and strings too random to be words.

Known forms are found by pattern. Beyond them, long strings of key characters are scanned with
a sliding window, whose Shannon entropy is kept up to date by counts; each class of characters
has its own limit. Strings of known harmless forms are let through. Where a known form is part of
such a string, the rest on either side of it is scanned by itself.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from math import log2

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.frames import narrow

KINDS = ("assign", "access", "hex", "entropy")

#: Keywords with an assigned value; keys of a cloud service; long hexadecimal numbers.
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
MIN_VALUE = 6

#: Strings that the entropy scan looks at.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
WINDOW = 20
#: Bits per character that a window must reach, by class of characters.
LIMITS = ((re.compile(r"[0-9]+"), 99.0), (re.compile(r"[0-9A-Fa-f]+"), 3.0), (re.compile(r"[A-Za-z0-9]+"), 3.6),
          (re.compile(r"[A-Za-z0-9+/_=-]+"), 3.8))
#: Harmless forms: UUIDs, dates and times, and repeated strings.
ALLOWED = re.compile(r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}|[0-9]{4}-[0-9]{2}-[0-9]{2}[T_0-9-]*|(.{1,8})\2+")
#: Also harmless: numbers, words and camel-case names, alone or joined. Words must not be random letters.
JOINTS = re.compile(r"[-_/=+]+")
NUMBER = re.compile(r"[0-9]*")
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
WORD_LIMIT = 3.6
#: Each part of a camel-case name has a vowel and three letters, or is a common short word or abbreviation.
CAMEL = re.compile(r"[a-z]{0,22}(?:(?=[AEIOUY]|[A-Z][a-z]*[aeiouy])[A-Z][a-z]{2,22}"
                   r"|A[st]|By|D[bo]|I[dfnos]|My|No|O[fnr]|To|U[ip]|Css|Html|Https?|Sql|Xml"
                   r"|API|CSS|DB|HTML|HTTPS?|ID|IO|JSON|SQL|UI|URL|UUID|XML)+")

#: c * log2(c) for every count that a window can hold.
PART = [0.0, *(c * log2(c) for c in range(1, WINDOW + 1))]


def highest_entropy(text: str) -> float:
    """The highest Shannon entropy, in bits per character, of any WINDOW characters in a row."""
    counts: dict[str, int] = {}
    total = lowest = 0.0
    for i, c in enumerate(text):
        n = counts.get(c, 0)
        total += PART[n + 1] - PART[n]
        counts[c] = n + 1
        if i >= WINDOW:
            old = text[i - WINDOW]
            n = counts[old]
            total += PART[n - 1] - PART[n]
            counts[old] = n - 1
        if i == WINDOW - 1 or i >= WINDOW and total < lowest:
            lowest = total
    return log2(WINDOW) - lowest / WINDOW if len(text) >= WINDOW else 0.0


def harmless(text: str) -> bool:
    """Whether a string has a known harmless form, or is made of numbers, words and names."""
    return bool(ALLOWED.fullmatch(text)) or all(
        NUMBER.fullmatch(part) or CAMEL.fullmatch(part) or WORD.fullmatch(part) and highest_entropy(part) < WORD_LIMIT
        for part in JOINTS.split(text))


def outside(text: str, start: int, end: int, known: list[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """The parts of text[start:end] that no known span covers, without the character that joins them to it."""
    for known_start, known_end in known:
        if known_end <= start or end <= known_start:
            continue
        if start < known_start:
            yield start, known_start - bool(JOINTS.match(text, known_start - 1))
        start = known_end + bool(known_end < end and JOINTS.match(text, known_end))
    if start < end:
        yield start, end


def secrets_in(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) in code points, by start and then kind."""
    found = []
    if "=" in text or ":" in text:
        found = [("assign", *match.span()) for match in ASSIGN.finditer(text) if len(match[2]) >= MIN_VALUE]
    found += [("access", *match.span()) for match in ACCESS.finditer(text)]
    found += [("hex", *match.span()) for match in HEX.finditer(text)]
    known = sorted(span for _, *span in found)
    for match in CANDIDATE.finditer(text):
        for start, end in outside(text, *match.span(), known):
            part = text[start:end]
            if len(part) < WINDOW or harmless(part):
                continue
            limit = next(limit for members, limit in LIMITS if members.fullmatch(part))
            if highest_entropy(part) >= limit:
                found.append(("entropy", start, end))
    return sorted(found, key=lambda span: (span[1], KINDS.index(span[0])))


def secret_spans(text: Column) -> Column:
    """array<struct<kind, start, end>> of a whole text; null texts hold none."""

    @F.arrow_udf("array<struct<kind: string, start: bigint, end: bigint>>")
    def scan(texts: pa.Array) -> pa.Array:
        kind = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
        found = (secrets_in(text.as_py() or "") for text in texts)
        return pa.array([[{"kind": k, "start": s, "end": e} for k, s, e in spans] for spans in found], pa.list_(kind))

    return scan(text)


def scan_secrets(docs: DataFrame) -> DataFrame:
    """(doc_id, secrets) for every document, repeated rows included."""
    return narrow(docs, "doc_id", "text").select("doc_id", secret_spans(F.col("text")).alias("secrets"))
