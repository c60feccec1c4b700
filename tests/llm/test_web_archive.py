import gzip
import hashlib

import pytest

from orderlens.llm.web_archive import Reader, captures, read_records, with_referred, write_archive

PAGES = "page_id long, url string, html string, digest string, original long, copy int"
BIG = "x" * 1500


def pages(spark, rows):
    return spark.createDataFrame([(*row, "d", 1, 2) for row in rows], PAGES).repartition(4)


def read_back(spark, folder):
    found = with_referred(captures(read_records(spark, folder))).collect()
    page = lambda metadata: int(metadata.get("page-id", -1))
    return sorted((page(r.metadata), r.record_type, r.referred and page(r.referred.metadata),
                   r.referred.payload_digest if r.referred else r.payload_digest, bytes(r.payload).decode()) for r in found)


def sha1(text):
    return hashlib.sha1(text.encode()).hexdigest()


def test_round_trip(spark, scratch):
    # Made-up payloads that look like records, or hold the line ends that separate them.
    hostile = ["\r\n", "\r\n\r\n", "a\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n", "\r", "é😀" * 900, "", BIG + "\r\n"]
    rows = [(i, f"https://example.com/{i}?q=1#top", text) for i, text in enumerate(hostile)]
    rows += [(i, "http://example.org", BIG) for i in range(20, 60)] + [(70, None, None), (71, "x\r\nWARC-Type: metadata", "small"), (72, "u", "small")]
    write_archive(pages(spark, rows), f"{scratch}/warc")
    expected = []
    for i, _, text in rows:
        text = text or ""
        revisit = text == BIG and i != 59
        expected.append((i, "revisit" if revisit else "response", 59 if revisit else None, sha1(text), "" if revisit else text))
    assert read_back(spark, f"{scratch}/warc") == sorted(expected)


def test_repeated_and_missing_ids(spark, scratch):
    write_archive(pages(spark, [(1, "a", BIG), (5, "b", BIG), (5, "b", BIG), (None, "c", BIG), (5, "b", "other")]), f"{scratch}/warc")
    found = [row[:3] for row in read_back(spark, f"{scratch}/warc")]
    assert found == [(-1, "response", None), (1, "revisit", 5), *[(5, "response", None)] * 3]
    write_archive(pages(spark, []), f"{scratch}/empty")
    assert read_back(spark, f"{scratch}/empty") == []


def record(kind, own, block, **fields):
    lines = [f"WARC-Type: {kind}", f"WARC-Record-ID: {own}", *(f"{name.replace('_', '-')}: {value}" for name, value in fields.items())]
    return "\r\n".join(["WARC/1.0", *lines, f"Content-Length: {len(block)}", "", ""]).encode() + block + b"\r\n\r\n"


def test_archives_of_other_writers(spark, scratch):
    """Each record is a gzip member of its own, and the response names its request."""
    http = {"Content_Type": "application/http"}
    records = [
        record("warcinfo", "<i>", b"software: test\r\n"), record("request", "<q>", b"GET / HTTP/1.1\r\n\r\n", **http),
        record("response", "<r>", b"HTTP/1.1 200 OK\r\n\r\n\xff\x00\r\n\r\n\x80", WARC_Concurrent_To="<q>", **http),
        record("metadata", "<m>", b"fetchTimeMs: 12\r\nvia: x: y\r\n", WARC_Concurrent_To="<r>"),
        record("response", "<s>", b"HTTP/1.1 404 Not Found\r\n\r\n", **http), record("response", "<cut>", b"HTTP/1.1 200 OK\r\n\r\nlost", **http)[:-12]]
    with open(f"{scratch}/other.warc.gz", "wb") as file:
        file.write(b"".join(map(gzip.compress, records)))
    found = {r.record_id: r for r in captures(read_records(spark, scratch)).collect()}
    assert sorted(found) == ["<r>", "<s>"]
    assert (bytes(found["<r>"].payload), found["<r>"].request) == (b"\xff\x00\r\n\r\n\x80", "GET / HTTP/1.1")
    assert found["<r>"].metadata == {"fetchtimems": "12", "via": "x: y"}
    assert (found["<s>"].metadata, found["<s>"].payload_bytes) == (None, 0)


@pytest.mark.parametrize("size", [1, 7, 10_000])
def test_long_blocks_in_pieces(size):
    block = b"line\r\n\r\n" * size
    pieces = (record("resource", "<x>", block) * 2).split(b"\r\n\r\n")
    reader = Reader()
    assert [found for piece in pieces[:-1] for _, found in reader.read(piece)] == [block, block]
