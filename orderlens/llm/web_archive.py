"""Web archives (WARC): pages written as linked records, and records joined into captures again.

Every page becomes a request, a response and a metadata record, which name each other in
WARC-Concurrent-To. A page whose payload another page has too is a revisit, which refers to that
page's response in place of the payload. Spark's text files hold the records: the blank lines
that end a record end a line of text, and gzip keeps each file in one piece when it is read.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.llm.frames import SLICE_BYTES, narrow

LINE = "\r\n"
#: Ends a record's header, and a whole record.
GAP = LINE * 2

#: Payloads of fewer bytes are written in full every time.
MIN_REVISIT_BYTES = 1000

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = "headers map<string,string>, http string, block binary"


def _header_value(text: Column) -> Column:
    """The text without line ends, which would begin another header."""
    return F.replace(F.replace(text, F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))


def _record_id(kind: str, *parts: Column) -> Column:
    """An id that follows from what the record is about, so that a repeated task writes the same one."""
    digest = F.md5(F.concat_ws(":", F.lit(kind), *(F.coalesce(part.cast("string"), F.lit("")) for part in parts)))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(digest, "(.{8})(.{4})(.{4})(.{4})(.{12})", "$1-$2-$3-$4-$5"), F.lit(">"))


def _record(kind: Column | str, content: str, block: Column, **fields: Column) -> Column:
    """A whole record but for the gap that ends it; fields that are null are left out."""
    named = {"WARC-Type": F.lit(kind) if isinstance(kind, str) else kind, **{name.replace("_", "-"): value for name, value in fields.items()},
             "Content-Type": F.lit(content), "Content-Length": F.octet_length(block).cast("string")}
    lines = [F.concat(F.lit(f"{name}: "), value) for name, value in named.items()]
    return F.concat(F.concat_ws(LINE, F.lit("WARC/1.1"), *lines), F.lit(GAP), block)


def with_originals(pages: DataFrame, min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """pages (page_id, url, html) with digest and original, the largest page_id with an equal payload.

    original is null where a page is that one, has no page_id, or has fewer than min_bytes.
    Only ids and digests are grouped, so a payload that very many pages share moves no text.
    """
    pages = pages.withColumn("html", F.coalesce("html", F.lit(""))).withColumn("digest", F.sha1(F.col("html").cast("binary")))
    large = pages.where((F.octet_length("html") >= min_bytes) & F.col("page_id").isNotNull()).select("page_id", "digest")
    shared = large.groupBy("digest").agg(F.max("page_id").alias("original"), F.min("page_id").alias("least")).where("least < original")
    revisits = large.join(shared, "digest").where("page_id < original").select("page_id", "digest", "original").distinct()
    return pages.join(revisits, ["page_id", "digest"], "left")


def write_archive(pages: DataFrame, folder: str, written_at: datetime | None = None, min_bytes: int = MIN_REVISIT_BYTES) -> None:
    """Writes pages (page_id, url, html) to gzip files in a new folder.

    Null html is an empty payload. Pages that share page_id and html get a record each.
    """
    time = F.lit((written_at or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ"))
    found = with_originals(narrow(pages, "page_id", "url", "html"), min_bytes)
    same = Window.partitionBy("page_id", "digest").orderBy("url")
    found = found.withColumn("copy", F.row_number().over(same))
    key = F.col("page_id"), F.col("digest"), F.col("copy")
    capture, request = _record_id("response", *key), _record_id("request", *key)
    url, is_revisit = _header_value(F.col("url")), F.col("original").isNotNull()
    host, path = (F.regexp_extract(url, r"^[^:/?#]*://([^/?#]*)([^#]*)", part) for part in (1, 2))
    asked = F.concat(F.lit("GET "), F.when(F.startswith(path, F.lit("/")), path).otherwise(F.concat(F.lit("/"), path)),
                     F.lit(f" HTTP/1.1{LINE}Host: "), host, F.lit(GAP))
    answered = F.concat(F.lit(f"HTTP/1.1 200 OK{LINE}Content-Type: text/html; charset=utf-8{LINE}Content-Length: "),
                        F.octet_length("html").cast("string"), F.lit(GAP), F.when(is_revisit, "").otherwise(F.col("html")))
    common = {"WARC_Date": time, "WARC_Target_URI": url}
    records = F.array(
        _record("request", "application/http; msgtype=request", F.coalesce(asked, F.lit(f"GET / HTTP/1.1{GAP}")),
                WARC_Record_ID=request, WARC_Concurrent_To=capture, **common),
        _record(F.when(is_revisit, "revisit").otherwise("response"), "application/http; msgtype=response", answered,
                WARC_Record_ID=capture, WARC_Payload_Digest=F.concat(F.lit("sha1:"), F.col("digest")),
                WARC_Profile=F.when(is_revisit, PROFILE),
                WARC_Refers_To=F.when(is_revisit, _record_id("response", F.col("original"), F.col("digest"), F.lit(1))), **common),
        _record("metadata", "application/warc-fields", F.coalesce(F.concat(F.lit("page-id: "), F.col("page_id").cast("string"), F.lit(LINE)), F.lit("")),
                WARC_Record_ID=_record_id("metadata", *key), WARC_Concurrent_To=capture, **common),
    )
    found.select(F.explode(records).alias("value")).write.text(folder, compression="gzip", lineSep=GAP)


class Reader:
    """Cuts the bytes of one file into records by their stated lengths."""

    def __init__(self) -> None:
        self.data, self.headers, self.length = bytearray(), None, 0

    def read(self, piece: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
        """Takes what stood before the next gap and gives out the records that are complete now."""
        seen = max(len(self.data) - len(GAP), 0)
        self.data += piece + GAP.encode()
        while True:
            if self.headers is None:
                end = self.data.find(GAP.encode(), seen)
                if end < 0:
                    return
                lines = self.data[:end].decode(errors="replace").strip().split(LINE)
                self.headers = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines[1:])}
                stated = self.headers.get("content-length", "")
                self.length = int(stated) if stated.isdecimal() else 0
                del self.data[: end + len(GAP)]
            if len(self.data) < self.length + len(GAP):
                return
            yield self.headers, bytes(self.data[: self.length])
            # Line ends between records are stripped from the next header.
            del self.data[: self.length + len(GAP)]
            self.headers, seen = None, 0


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the gzip archives in a folder: headers (lower-case names), http, block.

    For HTTP messages, http is the message's own header and block its payload. Each file is
    read in one task, piece by piece. A record cut off at the end of its file is left out.
    """
    lines = spark.read.text(folder, lineSep=GAP).select(F.col("_metadata.file_path").alias("file"), F.col("value").cast("binary"))
    schema = pa.schema([("headers", pa.map_(pa.string(), pa.string())), ("http", pa.string()), ("block", pa.binary())])

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, reader, kept, size = None, Reader(), [], 0
        for batch in batches:
            for name, piece in zip(batch.column(0).to_pylist(), batch.column(1)):
                if name != file:
                    file, reader = name, Reader()
                for headers, block in reader.read(piece.as_py()):
                    http = None
                    if headers.get("content-type", "").startswith("application/http"):
                        head, _, block = block.partition(GAP.encode())
                        http = head.decode(errors="replace")
                    kept.append((list(headers.items()), http, block))
                    size += len(block) + 500
                    if size > SLICE_BYTES:
                        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*kept), schema)], schema=schema)
                        kept, size = [], 0
        if kept:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*kept), schema)], schema=schema)

    return lines.mapInArrow(records, RECORDS)


def captures(records: DataFrame) -> DataFrame:
    """One row per response or revisit, joined with what was recorded with it.

    Columns: record_id, record_type, url, date, request (its HTTP header), metadata (its fields),
    refers_to (a record_id), http, payload, payload_bytes, payload_digest. A request or metadata record belongs to the
    capture that its WARC-Concurrent-To names, or that names it. Of several requests the first by text
    counts; of equal metadata names the last value by text. Other kinds of records are left out.
    """
    header = lambda name: F.col("headers")[name]
    kind, concurrent = header("warc-type"), header("warc-concurrent-to")
    found = records.where(kind.isin("response", "revisit")).select(
        header("warc-record-id").alias("record_id"), kind.alias("record_type"), header("warc-target-uri").alias("url"),
        header("warc-date").alias("date"), header("warc-refers-to").alias("refers_to"), concurrent.alias("names"), "http",
        F.col("block").alias("payload"), F.octet_length("block").cast("long").alias("payload_bytes"), F.sha1("block").alias("payload_digest"))
    others = records.where(kind.isin("request", "metadata")).select(
        header("warc-record-id").alias("own_id"), concurrent.alias("names"), F.when(kind == "request", F.col("http")).alias("request"),
        F.when(kind == "metadata", F.col("block").cast("string")).alias("fields"))
    naming = found.where("names is not null").groupBy(F.col("names").alias("own_id")).agg(F.min("record_id").alias("named_by"))
    joined = others.join(naming, "own_id", "left").select(F.coalesce("named_by", "names").alias("record_id"), "request", "fields") \
        .groupBy("record_id").agg(F.min("request").alias("request"), F.array_join(F.sort_array(F.collect_list("fields")), "").alias("fields"))
    pairs = F.transform(F.filter(F.split("fields", LINE), lambda line: F.contains(line, F.lit(":"))), lambda line: F.struct(
        F.lower(F.trim(F.substring_index(line, ":", 1))).alias("name"), F.trim(F.regexp_replace(line, "^[^:]*:", "")).alias("value")))
    last = F.aggregate(pairs, F.expr("cast(map() as map<string,string>)"), lambda fields, pair: F.map_concat(
        F.map_filter(fields, lambda name, _: name != pair["name"]), F.create_map(pair["name"], pair["value"])))
    return found.join(joined, "record_id", "left").select(
        "record_id", "record_type", "url", "date", "request", last.alias("metadata"), "refers_to", "http", "payload", "payload_bytes",
        "payload_digest")


def with_referred(found: DataFrame) -> DataFrame:
    """Captures with referred: record_id, metadata, payload_bytes and payload_digest of the response that a revisit refers to."""
    wanted = found.where("refers_to is not null").select(F.col("refers_to").alias("record_id")).distinct()
    responses = found.where(F.col("record_type") == "response").join(wanted, "record_id", "left_semi").select(
        F.col("record_id").alias("refers_to"), F.struct("record_id", "metadata", "payload_bytes", "payload_digest").alias("referred"))
    return found.join(responses, "refers_to", "left")
