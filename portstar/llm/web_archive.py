"""Web archives (WARC 1.1): writing pages as transactions and reading captures back.

Every capture is three records that name each other by record id: the request,
the response and a metadata record.  Pages with equal payloads share one
response; the others are ``revisit`` records that refer to it and hold no
payload of their own.

Writing is a Spark text write whose line separator is the blank lines between
records, so archives reach any file system that Spark reaches, and a lost task
leaves nothing behind.  Files hold a bounded number of records, since each is
read as a whole.

Reading parses each file by its content lengths, then joins the records of a
transaction through their ``WARC-Concurrent-To`` ids, in whatever file they lie,
and returns one nested row per capture.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from portstar.llm.text import text_or_empty

BLANK = "\r\n\r\n"
#: A capture is one line of the text write and three records; files stay near 20 MB.
CAPTURES_PER_FILE = 2_000
#: Payloads of fewer bytes are never shared.
MIN_SHARED_BYTES = 0
DATE = "1970-01-01T00:00:00Z"


def base32_sha1(data: Column) -> Column:
    """The SHA-1 digest of ``data`` in upper-case base 32, as archives write it."""
    digest = F.sha1(data)
    groups = [(1, 15, 12), (16, 15, 12), (31, 10, 8)]
    digits = F.concat(*[F.lpad(F.conv(F.substring(digest, a, n), 16, 32), width, "0") for a, n, width in groups])
    return F.translate(digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _header(value: Column) -> Column:
    """``value`` without the control characters and spaces that would end a header."""
    return F.regexp_replace(F.coalesce(value.cast("string"), F.lit("")), r"[\x00-\x20\x7F]", "%20")


def _record(kind: str | Column, record_id: Column, headers: list[tuple[str, Column | str]], block: Column) -> Column:
    lines = [("WARC-Type", kind), ("WARC-Record-ID", F.concat(F.lit("<"), record_id, F.lit(">"))), *headers]
    text = [
        F.when(F.length(value) > 0, F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))).otherwise("")
        for name, value in ((n, v if isinstance(v, Column) else F.lit(v)) for n, v in lines)
    ]
    length = F.octet_length(block).cast("string")
    return F.concat(F.lit("WARC/1.1\r\n"), *text, F.lit("Content-Length: "), length, F.lit(BLANK), block)


def write_archives(
    pages: DataFrame,
    path: str,
    page_id: str = "page_id",
    url: str = "url",
    html: str = "html",
    date: str = DATE,
    min_shared_bytes: int = MIN_SHARED_BYTES,
) -> None:
    """Write one capture per page into gzip-compressed archives under the new folder ``path``.

    Of pages with equal payloads (of at least ``min_shared_bytes``) the one with
    the smallest id holds the response.  NULL pages have an empty payload.  Rows
    that repeat an id with the same payload are one capture.
    """
    payload = text_or_empty(F.col(html))
    rows = pages.select(
        F.col(page_id).alias("page_id"),
        _header(F.col(url)).alias("url"),
        payload.alias("payload"),
        base32_sha1(payload.cast("binary")).alias("digest"),
    )
    first = rows.groupBy("digest").agg(F.min("page_id").alias("first_id"))
    joined = rows.join(first, "digest")

    def name(part: str, identifier: Column) -> Column:
        page = F.coalesce(identifier.cast("string"), F.lit("none"))
        return F.concat(F.lit("urn:capture:"), page, F.lit(":"), F.col("digest"), F.lit(f":{part}"))

    shared = (F.octet_length("payload") >= min_shared_bytes) & (F.col("page_id") != F.col("first_id"))
    shared = F.coalesce(shared, F.lit(False))
    own = name("response", F.col("page_id"))
    concurrent = F.concat(F.lit("<"), own, F.lit(">"))
    common = [("WARC-Date", date), ("WARC-Target-URI", F.col("url"))]
    request = _record(
        "request",
        name("request", F.col("page_id")),
        [*common, ("WARC-Concurrent-To", concurrent), ("Content-Type", "application/http; msgtype=request")],
        F.concat(F.lit("GET "), F.col("url"), F.lit(" HTTP/1.1" + BLANK)),
    )
    refers = F.concat(F.lit("<"), name("response", F.col("first_id")), F.lit(">"))
    status = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8" + BLANK))
    response = _record(
        F.when(shared, "revisit").otherwise("response"),
        own,
        [
            *common,
            ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
            ("WARC-Refers-To", F.when(shared, refers).otherwise("")),
            ("WARC-Profile", F.when(shared, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest").otherwise("")),
            ("Content-Type", "application/http; msgtype=response"),
        ],
        F.when(shared, status).otherwise(F.concat(status, F.col("payload"))),
    )
    metadata = _record(
        "metadata",
        name("metadata", F.col("page_id")),
        [*common, ("WARC-Concurrent-To", concurrent), ("Content-Type", "application/warc-fields")],
        F.concat(
            F.lit("pageId: "), F.coalesce(F.col("page_id").cast("string"), F.lit("")),
            F.lit("\r\npayloadBytes: "), F.octet_length("payload").cast("string"), F.lit("\r\n"),
        ),
    )
    (
        joined.select(F.concat_ws(BLANK, request, response, metadata).alias("value"))
        .write.option("lineSep", BLANK)
        .option("compression", "gzip")
        .option("maxRecordsPerFile", CAPTURES_PER_FILE)
        .text(path)
    )


def parse_records(data: bytes) -> Iterator[tuple[dict[str, str], memoryview]]:
    """Headers (names in lower case) and block of every record of an archive."""
    view, at = memoryview(data), 0
    while (at := data.find(b"WARC/", at)) >= 0:
        end = data.index(b"\r\n\r\n", at)
        lines = data[at:end].decode("utf-8", "replace").split("\r\n")[1:]
        headers = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
        length = int(headers["content-length"])
        yield headers, view[end + 4 : end + 4 + length]
        at = end + 4 + length


def _unpack(data: bytes) -> bytes:
    """Decompress an archive of one or many gzip members; others are returned as they are."""
    parts = []
    while data[:2] == b"\x1f\x8b":
        member = zlib.decompressobj(31)
        parts.append(member.decompress(data))
        data = member.unused_data
    return b"".join(parts) or data


RECORDS = pa.schema(
    [
        ("type", pa.string()),
        ("record_id", pa.string()),
        ("transaction", pa.string()),
        ("url", pa.string()),
        ("refers_to", pa.string()),
        ("digest", pa.string()),
        ("payload_bytes", pa.int64()),
        ("payload_sha1", pa.string()),
        ("fields", pa.string()),
        ("payload", pa.binary()),
    ]
)
RECORD_TYPE = (
    "type string, record_id string, transaction string, url string, refers_to string, digest string, "
    "payload_bytes bigint, payload_sha1 string, fields string, payload binary"
)


def _record_rows(with_payload: bool):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                rows = []
                for headers, block in parse_records(_unpack(content.as_py())):
                    kind, own = headers["warc-type"], headers["warc-record-id"]
                    payload = b""
                    if kind == "response":
                        whole = bytes(block)
                        payload = whole[whole.index(b"\r\n\r\n") + 4 :]
                    rows.append(
                        {
                            "type": kind,
                            "record_id": own,
                            "transaction": headers.get("warc-concurrent-to", own),
                            "url": headers.get("warc-target-uri"),
                            "refers_to": headers.get("warc-refers-to"),
                            "digest": headers.get("warc-payload-digest", "").removeprefix("sha1:") or None,
                            "payload_bytes": len(payload),
                            "payload_sha1": base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                            "fields": bytes(block).decode("utf-8", "replace") if kind == "metadata" else None,
                            "payload": payload if with_payload else None,
                        }
                    )
                yield pa.RecordBatch.from_pylist(rows, RECORDS)

    return read


def read_captures(spark: SparkSession, path: str, with_payload: bool = False) -> DataFrame:
    """One row per capture: ``transaction``, ``url`` and the structs ``request``, ``response`` and ``metadata``.

    ``response`` covers revisits too (its ``type`` tells them apart).  A missing
    record leaves a NULL struct; a response whose payload does not have the
    stated digest fails the job.  Payloads are only carried ``with_payload``.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("content")
    records = files.mapInArrow(_record_rows(with_payload), RECORD_TYPE)
    damaged = (F.col("type") == "response") & (F.col("digest") != F.col("payload_sha1"))
    checked = records.withColumn(
        "digest", F.when(damaged, F.raise_error(F.concat(F.lit("payload differs from its digest: "), "record_id"))).otherwise(F.col("digest"))
    )

    def part(kinds: tuple[str, ...], *columns: str) -> Column:
        return F.max(F.when(F.col("type").isin(*kinds), F.struct(*columns)))

    carried = ("payload",) if with_payload else ()
    return checked.groupBy("transaction").agg(
        F.max("url").alias("url"),
        part(("request",), "record_id").alias("request"),
        part(("response", "revisit"), "type", "record_id", "refers_to", "digest", "payload_bytes", *carried).alias("response"),
        part(("metadata",), "record_id", "fields").alias("metadata"),
    )
