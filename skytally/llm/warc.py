"""WARC archives written by Spark and read back as a table of payload chunks."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.llm.staging import record_batch, stored

#: Payloads below this size are always written in full.
SMALLEST_REVISIT = 100
_HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
_CHUNKS = (
    "record_id string, target_uri string, record_type string, refers_to string, chunk_no long, chunk_bytes binary, "
    "bytes_so_far long, sha256_so_far string, is_last boolean, payload_bytes long, payload_digest string"
)
_CHUNKS_ARROW = pa.schema(
    [("record_id", pa.string()), ("target_uri", pa.string()), ("record_type", pa.string()), ("refers_to", pa.string())]
    + [("chunk_no", pa.int64()), ("chunk_bytes", pa.binary()), ("bytes_so_far", pa.int64()), ("sha256_so_far", pa.string())]
    + [("is_last", pa.bool_()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string())]
)


def write_pages(pages: DataFrame, folder: str) -> None:
    """One gzipped WARC record per page; equal payloads are stored once.

    ``pages`` has ``page_id, url, html``; a null html is an empty payload, a null
    url an empty one.  Of records with equal payloads of at least 100 bytes the
    smallest ``page_id`` is the ``response``; the others are ``revisit`` records
    that name it.  A page without an id is always a ``response``.  An empty
    table gives an archive without records; other columns are ignored.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    rows = pages.select("page_id", "url", payload.alias("payload")).withColumns(
        {"n_bytes": F.octet_length("payload"), "digest": F.sha2("payload", 256)}
    )
    large = rows.where((F.col("n_bytes") >= SMALLEST_REVISIT) & F.col("page_id").isNotNull()).select("page_id", "digest")
    first = large.groupBy("digest").agg(F.min("page_id").alias("first_id"), F.max("page_id").alias("last_id")).where("first_id < last_id")
    revisits = stored(large.join(first, "digest").where("page_id > first_id").select("page_id", "first_id").distinct(), "revisits")
    rows = rows.join(revisits, "page_id", "left")

    again = F.col("first_id").isNotNull()
    text = lambda column: F.coalesce(F.col(column).cast("string"), F.lit(""))
    uri = F.regexp_replace(text("url"), r"[\x00-\x20]", "%20")
    header = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(again, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: <urn:page:"), text("page_id"),
        F.lit(">\r\nWARC-Target-URI: "), uri,
        F.lit("\r\nWARC-Date: "), F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'"),
        F.when(again, F.concat(F.lit("\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\nWARC-Refers-To: <urn:page:"), text("first_id"), F.lit(">"))).otherwise(""),
        F.lit("\r\nWARC-Payload-Digest: sha256:"), F.col("digest"),
        F.lit("\r\nX-Payload-Length: "), text("n_bytes"),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "),
        (F.lit(len(_HTTP)) + F.when(again, 0).otherwise(F.col("n_bytes"))).cast("string"),
        F.lit("\r\n\r\n" + _HTTP),
    )
    # The writer ends each row with a line feed, the last byte of a record's closing CR LF CR LF.
    body = F.when(again, F.lit(b"")).otherwise(F.col("payload"))
    record = F.concat(header.cast("binary"), body, F.lit(b"\r\n\r")).cast("string")
    rows.select(record.alias("value")).write.option("lineSep", "\n").option("compression", "gzip").text(folder)


def read_chunks(spark: SparkSession, folder: str, chunk_size: int = 1 << 20, with_data: bool = True) -> DataFrame:
    """The payloads of an archive as rows of ``record_id`` and ``chunk_no`` (from 0).

    Records are read line by line, so a task holds one chunk and one line, never
    a whole record.  Each row carries the count and SHA-256 of the payload up to
    its end; those of the row with ``is_last`` are the payload's own.  A payload
    that is empty or only referred to has one row without bytes.  A record whose
    bytes do not match the digest in its header, or that is cut off, fails.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        held = 0
        for row in _chunk_rows((line for batch in batches for line in batch.column(0).to_pylist()), chunk_size):
            held += len(row[5])
            rows.append(row if with_data else (*row[:5], None, *row[6:]))
            if held >= 8 << 20 or len(rows) == 10_000:
                yield record_batch(_CHUNKS_ARROW, list(zip(*rows)))
                rows, held = [], 0
        if rows:
            yield record_batch(_CHUNKS_ARROW, list(zip(*rows)))

    lines = spark.read.option("lineSep", "\n").text(folder)
    return lines.select(F.col("value").cast("binary").alias("value")).mapInArrow(parse, _CHUNKS)


def _headers(lines: Iterator[bytes]) -> dict[str, str]:
    found = {}
    for line in lines:
        if line == b"\r":
            return found
        name, _, value = line.decode("utf-8", "replace").partition(":")
        found[name.strip().lower()] = value.strip()
    raise ValueError("the archive ends inside a record's header")


def _chunk_rows(lines: Iterator[bytes], chunk_size: int) -> Iterator[tuple]:
    for line in lines:
        if not line.startswith(b"WARC/"):
            continue
        fields = _headers(lines)
        left, digest, total, number, chunk, in_payload = int(fields["content-length"]), sha256(), 0, 0, bytearray(), False
        same = lambda last: (
            fields["warc-record-id"], fields.get("warc-target-uri"), fields["warc-type"], fields.get("warc-refers-to"),
            number, bytes(chunk), total, digest.hexdigest(), last,
            int(fields["x-payload-length"]), fields["warc-payload-digest"].removeprefix("sha256:"),
        )
        while left > 0:
            if (line := next(lines, None)) is None:
                raise ValueError(f"record {fields['warc-record-id']} is cut off")
            piece = memoryview(line + b"\n")[:left]
            left -= len(piece)
            if not in_payload:
                in_payload = piece == b"\r\n"
                continue
            for start in range(0, len(piece), chunk_size):
                part = piece[start : start + chunk_size]
                if len(chunk) + len(part) > chunk_size:
                    yield same(False)
                    number, chunk = number + 1, bytearray()
                chunk += part
                digest.update(part)
                total += len(part)
        if fields["warc-type"] == "response" and same(True)[7] != same(True)[10]:
            raise ValueError(f"record {fields['warc-record-id']} does not match its digest")
        yield same(True)


def archived_pages(chunks: DataFrame) -> DataFrame:
    """One row per record: ``page_id, payload_bytes, payload_digest, record_type, refers_to``."""
    page = lambda column: F.regexp_extract(column, r"<urn:page:(-?\d+)>", 1).try_cast("long")
    return chunks.where("is_last").select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to")
    )
