"""Web archives (WARC 1.1) that keep every payload once.

Pages are reduced to headers: digest and size of the payload, id and address.
Headers with the same digest meet in one shuffle, where the smallest page id
becomes the response and the others revisit it.  Only responses carry a
payload into the archives; a revisit names the response it refers to.  Reading
resolves revisits again by a join with the responses they name.

Archives are written and read through Spark's own file access, so they may lie
in any store that Spark reaches, and a lost executor's files are written anew.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadsieve.llm.lineage import cut

#: Ends every record; the text writer puts it after each.
RECORD_END = "\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Records of one archive file at most, so that a reader's task stays small.
ARCHIVE_RECORDS = 50_000

_HEX_32, _BASE_32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_HEADERS = ("record_id string, record_type string, page_id string, url string, payload_bytes long, "
            "payload_digest string, refers_to_record string")
_BATCH_BYTES = 16 << 20


def base32_sha1(payload: Column) -> Column:
    """SHA-1 in upper-case base 32, as archives state digests: every five hexadecimal digits are four of base 32."""
    digits = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digits, 1 + 5 * k, 5), 16, 32), 4, "0") for k in range(8)]
    return F.translate(F.concat(*parts), _HEX_32, _BASE_32)


def _uuid(*parts: Column) -> Column:
    """A record id that is always the same for the same parts."""
    return F.concat(F.lit("urn:uuid:"), F.regexp_replace(F.md5(F.concat_ws("\n", *parts)), "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-"))


def _identity() -> Column:
    """Equal for rows with the same page id, address and payload, nulls included."""
    return F.sha1(F.to_json(F.struct("page_id", "url", "payload_digest")))


def payload_headers(pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> DataFrame:
    """``(page_id, url, payload_bytes, payload_digest, identity, html)`` of every page; a null payload is empty."""
    html = F.coalesce(F.col(html_column).cast("string"), F.lit(""))
    return (pages.select(F.col(id_column).alias("page_id"), F.col(url_column).cast("string").alias("url"), html.alias("html"))
            .withColumns({"payload_bytes": F.octet_length("html").cast("long"), "payload_digest": base32_sha1(F.col("html").cast("binary"))})
            .withColumn("identity", _identity()))


def _field(name: str, value: Column) -> Column:
    """A header line, or nothing if the value is null; line breaks in a value become spaces."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), F.regexp_replace(value.cast("string"), r"[\r\n]+", " "), F.lit("\r\n")), F.lit(""))


def _record(kind: str, written: str, record_id: Column, payload: Column, *more: Column) -> Column:
    """One record without its end: archive headers, an empty line, then the HTTP response with its payload."""
    response = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"),
                        _field("Content-Length", F.col("payload_bytes")), F.lit("\r\n"))
    return F.concat(
        F.lit(f"WARC/1.1\r\nWARC-Type: {kind}\r\nWARC-Date: {written}\r\nContent-Type: application/http;msgtype=response\r\n"),
        _field("WARC-Record-ID", F.concat(F.lit("<"), record_id, F.lit(">"))), _field("WARC-Target-URI", F.col("url")),
        _field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("payload_digest"))), _field("Source-Page-ID", F.col("page_id")), *more,
        _field("Content-Length", F.octet_length(response) + F.octet_length(payload)), F.lit("\r\n"), response, payload)


def write_archives(pages: DataFrame, path: str, least_bytes: int = 0, written: str | None = None, id_column: str = "page_id",
                   url_column: str = "url", html_column: str = "html") -> None:
    """Write a record for every page to gzipped archives under ``path``, each payload of ``least_bytes`` or more once.

    Of pages with the same payload the one with the smallest id is the
    response (null ids last, then by address); the others become revisits
    without a payload.  Smaller payloads are always responses.  Rows that
    repeat a page get a record each.  ``written`` is the date that records
    carry, by default now.  An empty table writes an archive without records.
    """
    written = written or datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = payload_headers(pages, id_column, url_column, html_column)
    headers = cut(rows.drop("html").where(F.col("payload_bytes") >= least_bytes))
    counted = headers.groupBy("identity").agg(*(F.first(c).alias(c) for c in headers.columns if c != "identity"), F.count("*").alias("rows"))
    order = F.struct(F.col("page_id").isNull(), "page_id", F.col("url").isNull(), "url")
    originals = (headers.groupBy("payload_digest").agg(F.min_by(F.struct("identity", "url"), order).alias("first"))
                 .select("payload_digest", F.col("first.identity").alias("original"), F.col("first.url").alias("original_url")))
    original_id = _uuid(F.lit("response"), F.col("payload_digest"))

    # Pages without a smaller twin need no payload, so only headers are repeated here.
    revisits = (counted.join(originals, "payload_digest")
                .withColumn("rows", F.col("rows") - (F.col("identity") == F.col("original")).cast("int")).where("rows > 0")
                .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("rows")))))
    revisit = _record("revisit", written, _uuid(F.lit("revisit"), F.col("identity"), F.col("copy")), F.lit(""),
                      _field("WARC-Profile", F.lit(PROFILE)), _field("WARC-Refers-To", F.concat(F.lit("<"), original_id, F.lit(">"))),
                      _field("WARC-Refers-To-Target-URI", F.col("original_url")), _field("WARC-Refers-To-Date", F.lit(written)))

    chosen = rows.where(F.col("payload_bytes") >= least_bytes).join(
        originals.select(F.col("original").alias("identity")).hint("shuffle_hash"), "identity", "left_semi")
    if not counted.where("rows > 1").isEmpty():
        chosen = chosen.dropDuplicates(["identity"])
    small = rows.where(F.col("payload_bytes") < least_bytes)
    records = (chosen.select(_record("response", written, original_id, F.col("html")).alias("value"))
               .unionByName(small.select(_record("response", written, F.concat(F.lit("urn:uuid:"), F.uuid()), F.col("html")).alias("value")))
               .unionByName(revisits.select(revisit.alias("value"))))
    (records.write.option("lineSep", RECORD_END).option("compression", "gzip").option("maxRecordsPerFile", ARCHIVE_RECORDS).text(path))


def archive_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (names in small letters) and block of each record of an archive, gzipped or not."""
    stream = gzip.open(io.BytesIO(archive)) if archive[:2] == b"\x1f\x8b" else io.BytesIO(archive)
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        fields = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.strip().lower()] = value.strip()
        yield fields, stream.read(int(fields.get("content-length", 0)))


def _header_row(fields: dict[str, str], block: bytes) -> tuple:
    """What ``_HEADERS`` names; size and digest of a response come from its payload, those of a revisit from its headers."""
    http, _, payload = block.partition(b"\r\n\r\n") if fields.get("content-type", "").startswith("application/http") else (b"", b"", block)
    kind = fields.get("warc-type")
    if kind == "revisit":
        stated = re.search(rb"(?im)^content-length:\s*([0-9]+)", http)
        size, digest = (int(stated[1]) if stated else None), fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
    else:
        size, digest = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()
    return (fields.get("warc-record-id"), kind, fields.get("source-page-id"), fields.get("warc-target-uri"), size, digest, fields.get("warc-refers-to"))


def _read(with_payloads: bool):
    names = [field.split()[0] for field in _HEADERS.split(", ")]
    types = [pa.int64() if n == "payload_bytes" else pa.string() for n in names]

    def batch(rows: list[tuple], payloads: list[bytes]) -> pa.RecordBatch:
        columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True) if rows else [()] * len(names), types, strict=True)]
        return pa.RecordBatch.from_arrays(columns + ([pa.array(payloads, pa.binary())] if with_payloads else []),
                                          names + (["payload"] if with_payloads else []))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, payloads, size = [], [], 0
        for files in batches:
            for archive in files.column(0):
                for fields, block in archive_records(archive.as_py()):
                    rows.append(_header_row(fields, block))
                    if with_payloads:
                        payloads.append(block.partition(b"\r\n\r\n")[2] if fields.get("warc-type") != "revisit" else None)
                        size += len(block)
                    if len(rows) >= 10_000 or size >= _BATCH_BYTES:
                        yield batch(rows, payloads)
                        rows, payloads, size = [], [], 0
        yield batch(rows, payloads)

    return run


def read_archives(spark: SparkSession, path: str, with_payloads: bool = False) -> DataFrame:
    """Headers of all records under ``path``, with their payloads if wanted (null for revisits).

    Returns ``(record_id, record_type, page_id, url, payload_bytes,
    payload_digest, refers_to_record)``; ids are those of the records' headers.
    A response's size and digest are taken from its payload, not from its header.
    """
    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(_read(with_payloads), _HEADERS + (", payload binary" if with_payloads else ""))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """``records`` with ``refers_to``, the page id of the response that a revisit names; null for responses.

    A revisit whose response is missing, or has another digest, refers to nothing.
    """
    responses = records.where("record_type = 'response'").select(
        F.col("record_id").alias("refers_to_record"), F.col("payload_digest").alias("found_digest"), F.col("page_id").alias("found"))
    revisits = records.where("record_type = 'revisit'").join(responses, "refers_to_record", "left")
    resolved = revisits.withColumn("refers_to", F.when(F.col("found_digest") == F.col("payload_digest"), F.col("found")))
    return (records.where("record_type = 'response'").withColumn("refers_to", F.lit(None).cast("string"))
            .unionByName(resolved.select(*records.columns, "refers_to")))
