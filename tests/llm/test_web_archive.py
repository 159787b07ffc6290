import base64
import gzip
import hashlib

from pyspark.sql import functions as F

from threadsieve.llm.web_archive import archive_records, read_archives, resolve_revisits, write_archives

SCHEMA = "page_id long, url string, html string, payload_digest string"
#: Made-up pages: two share a payload that itself looks like an archive, one has none, one row is repeated.
TRICKY = "a\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\nb\r\n\r\n"
PAGES = [(5, "http://a.example/", TRICKY, "x"), (3, "http://b.example/\r\nEvil: 1", TRICKY, None), (9, None, None, None), (8, "http://c.example/", "", None),
         (7, "http://d.example/", "é\xa0ü" * 1000, None), (2, "http://e.example/", "twice", None), (2, "http://e.example/", "twice", None),
         (None, None, TRICKY, None), (1, "http://f.example/", "x", None)]


def sha1(text):
    return base64.b32encode(hashlib.sha1((text or "").encode()).digest()).decode()


def expected(pages, least_bytes=0):
    """Plain version: the first of each payload by page id is the response."""
    out, seen = [], {}
    for page_id, _, html, _ in sorted(pages, key=lambda p: (p[0] is None, p[0] or 0)):
        size = len((html or "").encode())
        first = seen.setdefault(html or "", page_id) if (html or "") not in seen or size < least_bytes else None
        revisit = size >= least_bytes and first is None
        out.append((page_id, size, sha1(html), "revisit" if revisit else "response", seen[html or ""] if revisit else None))
    return sorted(out, key=str)


def archived(spark, path):
    rows = resolve_revisits(read_archives(spark, path)).select(
        F.col("page_id").cast("long"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast("long"))
    return sorted(map(tuple, rows.collect()), key=str)


def test_round_trip_keeps_each_payload_once(spark, tmp_path):
    for least in (0, 2):
        path = str(tmp_path / f"archive{least}")
        write_archives(spark.createDataFrame(PAGES, SCHEMA).repartition(3), path, least)
        assert archived(spark, path) == expected(PAGES, least)
    payloads = read_archives(spark, path, with_payloads=True).where("record_type = 'response'").collect()
    assert sorted(bytes(r["payload"]).decode() for r in payloads) == sorted(["", "", "x", "twice", TRICKY, "é\xa0ü" * 1000])


def test_files_are_plain_archives(spark, tmp_path):
    write_archives(spark.createDataFrame(PAGES[:2], SCHEMA), str(tmp_path / "a"), written="2020-01-01T00:00:00Z")
    records = [r for f in sorted((tmp_path / "a").glob("part-*")) for r in archive_records(f.read_bytes())]
    by_type = {fields["warc-type"]: (fields, block) for fields, block in records}
    response, revisit = by_type["response"], by_type["revisit"]
    assert len(records) == 2 and response[1].partition(b"\r\n\r\n")[2].decode() == TRICKY
    assert revisit[0]["warc-refers-to"] == response[0]["warc-record-id"] and revisit[1].endswith(b"\r\n\r\n")
    assert response[0]["warc-target-uri"] == "http://b.example/ Evil: 1" and response[0]["warc-date"] == "2020-01-01T00:00:00Z"
    plain = b"".join(gzip.decompress(f.read_bytes()) for f in sorted((tmp_path / "a").glob("part-*")))
    assert [fields["warc-type"] for fields, _ in archive_records(plain)] == [fields["warc-type"] for fields, _ in records]


def test_empty_table(spark, tmp_path):
    write_archives(spark.createDataFrame([], SCHEMA), str(tmp_path / "none"))
    assert archived(spark, str(tmp_path / "none")) == []
