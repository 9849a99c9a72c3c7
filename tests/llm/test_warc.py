"""Pages come back from WARC archives; filters skip records by their headers."""

from __future__ import annotations

import base64
import gzip
import hashlib
from pathlib import Path

from tidewater.llm.page_archive import archive_pages, read_archive


def test_round_trip(spark, tmp_path):
    pages = [(i, f"http://x.example/{i}\r\nü", h, "c") for i, h in enumerate(["a", "b", "a", None, "", "é" * 50000, "a\r\n\r\nb", "b"], 3)] + [(None, None, "a", "c"), (99, None, "only", "c")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string, sum string").repartition(3)
    folder = str(tmp_path / "archive")
    archive_pages(table.drop("sum"), folder)
    got = {r.page_id: r for r in read_archive(spark, folder, with_payload=True).collect()}
    firsts = {}
    for i, _, html, _ in sorted(pages, key=lambda p: (p[0] is None, p[0])):
        body = (html or "").encode()
        first = firsts.setdefault(body, i)
        r = got[i]
        assert (r.record_type, r.refers_to) == (("response", None) if first == i else ("revisit", first))
        assert r.payload_bytes == len(body) and r.payload_digest == "sha1:" + base64.b32encode(hashlib.sha1(body).digest()).decode()
        assert bytes(r.payload) == (body if first == i else b"")
    revisits = read_archive(spark, folder).where("record_type = 'revisit' and payload_bytes >= 0")
    assert revisits.count() == 4 and all(r.payload is None for r in revisits.collect())
    assert all(gzip.decompress(p.read_bytes()).startswith(b"WARC/1.1\r\n") for p in Path(folder).glob("*.warc.gz"))


def test_no_pages(spark, tmp_path):
    archive_pages(spark.createDataFrame([], "page_id long, url string, html string"), str(tmp_path / "none"))
    assert read_archive(spark, str(tmp_path / "none")).count() == 0


def test_appending_keeps_earlier_records_and_overwriting_hides_them(spark, tmp_path):
    page = lambda i: spark.createDataFrame([(i, None, f"page {i}")], "page_id long, url string, html string")
    ids = lambda: sorted(r.page_id for r in read_archive(spark, str(tmp_path)).collect())
    for i in (1, 2):
        archive_pages(page(i), str(tmp_path))
    assert ids() == [1, 2]
    rows = spark.sql("SELECT '<urn:page:3>' record_id, 'x' target_uri, CAST(NULL AS STRING) refers_to, X'00' payload")
    rows.write.format("warc").mode("overwrite").save(str(tmp_path))
    assert ids() == [3]


def foreign_record(kind: str, body: bytes, *more: str) -> bytes:
    """A made-up record as other programs write it."""
    lines = ["WARC/1.0", f"warc-type: {kind}", f"WARC-Record-ID: <urn:{len(body)}>", *more, f"Content-length:{len(body)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def test_archives_of_other_programs(spark, tmp_path):
    http = b"HTTP/1.1 200 OK\r\nA: b\r\n\r\n" + b"<p>\r\n\r\nWARC/1.0\r\n</p>" * 90000
    parts = [
        foreign_record("warcinfo", b"software: made up\r\n"),
        foreign_record("response", http, "Content-Type: application/http; msgtype=response", "WARC-Target-URI: http://x.example/\r\n long"),
        foreign_record("resource", b""),
    ]
    (tmp_path / "plain.warc").write_bytes(b"".join(parts))
    (tmp_path / "members.warc.gz").write_bytes(b"".join(map(gzip.compress, parts)))
    (tmp_path / "whole.warc.gz").write_bytes(gzip.compress(b"".join(parts)))
    archive_pages(spark.createDataFrame([(7, None, "own")], "page_id long, url string, html string"), str(tmp_path))
    whole = spark.read.format("warc").load(str(tmp_path))
    assert whole.count() == 10
    responses = whole.where("record_type = 'response' and target_uri is not null").collect()
    assert [(r.target_uri, r.payload_bytes, bytes(r.payload)) for r in responses] == [("http://x.example/ long", len(http) - 25, http[25:])] * 3
    headers = spark.read.format("warc").option("payload", "false").load(str(tmp_path)).where("record_type in ('response', 'resource')")
    assert sorted((r.record_type, r.payload_bytes, r.payload) for r in headers.collect()) == [("resource", 0, None)] * 3 + [("response", 3, None)] + [("response", len(http) - 25, None)] * 3
