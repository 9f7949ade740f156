"""Archived pages come back whole, by URL and by range."""

from __future__ import annotations

import base64
import gzip
import hashlib

from coinmill.llm import warc

PAGES = [
    (7, "http://a.example.com/x?y=1", "<p>é</p>"), (3, "https://b.example.com:8080", "<p>é</p>"),
    (9, "http://a.example.com/x?y=1", "<p>\r\n\r\nWARC/1.1\r\n</p>"), (1, None, None),
    (2, "not a url\r\nX: 1", ""), (5, "http://[bad", "x" * 2_000_000), (3, "http://c.org", "<p>é</p>"),
    (None, "http://c.org/é", "no id"), *((i, "http://hot.org/", "same") for i in range(100, 3_500)),
]


def _archive(spark, rows, **options):
    return warc.write_archive(spark.createDataFrame(
        [(*r, "x") for r in rows], "page_id long, url string, html string, sha1 string"), **options)


def test_all_records_come_back(spark):
    archive = _archive(spark, PAGES)
    urls = spark.createDataFrame([(p[1],) for p in PAGES], "url string")
    got = warc.read_records(archive, warc.find_captures(archive, urls)).collect()
    assert len(got) == len(PAGES)
    expected = []
    for page_id, _, html in PAGES:
        data = (html or "").encode()
        first = min(p[0] for p in PAGES if (p[2] or "") == (html or "") and p[0] is not None) \
            if page_id is not None else None
        whole = page_id == first
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        expected.append((str(page_id or ""), "response" if whole else "revisit",
                         None if whole else str(first), len(data), digest, data if whole else None))
    assert sorted(map(repr, expected)) == sorted(repr(tuple(
        bytes(r[c]) if c == "payload" and r[c] is not None else r[c]
        for c in ("page_id", "record_type", "refers_to", "payload_bytes", "payload_digest",
                  "payload"))) for r in got)


def test_lookup_by_url(spark):
    archive = _archive(spark, PAGES, least_bytes=5)
    urls = spark.createDataFrame([("http://A.example.com/x?y=1",), ("http://none.org/",)], "url string")
    got = warc.read_records(archive, warc.find_captures(archive, urls)).collect()
    assert {r["page_id"] for r in got} == {"7", "9"}
    hot = spark.createDataFrame([("http://hot.org",)], "url string")
    rows = warc.read_records(archive, warc.find_captures(archive, hot)).collect()
    assert len(rows) == 3_400 and {r["record_type"] for r in rows} == {"response"}


def test_records_and_keys():
    data = gzip.decompress(warc.record("1", "http://x.org/", b"hi", "D", None, "2020-01-01T00:00:00Z"))
    head, _, rest = data.partition(b"\r\n\r\n")
    length = int(dict(x.split(b": ", 1) for x in head.split(b"\r\n")[1:])[b"Content-Length"])
    assert rest[length:] == b"\r\n\r\n" and rest[:length].endswith(b"\r\n\r\nhi")
    assert warc.url_key("https://www.Example.com:81/a/b?c=d#e") == "com,example,www:81)/a/b?c=d"


def test_empty_table(spark):
    archive = _archive(spark, [])
    assert warc.find_captures(archive, spark.createDataFrame([("a",)], "url string")).count() == 0
