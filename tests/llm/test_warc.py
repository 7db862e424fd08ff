"""Archived pages come back as they were, equal large payloads once."""

import hashlib
import random

from entitrail.llm import warc


def test_round_trip(spark):
    rng = random.Random(4)
    payloads = ["a" * 1000, "b" * 999, None, "", "é\r\n\r\nWARC/1.1\r\n" * 90]
    rows = [(i, f"https://h{i % 7}.Example.com:80/p/{rng.randrange(50)}?q=é", rng.choice(payloads)) for i in range(300)]
    rows += [(400, None, payloads[0]), (401, "", None), (402, "http://[bad", "x"), (403, "two\r\nlines", payloads[4]), (404, "http://only.example", "c" * 2000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(6)
    got = {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in warc.archived_pages(pages).collect()}
    last = {(html or "").encode(): i for i, _, html in rows}
    want = {}
    for i, _, html in rows:
        data = (html or "").encode()
        shared = len(data) >= 1000 and last[data] != i
        want[i] = (len(data), hashlib.sha1(data).hexdigest(), "revisit" if shared else "response", last[data] if shared else None)
    assert got == want


def test_lookup_in_small_blocks(spark, tmp_path):
    rows = [(i, f"http://{'abc'[i % 3]}.example/{i}", f"page {i}".encode(), "d", None) for i in range(2500)]
    pages = spark.createDataFrame(rows, "id long, url string, payload binary, digest string, refers_to long")
    files = warc.write_index(warc.write_archives(pages, str(tmp_path)), str(tmp_path))
    read = warc.CaptureReader(str(tmp_path), files)
    for i in (0, 1, 999, 1000, 1001, 2499):
        assert read(warc.url_key(rows[i][1]), i)[1] == rows[i][2]
    assert read("example,a)/0", 1) is None and read("", None) is None and read("zz", 5) is None


def test_records_are_http_responses():
    for refers_to, payload in ((None, b"<p>\r\n\r\n</p>"), (7, b"")):
        record = warc.warc_record(1, "http://a.example/", b"<p>\r\n\r\n</p>", "d", refers_to)
        head, http, body = record.split(b"\r\n\r\n", 2)
        assert b"\r\nContent-Type: application/http; msgtype=response\r\n" in head + b"\r\n"
        assert http.startswith(b"HTTP/1.1 200 OK\r\n") and http.endswith(b"\r\nContent-Length: 11")
        assert f"\r\nContent-Length: {len(http) + 4 + len(payload)}".encode() in head
        assert body == payload + b"\r\n\r\n"
        assert warc.read_record(warc._member(record))[1] == payload


def test_key_reverses_the_host():
    assert warc.url_key("https://blog.Example.com/en/1?x=2#top") == "com,example,blog)/en/1?x=2"


def test_odd_rows(spark):
    pages = spark.createDataFrame([(None, "u", "x" * 1500), (None, "u", "x" * 1500), (1, "u", "x" * 1500)], "page_id long, url string, html string")
    assert sorted((str(r.page_id), r.payload_bytes) for r in warc.archived_pages(pages).collect()) == [("1", 1500), ("None", 1500), ("None", 1500)]
    assert warc.archived_pages(pages.limit(0)).count() == 0
