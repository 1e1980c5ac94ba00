from __future__ import annotations

import base64
import gzip
import hashlib

from cinerank.llm.warc import read_archives, salvage, write_archives

PAGES = [(3, "http://a/x y", "<p>é</p>"), (1, None, "<p>é</p>"), (2, "http://b/\r\nWARC/1.0", None), (4, "u", ""),
         (5, "u", "WARC/1.0\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"), (6, "u", "x\r\n\r\n" * 5000)]


def digest(text):
    return base64.b32encode(hashlib.sha1((text or "").encode()).digest()).decode()


def test_pages_come_back(spark, scratch):
    write_archives(spark.createDataFrame(PAGES, "page_id long, url string, html string"), f"{scratch}/w")
    rows = {r["page_id"]: r for r in read_archives(spark, f"{scratch}/w").collect()}
    assert len(rows) == len(PAGES)
    for page, _, html in PAGES:
        assert rows[page]["payload_bytes"] == len((html or "").encode())
        assert rows[page]["payload_digest"] == digest(html)
        assert rows[page]["refers_to"] == {3: 1, 4: 2}.get(page)
        assert rows[page]["record_type"] == ("revisit" if page in (3, 4) else "response")
        if page not in (3, 4):
            assert bytes(rows[page]["payload"]).decode() == (html or "")


def test_empty_table(spark, scratch):
    write_archives(spark.createDataFrame([], "page_id long, url string, html string"), f"{scratch}/w")
    assert read_archives(spark, f"{scratch}/w").count() == 0


def record(text):
    block = b"HTTP/1.1 200 OK\r\n\r\n" + text.encode()
    return (f"WARC/1.0\r\nWARC-Type: response\r\nWARC-Payload-Digest: sha1:{digest(text)}\r\n"
            f"Content-Length: {len(block)}\r\n\r\n").encode() + block + b"\r\n\r\n"


def test_salvage_after_damage():
    # Deliberately damaged archives, made up for the test.
    parts = [record(f"text {i} " * 50) for i in range(5)]
    for packed in (parts, [gzip.compress(p) for p in parts]):
        data = [bytearray(p) for p in packed]
        data[1][len(data[1]) // 2] ^= 0xFF
        del data[3][len(data[3]) // 2:]
        whole = b"junk" + b"".join(data)
        found = list(salvage(whole))
        assert [f is not None for _, _, f, _ in found] == [False, True, False, True, False, True]
        assert [b.decode().split()[-1] for _, _, f, b in found if f] == ["0", "2", "4"]
        assert [a for a, *_ in found][1:] == [b for _, b, *_ in found][:-1] and found[-1][1] == len(whole)
