"""Writing web pages as WARC archives, and a reader that salvages damaged ones.

The reader checks each record's length, end and payload digest. After a failed check it
searches for the next compressed member or version line that holds a valid record and
goes on there; the bytes in between are returned as a gap.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.llm.joins import small

# Size that archive files are meant to have; a reader holds one of them at a time.
FILE_BYTES = 32 << 20
HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
_START = re.compile(rb"\x1f\x8b\x08|WARC/1\.[01]\r\n")
_CHUNK = 1 << 16


def base32_sha1(payload: Column) -> Column:
    """Upper-case base32 SHA-1: each five hexadecimal digits are four base32 digits."""
    digits = [F.lpad(F.conv(F.substring(F.sha1(payload), i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*digits), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def mark_revisits(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """``page_id, url, html, digest, refers_to``: later pages with the payload of another refer to the first.

    Null html is empty. Payloads below ``least_bytes`` never refer to others.
    """
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                        F.coalesce("html", F.lit("")).alias("html")).withColumn("digest", base32_sha1(F.col("html")))
    repeated = rows.where(F.octet_length("html") >= least_bytes).groupBy("digest") \
        .agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").select("digest", "first")
    return rows.join(small(repeated.checkpoint()), "digest", "left") \
        .withColumn("refers_to", F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first"))).drop("first")


def write_archives(pages: DataFrame, path: str, date: str = "2027-01-01T00:00:00Z", least_bytes: int = 0) -> None:
    """Write a record for each row of ``pages`` (``page_id, url, html``) to WARC files below ``path``."""
    revisit = F.col("refers_to").isNotNull()
    http = F.concat(F.lit(HTTP), F.octet_length("html").cast("string"), F.lit("\r\n\r\n"))
    block = F.when(revisit, http).otherwise(F.concat(http, "html"))
    lines = [
        F.lit("WARC/1.0"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: <urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">")),
        F.lit(f"WARC-Date: {date}"),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("url", r"[\x00-\x20]+", "%20")),
        F.concat(F.lit("WARC-Refers-To: <urn:page:"), F.col("refers_to").cast("string"), F.lit(">")),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), "digest"),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string")),
    ]
    # The writer adds the last line feed of each record.
    record = F.concat(F.concat_ws("\r\n", *lines), F.lit("\r\n\r\n"), block, F.lit("\r\n\r"))
    mean = pages.agg(F.avg(F.octet_length("html"))).first()[0] or 0
    mark_revisits(pages, least_bytes).select(record.alias("value")) \
        .write.option("maxRecordsPerFile", max(1, int(FILE_BYTES / (mean + 500)))).text(path)


def _record(data: bytes, start: int) -> tuple[int, dict[str, str], bytes] | None:
    """End, fields and block of the record at ``start``, or null if a check fails."""
    head = data.find(b"\r\n\r\n", start)
    if head < 0 or not _START.match(data, start):
        return None
    fields = dict(line.split(": ", 1) for line in data[start:head].decode("utf-8", "replace").split("\r\n")[1:] if ": " in line)
    length = fields.get("Content-Length", "")
    if not length.isdecimal():
        return None
    stop = head + 4 + int(length)
    block = data[head + 4:stop]
    if data[stop:stop + 4] != b"\r\n\r\n":
        return None
    digest = fields.get("WARC-Payload-Digest", "").removeprefix("sha1:")
    if digest and fields.get("WARC-Type") == "response" and _digest(block.partition(b"\r\n\r\n")[2]) != digest:
        return None
    return stop + 4, fields, block


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _member(data: bytes, start: int) -> tuple[int, bytes] | None:
    """End and content of the compressed member at ``start``, or null if it is damaged."""
    reader, parts, place = zlib.decompressobj(31), [], start
    try:
        while not reader.eof and place < len(data):
            parts.append(reader.decompress(data[place:place + _CHUNK]))
            place += _CHUNK
    except zlib.error:
        return None
    return (min(place, len(data)) - len(reader.unused_data), b"".join(parts)) if reader.eof else None


def salvage(data: bytes) -> Iterator[tuple[int, int, dict[str, str] | None, bytes]]:
    """``start, end, fields, block`` of each valid record, and of each gap with no fields.

    Places in a compressed member are those of the whole member.
    """
    place = gap = 0
    while found := _START.search(data, place):
        start = found.start()
        if data[start] == 0x1F:
            member = _member(data, start)
            records = [r for r in salvage(member[1])] if member else []
            read = member and any(r[2] is not None for r in records)
            records = [(start, member[0], fields, block) for _, _, fields, block in records] if read else []
        else:
            record = _record(data, start)
            records = [(start, *record)] if record else []
        if records:
            if start > gap:
                yield gap, start, None, data[gap:start]
            yield from records
            place = gap = records[0][1]
        else:
            place = start + 1
    if gap < len(data):
        yield gap, len(data), None, data[gap:]


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """A row for each record and each gap of the archives below ``path``.

    Records have ``page_id, url, record_type, refers_to, payload_bytes, payload_digest``
    and, if asked for, ``payload``; size and digest are those of the full payload, also
    for revisits. Gaps have the type ``gap``. All have ``file, start, end``.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, content in zip(batch["path"], batch["content"]):
                yield pd.DataFrame([_row(name, *r, payloads) for r in salvage(content)], columns=columns)

    schema = "file string, start long, end long, record_type string, page_id long, url string, refers_to long, " \
             "payload_bytes long, payload_digest string, payload binary"
    columns = [c.split()[0] for c in schema.split(", ")]
    return spark.read.format("binaryFile").load(path).select("path", "content").mapInPandas(read, schema)


def _row(name: str, start: int, end: int, fields: dict[str, str] | None, block: bytes, payloads: bool) -> tuple:
    if fields is None:
        return name, start, end, "gap", None, None, None, end - start, None, block if payloads else None
    http, _, payload = block.partition(b"\r\n\r\n")
    kind = fields.get("WARC-Type")
    stated = re.search(rb"Content-Length: (\d+)", http)
    size = int(stated[1]) if kind == "revisit" and stated else len(payload)
    return (name, start, end, kind, _page(fields.get("WARC-Record-ID")), fields.get("WARC-Target-URI"),
            _page(fields.get("WARC-Refers-To")), size, fields.get("WARC-Payload-Digest", "").removeprefix("sha1:"),
            payload if payloads else None)


def _page(name: str | None) -> int | None:
    found = re.fullmatch(r"<urn:page:(-?\d+)>", name or "")
    return int(found[1]) if found else None
