"""Web archives (WARC 1.1) without repeated payloads.

Of pages with equal payloads the first keeps its payload as a `response` record; the others become
`revisit` records that refer to it. Only digests and ids are grouped to find the first ones. Archives
are written and read with Spark's own file formats, so any storage that Spark reaches will do.
"""

from __future__ import annotations

import hashlib
import zlib
from base64 import b32encode
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

#: Payload bytes aimed at for each archive file; files are read whole, by one task each.
FILE_BYTES = 32_000_000

_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD_ID = "urn:x-page:"


def payload_digest(payload: Column) -> Column:
    """Upper-case base32 of the SHA-1: five hexadecimal digits at a time give four letters."""
    digest = F.sha1(payload)
    letters = []
    for start in range(1, 41, 5):
        bits = F.conv(F.substring(digest, start, 5), 16, 10).cast("int")
        letters += [F.substring(F.lit(_BASE32), F.shiftright(bits, shift).bitwiseAND(31) + 1, F.lit(1)) for shift in (15, 10, 5, 0)]
    return F.concat(*letters)


def resolve_revisits(pages: DataFrame, min_bytes: int = 0, id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> DataFrame:
    """(page, url, payload, payload_bytes, digest, refers_to): the payload is null for revisits, which refer to the page that has it.

    That page has the smallest id among those with an equal payload. Payloads under `min_bytes` always
    stay. A null html is an empty payload; rows without an id are left out, as nothing could refer to them.
    """
    payload = F.coalesce(F.col(html_column).cast("binary"), F.lit(b""))
    rows = pages.where(F.col(id_column).isNotNull()).select(
        F.col(id_column).alias("page"), F.col(url_column).alias("url"), payload.alias("payload"),
        F.octet_length(payload).cast("bigint").alias("payload_bytes"), payload_digest(payload).alias("digest"),
    )
    repeated = rows.where(F.col("payload_bytes") >= min_bytes).groupBy("digest").agg(F.min("page").alias("first"), F.count("*").alias("copies"))
    revisit = (F.col("first") != F.col("page")) & (F.col("payload_bytes") >= min_bytes)
    return rows.join(repeated.where("copies > 1").drop("copies"), "digest", "left").select(
        "page", "url", F.when(F.coalesce(revisit, F.lit(False)), None).otherwise(F.col("payload")).alias("payload"),
        "payload_bytes", "digest", F.when(revisit, F.col("first")).alias("refers_to"),
    )


def _header(name: str, value: Column) -> Column:
    """A header line; none for null. Line ends inside a value are percent-encoded."""
    safe = F.replace(F.replace(value.cast("string"), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    return F.coalesce(F.concat(F.lit(f"{name}: "), safe, F.lit("\r\n")), F.lit(""))


def write_archive(records: DataFrame, folder: str, date: str) -> None:
    """Write what `resolve_revisits` gives as gzipped archives. `date` (ISO 8601) is when the pages were fetched."""
    mean = records.agg(F.avg("payload_bytes")).first()[0] or 0
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"), _header("Content-Length", F.col("payload_bytes")), F.lit("\r\n"))
    size = F.octet_length(http) + F.coalesce(F.octet_length("payload"), F.lit(0))
    revisit = F.col("refers_to").isNotNull()
    record = F.concat(
        F.lit("WARC/1.1\r\n"),
        _header("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _header("WARC-Record-ID", F.concat(F.lit(f"<{_RECORD_ID}"), "page", F.lit(">"))),
        _header("WARC-Date", F.lit(date)),
        _header("WARC-Target-URI", F.col("url")),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        _header("WARC-Refers-To", F.concat(F.lit(f"<{_RECORD_ID}"), "refers_to", F.lit(">"))),
        _header("WARC-Profile", F.when(revisit, _PROFILE)),
        F.lit("Content-Type: application/http; msgtype=response\r\n"),
        _header("Content-Length", size),
        F.lit("\r\n"),
        http,
    )
    whole = F.concat(record.cast("binary"), F.coalesce("payload", F.lit(b"")), F.lit(b"\r\n\r")).cast("string")  # bytes stay as they are
    options = {"lineSep": "\n", "compression": "gzip", "maxRecordsPerFile": max(1, int(FILE_BYTES // (mean + 500)))}
    records.select(whole.alias("value")).write.options(**options).text(folder)


def parse_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and block of every record in an uncompressed archive."""
    at = 0
    while at < len(content):
        end = content.index(b"\r\n\r\n", at)
        lines = content[at:end].decode("utf-8", "surrogateescape").split("\r\n")
        headers = {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines[1:])}
        start, size = end + 4, int(headers["content-length"])
        yield headers, content[start : start + size]
        at = start + size + 4


def _inflate(content: bytes) -> bytes:
    """All members of a gzip file, or the content itself if it isn't one."""
    parts = []
    while content[:2] == b"\x1f\x8b":
        member = zlib.decompressobj(31)
        parts.append(member.decompress(content) + member.flush())
        content = member.unused_data
    return b"".join(parts) or content


def _archived_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    ident = lambda value: value[len(_RECORD_ID) + 1 : -1] if value else None
    for batch in batches:
        for content in batch.column(0):
            rows = []
            for headers, block in parse_records(_inflate(content.as_py())):
                http, _, payload = block.partition(b"\r\n\r\n")
                size = next(int(line[15:]) for line in http.split(b"\r\n") if line.lower().startswith(b"content-length:"))
                digest, kind = headers["warc-payload-digest"].removeprefix("sha1:"), headers["warc-type"]
                if kind == "response" and (len(payload), b32encode(hashlib.sha1(payload).digest()).decode()) != (size, digest):
                    raise ValueError(f"record {headers['warc-record-id']} does not hold the payload it names")
                rows.append((ident(headers["warc-record-id"]), headers.get("warc-target-uri"), kind, size, digest, ident(headers.get("warc-refers-to")), payload if kind == "response" else None))
            kinds = [pa.string(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.binary()]
            columns = [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)] if rows else [pa.array([], k) for k in kinds]
            yield pa.record_batch(columns, names=["page", "url", "record_type", "payload_bytes", "digest", "refers_to", "payload"])


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record: page, url, record_type, payload_bytes, digest, refers_to, payload (null for revisits); ids as text.

    Fails on a response whose payload does not match its digest.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder).select("content")
    return files.mapInArrow(
        _archived_rows, "page string, url string, record_type string, payload_bytes bigint, digest string, refers_to string, payload binary"
    )
