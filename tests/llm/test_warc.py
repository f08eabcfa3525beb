"""Archives: exact round trips, revisits, and reading by the format's own rules."""

import base64
import glob
import gzip
import hashlib

from tidewater.llm.warc import parse_records, read_archive, resolve_revisits, write_archive

DATE = "2026-01-01T00:00:00Z"


def round_trip(spark, pages, folder, **options):
    write_archive(resolve_revisits(pages, **options), folder, DATE)
    return {int(r.page): r for r in read_archive(spark, folder).collect()}


def test_round_trip_and_revisits(spark, scratch):
    tricky = "WARC/1.1\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    html = [None, "", "é<p>", "same", "same", tricky, "\n", "same", "\r\n\r", tricky, "x" * 300_000]
    urls = ["http://a/\r\nb", None, *(f"http://é/{i}" for i in range(9))]
    rows = [(20 - i, u, h, "x") for i, (u, h) in enumerate(zip(urls, html, strict=True))]
    pages = spark.createDataFrame([*rows, (None, "u", "same", "x")], "page_id bigint, url string, html string, digest string").repartition(4)
    got = round_trip(spark, pages, f"{scratch}/a")
    assert set(got) == {r[0] for r in rows}
    for page, url, text, _ in rows:
        payload, r = (text or "").encode(), got[page]
        first = min(p for p, _, t, _ in rows if (t or "") == (text or ""))
        assert (r.payload_bytes, r.digest) == (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())
        assert (r.record_type, r.refers_to) == (("response", None) if page == first else ("revisit", str(first)))
        assert r.payload == (payload if page == first else None)
        assert r.url == (url and url.replace("\r", "%0D").replace("\n", "%0A"))
    records = [h for f in glob.glob(f"{scratch}/a/part-*") for h, _ in parse_records(gzip.open(f).read())]
    assert len(records) == len(rows) and all(h["warc-date"] == DATE for h in records)
    kept = round_trip(spark, pages, f"{scratch}/b", min_bytes=5)
    assert {p for p, r in kept.items() if r.record_type == "revisit"} == {15}


def test_empty_table(spark, scratch):
    assert round_trip(spark, spark.createDataFrame([], "page_id int, url string, html string"), f"{scratch}/c") == {}
