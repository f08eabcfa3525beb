"""File listings and checksums over a folder the test writes."""

import hashlib
import os

from tidewater.sources.files import file_checksums, file_listing, read_csv_raw, read_lines


def _write(path, data: bytes):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as f:
        f.write(data)


def test_listing_counts_files_per_folder(spark, scratch):
    # Made-up landing files for the test.
    _write(f"{scratch}/feed/date=2026-05-30/a.json", b'{"x":1}\n')
    _write(f"{scratch}/feed/date=2026-05-30/b.json", b'{"x":2}\n{"x":3}\n')
    _write(f"{scratch}/export/part.txt", b"1|a\n2|b\n")
    _write(f"{scratch}/export/_SUCCESS", b"")
    _write(f"{scratch}/export/.hidden.crc", b"x")
    rows = {os.path.basename(r.path): r for r in file_listing(spark, scratch).collect()}
    assert sorted(rows) == ["a.json", "b.json", "part.txt"]
    assert rows["a.json"].folder == "feed/date=2026-05-30" and rows["a.json"].files_in_folder == 2
    assert rows["a.json"].is_partition_folder and not rows["part.txt"].is_partition_folder
    assert rows["b.json"].size_bytes == 16 and rows["b.json"].folder_bytes == 24
    sums = {os.path.basename(r.path): r.sha256 for r in file_checksums(spark, scratch).collect()}
    assert sums["part.txt"] == hashlib.sha256(b"1|a\n2|b\n").hexdigest()


def test_raw_text_and_csv_readers(spark, scratch):
    _write(f"{scratch}/export/part.txt", b'order_id|email\n1|"a, b"\n')
    assert [r.value for r in read_lines(spark, f"{scratch}/export").collect()] == ["order_id|email", '1|"a, b"']
    raw = read_csv_raw(spark, f"{scratch}/export").collect()
    assert [tuple(r) for r in raw] == [("order_id|email", None), ('1|"a', ' b"')]
