"""Compaction keeps every row and leaves few files."""

import pytest

from tidewater.lakehouse import Lakehouse
from tidewater.plans import compaction
from tidewater.plans.compaction import compact, compact_and_report, partition_files
from tidewater.sources.catalog import create_database

SCHEMA = "id int, day string"


def _rows(lh):
    return sorted((tuple(r) for r in lh.read("t").collect()), key=repr)


def _appended(spark, root, appends):
    lh = Lakehouse(spark, root)
    for rows in appends:
        lh.append("t", spark.createDataFrame(rows, SCHEMA), partition_by=["day"])
    return lh


APPENDS = [[(1, "a"), (1, "a"), (2, "b")], [(3, "a"), (4, None)], [(5, None), (6, "c: 1/2")], [(1, "a")], [(7, "c: 1/2")]]


def test_rows_stay_and_files_merge(spark, scratch):
    lh = _appended(spark, f"{scratch}/tables", APPENDS)
    before = _rows(lh)
    report = {tuple(r) for r in compact_and_report(lh, "t", "day").collect()}
    assert report == {("a", 3, 4, 1), ("b", 1, 1, 1), ("c: 1/2", 2, 2, 1), (None, 2, 2, 1)}
    assert _rows(lh) == before == _rows(Lakehouse(spark, lh.root))
    assert len(lh.segments("t")) == 2  # the compacted partitions, and the only file of b
    assert partition_files(lh, "t").count() == 4  # no replaced file is left
    database = create_database(spark, f"{scratch}/db")
    lh.publish_views(database)
    assert sorted((tuple(r) for r in spark.table(f"{database}.t").collect()), key=repr) == before

    writes = lh.writes()
    assert compact(lh, "t", "day") == [] and lh.writes() == writes  # nothing left to do
    lh.append("t", spark.createDataFrame([(9, "a")], SCHEMA), partition_by=["day"])
    compact(lh, "t", "day")
    assert _rows(lh) == sorted([*before, (9, "a")], key=repr) and partition_files(lh, "t").count() == 4


def test_files_are_listed_once_before_and_once_after(spark, scratch, monkeypatch):
    lh, listed = _appended(spark, f"{scratch}/tables", APPENDS), []

    def listing(*args):
        listed.append(len(lh.segments("t")))
        return partition_files(*args)

    monkeypatch.setattr(compaction, "partition_files", listing)
    assert compact_and_report(lh, "t", "day").count() == 4
    assert listed == [5, 2]


def test_large_partitions_keep_several_files(spark, scratch):
    lh = Lakehouse(spark, f"{scratch}/tables")
    for start in range(0, 60_000, 10_000):
        lh.append("t", spark.range(start, start + 10_000).selectExpr("int(id) id", "'a' day"), partition_by=["day"])
    size = partition_files(lh, "t").groupBy().sum("bytes").head()[0]
    compact(lh, "t", "day", file_bytes=size // 3 + 1)
    assert [r.files for r in partition_files(lh, "t").collect()] == [3]
    writes = lh.writes()
    compact(lh, "t", "day", file_bytes=size // 3 + 1)
    assert lh.writes() == writes and lh.read("t").distinct().count() == lh.read("t").count() == 60_000


def test_a_stopped_run_changes_nothing(spark, scratch, monkeypatch):
    lh = _appended(spark, f"{scratch}/tables", APPENDS)
    before = _rows(lh)

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(Lakehouse, "_record_all", stop)  # everything is written, but not yet part of the table
        with pytest.raises(RuntimeError):
            compact(lh, "t", "day")
    assert _rows(lh) == before == _rows(Lakehouse(spark, lh.root))
    compact(lh, "t", "day")
    assert _rows(lh) == before
