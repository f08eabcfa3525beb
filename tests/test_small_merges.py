"""Merges into stored tables that write only what they touch."""

import pytest

from tidewater.lakehouse import Lakehouse
from tidewater.operators import merge
from tidewater.operators.merge import MergeError, merge_into, s
from tidewater.session import subfolders
from tidewater.sources.catalog import create_database

SCHEMA = "k string, v string"


def _merge(lh, rows):
    """Take over each value, or delete the row where it is null."""
    return merge_into(lh, "t", lh.spark.createDataFrame(rows, SCHEMA), ["k"], update={"v": s("v")}, delete_when=s("v").isNull())


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture()
def stored(spark, scratch):
    lh = Lakehouse(spark, f"{scratch}/tables")
    lh.replace("t", spark.createDataFrame([("a", "1"), ("a", "1"), ("b", "2"), ("c", None), (None, "n")], SCHEMA))
    return lh


def test_only_touched_rows_are_written(spark, stored):
    before = stored.segments("t")
    changed = _merge(stored, [("a", "9"), ("b", None), ("d", "4"), (None, "m")])
    assert changed == 4  # both rows of a, and two new ones
    expected = sorted([("a", "9"), ("a", "9"), ("c", None), ("d", "4"), (None, "n"), (None, "m")], key=repr)
    assert _rows(stored.read("t")) == expected
    assert stored.segments("t")[:1] == before
    added = stored.segments("t")[1]
    assert subfolders(spark, added) == ["keys", "rows"]
    assert _rows(spark.read.parquet(f"{added}/rows")) == sorted([("a", "9"), ("a", "9"), ("d", "4"), (None, "m")], key=repr)
    assert _rows(Lakehouse(spark, stored.root).read("t")) == expected  # a later process applies it too
    assert _rows(stored.read_version("t", 1)) == sorted([("a", "1"), ("a", "1"), ("b", "2"), ("c", None), (None, "n")], key=repr)


def test_later_merges_appends_and_views(spark, stored, scratch):
    _merge(stored, [("a", None), ("d", "4")])
    stored.append("t", spark.createDataFrame([("a", "back")], SCHEMA))
    _merge(stored, [("d", "5")])
    expected = sorted([("a", "back"), ("b", "2"), ("c", None), ("d", "5"), (None, "n")], key=repr)
    assert _rows(stored.read("t")) == expected
    database = create_database(spark, f"{scratch}/db")
    stored.publish_views(database)
    assert _rows(spark.table(f"{database}.t")) == expected


def test_many_small_merges_end_in_a_rewrite(spark, stored, monkeypatch):
    monkeypatch.setattr(merge, "MAX_PENDING_MERGES", 2)
    for value in ("5", "6", "7"):
        _merge(stored, [("b", value)])
    assert len(stored.segments("t")) == 1 and stored.pending_merges("t") == 0
    assert ("b", "7") in _rows(stored.read("t")) and stored.read("t").count() == 5


def test_a_large_merge_rewrites_the_table(spark, stored):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        _merge(stored, [("b", "9")])
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert len(stored.segments("t")) == 1 and ("b", "9") in _rows(stored.read("t"))


def test_nothing_is_written_for_a_repeated_key(spark, stored):
    with pytest.raises(MergeError):
        _merge(stored, [("b", "8"), ("b", "9")])
    assert len(stored.segments("t")) == 1


def test_expiring_versions_deletes_replaced_rows(spark, stored):
    _merge(stored, [("a", "9")])
    stored.replace("t", stored.read("t"))
    assert stored.expire_versions("t") == []
    assert subfolders(spark, f"{stored.root}/t") == [stored.segments("t")[0].rsplit("/", 1)[1]]
