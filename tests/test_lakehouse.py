"""Versioned tables: replace, append, snapshots, failed writes and the audit log."""

import pytest
from pyspark.sql import functions as F

from tidewater.lakehouse import Lakehouse


def test_replace_keeps_previous_version(spark, scratch):
    lh = Lakehouse(spark, scratch)
    lh.replace("t", spark.range(3))
    lh.replace("t", spark.range(10, 12))
    assert sorted(r.id for r in lh.read("t").collect()) == [10, 11]
    assert sorted(r.id for r in lh.snapshot("t").collect()) == [0, 1, 2]


def test_failed_overwrite_leaves_old_contents(spark, scratch):
    lh = Lakehouse(spark, scratch)
    lh.replace("t", spark.range(3))
    broken = spark.range(5).select(F.when(F.col("id") == 4, F.raise_error(F.lit("boom"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception):
        lh.replace("t", broken)
    assert sorted(r.id for r in lh.read("t").collect()) == [0, 1, 2]
    assert [r.operation for r in lh.audit_log().orderBy("seq").collect()] == ["replace"]
    lh.replace("t", spark.range(7))
    assert lh.read("t").count() == 7
    assert sorted(r.id for r in lh.snapshot("t").collect()) == [0, 1, 2]


def test_append_and_audit_rows(spark, scratch):
    lh = Lakehouse(spark, scratch)
    lh.append("t", spark.range(2))
    lh.append("t", spark.range(3))
    assert lh.read("t").count() == 5
    log = [(r.seq, r.operation, r.rows_written) for r in lh.audit_log().orderBy("seq").collect()]
    assert log == [(1, "append", 2), (2, "append", 3)]


def test_reopened_lakehouse_sees_tables(spark, scratch):
    lh = Lakehouse(spark, scratch)
    lh.replace("t", spark.range(4))
    again = Lakehouse(spark, scratch)
    assert again.read("t").count() == 4


def test_published_views_follow_segments(spark, scratch):
    from tidewater.sources.catalog import create_database

    lh = Lakehouse(spark, f"{scratch}/tables")
    lh.replace("t", spark.range(3))
    lh.append("t", spark.range(0))
    lh.append_batch("t", spark.range(100, 102), "extra", 0)
    db = create_database(spark, f"{scratch}/db")
    assert lh.publish_views(db) == [f"{db}.t"]
    assert sorted(r.id for r in spark.table(f"{db}.t").collect()) == [0, 1, 2, 100, 101]
    assert sorted(r.id for r in spark.sql(f"SELECT id FROM {db}.t WHERE id > 1").collect()) == [2, 100, 101]


def test_failed_append_leaves_no_rows_and_rerun_adds_once(spark, scratch):
    lh = Lakehouse(spark, scratch)
    lh.replace("t", spark.range(3))
    broken = spark.range(10, 20, numPartitions=4).select(
        F.when(F.col("id") == 19, F.raise_error(F.lit("boom"))).otherwise(F.col("id")).alias("id")
    )
    with pytest.raises(Exception):
        lh.append("t", broken)
    assert lh.read("t").count() == 3
    lh.append("t", spark.range(10, 19))
    assert sorted(r.id for r in lh.read("t").collect()) == [0, 1, 2, *range(10, 19)]


def test_snapshot_includes_appends_before_the_rewrite(spark, scratch):
    lh = Lakehouse(spark, scratch)
    lh.replace("t", spark.range(2))
    lh.append("t", spark.range(5, 6))
    lh.replace("t", spark.range(100, 101))
    assert sorted(r.id for r in lh.snapshot("t").collect()) == [0, 1, 5]
    assert [r.id for r in lh.read("t").collect()] == [100]


def test_empty_table_is_created_filled_emptied_and_dropped(spark, scratch):
    lh = Lakehouse(spark, scratch)
    schema = spark.range(1).selectExpr("id", "cast(id as decimal(9,2)) as price", "array('x') as tags").schema
    lh.create("t", schema)
    assert lh.read("t").dtypes == [("id", "bigint"), ("price", "decimal(9,2)"), ("tags", "array<string>")]
    lh.append("t", spark.range(3).selectExpr("id", "cast(1 as decimal(9,2)) as price", "array('x') as tags"))
    assert lh.read("t").count() == 3
    lh.create("t", schema)
    assert lh.read("t").count() == 0 and lh.snapshot("t").count() == 3
    lh.drop("t")
    assert not lh.exists("t") and not Lakehouse(spark, scratch).exists("t")
    with pytest.raises(KeyError):
        lh.drop("t")


def test_batch_is_appended_once(spark, scratch):
    lh = Lakehouse(spark, scratch)
    assert [lh.append_batch("t", spark.range(n), "s", n) for n in (3, 2, 3, 0)] == [3, 2, 0, 0]
    lh.replace("t", lh.read("t"))
    assert Lakehouse(spark, scratch).append_batch("t", spark.range(3), "s", 3) == 0
    assert lh.read("t").count() == 5
