"""Incremental and streaming loads: reruns add nothing, new files load once, restarts resume."""

import os
import time
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tidewater.lakehouse import Lakehouse
from tidewater.plans.loads import EVENTS_CLEAN, EVENTS_RAW, ORDERS, promote_events
from tidewater.schemas import EVENT_COLUMNS, ORDER
from tidewater.session import read_table
from tidewater.streaming.loads import (
    ingest_new_orders,
    raw_record_stream,
    stream_promote_events,
    stream_raw_events,
)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_new_order_files_load_once(spark, sf0001, scratch):
    orders = read_table(spark, sf0001, "order_history")
    recent = read_table(spark, sf0001, "recent_orders")
    landing = f"{scratch}/landing"
    recent.write.parquet(f"{landing}/batch1")
    lh = Lakehouse(spark, f"{scratch}/lake")
    lh.replace(ORDERS, orders)
    first = ingest_new_orders(lh, f"{landing}/batch1")
    assert first == recent.count()
    assert ingest_new_orders(lh, f"{landing}/batch1") == 0
    assert lh.read(ORDERS).count() == orders.count() + recent.count()


def test_later_files_only(spark, sf0001, scratch):
    recent = read_table(spark, sf0001, "recent_orders")
    landing = f"{scratch}/landing"
    lh = Lakehouse(spark, f"{scratch}/lake")
    lh.replace(ORDERS, spark.createDataFrame([], ORDER))
    recent.limit(5).coalesce(1).write.parquet(f"{landing}/a")
    ingest_new_orders(lh, landing + "/*")
    recent.coalesce(1).write.parquet(f"{landing}/b")
    ingest_new_orders(lh, landing + "/*")
    assert lh.read(ORDERS).count() == 5 + recent.count()


def test_stream_raw_events_restart(spark, sf0001, scratch):
    raw = read_table(spark, sf0001, "kafka_feed")
    lh = Lakehouse(spark, f"{scratch}/lake")
    stream_raw_events(lh, raw_record_stream(spark, sf0001, "kafka_feed*.parquet"))
    stream_raw_events(lh, raw_record_stream(spark, sf0001, "kafka_feed*.parquet"))
    got = lh.read(EVENTS_RAW)
    assert got.count() == raw.count()
    assert got.where(F.col("date").isNull()).count() == 0


def test_stream_promote_matches_batch_and_restarts(spark, sf0001, scratch):
    history = read_table(spark, sf0001, "site_events")
    raw = read_table(spark, sf0001, "kafka_feed")
    lh = Lakehouse(spark, f"{scratch}/lake")
    lh.replace(EVENTS_CLEAN, history)
    stream = lambda: raw_record_stream(spark, sf0001, "kafka_feed*.parquet")
    stream_promote_events(lh, stream())
    stream_promote_events(lh, stream())
    got = lh.read(EVENTS_CLEAN).select(*EVENT_COLUMNS)
    want = history.unionByName(promote_events(history, raw))
    assert got.count() == want.count()
    keys = ["user_id", "event_timestamp"]
    assert _rows(got.select(*keys)) == _rows(want.select(*keys))


def test_stream_promote_over_several_batches(spark, sf0001, scratch):
    from tidewater.schemas import RAW_RECORD
    from tidewater.streaming.loads import file_stream

    history = read_table(spark, sf0001, "site_events")
    raw = read_table(spark, sf0001, "kafka_feed")
    landing = f"{scratch}/landing"
    raw.repartition(4).write.parquet(landing)
    lh = Lakehouse(spark, f"{scratch}/lake")
    lh.replace(EVENTS_CLEAN, history)
    inserted = stream_promote_events(lh, file_stream(spark, landing, RAW_RECORD, max_files_per_trigger=1))
    want = promote_events(history, raw)
    assert inserted == want.count()
    keys = ["user_id", "event_timestamp"]
    got = lh.read(EVENTS_CLEAN).select(*keys)
    assert _rows(got) == _rows(history.select(*keys).unionByName(want.select(*keys)))


def test_kafka_records_become_the_envelope(spark):
    from datetime import datetime, timezone

    from tidewater.schemas import RAW_RECORD
    from tidewater.streaming.loads import kafka_envelope

    # Made-up record in the Kafka source's column types.
    arrived = datetime(2026, 5, 30, 12, 0, 0, 123000, tzinfo=timezone.utc)
    kafka = spark.createDataFrame(
        [(b"u1", b"{}", "clickstream", 1, 42, arrived, 0)],
        "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int",
    )
    out = kafka_envelope(kafka)
    assert out.schema == RAW_RECORD
    row = out.head()
    assert row.timestamp == int(arrived.timestamp() * 1000) and row.partition == 1


def _orders(spark, first, count):
    """Made-up orders with these ids."""
    nulls = [F.lit(None).cast(f.dataType).alias(f.name) for f in ORDER.fields[1:]]
    return spark.range(first, first + count).select(F.col("id").alias("order_id"), *nulls).coalesce(1)


def test_old_files_and_tables_stored_as_folders_load(spark, scratch):
    landing, lh = f"{scratch}/landing", Lakehouse(spark, f"{scratch}/lake")
    _orders(spark, 0, 3).write.parquet(f"{landing}/orders-1.parquet")
    assert ingest_new_orders(lh, landing, "orders*.parquet") == 3
    _orders(spark, 10, 7).write.parquet(f"{landing}/orders-2.parquet")
    long_ago = time.time() - 40 * 86_400
    for file in Path(landing, "orders-2.parquet").iterdir():
        os.utime(file, (long_ago, long_ago))
    assert ingest_new_orders(lh, landing, "orders*.parquet") == 7
    assert lh.read(ORDERS).count() == 10


def test_rerun_after_a_rewrite_repeats_nothing(spark, scratch):
    landing, lh = f"{scratch}/landing", Lakehouse(spark, f"{scratch}/lake")
    _orders(spark, 0, 4).write.parquet(f"{landing}/a")
    ingest_new_orders(lh, landing, "*")
    lh.replace(ORDERS, lh.read(ORDERS))
    assert ingest_new_orders(lh, landing, "*") == 0
    assert lh.read(ORDERS).count() == 4


def _messages(spark, offset, users):
    """Made-up message records, one event for each user."""
    rows = [(u.encode(), offset + i, 0, 1_780_000_000_000, "clickstream", f'{{"user_id":"{u}","event_timestamp":{i}}}'.encode()) for i, u in enumerate(users)]
    return spark.createDataFrame(rows, RAW_RECORD_DDL).coalesce(1)


RAW_RECORD_DDL = "key binary, offset bigint, partition bigint, timestamp bigint, topic string, value binary"


@pytest.mark.parametrize("stop", ["before the stream's commit", "before the audit row"])
def test_promotion_survives_a_stop_on_a_later_run(spark, sf0001, scratch, monkeypatch, stop):
    landing, lh = f"{scratch}/landing", Lakehouse(spark, f"{scratch}/lake")
    lh.replace(EVENTS_CLEAN, read_table(spark, sf0001, "site_events").limit(0))
    _messages(spark, 0, "ab").write.parquet(f"{landing}/1")
    assert stream_promote_events(lh, raw_record_stream(spark, landing, "*")) == 2
    _messages(spark, 10, "acd").write.parquet(f"{landing}/2")
    if stop == "before the audit row":
        with monkeypatch.context() as patch:
            patch.setattr(lh, "_record", lambda *_: 1 / 0)
            with pytest.raises(Exception):
                stream_promote_events(lh, raw_record_stream(spark, landing, "*"))
    else:
        stream_promote_events(lh, raw_record_stream(spark, landing, "*"))
        commits = Path(lh.segment_path(EVENTS_CLEAN, "_checkpoint-promote"), "commits")
        for file in ("1", ".1.crc"):
            (commits / file).unlink(missing_ok=True)
    again = Lakehouse(spark, f"{scratch}/lake")
    stream_promote_events(again, raw_record_stream(spark, landing, "*"))
    assert sorted(r.user_id for r in again.read(EVENTS_CLEAN).collect()) == ["a", "b", "c", "d"]
    added = again.audit_log().where("operation = 'merge'").agg(F.sum("rows_written")).first()[0]
    assert added == 4
