"""Corrections by day, offset ranges and expired versions, on small made-up tables."""

import pytest

from tidewater import lakehouse
from tidewater.lakehouse import Lakehouse
from tidewater.plans.corrections import EVENTS_BY_DATE, corrected_days, correct_events, corrections
from tidewater.plans.lifecycle import LeftoverData, expire_and_list_versions
from tidewater.plans.loads import EVENTS_RAW, event_date
from tidewater.plans.offsets import load_and_report_ranges, load_unseen, loaded_ranges, offset_ranges
from tidewater.schemas import EVENT, RAW_RECORD
from tidewater.session import subfolders

DAY = 86_400_000_000


def _message(offset, text="{}", partition=0, topic="t"):
    return (None, offset, partition, 5, topic, bytearray(text.encode()))


def _messages(spark, rows):
    return spark.createDataFrame(rows, RAW_RECORD)


def test_only_changed_days_are_written(spark, scratch):
    lh = Lakehouse(spark, scratch)
    event = ["iOS", None, "cart", None]
    history = [(*event, day * DAY + n, None, None, None, None, f"u{n}") for day in range(4) for n in (1, 2, 2)]
    lh.replace(EVENTS_BY_DATE, event_date(spark.createDataFrame(history, EVENT)), partition_by=["event_date"])
    texts = [
        f'{{"device":"iOS","event_name":"cart","event_timestamp":{1},"user_id":"u1"}}',  # as it is
        f'{{"device":"Linux","event_timestamp":{DAY + 2},"user_id":"u2"}}',  # changes two equal rows
        f'{{"device":"Linux","event_timestamp":{9 * DAY},"user_id":"u2"}}',  # a new day
        '{"device":"Linux","user_id":"u2"}', "{",
    ]
    feed = _messages(spark, [_message(n, t) for n, t in enumerate(texts * 2)])
    days = sorted(tuple(r)[1:] for r in correct_events(lh, feed).collect())
    assert days == sorted([(3, 0, 0, 3, False), (3, 2, 0, 3, True), (3, 0, 0, 3, False), (3, 0, 0, 3, False), (0, 0, 1, 1, True)])
    rows = lh.read(EVENTS_BY_DATE)
    assert rows.count() == 13 and rows.where("device = 'Linux'").count() == 3
    assert subfolders(spark, lh.segments(EVENTS_BY_DATE)[1]) == ["event_date=1970-01-02", "event_date=1970-01-10"]
    writes = lh.writes()
    assert not any(r.changed for r in correct_events(lh, feed).collect()) and lh.writes() == writes
    assert Lakehouse(spark, scratch).read(EVENTS_BY_DATE).count() == 13


def _event(user, time, device="iOS", items=None):
    return (device, None, "cart", None, time, None, items, None, None, user)


def test_few_corrections_leave_the_stored_rows_unshuffled(spark):
    cart = [(None, "M_PREM_K", None, None, 9.5, 1), None]
    target = event_date(spark.createDataFrame([_event("u", 1), _event("u", 1, "Linux"), _event("u", 2), _event("u", 2), _event(None, 1), _event("v", None), _event("w", 3, items=cart)], EVENT))
    source = event_date(spark.createDataFrame([_event("u", 1), _event("u", 2, None), _event("v", 1), _event("w", 3, items=cart)], EVENT))
    changed = corrections(target, source).checkpoint()
    assert sorted((r.user_id, r.event_timestamp, r._change) for r in changed.collect()) == [("u", 1, "updated"), ("u", 2, "updated"), ("u", 2, "updated"), ("v", 1, "inserted")]
    days = corrected_days(target, changed)
    found = sorted(((r.user_id, r.event_timestamp, r.device, len(r["items"] or [])) for r in days.collect()), key=repr)
    wanted = [("u", 1, "iOS", 0), ("u", 1, "iOS", 0), ("u", 2, None, 0), ("u", 2, None, 0), (None, 1, "iOS", 0), ("v", None, "iOS", 0), ("v", 1, "iOS", 0), ("w", 3, "iOS", 2)]
    assert found == sorted(wanted, key=repr)
    assert "SortMergeJoin" not in days._jdf.queryExecution().sparkPlan().toString()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for corrections too many to broadcast
    try:
        again = corrected_days(target, corrections(target, source).checkpoint())
        assert "SortMergeJoin" in again._jdf.queryExecution().sparkPlan().toString()
        assert sorted(map(repr, again.collect())) == sorted(map(repr, days.collect()))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_messages_load_once_by_their_offsets(spark, scratch):
    lh = Lakehouse(spark, scratch)
    first = _messages(spark, [_message(n) for n in (1, 2, 2, 5)] + [_message(2_000_000, partition=1)])
    second = _messages(spark, [_message(n) for n in (2, 3, 4, 9, 9)] + [_message(1, topic="other")])
    assert [tuple(r) for r in load_and_report_ranges(lh, first).orderBy("partition", "first_offset").collect()] == [("t", 0, 1, 2, 2), ("t", 0, 5, 5, 1), ("t", 1, 2_000_000, 2_000_000, 1)]
    report = {tuple(r) for r in load_and_report_ranges(Lakehouse(spark, scratch), second).collect()}
    assert report == {("other", 0, 1, 1, 1), ("t", 0, 1, 5, 2), ("t", 0, 9, 9, 1), ("t", 1, 2_000_000, 2_000_000, 0)}
    lh = Lakehouse(spark, scratch)
    assert load_unseen(lh, second) == 0 and lh.read(EVENTS_RAW).count() == 8
    assert "events_raw/v" not in loaded_ranges(lh)._jdf.queryExecution().toString().replace("_offsets/v", "")


def test_ranges_go_on_across_blocks(spark):
    offsets = spark.range(999_990, 1_000_010).selectExpr("'t' as topic", "0L as partition", "id as offset")
    assert [tuple(r) for r in offset_ranges(offsets.union(offsets)).collect()] == [("t", 0, 999_990, 1_000_009)]


def test_expired_versions_cannot_be_read(spark, scratch, monkeypatch):
    lh = Lakehouse(spark, scratch)
    lh.replace("t", spark.range(3))
    lh.append("t", spark.range(2))
    lh.replace("t", spark.range(4))
    lh.append("t", spark.range(1))
    states = [tuple(r) for r in expire_and_list_versions(Lakehouse(spark, scratch), keep=2).collect()]
    assert states == [("t", 1, "replace", False, None), ("t", 2, "append", False, None), ("t", 3, "replace", True, 4), ("t", 4, "append", True, 5)]
    again = Lakehouse(spark, scratch)
    with pytest.raises(KeyError):
        again.snapshot("t")
    writes = again.writes()
    assert expire_and_list_versions(again, keep=2).count() == 4 and again.writes() == writes
    again.replace("t", spark.range(7))
    monkeypatch.setattr(lakehouse, "_made", set())  # as if an earlier process had written the tables
    with pytest.raises(LeftoverData):
        expire_and_list_versions(again)
    assert again.read("t").count() == 7 and not again.history("t")[-2]["readable"]
