"""Edge cases: reordered merge sources, scoped inserts, dedupe maxima and empty inputs."""

import json
from datetime import date, datetime, timezone

from tidewater.lakehouse import Lakehouse
from tidewater.operators.merge import ACTION, merge_rows, s
from tidewater.operators.quality import at_most_one_per, is_unique
from tidewater.plans.loads import dedupe_user_updates, event_date, insert_scoped
from tidewater.plans.orders import king_size_revenue
from tidewater.plans.events import purchase_summary_stats
from tidewater.schemas import EVENT, EVENT_COLUMNS, ORDER, RAW_RECORD


def test_merge_binds_source_columns_by_name(spark):
    target = spark.createDataFrame([("a", 1, "x")], "k string, n int, v string")
    source = spark.createDataFrame([("y", "a", 2), ("z", "b", 3)], "v string, k string, n int")
    merged = merge_rows(target, source, ["k"], update={"v": s("v")}).drop(ACTION)
    assert merged.columns == ["k", "n", "v"]
    assert sorted(tuple(r) for r in merged.collect()) == [("a", 1, "y"), ("b", 3, "z")]


def _raw(spark, payloads):
    rows = [(b"k", i, 0, 1780000000000, "clickstream", json.dumps(p).encode()) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, RAW_RECORD)


def test_scoped_insert_never_inserts_old_events(spark, scratch):
    day = date(2026, 6, 1)
    recent = int(datetime(2026, 5, 30, tzinfo=timezone.utc).timestamp() * 1_000_000)
    old = int(datetime(2026, 4, 1, tzinfo=timezone.utc).timestamp() * 1_000_000)
    # Made-up events for the test: one old event already in the table, one old and one recent new event.
    history = spark.createDataFrame([("iOS", None, "main", None, old, None, [], "google", None, "u1")], EVENT)
    lh = Lakehouse(spark, scratch)
    lh.replace("events", event_date(history), partition_by=["event_date"])
    raw = _raw(spark, [
        {"user_id": "u1", "event_timestamp": old, "event_name": "main"},
        {"user_id": "u2", "event_timestamp": old, "event_name": "main"},
        {"user_id": "u3", "event_timestamp": recent, "event_name": "main"},
    ])
    assert insert_scoped(lh, "events", raw, day, 7) == 1
    assert insert_scoped(lh, "events", raw, day, 7) == 0
    keys = sorted((r.user_id, r.event_timestamp) for r in lh.read("events").select(*EVENT_COLUMNS).collect())
    assert keys == [("u1", old), ("u3", recent)]


def test_dedupe_maxima_come_from_different_rows(spark):
    t1 = datetime(2026, 6, 1, 1, tzinfo=timezone.utc)
    t2 = datetime(2026, 6, 1, 2, tzinfo=timezone.utc)
    # Made-up user updates for the test.
    updates = spark.createDataFrame(
        [("u1", 1, "b@x", t1), ("u1", 1, "a@x", t2), ("u2", 2, None, t1), ("u2", 2, None, t2)],
        "user_id string, user_first_touch_timestamp bigint, email string, updated timestamp",
    )
    got = {r.user_id: (r.email, r.updated.replace(tzinfo=None)) for r in dedupe_user_updates(updates).collect()}
    assert got["u1"][0] == "b@x" and got["u1"][1] == datetime(2026, 6, 1, 2)
    assert got["u2"][0] is None


def test_empty_inputs(spark):
    empty_users = spark.createDataFrame([], "user_id string, email string")
    assert is_unique(empty_users, ["user_id"]).head().is_unique is None
    assert at_most_one_per(empty_users, "email", "user_id").head().at_most_one is None
    stats = purchase_summary_stats(spark.createDataFrame([], EVENT)).head()
    assert all(v is None for v in stats)
    assert king_size_revenue(spark.createDataFrame([], ORDER)).count() == 0


def test_promotion_rerun_inserts_nothing(spark, sf0001, scratch):
    from tidewater.plans.loads import EVENTS_CLEAN, promote
    from tidewater.session import read_table

    lh = Lakehouse(spark, scratch)
    lh.replace(EVENTS_CLEAN, read_table(spark, sf0001, "site_events"))
    raw = read_table(spark, sf0001, "kafka_feed")
    first = promote(lh, raw)
    before = lh.read(EVENTS_CLEAN).count()
    assert first > 0
    assert promote(lh, raw) == 0
    assert lh.read(EVENTS_CLEAN).count() == before
    assert [r.rows_written for r in lh.audit_log().orderBy("seq").collect()][-1] == 0


def test_time_parts_ignore_the_session_zone(spark):
    from tidewater.plans.orders import sale_time_parts

    # 02:08 UTC on 8 March 2026 is in the daylight-saving gap of Los Angeles local time.
    micros = int(datetime(2026, 3, 8, 2, 8, 8, 480404, tzinfo=timezone.utc).timestamp()) * 1_000_000 + 480404
    orders = spark.createDataFrame([(1, None, micros, None, None, None, None)], ORDER)
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        row = sale_time_parts(orders).head()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert row.time_string == "02:08:08.480404"
    assert row.date_string == "March 08, 2026" and str(row.dt) == "2026-03-08"
    assert (row.minute, row.second, row.dayofweek) == (8, 8, 1)
