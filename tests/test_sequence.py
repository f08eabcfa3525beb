"""The full load sequence: audit rows, and reports over written tables equal the lazy reports."""

from tidewater.lakehouse import Lakehouse
from tidewater.operators.merge import merge_counts
from tidewater.plans.loads import promote_events, update_users, users_with_load_time
from tidewater.plans.reshaping import clickpaths, run_clickpaths, transactions
from tidewater.plans.sequence import audit_rows, load_sequence
from tidewater.plans.loads import EVENTS_CLEAN, ORDERS, USERS
from tidewater.session import ShopTables


def _bag(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_load_sequence_audit_and_outputs(spark, sf0001, scratch):
    tables = ShopTables(spark, sf0001)
    lh = Lakehouse(spark, scratch)
    load_sequence(lh, tables)
    log = [(r.seq, r.table_name, r.operation, r.rows_written) for r in audit_rows(lh).collect()]
    merged = update_users(users_with_load_time(tables.shop_users), tables.user_updates)
    counts = merged.agg(*merge_counts(merged)).head()
    expected = [
        (1, "sales", "replace", tables.order_history.count()),
        (2, "users", "replace", tables.shop_users.count()),
        (3, "events_clean", "replace", tables.site_events.count()),
        (4, "events_raw", "append", tables.kafka_feed.count()),
        (5, "users", "merge", counts.inserted + counts.updated),
        (6, "events_clean", "merge", promote_events(tables.site_events, tables.kafka_feed).count()),
        (7, "sales", "append", tables.recent_orders.count()),
    ]
    assert log == expected
    written = clickpaths(lh.read(EVENTS_CLEAN), transactions(lh.read(ORDERS), lh.read(USERS)))
    assert _bag(written) == _bag(run_clickpaths(spark, sf0001))


def test_sequence_resumes_after_a_stop(spark, sf0001, scratch):
    from tidewater.plans import loads

    tables = ShopTables(spark, sf0001)
    full = Lakehouse(spark, f"{scratch}/full")
    load_sequence(full, tables)
    stopped = Lakehouse(spark, f"{scratch}/stopped")
    loads.load_order_history(stopped, tables)
    loads.load_user_history(stopped, tables)
    loads.load_event_history(stopped, tables)
    loads.ingest_raw(stopped, tables.kafka_feed)
    resumed = Lakehouse(spark, f"{scratch}/stopped")
    load_sequence(resumed, tables)
    load_sequence(resumed, tables)
    assert _bag(audit_rows(resumed)) == _bag(audit_rows(full))
    for table in (ORDERS, USERS, EVENTS_CLEAN):
        assert resumed.read(table).count() == full.read(table).count()


def test_next_day_loads_exactly_what_is_new(spark, sf0001, scratch):
    """A second run with new orders, updates and messages; then one without."""
    day_two = f"{scratch}/day2"
    tables = ShopTables(spark, sf0001)
    lh = Lakehouse(spark, f"{scratch}/lake")
    load_sequence(lh, tables)
    before = {t: lh.read(t).count() for t in (ORDERS, USERS, EVENTS_CLEAN, "events_raw")}
    tables.kafka_feed.unionByName(tables.next_feed).write.parquet(f"{day_two}/kafka_feed.parquet")
    # Made-up new user, beside all updates sent before.
    new_user = spark.sql("SELECT 'new-user' AS user_id, 1L AS user_first_touch_timestamp, 'n@example.com' AS email, timestamp'2026-06-02' AS updated")
    tables.user_updates.unionByName(new_user).write.parquet(f"{day_two}/user_updates.parquet")
    tables.recent_orders.limit(3).write.parquet(f"{day_two}/recent_orders_2.parquet")
    later = ShopTables(spark, day_two)
    load_sequence(lh, later)
    assert lh.read(ORDERS).count() == before[ORDERS] + 3
    assert lh.read(USERS).count() == before[USERS] + 1
    assert lh.read("events_raw").count() == before["events_raw"] + tables.next_feed.count()
    expected = promote_events(tables.site_events, tables.kafka_feed.unionByName(tables.next_feed)).select("user_id", "event_timestamp").distinct().count()
    assert lh.read(EVENTS_CLEAN).count() == tables.site_events.count() + expected
    writes = lh.writes()
    load_sequence(lh, later)
    assert lh.writes() == writes
