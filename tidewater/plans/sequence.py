"""The whole load sequence, from raw files to the click-path and abandoned-cart reports.

Run on empty tables, in order: orders history, users history, events
history, raw-event landing, user merge, event promotion, incremental order
files; then the reports over the tables so written. Every write is recorded
in the audit log.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.lakehouse import Lakehouse
from tidewater.plans.customers import abandoned_carts
from tidewater.plans.loads import (
    PARSED_PAYLOADS_CTE,
    USERS_AFTER_UPDATE_CTE,
    DEFAULT_LOAD_TIME,
    EVENTS_CLEAN,
    EVENTS_RAW,
    ORDERS,
    USERS,
    load_event_history,
    load_order_history,
    load_user_history,
    merge_updates,
    promote,
)
from tidewater.plans.offsets import load_unseen
from tidewater.plans.reshaping import clickpaths, transactions
from tidewater.session import ShopTables, new_workspace
from tidewater.sources.catalog import create_database
from tidewater.streaming.loads import ingest_new_orders

NEW_ORDER_FILES = "recent_orders*.parquet"


def load_sequence(
    lh: Lakehouse,
    tables: ShopTables,
    new_orders_folder: str | None = None,
    new_orders_pattern: str | None = NEW_ORDER_FILES,
    loaded_at: datetime = DEFAULT_LOAD_TIME,
) -> None:
    """Load what ``lh`` does not hold yet: the histories once, then new messages, user updates, events and orders.

    Run it again whenever data has arrived, or after a stop. Every step leaves
    out what was loaded before, and one that has nothing to do writes no audit
    row, so a first run records seven writes, however often it was resumed.
    """
    load_histories(lh, tables, loaded_at)
    load_delivery(lh, tables.kafka_feed, tables.user_updates, new_orders_folder or tables.source_dir, new_orders_pattern)


def load_histories(lh: Lakehouse, tables: ShopTables, loaded_at: datetime = DEFAULT_LOAD_TIME) -> None:
    """Load the historical orders, users and events into tables that do not exist yet."""
    if not lh.exists(ORDERS):
        load_order_history(lh, tables)
    if not lh.exists(USERS):
        load_user_history(lh, tables, loaded_at)
    if not lh.exists(EVENTS_CLEAN):
        load_event_history(lh, tables)


def load_delivery(lh: Lakehouse, messages: DataFrame, updates: DataFrame, orders_folder: str, orders_pattern: str | None = None) -> None:
    """Load messages, user updates and order files, leaving out all that was loaded before."""
    load_unseen(lh, messages)
    merge_updates(lh, updates, skip_unchanged=True)
    landed = lh.read_appended(EVENTS_RAW, after=lh.last_write(EVENTS_CLEAN, "merge"))
    if landed is not None:
        promote(lh, landed)
    ingest_new_orders(lh, orders_folder, orders_pattern)


def count_loaded(lh: Lakehouse, load: Callable[[], None]) -> list[tuple[str, int, int, int]]:
    """Run ``load``, whose merges delete nothing; returns each table's name, rows inserted, rows updated and rows in total."""
    tables = (ORDERS, USERS, EVENTS_CLEAN, EVENTS_RAW)
    before, writes = {t: lh.read(t).count() if lh.exists(t) else 0 for t in tables}, lh.writes()
    load()
    changed = {r.table_name: r.rows for r in lh.audit_log().where(F.col("seq") > writes).groupBy("table_name").agg(F.sum("rows_written").alias("rows")).collect()}
    after = {t: lh.read(t).count() for t in tables}
    return [(t, after[t] - before[t], changed.get(t, 0) - (after[t] - before[t]), after[t]) for t in tables]


def audit_rows(lh: Lakehouse) -> DataFrame:
    return lh.audit_log().select("seq", "table_name", "operation", "rows_written").orderBy("seq")


def run_load_audit_log(spark: SparkSession, source_dir: str) -> DataFrame:
    lh = Lakehouse(spark, new_workspace(spark, "load-sequence"))
    load_sequence(lh, ShopTables(spark, source_dir))
    return audit_rows(lh)


def run_ingest_new_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    tables = ShopTables(spark, source_dir)
    lh = Lakehouse(spark, new_workspace(spark, "new-orders"))
    load_order_history(lh, tables)
    ingest_new_orders(lh, tables.source_dir, NEW_ORDER_FILES)
    return lh.read(ORDERS)


def _published(spark: SparkSession, purpose: str, source_dir: str) -> str:
    """Run the load sequence in a new workspace and publish its tables as views; returns the database."""
    root = new_workspace(spark, purpose)
    lh = Lakehouse(spark, f"{root}/tables")
    load_sequence(lh, ShopTables(spark, source_dir))
    database = create_database(spark, f"{root}/db")
    lh.publish_views(database)
    return database


def run_raw_to_clickpaths(spark: SparkSession, source_dir: str) -> DataFrame:
    db = _published(spark, "raw-to-clickpaths", source_dir)
    return clickpaths(
        spark.table(f"{db}.{EVENTS_CLEAN}"), transactions(spark.table(f"{db}.{ORDERS}"), spark.table(f"{db}.{USERS}"))
    )


def run_raw_to_abandoned_carts(spark: SparkSession, source_dir: str) -> DataFrame:
    db = _published(spark, "raw-to-carts", source_dir)
    return abandoned_carts(
        spark.table(f"{db}.{USERS}"), spark.table(f"{db}.{ORDERS}"), spark.table(f"{db}.{EVENTS_CLEAN}")
    )


# Expected audit rows of the load sequence, as DuckDB SQL used by the tests.
LOAD_AUDIT_LOG_SQL = "WITH " + PARSED_PAYLOADS_CTE + "," + USERS_AFTER_UPDATE_CTE + """
SELECT 1 AS seq, 'sales' AS table_name, 'replace' AS operation, (SELECT count(*) FROM order_history) AS rows_written
UNION ALL SELECT 2, 'users', 'replace', (SELECT count(*) FROM shop_users)
UNION ALL SELECT 3, 'events_clean', 'replace', (SELECT count(*) FROM site_events)
UNION ALL SELECT 4, 'events_raw', 'append', (SELECT count(*) FROM kafka_feed)
UNION ALL SELECT 5, 'users', 'merge',
  (SELECT count(*) FROM src s WHERE s.user_id IS NULL OR s.user_id NOT IN (SELECT user_id FROM tgt WHERE user_id IS NOT NULL))
  + (SELECT count(*) FROM tgt t JOIN src s ON t.user_id = s.user_id WHERE t.email IS NULL AND s.email IS NOT NULL)
UNION ALL SELECT 6, 'events_clean', 'merge', (SELECT count(*) FROM promoted) - (SELECT count(*) FROM site_events)
UNION ALL SELECT 7, 'sales', 'append', (SELECT count(*) FROM recent_orders)
"""
