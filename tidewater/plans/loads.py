"""Load jobs: history loads, raw-event landing, event promotion and user merges.

Builders here are pure DataFrame functions; the ``run_*`` jobs write real
tables through a :class:`~tidewater.lakehouse.Lakehouse` in a fresh folder
under the shared checkpoint folder and return the table they leave behind.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.json import with_parsed_columns
from tidewater.functions.time import micros_to_date, millis_to_date
from tidewater.lakehouse import Lakehouse
from tidewater.operators.dedupe import greatest_record_per_key, max_per_key
from tidewater.operators.joins import anti_join_large
from tidewater.operators.merge import ACTION, merge_into, merge_rows, s, t
from tidewater.schemas import EVENT, EVENT_COLUMNS, EVENT_KEY, RAW_RECORD
from tidewater.session import ShopTables, new_workspace

DEFAULT_LOAD_TIME = datetime(2026, 6, 1, tzinfo=timezone.utc)
DEFAULT_RAW_CUTOFF = date(2026, 5, 30)
DEFAULT_SCOPE_DAY = date(2026, 6, 1)
DEFAULT_SCOPE_DAYS = 7

# Table names of the load sequence.
ORDERS, USERS, EVENTS_CLEAN, EVENTS_RAW, PRODUCTS = "sales", "users", "events_clean", "events_raw", "products"
EVENTS_SET_ASIDE = "events_set_aside"  # streamed payloads without a user or event time


# ---------------------------------------------------------------- builders


def users_with_load_time(users: DataFrame, loaded_at: datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    """Users stamped with one load time, ``updated`` first."""
    return users.select(
        F.lit(loaded_at).cast("timestamp").alias("updated"),
        "user_id",
        "user_first_touch_timestamp",
        "email",
    )


def raw_events(raw: DataFrame) -> DataFrame:
    """Message records with their UTC arrival date (``timestamp`` is epoch milliseconds)."""
    return raw.select(
        *[F.col(f.name).cast(f.dataType) for f in RAW_RECORD.fields],
        millis_to_date(F.col("timestamp")).alias("date"),
    )


def parse_event_payloads(raw: DataFrame) -> DataFrame:
    """Partition, offset and the ten event fields parsed from each record's JSON value."""
    return with_parsed_columns(raw, "value", EVENT, keep=["partition", "offset"])


def event_payloads(raw: DataFrame) -> DataFrame:
    """The ten event fields of every record, replays included (each value parsed once)."""
    return with_parsed_columns(raw, "value", EVENT)


def keyed(events: DataFrame) -> DataFrame:
    return events.where(F.col("user_id").isNotNull() & F.col("event_timestamp").isNotNull())


def unkeyed(events: DataFrame) -> DataFrame:
    """Payloads without a user or event time: set aside, never inserted."""
    return events.where(F.col("user_id").isNull() | F.col("event_timestamp").isNull())


def dedupe_event_payloads(raw: DataFrame) -> DataFrame:
    """The greatest whole payload per (user_id, event_timestamp), NULL keys forming groups."""
    return greatest_record_per_key(event_payloads(raw), EVENT_KEY)


def promotable_events(raw: DataFrame) -> DataFrame:
    """Keyed payloads, one (the greatest) per key."""
    return greatest_record_per_key(keyed(event_payloads(raw)), EVENT_KEY)


def new_events(target: DataFrame, candidates: DataFrame) -> DataFrame:
    """Candidates whose (user_id, event_timestamp) no target row has; NULLs never match.

    Only target rows near the candidates' event times are read for matching.
    """
    return anti_join_large(candidates, target, EVENT_KEY, range_key="event_timestamp")


def promote_events(target: DataFrame, raw: DataFrame) -> DataFrame:
    """The rows to insert into the clean events table from a batch of raw records."""
    return new_events(target, promotable_events(raw))


def insert_new_events(target: DataFrame, raw: DataFrame, traffic_source: str | None = None) -> DataFrame:
    """Every unmatched payload, repeats included, optionally only from one traffic source."""
    payloads = event_payloads(raw)
    if traffic_source is not None:
        payloads = payloads.where(F.col("traffic_source") == F.lit(traffic_source))
    return new_events(target, payloads)


def in_scope(events: DataFrame, day: date, days: int) -> DataFrame:
    """Events on or after ``day - days`` (UTC date of the event time)."""
    return events.where(micros_to_date(F.col("event_timestamp")) >= F.lit(day - timedelta(days=days)))


def dedupe_user_updates(updates: DataFrame) -> DataFrame:
    """One row per (user_id, first touch): greatest email and latest update, taken separately."""
    return max_per_key(updates, ["user_id", "user_first_touch_timestamp"], ["email", "updated"])


def dedupe_user_emails(updates: DataFrame) -> DataFrame:
    return max_per_key(updates, ["user_id"], ["email"])


def one_update_per_user(updates: DataFrame) -> DataFrame:
    """Each user's greatest email, latest update and earliest first touch, taken separately."""
    return updates.groupBy("user_id").agg(
        F.min("user_first_touch_timestamp").alias("user_first_touch_timestamp"), F.max("email").alias("email"), F.max("updated").alias("updated")
    )


def _fill_emails() -> dict:
    """How user updates merge into users: they fill missing emails of known users and add new users."""
    return {
        "keys": ["user_id"],
        "update": {"email": s("email"), "updated": s("updated")},
        "update_when": t("email").isNull() & s("email").isNotNull(),
    }


def update_users(users: DataFrame, updates: DataFrame) -> DataFrame:
    """Fill missing emails of known users and add new users (result carries ``_merge_action``)."""
    return merge_rows(users, one_update_per_user(updates), **_fill_emails())


def latest_update_per_user(updates: DataFrame) -> DataFrame:
    """The latest update of each user; ties go to the greatest email, NULL lowest."""
    best = F.max(F.struct("updated", "email", "user_first_touch_timestamp")).alias("r")
    return updates.groupBy("user_id").agg(best).select(
        "user_id", F.col("r.user_first_touch_timestamp").alias("user_first_touch_timestamp"), F.col("r.email").alias("email")
    )


def merge_user_emails(lh: Lakehouse, table: str, updates: DataFrame) -> int:
    """Upsert: matched users take the latest email, even NULL; new users are inserted."""
    return merge_into(lh, table, latest_update_per_user(updates), ["user_id"], update={"email": s("email")})


def merge_user_emails_with_deletes(lh: Lakehouse, table: str, updates: DataFrame) -> int:
    """Upsert that deletes users whose latest update withdraws the email (NULL email).

    Matched users with a NULL latest email are deleted, other matched users take
    the new email, and unmatched users are inserted.
    """
    return merge_into(lh, table, latest_update_per_user(updates), ["user_id"], update={"email": s("email")}, delete_when=s("email").isNull())


# ---------------------------------------------------------------- jobs


def _lakehouse(spark: SparkSession, purpose: str) -> Lakehouse:
    return Lakehouse(spark, new_workspace(spark, purpose))


def load_order_history(lh: Lakehouse, tables: ShopTables) -> int:
    return lh.replace(ORDERS, tables.order_history)


def load_user_history(lh: Lakehouse, tables: ShopTables, loaded_at: datetime = DEFAULT_LOAD_TIME) -> int:
    return lh.replace(USERS, users_with_load_time(tables.shop_users, loaded_at))


def load_event_history(lh: Lakehouse, tables: ShopTables) -> int:
    """Load the historical events in order of time, so that later loads can skip all days but their own."""
    return lh.replace(EVENTS_CLEAN, tables.site_events.repartitionByRange("event_timestamp").sortWithinPartitions("event_timestamp"))


def ingest_raw(lh: Lakehouse, raw: DataFrame, after: date | None = None) -> int:
    """Append raw records with their arrival date, optionally only those after a date."""
    rows = raw_events(raw)
    if after is not None:
        rows = rows.where(F.col("date") > F.lit(after))
    return lh.append(EVENTS_RAW, rows)


def promote(lh: Lakehouse, raw: DataFrame) -> int:
    """Insert unseen, deduplicated events from raw records into the clean events table.

    Payloads are parsed once into a checkpoint; those without a user or event
    time are appended to a set-aside folder beside the table for inspection and
    are never inserted.
    """
    payloads = event_payloads(raw).checkpoint(eager=True)
    unkeyed(payloads).write.mode("append").parquet(lh.segment_path(EVENTS_CLEAN, "_set_aside"))
    candidates = greatest_record_per_key(keyed(payloads), EVENT_KEY)
    return lh.append(EVENTS_CLEAN, new_events(lh.read(EVENTS_CLEAN), candidates), operation="merge")


def merge_updates(lh: Lakehouse, updates: DataFrame, skip_unchanged: bool = False) -> int:
    return merge_into(lh, USERS, one_update_per_user(updates), skip_unchanged=skip_unchanged, **_fill_emails())


def run_load_order_history(spark: SparkSession, source_dir: str) -> DataFrame:
    lh = _lakehouse(spark, "load-orders")
    load_order_history(lh, ShopTables(spark, source_dir))
    return lh.read(ORDERS)


def run_load_user_history(spark: SparkSession, source_dir: str, loaded_at: datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    lh = _lakehouse(spark, "load-users")
    load_user_history(lh, ShopTables(spark, source_dir), loaded_at)
    return lh.read(USERS)


def run_load_event_history(spark: SparkSession, source_dir: str) -> DataFrame:
    lh = _lakehouse(spark, "load-events")
    load_event_history(lh, ShopTables(spark, source_dir))
    return lh.read(EVENTS_CLEAN)


def run_ingest_raw_events(spark: SparkSession, source_dir: str) -> DataFrame:
    lh = _lakehouse(spark, "ingest-raw")
    ingest_raw(lh, ShopTables(spark, source_dir).kafka_feed)
    return lh.read(EVENTS_RAW)


def run_ingest_raw_events_after(spark: SparkSession, source_dir: str, cutoff: date = DEFAULT_RAW_CUTOFF) -> DataFrame:
    lh = _lakehouse(spark, "ingest-raw-after")
    ingest_raw(lh, ShopTables(spark, source_dir).kafka_feed, after=cutoff)
    return lh.read(EVENTS_RAW)


def run_parse_event_payloads(spark: SparkSession, source_dir: str) -> DataFrame:
    return parse_event_payloads(ShopTables(spark, source_dir).kafka_feed)


def run_dedupe_event_payloads(spark: SparkSession, source_dir: str) -> DataFrame:
    return dedupe_event_payloads(ShopTables(spark, source_dir).kafka_feed)


def run_promote_events(spark: SparkSession, source_dir: str) -> DataFrame:
    tables = ShopTables(spark, source_dir)
    lh = _lakehouse(spark, "promote-events")
    load_event_history(lh, tables)
    promote(lh, tables.kafka_feed)
    return lh.read(EVENTS_CLEAN)


def _run_insert(spark: SparkSession, source_dir: str, traffic_source: str | None) -> DataFrame:
    tables = ShopTables(spark, source_dir)
    lh = _lakehouse(spark, "insert-events")
    load_event_history(lh, tables)
    fresh = insert_new_events(lh.read(EVENTS_CLEAN), tables.kafka_feed, traffic_source)
    lh.append(EVENTS_CLEAN, fresh, operation="merge")
    return lh.read(EVENTS_CLEAN)


def run_insert_new_events(spark: SparkSession, source_dir: str) -> DataFrame:
    return _run_insert(spark, source_dir, None)


def run_insert_new_email_events(spark: SparkSession, source_dir: str) -> DataFrame:
    return _run_insert(spark, source_dir, "email")


def run_dedupe_user_emails(spark: SparkSession, source_dir: str) -> DataFrame:
    return dedupe_user_emails(ShopTables(spark, source_dir).user_updates)


def run_dedupe_user_updates(spark: SparkSession, source_dir: str) -> DataFrame:
    return dedupe_user_updates(ShopTables(spark, source_dir).user_updates)


def run_update_users(spark: SparkSession, source_dir: str, loaded_at: datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    tables = ShopTables(spark, source_dir)
    lh = _lakehouse(spark, "update-users")
    load_user_history(lh, tables, loaded_at)
    merge_updates(lh, tables.user_updates)
    return lh.read(USERS)


def run_merge_user_emails(spark: SparkSession, source_dir: str) -> DataFrame:
    tables = ShopTables(spark, source_dir)
    lh = _lakehouse(spark, "merge-emails")
    lh.replace("user_emails", tables.shop_users)
    merge_user_emails(lh, "user_emails", tables.user_updates)
    return lh.read("user_emails")


def run_merge_delete_matched(spark: SparkSession, source_dir: str) -> DataFrame:
    tables = ShopTables(spark, source_dir)
    lh = _lakehouse(spark, "merge-delete")
    lh.replace("user_emails", tables.shop_users)
    merge_user_emails_with_deletes(lh, "user_emails", tables.user_updates)
    return lh.read("user_emails")


def run_overwrite_events_keep_version(spark: SparkSession, source_dir: str) -> DataFrame:
    tables = ShopTables(spark, source_dir)
    lh = _lakehouse(spark, "overwrite-events")
    load_event_history(lh, tables)
    promote(lh, tables.kafka_feed)
    lh.replace(EVENTS_CLEAN, tables.site_events)
    return lh.read(EVENTS_CLEAN)


def run_read_events_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    tables = ShopTables(spark, source_dir)
    lh = _lakehouse(spark, "events-snapshot")
    load_event_history(lh, tables)
    promote(lh, tables.kafka_feed)
    lh.replace(EVENTS_CLEAN, tables.site_events)
    return lh.snapshot(EVENTS_CLEAN, 1)


# Literal products appended to the catalog copy (prices are decimal literals stored as doubles).
NEW_PRODUCTS = [
    ("M_HYBR_K", "Hybrid King Mattress", 1699.99),
    ("P_DOWN_Q", "Down Queen Pillow", 129.95),
]


def append_literal_rows(lh: Lakehouse, table: str, rows, times: int = 1) -> None:
    """Append literal rows; nothing checks keys, so repeating repeats them."""
    target = lh.read(table)
    for _ in range(times):
        lh.append(table, lh.spark.createDataFrame(rows, target.schema))


def run_append_catalog_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    lh = _lakehouse(spark, "products")
    lh.replace(PRODUCTS, ShopTables(spark, source_dir).product_catalog)
    append_literal_rows(lh, PRODUCTS, NEW_PRODUCTS, times=2)
    return lh.read(PRODUCTS)


# ---------------------------------------------------------------- chain outputs, computed lazily


def orders_after_load(tables: ShopTables) -> DataFrame:
    """The orders table after the history load and the new-order load: every row, no dedupe."""
    return tables.order_history.unionByName(tables.recent_orders)


def users_after_update(tables: ShopTables, loaded_at: datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    """The users table after the history load and the merge of user updates."""
    users = users_with_load_time(tables.shop_users, loaded_at)
    return update_users(users, tables.user_updates).drop(ACTION)


def events_after_promotion(tables: ShopTables) -> DataFrame:
    """The clean events table after the history load and the promotion of raw events."""
    history = tables.site_events
    return history.unionByName(promote_events(history, tables.kafka_feed))


# ---------------------------------------------------------------- scoped insert


def event_date(events: DataFrame) -> DataFrame:
    """Events with the UTC date of their event time, the partition column of the scoped table."""
    return events.withColumn("event_date", micros_to_date(F.col("event_timestamp")))


def insert_scoped(lh: Lakehouse, table: str, raw: DataFrame, day: date, days: int) -> int:
    """Insert deduplicated unseen events, matching only against recent days of the table.

    The table is partitioned by ``event_date``; only partitions on or after
    ``day - days`` are read for matching and only those receive new files, so
    the cost follows the window, not the table. Source events outside the
    window are never inserted, so an old event cannot come in twice.
    """
    cutoff = F.lit(day - timedelta(days=days))
    recent = lh.read(table).where(F.col("event_date") >= cutoff).select(*EVENT_COLUMNS)
    candidates = in_scope(promotable_events(raw), day, days)
    fresh = event_date(new_events(recent, candidates))
    return lh.append(table, fresh, operation="merge", partition_by=["event_date"])


def run_insert_new_events_scoped(
    spark: SparkSession, source_dir: str, day: date = DEFAULT_SCOPE_DAY, days: int = DEFAULT_SCOPE_DAYS
) -> DataFrame:
    tables = ShopTables(spark, source_dir)
    lh = _lakehouse(spark, "insert-scoped")
    lh.replace("events_by_date", event_date(tables.site_events), partition_by=["event_date"])
    insert_scoped(lh, "events_by_date", tables.kafka_feed, day, days)
    return lh.read("events_by_date").select(*EVENT_COLUMNS)


# ---------------------------------------------------------------- expected results as DuckDB SQL, used by the tests

LOAD_ORDER_HISTORY_SQL = "SELECT * FROM order_history"

LOAD_USER_HISTORY_SQL = """
SELECT TIMESTAMPTZ '2026-06-01 00:00:00+00' AS updated, user_id, user_first_touch_timestamp, email FROM shop_users
"""

LOAD_EVENT_HISTORY_SQL = "SELECT * FROM site_events"

INGEST_RAW_EVENTS_SQL = """
SELECT key, "offset", "partition", "timestamp", topic, value, CAST(epoch_ms("timestamp") AS DATE) AS date
FROM kafka_feed
"""

INGEST_RAW_EVENTS_AFTER_SQL = INGEST_RAW_EVENTS_SQL + " WHERE CAST(epoch_ms(\"timestamp\") AS DATE) > DATE '2026-05-30'"

DEDUPE_USER_EMAILS_SQL = "SELECT user_id, max(email) AS email FROM user_updates GROUP BY user_id"

DEDUPE_USER_UPDATES_SQL = """
SELECT user_id, user_first_touch_timestamp, max(email) AS email, max(updated) AS updated
FROM user_updates GROUP BY user_id, user_first_touch_timestamp
"""

APPEND_CATALOG_ROWS_SQL = """
SELECT item_id, name, price FROM product_catalog
UNION ALL SELECT 'M_HYBR_K', 'Hybrid King Mattress', 1699.99
UNION ALL SELECT 'P_DOWN_Q', 'Down Queen Pillow', 129.95
UNION ALL SELECT 'M_HYBR_K', 'Hybrid King Mattress', 1699.99
UNION ALL SELECT 'P_DOWN_Q', 'Down Queen Pillow', 129.95
"""

INGEST_NEW_ORDERS_SQL = "SELECT * FROM order_history UNION ALL SELECT * FROM recent_orders"

# The users table after the history load (load time 2026-06-01 UTC) and the merge of updates.
USERS_AFTER_UPDATE_CTE = """
src AS (
  SELECT user_id, min(user_first_touch_timestamp) AS user_first_touch_timestamp, max(email) AS email, max(updated) AS updated
  FROM user_updates GROUP BY user_id
),
tgt AS (
  SELECT TIMESTAMPTZ '2026-06-01 00:00:00+00' AS updated, user_id, user_first_touch_timestamp, email FROM shop_users
),
users AS (
  SELECT CASE WHEN t.email IS NULL AND s.email IS NOT NULL THEN s.updated ELSE t.updated END AS updated,
         t.user_id, t.user_first_touch_timestamp,
         CASE WHEN t.email IS NULL AND s.email IS NOT NULL THEN s.email ELSE t.email END AS email
  FROM tgt t LEFT JOIN src s ON t.user_id = s.user_id
  UNION ALL
  SELECT s.updated, s.user_id, s.user_first_touch_timestamp, s.email FROM src s
  WHERE s.user_id IS NULL OR s.user_id NOT IN (SELECT user_id FROM tgt WHERE user_id IS NOT NULL)
),
orders AS (SELECT * FROM order_history UNION ALL SELECT * FROM recent_orders)"""

UPDATE_USERS_SQL = "WITH " + USERS_AFTER_UPDATE_CTE + "\nSELECT * FROM users"

_LATEST_UPDATE = """
latest AS (
  SELECT user_id, user_first_touch_timestamp, email FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY updated DESC NULLS LAST, email DESC NULLS LAST,
                                 user_first_touch_timestamp DESC NULLS LAST) AS rn
    FROM user_updates) WHERE rn = 1
)"""

MERGE_USER_EMAILS_SQL = "WITH " + _LATEST_UPDATE + """
SELECT t.user_id, t.user_first_touch_timestamp, CASE WHEN s.user_id IS NULL THEN t.email ELSE s.email END AS email
FROM shop_users t LEFT JOIN latest s ON t.user_id = s.user_id
UNION ALL
SELECT s.user_id, s.user_first_touch_timestamp, s.email FROM latest s
WHERE s.user_id IS NULL OR s.user_id NOT IN (SELECT user_id FROM shop_users WHERE user_id IS NOT NULL)
"""

MERGE_DELETE_MATCHED_SQL = "WITH " + _LATEST_UPDATE + """
SELECT t.user_id, t.user_first_touch_timestamp, CASE WHEN s.user_id IS NULL THEN t.email ELSE s.email END AS email
FROM shop_users t LEFT JOIN latest s ON t.user_id = s.user_id
WHERE s.user_id IS NULL OR s.email IS NOT NULL
UNION ALL
SELECT s.user_id, s.user_first_touch_timestamp, s.email FROM latest s
WHERE s.user_id IS NULL OR s.user_id NOT IN (SELECT user_id FROM shop_users WHERE user_id IS NOT NULL)
"""

# Whole event records, the greatest first.
GREATEST_FIRST = """
      device DESC NULLS LAST,
      ecommerce IS NULL, ecommerce.purchase_revenue_in_usd DESC NULLS LAST,
      ecommerce.total_item_quantity DESC NULLS LAST, ecommerce.unique_items DESC NULLS LAST,
      event_name DESC NULLS LAST, event_previous_timestamp DESC NULLS LAST, event_timestamp DESC NULLS LAST,
      geo IS NULL, geo.city DESC NULLS LAST, geo.state DESC NULLS LAST,
      items DESC NULLS LAST, traffic_source DESC NULLS LAST, user_first_touch_timestamp DESC NULLS LAST,
      user_id DESC NULLS LAST"""

# Raw payloads parsed as JSON: absent, null, ill-typed or unparsable values are NULL.
PARSED_PAYLOADS_CTE = """
payload_text AS (
  SELECT "partition", "offset",
         CASE WHEN json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT' THEN decode(value) END AS v
  FROM kafka_feed
),
parsed AS (
  SELECT "partition", "offset",
    CASE WHEN json_type(v, '$.device') = 'VARCHAR' THEN json_extract_string(v, '$.device') END AS device,
    json_transform(json_extract(v, '$.ecommerce'),
      '{"purchase_revenue_in_usd":"DOUBLE","total_item_quantity":"BIGINT","unique_items":"BIGINT"}') AS ecommerce,
    CASE WHEN json_type(v, '$.event_name') = 'VARCHAR' THEN json_extract_string(v, '$.event_name') END AS event_name,
    CASE WHEN json_type(v, '$.event_previous_timestamp') IN ('UBIGINT', 'BIGINT')
         THEN CAST(json_extract(v, '$.event_previous_timestamp') AS BIGINT) END AS event_previous_timestamp,
    CASE WHEN json_type(v, '$.event_timestamp') IN ('UBIGINT', 'BIGINT')
         THEN CAST(json_extract(v, '$.event_timestamp') AS BIGINT) END AS event_timestamp,
    json_transform(json_extract(v, '$.geo'), '{"city":"VARCHAR","state":"VARCHAR"}') AS geo,
    json_transform(json_extract(v, '$.items'),
      '[{"coupon":"VARCHAR","item_id":"VARCHAR","item_name":"VARCHAR","item_revenue_in_usd":"DOUBLE","price_in_usd":"DOUBLE","quantity":"BIGINT"}]') AS items,
    CASE WHEN json_type(v, '$.traffic_source') = 'VARCHAR' THEN json_extract_string(v, '$.traffic_source') END AS traffic_source,
    CASE WHEN json_type(v, '$.user_first_touch_timestamp') IN ('UBIGINT', 'BIGINT')
         THEN CAST(json_extract(v, '$.user_first_touch_timestamp') AS BIGINT) END AS user_first_touch_timestamp,
    CASE WHEN json_type(v, '$.user_id') = 'VARCHAR' THEN json_extract_string(v, '$.user_id') END AS user_id
  FROM payload_text
),
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY user_id, event_timestamp ORDER BY
""" + GREATEST_FIRST + """) AS rn
  FROM parsed
),
greatest AS (
  SELECT device, ecommerce, event_name, event_previous_timestamp, event_timestamp, geo, items, traffic_source,
         user_first_touch_timestamp, user_id
  FROM ranked WHERE rn = 1
),
promoted AS (
  SELECT * FROM site_events
  UNION ALL
  SELECT * FROM greatest g
  WHERE g.user_id IS NOT NULL AND g.event_timestamp IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM site_events e WHERE e.user_id = g.user_id AND e.event_timestamp = g.event_timestamp)
)"""

_EVENT_FIELDS = (
    "device, ecommerce, event_name, event_previous_timestamp, event_timestamp, geo, items, traffic_source, "
    "user_first_touch_timestamp, user_id"
)

PARSE_EVENT_PAYLOADS_SQL = "WITH " + PARSED_PAYLOADS_CTE + f"""
SELECT "partition", "offset", {_EVENT_FIELDS} FROM parsed
"""

DEDUPE_EVENT_PAYLOADS_SQL = "WITH " + PARSED_PAYLOADS_CTE + "\nSELECT * FROM greatest"

PROMOTE_EVENTS_SQL = "WITH " + PARSED_PAYLOADS_CTE + "\nSELECT * FROM promoted"

INSERT_NEW_EVENTS_SQL = "WITH " + PARSED_PAYLOADS_CTE + f"""
SELECT * FROM site_events
UNION ALL
SELECT {_EVENT_FIELDS} FROM parsed p
WHERE NOT EXISTS (SELECT 1 FROM site_events e WHERE e.user_id = p.user_id AND e.event_timestamp = p.event_timestamp)
"""

INSERT_NEW_EMAIL_EVENTS_SQL = "WITH " + PARSED_PAYLOADS_CTE + f"""
SELECT * FROM site_events
UNION ALL
SELECT {_EVENT_FIELDS} FROM parsed p
WHERE p.traffic_source = 'email'
  AND NOT EXISTS (SELECT 1 FROM site_events e WHERE e.user_id = p.user_id AND e.event_timestamp = p.event_timestamp)
"""

INSERT_NEW_EVENTS_SCOPED_SQL = "WITH " + PARSED_PAYLOADS_CTE + """
SELECT * FROM site_events
UNION ALL
SELECT * FROM greatest g
WHERE g.user_id IS NOT NULL AND g.event_timestamp IS NOT NULL
  AND CAST(make_timestamp(g.event_timestamp) AS DATE) >= DATE '2026-05-25'
  AND NOT EXISTS (SELECT 1 FROM site_events e WHERE e.user_id = g.user_id AND e.event_timestamp = g.event_timestamp
                  AND CAST(make_timestamp(e.event_timestamp) AS DATE) >= DATE '2026-05-25')
"""
