"""Tables through their whole life: created empty, filled, emptied and dropped; and the erasure of users from all of them."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions.json import with_parsed_columns
from tidewater.lakehouse import Lakehouse
from tidewater.plans.loads import EVENTS_CLEAN, EVENTS_RAW, EVENTS_SET_ASIDE, ORDERS, USERS, ingest_raw
from tidewater.plans.sequence import LOAD_AUDIT_LOG_SQL, load_sequence
from tidewater.schemas import RAW_RECORD
from tidewater.session import ShopTables, new_workspace


class LeftoverData(RuntimeError):
    """Data that should be gone lies in folders that this process may not delete."""


RAW_TABLE = T.StructType([*RAW_RECORD.fields, T.StructField("date", T.DateType())])
_PAYLOAD_USER = T.StructType([T.StructField("user_id", T.StringType())])


def run_empty_table_lifecycle(spark: SparkSession, source_dir: str) -> DataFrame:
    """Create, fill, empty and drop the raw events table, with its columns and rows after each step."""
    lh = Lakehouse(spark, new_workspace(spark, "table-lifecycle"))
    steps = [
        ("create", lambda: lh.create(EVENTS_RAW, RAW_TABLE)),
        ("append", lambda: ingest_raw(lh, ShopTables(spark, source_dir).kafka_feed)),
        ("replace", lambda: lh.create(EVENTS_RAW, RAW_TABLE)),
        ("drop", lambda: lh.drop(EVENTS_RAW)),
        ("drop_if_exists", lambda: lh.drop(EVENTS_RAW, if_exists=True)),
    ]
    states = []
    for number, (action, step) in enumerate(steps, 1):
        step()
        table = lh.read(EVENTS_RAW) if lh.exists(EVENTS_RAW) else None
        state = (None, None) if table is None else (", ".join(map(" ".join, table.dtypes)), table.count())
        states.append((number, action, table is not None, *state))
    return spark.createDataFrame(states, "step int, action string, table_exists boolean, column_types string, num_rows bigint")


def expire_and_list_versions(lh: Lakehouse, keep: int = 1) -> DataFrame:
    """Expire all but the latest ``keep`` versions of every table; returns all versions, with the rows of those still readable.

    Fails after that if folders had to be left because an earlier process wrote them: their rows can
    be read as plain files until somebody removes them.
    """
    states, left = [], []
    for table in lh.tables():
        left += lh.expire_versions(table, keep)
        for v in lh.history(table):
            rows = lh.read_version(table, v["version"]).count() if v["readable"] else None
            states.append((table, v["version"], v["operation"], v["readable"], rows))
    if left:
        raise LeftoverData(f"expired, but still in storage: {', '.join(left)}")
    return lh.spark.createDataFrame(states, "table_name string, version int, operation string, readable boolean, num_rows bigint")


def run_expire_table_versions(spark: SparkSession, source_dir: str, keep: int = 1) -> DataFrame:
    """Run the load sequence, open its tables anew and expire what later writes replaced."""
    root = new_workspace(spark, "expire-versions")
    load_sequence(Lakehouse(spark, root), ShopTables(spark, source_dir))
    return expire_and_list_versions(Lakehouse(spark, root), keep)


def _without_case(email: Column) -> Column:
    return F.translate(email, string.ascii_uppercase, string.ascii_lowercase)


def erase_users(lh: Lakehouse, listed: DataFrame) -> DataFrame:
    """Erase the users in ``listed`` (user_id, email) from all tables; returns what was deleted and masked per table.

    Their rows go from users and events, raw messages included, whether the key or the payload
    names them, and so do set-aside payloads. Orders stay for the books, without the email. Earlier
    versions of the tables expire and are deleted. Only folders that this process wrote can be: if others
    are left, :class:`LeftoverData` names them once everything else is done.
    """
    listed = listed.select("user_id", "email").checkpoint()
    ids = listed.select("user_id").dropna().distinct()
    emails = listed.select(_without_case(F.col("email")).alias("_erased")).dropna().distinct()

    def without(rows: DataFrame, name: str) -> DataFrame:
        return rows.join(ids.withColumnRenamed("user_id", name), name, "left_anti")

    def raw(rows: DataFrame) -> DataFrame:
        named = with_parsed_columns(rows, "value", _PAYLOAD_USER, keep=rows.columns).withColumn("_key_user", F.col("key").cast("string"))
        return without(without(named, "_key_user"), "user_id")

    def orders(rows: DataFrame) -> DataFrame:
        marked = rows.join(emails, _without_case(F.col("email")) == F.col("_erased"), "left")
        return marked.withColumn("email", F.when(F.col("_erased").isNull(), F.col("email")))

    counts, left_over = [], []
    for table, erase in ((USERS, lambda r: without(r, "user_id")), (EVENTS_CLEAN, lambda r: without(r, "user_id")), (EVENTS_RAW, raw), (ORDERS, orders)):
        before = lh.read(table)
        known = [F.count(F.lit(1)), F.count("email") if table == ORDERS else F.lit(0)]
        (rows, emails_before), columns = before.agg(*known).head(), before.columns
        lh.replace(table, erase(before).select(*columns), operation="erase")
        left, emails_after = lh.read(table).agg(*known).head()
        left_over += lh.expire_versions(table)
        counts.append((table, rows, rows - left, emails_before - emails_after, left))
    if lh.exists(EVENTS_SET_ASIDE):
        lh.replace(EVENTS_SET_ASIDE, without(lh.read(EVENTS_SET_ASIDE), "user_id").select(*lh.read(EVENTS_SET_ASIDE).columns), operation="erase")
        left_over += lh.expire_versions(EVENTS_SET_ASIDE)
    if left_over:
        raise LeftoverData(f"erased users can still be read as plain files in: {', '.join(left_over)}")
    return lh.spark.createDataFrame(counts, "table_name string, rows_before bigint, rows_deleted bigint, rows_masked bigint, rows_after bigint")


#: Every table's versions after all but the latest expired, as DuckDB SQL used by the tests.
EXPIRE_TABLE_VERSIONS_SQL = f"""
WITH log AS ({LOAD_AUDIT_LOG_SQL}),
versions AS (SELECT *, row_number() OVER (PARTITION BY table_name ORDER BY seq) AS version, max(seq) OVER (PARTITION BY table_name) = seq AS readable FROM log),
sizes AS (SELECT table_name, CASE WHEN table_name = 'users' THEN (
    SELECT count(DISTINCT user_id) FROM (SELECT user_id FROM shop_users UNION ALL SELECT user_id FROM user_updates))
  ELSE sum(rows_written) END AS num_rows FROM log GROUP BY table_name)
SELECT table_name, CAST(version AS INT) AS version, operation, readable, CAST(CASE WHEN readable THEN num_rows END AS BIGINT) AS num_rows
FROM versions JOIN sizes USING (table_name)
"""
