"""Streaming jobs over message records that arrive as Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.lakehouse import Lakehouse
from tidewater.plans.loads import EVENTS_CLEAN, EVENTS_RAW, GREATEST_FIRST, PARSED_PAYLOADS_CTE, load_event_history
from tidewater.session import ShopTables, new_workspace
from tidewater.streaming.carts import open_carts, stream_latest_carts
from tidewater.streaming.loads import raw_record_stream, stream_promote_events, stream_raw_events

RAW_FILES = "kafka_feed*.parquet"


def run_stream_raw_events(spark: SparkSession, source_dir: str) -> DataFrame:
    lh = Lakehouse(spark, new_workspace(spark, "stream-raw"))
    stream_raw_events(lh, raw_record_stream(spark, source_dir, RAW_FILES))
    return lh.read(EVENTS_RAW)


def run_stream_promote_events(spark: SparkSession, source_dir: str) -> DataFrame:
    tables = ShopTables(spark, source_dir)
    lh = Lakehouse(spark, new_workspace(spark, "stream-promote"))
    load_event_history(lh, tables)
    stream_promote_events(lh, raw_record_stream(spark, source_dir, RAW_FILES))
    return lh.read(EVENTS_CLEAN)


def run_stream_open_carts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The carts left open after all messages."""
    lh = Lakehouse(spark, new_workspace(spark, "stream-carts"))
    stream_latest_carts(lh, raw_record_stream(spark, source_dir, RAW_FILES))
    return open_carts(lh)


#: The carts left open after all messages, as DuckDB SQL used by the tests.
STREAM_OPEN_CARTS_SQL = "WITH " + PARSED_PAYLOADS_CTE + f""",
latest AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY event_timestamp DESC, {GREATEST_FIRST}) AS place
  FROM parsed WHERE user_id IS NOT NULL AND event_timestamp IS NOT NULL AND (len(items) > 0 OR event_name = 'finalize')
)
SELECT user_id, event_timestamp, event_name, items FROM latest WHERE place = 1 AND event_name IS DISTINCT FROM 'finalize'
"""
