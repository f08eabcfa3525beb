"""What became of every message of the daily loads.

Each UTC day of arrival is one load into the clean events table. Which load brings a key in follows
from the first day on which it arrives, so all loads are accounted for at once, without running them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.json import with_parsed_columns
from tidewater.functions.time import micros_to_date, millis_to_date
from tidewater.operators.joins import anti_join_large
from tidewater.plans.loads import DEFAULT_SCOPE_DAYS
from tidewater.plans.monitoring import EVENT_KEY_SCHEMA, MESSAGE_KEY
from tidewater.schemas import EVENT_KEY
from tidewater.session import ShopTables


def _arrivals(feed: DataFrame) -> DataFrame:
    """Every record's message key, load date, and user and time of its event."""
    dated = feed.withColumn("load_date", millis_to_date(F.col("timestamp")))
    return with_parsed_columns(dated, "value", EVENT_KEY_SCHEMA, keep=[*MESSAGE_KEY, "load_date"])


def _unseen(keys: DataFrame, history: DataFrame) -> DataFrame:
    return anti_join_large(keys, history, EVENT_KEY, range_key="event_timestamp")


def feed_load_accounting(feed: DataFrame, history: DataFrame) -> DataFrame:
    """Per load: all records, split into replayed, set aside, already known, superseded and inserted ones."""
    keyed = F.col("user_id").isNotNull() & F.col("event_timestamp").isNotNull()
    # One narrow row per message, then per event and load: payloads are never shuffled.
    messages = _arrivals(feed).groupBy(*MESSAGE_KEY, "load_date", *EVENT_KEY).agg(F.count(F.lit(1)).alias("copies"))
    per_key = messages.groupBy("load_date", *[F.when(keyed, F.col(c)).alias(c) for c in EVENT_KEY]).agg(
        F.count(F.lit(1)).alias("messages"), F.sum("copies").alias("records")
    ).checkpoint()
    totals = per_key.groupBy("load_date").agg(
        F.sum("records").alias("records"),
        F.sum("messages").alias("messages"),
        F.coalesce(F.sum(F.when(~keyed, F.col("messages"))), F.lit(0)).alias("set_aside"),
    )
    first = _unseen(per_key.where(keyed), history).groupBy(*EVENT_KEY).agg(F.min(F.struct("load_date", "messages")).alias("first"))
    added = first.groupBy("first.load_date").agg(F.count(F.lit(1)).alias("inserted"), F.sum("first.messages").alias("new"))
    inserted, new = (F.coalesce(c, F.lit(0)) for c in ("inserted", "new"))
    return totals.join(added, "load_date", "left").select(
        "load_date",
        "records",
        (F.col("records") - F.col("messages")).alias("replayed"),
        "set_aside",
        (F.col("messages") - F.col("set_aside") - new).alias("already_known"),
        (new - inserted).alias("superseded"),
        inserted.alias("inserted"),
    )


def promotion_window_audit(feed: DataFrame, history: DataFrame, days: int = DEFAULT_SCOPE_DAYS) -> DataFrame:
    """Per load, the events that a scoped insert left out only because they arrived more than ``days`` days late."""
    late = F.datediff("load_date", "event_date")
    keys = _arrivals(feed).select("load_date", *EVENT_KEY).dropna().distinct()
    dated = _unseen(keys, history).withColumn("event_date", micros_to_date(F.col("event_timestamp"))).withColumn("days_late", late)
    in_time = F.min(F.when(F.col("days_late") <= days, F.col("load_date"))).over(Window.partitionBy(*EVENT_KEY))
    left_out = dated.withColumn("inserted_on", in_time).where(F.col("days_late") > days)
    return left_out.where(F.col("inserted_on").isNull() | (F.col("inserted_on") >= F.col("load_date"))).select(
        "load_date", *EVENT_KEY, "event_date", "days_late"
    )


def _feeds(tables: ShopTables) -> DataFrame:
    return tables.kafka_feed.unionByName(tables.next_feed)


def run_feed_load_accounting(spark: SparkSession, source_dir: str) -> DataFrame:
    tables = ShopTables(spark, source_dir)
    return feed_load_accounting(_feeds(tables), tables.site_events)


def run_promotion_window_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    tables = ShopTables(spark, source_dir)
    return promotion_window_audit(_feeds(tables), tables.site_events)


# ---------------------------------------------------------------- expected results as DuckDB SQL, used by the tests

_ARRIVALS_CTE = """
feed AS (SELECT * FROM kafka_feed UNION ALL SELECT * FROM next_feed),
payload AS (
  SELECT *, CAST(epoch_ms("timestamp") AS DATE) AS load_date,
         CASE WHEN json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT' THEN decode(value) END AS v
  FROM feed
),
arrivals AS (
  SELECT topic, "partition", "offset", load_date,
         CASE WHEN json_type(v, '$.user_id') = 'VARCHAR' THEN json_extract_string(v, '$.user_id') END AS user_id,
         CASE WHEN json_type(v, '$.event_timestamp') IN ('UBIGINT', 'BIGINT')
              THEN CAST(json_extract(v, '$.event_timestamp') AS BIGINT) END AS event_timestamp
  FROM payload
)"""

FEED_LOAD_ACCOUNTING_SQL = "WITH " + _ARRIVALS_CTE + """,
messages AS (SELECT DISTINCT * FROM arrivals),
judged AS (
  SELECT m.*,
    m.user_id IS NULL OR m.event_timestamp IS NULL AS aside,
    EXISTS (SELECT 1 FROM site_events e WHERE e.user_id = m.user_id AND e.event_timestamp = m.event_timestamp)
    OR EXISTS (SELECT 1 FROM messages b WHERE b.user_id = m.user_id AND b.event_timestamp = m.event_timestamp
               AND b.load_date < m.load_date) AS known
  FROM messages m
),
counts AS (
  SELECT load_date, count(*) AS messages, count(*) FILTER (WHERE aside) AS set_aside,
         count(*) FILTER (WHERE NOT aside AND known) AS already_known,
         count(*) FILTER (WHERE NOT aside AND NOT known) AS new,
         count(DISTINCT (user_id, event_timestamp)) FILTER (WHERE NOT aside AND NOT known) AS inserted
  FROM judged GROUP BY load_date
)
SELECT load_date, r.records, r.records - messages AS replayed, set_aside, already_known, new - inserted AS superseded, inserted
FROM counts JOIN (SELECT load_date, count(*) AS records FROM arrivals GROUP BY load_date) r USING (load_date)
"""

PROMOTION_WINDOW_AUDIT_SQL = "WITH " + _ARRIVALS_CTE + """,
keys AS (
  SELECT DISTINCT load_date, user_id, event_timestamp, CAST(make_timestamp(event_timestamp) AS DATE) AS event_date
  FROM arrivals WHERE user_id IS NOT NULL AND event_timestamp IS NOT NULL
)
SELECT load_date, user_id, event_timestamp, event_date, CAST(load_date - event_date AS INT) AS days_late
FROM keys k
WHERE event_date < load_date - 7
  AND NOT EXISTS (SELECT 1 FROM site_events e WHERE e.user_id = k.user_id AND e.event_timestamp = k.event_timestamp)
  AND NOT EXISTS (SELECT 1 FROM keys b WHERE b.user_id = k.user_id AND b.event_timestamp = k.event_timestamp
                  AND b.load_date < k.load_date AND b.event_date >= b.load_date - 7)
"""
