"""Merge corrected and late events into a table stored by day, rewriting only the days that change."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.lakehouse import Lakehouse
from tidewater.operators.joins import lookup_join
from tidewater.plans.loads import PARSED_PAYLOADS_CTE, event_date, promotable_events
from tidewater.schemas import EVENT_COLUMNS, EVENT_KEY
from tidewater.session import ShopTables, new_workspace

EVENTS_BY_DATE = "events_by_date"
UPDATED, INSERTED = "updated", "inserted"
EVENT_BYTES = 1024  # what an event with a cart is assumed to take in a broadcast


def corrections(target: DataFrame, source: DataFrame) -> DataFrame:
    """What merging ``source`` into ``target`` changes: the new content of every changed or added row, and which it is in ``_change``.

    A target row changes if the source row that shares its user and event time differs in any field.
    Source rows without a target row are added. ``source`` has one row for each such key, both have ``event_date``.
    Only source rows whose key the target holds are compared with it.
    """
    held = target.select(*EVENT_KEY).distinct().withColumn("_held", F.lit(True))
    source = source.join(held, EVENT_KEY, "left").checkpoint()
    matched = _by_key(target, source.where("_held"), "inner")
    updated = matched.where(~F.struct(*EVENT_COLUMNS).eqNullSafe(F.col("_new"))).select("_new.*", "event_date", F.lit(UPDATED).alias("_change"))
    return updated.union(source.where("_held IS NULL").select(*EVENT_COLUMNS, "event_date", F.lit(INSERTED)))


def corrected_days(target: DataFrame, changed: DataFrame) -> DataFrame:
    """The target's rows after the changes that :func:`corrections` found in it."""
    matched = _by_key(target, changed.where(F.col("_change") == UPDATED).dropDuplicates(EVENT_KEY), "left")
    kept = matched.select(F.coalesce("_new", F.struct(*EVENT_COLUMNS)).alias("event"), "event_date").select("event.*", "event_date")
    return kept.union(changed.where(F.col("_change") == INSERTED).select(*EVENT_COLUMNS, "event_date"))


def _by_key(target: DataFrame, events: DataFrame, how: str) -> DataFrame:
    """The target's rows beside the event that shares their key, in ``_new``; the target is not shuffled for a few events."""
    new = events.select(*EVENT_KEY, F.struct(*EVENT_COLUMNS).alias("_new"))
    return lookup_join(target, new, EVENT_KEY, how, row_bytes=EVENT_BYTES)


def correct_events(lh: Lakehouse, raw: DataFrame) -> DataFrame:
    """Merge the payloads of ``raw`` into the table stored by day; returns what changed on each day.

    Only days that the payloads name are read, and only those with a changed or new row are written. A
    match has the same event time and so the same day, hence no other day can hold one.
    """
    source = event_date(promotable_events(raw)).checkpoint()
    days = [r[0] for r in source.select("event_date").distinct().collect()]
    target = lh.read(EVENTS_BY_DATE)
    before = target.groupBy("event_date").agg(F.count("*").alias("rows_before")).checkpoint()
    changed = corrections(target.where(F.col("event_date").isin(days)), source).checkpoint()
    tally = [F.count(F.when(F.col("_change") == kind, 1)).alias(f"rows_{kind}") for kind in (UPDATED, INSERTED)]
    changes = changed.groupBy("event_date").agg(*tally).checkpoint()
    found = changes.collect()  # a row for each day
    if found:
        rows = corrected_days(target.where(F.col("event_date").isin([r.event_date for r in found])), changed)
        lh.replace_partitions(EVENTS_BY_DATE, rows, ["event_date"], changed=sum(r.rows_updated + r.rows_inserted for r in found))
    days_after = before.join(changes, "event_date", "full")
    count = {name: F.coalesce(name, F.lit(0)) for name in ("rows_before", "rows_updated", "rows_inserted")}
    return days_after.select(
        "event_date", *(c.alias(name) for name, c in count.items()),
        (count["rows_before"] + count["rows_inserted"]).alias("rows_after"), F.col("rows_updated").isNotNull().alias("changed"),
    )


def run_correct_events_by_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the event history by day and merge the next feed into it."""
    tables, lh = ShopTables(spark, source_dir), Lakehouse(spark, new_workspace(spark, "correct-events"))
    lh.replace(EVENTS_BY_DATE, event_date(tables.site_events), partition_by=["event_date"])
    return correct_events(lh, tables.next_feed)


_FIELDS = ", ".join("{0}." + name for name in EVENT_COLUMNS)

#: What the merge of the next feed changes on each day, as DuckDB SQL used by the tests.
CORRECT_EVENTS_BY_DATE_SQL = "WITH " + PARSED_PAYLOADS_CTE.replace("kafka_feed", "next_feed") + f""",
source AS (SELECT * FROM greatest WHERE user_id IS NOT NULL AND event_timestamp IS NOT NULL),
rows AS (
  SELECT e.event_timestamp, 1 AS held, CAST(s.user_id IS NOT NULL AND row({_FIELDS.format("e")}) IS DISTINCT FROM row({_FIELDS.format("s")}) AS INT) AS updated, 0 AS inserted
  FROM site_events e LEFT JOIN source s ON e.user_id = s.user_id AND e.event_timestamp = s.event_timestamp
  UNION ALL
  SELECT event_timestamp, 0, 0, 1 FROM source s
  WHERE NOT EXISTS (SELECT 1 FROM site_events e WHERE e.user_id = s.user_id AND e.event_timestamp = s.event_timestamp)
)
SELECT CAST(make_timestamp(event_timestamp) AS DATE) AS event_date, CAST(sum(held) AS BIGINT) AS rows_before, CAST(sum(updated) AS BIGINT) AS rows_updated,
       CAST(sum(inserted) AS BIGINT) AS rows_inserted, CAST(sum(held + inserted) AS BIGINT) AS rows_after, sum(updated + inserted) > 0 AS changed
FROM rows GROUP BY 1
"""
