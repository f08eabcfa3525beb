"""Visits to the shop: sessions of each user, and the visit source that each order is owed to.

Both follow users through time. A busy account can hold a tenth of all events, so events are first
reduced within a user's day, and only one row for each stretch of a day is ordered by user.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.time import micros_to_date
from tidewater.plans.loads import PARSED_PAYLOADS_CTE, USERS_AFTER_UPDATE_CTE, events_after_promotion, users_after_update
from tidewater.session import ShopTables

SESSION_GAP_MINUTES = 30


def user_sessions(events: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """One row per visit: a user's events, none more than ``gap_minutes`` after the one before.

    Rows that share user and time are one event, with its lowest traffic source and highest revenue.
    """
    gap = gap_minutes * 60_000_000
    once = events.groupBy("user_id", "event_timestamp").agg(
        F.min("traffic_source").alias("source"), F.max("ecommerce.purchase_revenue_in_usd").alias("revenue")
    )

    def numbered(rows: DataFrame, keys: list[str], start: str, end: str) -> DataFrame:
        """Number the stretches between gaps within each key."""
        in_order = Window.partitionBy(*keys).orderBy(start)
        opens = F.coalesce(F.col(start) - F.lag(end).over(in_order) > gap, F.lit(True))
        return rows.withColumn("opens", opens.cast("int")).withColumn("stretch", F.sum("opens").over(in_order))

    by_day = numbered(once.withColumn("day", micros_to_date(F.col("event_timestamp"))), ["user_id", "day"], "event_timestamp", "event_timestamp")
    parts = by_day.groupBy("user_id", "day", "stretch").agg(
        F.min("event_timestamp").alias("start"),
        F.max("event_timestamp").alias("end"),
        F.count(F.lit(1)).alias("num_events"),
        F.min_by("source", "event_timestamp").alias("source"),
        F.sum("revenue").alias("revenue"),
    )
    return (
        numbered(parts.drop("stretch"), ["user_id"], "start", "end")
        .groupBy("user_id", "stretch")
        .agg(
            F.min("start").alias("session_start"),
            F.max("end").alias("session_end"),
            F.sum("num_events").alias("num_events"),
            F.min_by("source", "start").alias("entry_source"),
            F.sum("revenue").alias("revenue"),
        )
        .drop("stretch")
    )


EXIT = "(exit)"


def page_flow(events: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """How often each event leads to which next one within a visit, or to its end, and with what share.

    Rows that share user and time are one step, with the lowest of their names. Steps are followed within
    each user's day, and from a day's last step to the first one of the next day with any.
    """
    steps = events.groupBy("user_id", "event_timestamp").agg(F.min("event_name").alias("name"))
    step = F.struct(F.col("event_timestamp").alias("at"), "name")
    in_order = Window.partitionBy("user_id", "day").orderBy("event_timestamp")
    days = steps.select("user_id", "event_timestamp", micros_to_date(F.col("event_timestamp")).alias("day"), step.alias("step"))
    within = days.withColumn("next", F.lead("step").over(in_order)).where("next is not null").select("step", "next")
    ends = days.groupBy("user_id", "day").agg(F.min_by("step", "event_timestamp").alias("first"), F.max_by("step", "event_timestamp").alias("step"))
    across = ends.select("step", F.lead("first").over(Window.partitionBy("user_id").orderBy("day")).alias("next"))
    stays = F.col("next.at") - F.col("step.at") <= gap_minutes * 60_000_000
    moves = within.union(across).select(F.col("step.name").alias("from_event"), F.when(stays, F.col("next.name")).otherwise(EXIT).alias("to_event"))
    counts = moves.groupBy("from_event", "to_event").agg(F.count("*").alias("transitions"))
    return counts.withColumn("share", F.col("transitions") / F.sum("transitions").over(Window.partitionBy("from_event")))


def monthly_retention(users: DataFrame, events: DataFrame) -> DataFrame:
    """Per month in which users were first seen and month in which any of them was active: their numbers and the share."""
    month = F.trunc(micros_to_date(F.col("user_first_touch_timestamp")), "month")
    cohorts = users.select("user_id", month.alias("cohort_month"))
    active = events.select("user_id", F.trunc(micros_to_date(F.col("event_timestamp")), "month").alias("active_month")).distinct()
    counts = active.join(cohorts, "user_id").groupBy("cohort_month", "active_month").agg(F.count("*").alias("active_users"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count("*").alias("cohort_users"))
    return counts.join(sizes, "cohort_month").select(
        "cohort_month", "active_month", "cohort_users", "active_users", (F.col("active_users") / F.col("cohort_users")).alias("retention")
    )


def orders_once(history: DataFrame, recent: DataFrame) -> DataFrame:
    """All historical orders, and each order that only the recent ones hold, once."""
    return history.unionByName(recent.join(history.select("order_id"), "order_id", "left_anti").dropDuplicates(["order_id"]))


def order_attribution(orders: DataFrame, users: DataFrame, events: DataFrame) -> DataFrame:
    """Each order with the traffic source and time of the latest event that brought one of its buyers.

    Buyers are all users with the order's email. The latest event is looked up within the order's day
    first, then among the last events of the days before.
    """
    placed = orders.select("order_id", "purchase_revenue_in_usd", "email", F.col("transaction_timestamp").alias("at"))
    buyers = users.where(F.col("email").isNotNull()).select("user_id", "email").distinct()
    buyers = buyers.join(placed.select("email"), "email", "left_semi")
    touches = (
        events.where(F.col("traffic_source").isNotNull())
        .groupBy("user_id", "event_timestamp")
        .agg(F.min("traffic_source").alias("source"))
        .join(buyers, "user_id")
        .groupBy("email", F.col("event_timestamp").alias("at"))
        .agg(F.min("source").alias("source"))
        .select("email", "at", F.struct("at", "source").alias("touch"))
    )
    known = placed.where(F.col("email").isNotNull())
    both = known.unionByName(touches, allowMissingColumns=True).withColumn("day", micros_to_date(F.col("at")))
    # At equal times the event comes before the order.
    in_day = Window.partitionBy("email", "day").orderBy("at", F.col("order_id").asc_nulls_first())
    so_far = in_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    looked_up = (
        both.select("*", F.last("touch", ignorenulls=True).over(so_far).alias("latest"), F.lead("at").over(in_day).isNull().alias("ends_day"))
        .where("order_id is not null or ends_day")
        .drop("touch")
        .checkpoint()
    )
    before = Window.partitionBy("email").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = looked_up.where("ends_day").select("email", "day", F.last("latest", ignorenulls=True).over(before).alias("earlier"))
    found = looked_up.where("order_id is not null").join(days, ["email", "day"]).withColumn("touch", F.coalesce("latest", "earlier"))
    columns = ["order_id", "purchase_revenue_in_usd", F.col("touch.source").alias("traffic_source"), F.col("touch.at").alias("touch_timestamp")]
    nobody = placed.where(F.col("email").isNull()).withColumn("touch", F.lit(None).cast(found.schema["touch"].dataType))
    return found.select(*columns).unionByName(nobody.select(*columns))


def run_user_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    return user_sessions(events_after_promotion(ShopTables(spark, source_dir)))


def run_order_attribution(spark: SparkSession, source_dir: str) -> DataFrame:
    tables = ShopTables(spark, source_dir)
    orders = orders_once(tables.order_history, tables.recent_orders)
    return order_attribution(orders, users_after_update(tables), events_after_promotion(tables))


def run_page_flow(spark: SparkSession, source_dir: str) -> DataFrame:
    return page_flow(events_after_promotion(ShopTables(spark, source_dir)))


def run_monthly_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    tables = ShopTables(spark, source_dir)
    return monthly_retention(users_after_update(tables), events_after_promotion(tables))


# ---------------------------------------------------------------- expected results as DuckDB SQL, used by the tests

PAGE_FLOW_SQL = "WITH " + PARSED_PAYLOADS_CTE + """,
steps AS (SELECT user_id, event_timestamp AS t, min(event_name) AS name FROM promoted GROUP BY ALL),
followed AS (SELECT name, lead(t) OVER w - t AS gap, lead(name) OVER w AS following FROM steps WINDOW w AS (PARTITION BY user_id ORDER BY t)),
counts AS (SELECT name AS from_event, CASE WHEN gap <= 1800000000 THEN following ELSE '(exit)' END AS to_event, count(*) AS transitions FROM followed GROUP BY ALL)
SELECT *, transitions / sum(transitions) OVER (PARTITION BY from_event) AS share FROM counts
"""

MONTHLY_RETENTION_SQL = "WITH " + PARSED_PAYLOADS_CTE + "," + USERS_AFTER_UPDATE_CTE + """,
cohorts AS (SELECT user_id, CAST(date_trunc('month', make_timestamp(user_first_touch_timestamp)) AS DATE) AS cohort_month FROM users),
sizes AS (SELECT cohort_month, count(*) AS cohort_users FROM cohorts GROUP BY ALL),
active AS (
  SELECT cohort_month, CAST(date_trunc('month', make_timestamp(event_timestamp)) AS DATE) AS active_month, count(DISTINCT user_id) AS active_users
  FROM promoted JOIN cohorts USING (user_id) GROUP BY ALL
)
SELECT cohort_month, active_month, cohort_users, active_users, active_users / cohort_users AS retention FROM active JOIN sizes USING (cohort_month)
"""

USER_SESSIONS_SQL = "WITH " + PARSED_PAYLOADS_CTE + """,
once AS (
  SELECT user_id, event_timestamp, min(traffic_source) AS source, max(ecommerce.purchase_revenue_in_usd) AS revenue
  FROM promoted GROUP BY ALL
),
marked AS (
  SELECT *, coalesce(event_timestamp - lag(event_timestamp) OVER w > 1800000000, true) AS opens
  FROM once WINDOW w AS (PARTITION BY user_id ORDER BY event_timestamp)
),
numbered AS (SELECT *, sum(opens::INT) OVER (PARTITION BY user_id ORDER BY event_timestamp) AS n FROM marked)
SELECT user_id, min(event_timestamp) AS session_start, max(event_timestamp) AS session_end, count(*) AS num_events,
       max(source) FILTER (WHERE opens) AS entry_source, sum(revenue) AS revenue
FROM numbered GROUP BY user_id, n
"""

ORDER_ATTRIBUTION_SQL = "WITH " + PARSED_PAYLOADS_CTE + "," + USERS_AFTER_UPDATE_CTE + """,
placed AS (
  SELECT * FROM order_history
  UNION ALL SELECT DISTINCT * FROM recent_orders WHERE order_id NOT IN (SELECT order_id FROM order_history)
),
touches AS (
  SELECT u.email, e.event_timestamp AS at, min(e.traffic_source) AS source
  FROM promoted e JOIN users u ON e.user_id = u.user_id
  WHERE e.traffic_source IS NOT NULL AND u.email IS NOT NULL GROUP BY ALL
)
SELECT o.order_id, o.purchase_revenue_in_usd, t.source AS traffic_source, t.at AS touch_timestamp
FROM placed o ASOF LEFT JOIN touches t ON o.email = t.email AND o.transaction_timestamp >= t.at
"""
