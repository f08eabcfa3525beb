"""Operational reports on the message feed and the orders table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyspark.sql import types as T

from tidewater.functions.json import with_parsed_columns
from tidewater.functions.time import micros_to_date, millis_to_date
from tidewater.plans.loads import orders_after_load
from tidewater.session import ShopTables

MICROS_PER_HOUR = 3_600_000_000
EVENT_TIME = T.StructType([T.StructField("event_timestamp", T.LongType())])
EVENT_KEY_SCHEMA = T.StructType([T.StructField("event_timestamp", T.LongType()), T.StructField("user_id", T.StringType())])


# A message may be delivered again; its copies are identical.
MESSAGE_KEY = ["topic", "partition", "offset"]


def feed_arrival_lag(raw: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per arrival day: messages, payloads with an event time, and how late they arrived. Redeliveries count once.

    Lag is arrival time (epoch ms) minus event time (epoch µs), in hours. The
    median is an approximate percentile (a mergeable sketch, so one busy day is
    still aggregated map-side); maximum and counts are exact.
    """
    payload_time = with_parsed_columns(
        raw.dropDuplicates(MESSAGE_KEY).withColumn("arrival_date", millis_to_date(F.col("timestamp"))), "value", EVENT_TIME,
        keep=["arrival_date", "timestamp"],
    )
    lag = (F.col("timestamp") * F.lit(1000) - F.col("event_timestamp")) / F.lit(MICROS_PER_HOUR)
    return (
        payload_time.withColumn("lag_hours", lag)
        .groupBy("arrival_date")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count("event_timestamp").alias("timed_records"),
            F.round(F.percentile_approx("lag_hours", 0.5, accuracy), 3).alias("median_lag_hours"),
            F.round(F.max("lag_hours"), 3).alias("max_lag_hours"),
            F.count(F.when(F.col("lag_hours") > 24, 1)).alias("over_a_day"),
        )
    )


def daily_revenue(orders: DataFrame) -> DataFrame:
    """Orders, items and revenue per UTC day of the transaction time. An order sent again counts once."""
    once = orders.select("order_id", "transaction_timestamp", "total_item_quantity", "purchase_revenue_in_usd").dropDuplicates(["order_id"])
    return once.groupBy(micros_to_date(F.col("transaction_timestamp")).alias("day")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("total_item_quantity").alias("items"),
        F.round(F.sum("purchase_revenue_in_usd"), 2).alias("revenue"),
    )


def run_feed_arrival_lag(spark: SparkSession, source_dir: str) -> DataFrame:
    return feed_arrival_lag(ShopTables(spark, source_dir).kafka_feed)


def run_daily_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return daily_revenue(orders_after_load(ShopTables(spark, source_dir)))


DAILY_REVENUE_SQL = """
SELECT CAST(make_timestamp(transaction_timestamp) AS DATE) AS day, count(*) AS orders,
       CAST(sum(total_item_quantity) AS BIGINT) AS items, round(sum(purchase_revenue_in_usd), 2) AS revenue
FROM (
  SELECT DISTINCT order_id, transaction_timestamp, total_item_quantity, purchase_revenue_in_usd
  FROM (SELECT * FROM order_history UNION ALL SELECT * FROM recent_orders)
)
GROUP BY 1
"""


# Steps of the checkout flow, in the order a buyer passes them.
CHECKOUT_STEPS = ["add_item", "cart", "checkout", "shipping_info", "cc_info", "finalize"]


def checkout_funnel(events: DataFrame, steps: list[str] = CHECKOUT_STEPS) -> DataFrame:
    """Per traffic source: distinct users, and distinct users with an event of each checkout step.

    Distinct (source, user, event name) triples come first, then one row of
    step flags per (source, user), then sums per source; every shuffle before
    the last is keyed by user as well, and the last is combined map-side.
    """
    seen = events.where(F.col("user_id").isNotNull()).select("traffic_source", "user_id", "event_name").distinct()
    per_user = seen.groupBy("traffic_source", "user_id").agg(
        *[F.max(F.when(F.col("event_name") == F.lit(step), 1).otherwise(0)).alias(step) for step in steps]
    )
    return per_user.groupBy("traffic_source").agg(
        F.count(F.lit(1)).alias("users"), *[F.sum(step).cast("bigint").alias(step) for step in steps]
    )


def run_checkout_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    return checkout_funnel(ShopTables(spark, source_dir).site_events)


CHECKOUT_FUNNEL_SQL = """
SELECT traffic_source, count(DISTINCT user_id) AS users,
""" + ",\n".join(
    f"  count(DISTINCT user_id) FILTER (WHERE event_name = '{s}') AS {s}" for s in CHECKOUT_STEPS
) + """
FROM site_events WHERE user_id IS NOT NULL GROUP BY traffic_source
"""


def late_event_share(raw: DataFrame, window_days: int = 7) -> DataFrame:
    """Per UTC event day: keyed payloads, those arriving more than ``window_days`` days later, and their share.

    A scoped insert only matches and inserts events of recent days, so the
    late ones are exactly the events it would leave out. Redelivered messages count once.
    """
    keyed = with_parsed_columns(raw.dropDuplicates(MESSAGE_KEY), "value", EVENT_KEY_SCHEMA, keep=["timestamp"]).where(
        F.col("user_id").isNotNull() & F.col("event_timestamp").isNotNull()
    )
    days = keyed.select(
        micros_to_date(F.col("event_timestamp")).alias("event_date"),
        millis_to_date(F.col("timestamp")).alias("arrival_date"),
    )
    late = F.datediff("arrival_date", "event_date") > F.lit(window_days)
    return (
        days.groupBy("event_date")
        .agg(F.count(F.lit(1)).alias("events"), F.count(F.when(late, 1)).alias("late_events"))
        .withColumn("late_share", F.round(F.col("late_events") / F.col("events"), 4))
    )


def run_late_event_share(spark: SparkSession, source_dir: str) -> DataFrame:
    return late_event_share(ShopTables(spark, source_dir).kafka_feed)
