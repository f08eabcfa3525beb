"""Reports over the event history: projections, flags, purchases and carts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.arrays import has_items, item_ids
from tidewater.functions.text import words
from tidewater.schemas import MOBILE_DEVICES
from tidewater.session import ShopTables



def _revenue():
    return F.col("ecommerce.purchase_revenue_in_usd")


# ---------------------------------------------------------------- builders


def event_field_projection(events: DataFrame) -> DataFrame:
    """Name, device, location and purchase totals of each event as plain columns."""
    return events.select(
        F.col("event_name").alias("event"),
        "device",
        F.col("geo.city").alias("city"),
        F.col("geo.state").alias("state"),
        "ecommerce.purchase_revenue_in_usd",
        "ecommerce.total_item_quantity",
        "ecommerce.unique_items",
    )


def event_predicate_flags(events: DataFrame) -> DataFrame:
    """Whether each event came from a mobile device and whether it was a purchase."""
    return events.select(
        "event_name",
        F.col("device").isin(MOBILE_DEVICES).alias("mobile_user"),
        _revenue().isNotNull().alias("purchase_event"),
    )


def mobile_purchases(events: DataFrame) -> DataFrame:
    """Purchase events (revenue present) made on Android or iOS, repeats kept."""
    return events.where(F.col("device").isin(MOBILE_DEVICES) & _revenue().isNotNull())


def mobile_purchase_events(events: DataFrame) -> DataFrame:
    """Distinct mobile purchase events; whole rows, nested fields included, are compared."""
    return mobile_purchases(events).distinct()


def distinct_devices(events: DataFrame) -> DataFrame:
    return events.select("device").distinct()


def top_mobile_purchases(events: DataFrame, k: int = 10) -> DataFrame:
    """The k mobile purchases with the highest revenue (a top-k: each task keeps only k rows)."""
    return (
        mobile_purchases(events)
        .select("user_id", "event_timestamp", "device", _revenue().alias("purchase_revenue_in_usd"))
        .orderBy(F.col("purchase_revenue_in_usd").desc())
        .limit(k)
    )


def mobile_traffic_revenue(events: DataFrame, relative_sd: float = 0.02) -> DataFrame:
    """Approximate distinct buyers and mean revenue per traffic source on mobile devices.

    The distinct count is a HyperLogLog++ sketch merged map-side, so a source
    with billions of events costs a few kilobytes of state per task.
    """
    return (
        mobile_purchases(events)
        .groupBy("traffic_source")
        .agg(
            F.approx_count_distinct("user_id", relative_sd).alias("distinct_users"),
            F.round(F.avg(_revenue()), 2).alias("avg_revenue"),
        )
    )


def purchase_summary_stats(events: DataFrame) -> DataFrame:
    """Whole-table minimum, maximum and mean of purchase revenue and item quantity."""
    quantity = F.col("ecommerce.total_item_quantity")
    return events.agg(
        F.min(_revenue()).alias("min_revenue"),
        F.max(_revenue()).alias("max_revenue"),
        F.round(F.avg(_revenue()), 2).alias("avg_purchase_revenue"),
        F.min(quantity).alias("min_quantity"),
        F.max(quantity).alias("max_quantity"),
        F.round(F.avg(quantity), 2).alias("avg_item_quantity"),
    )


def product_size_options(events: DataFrame) -> DataFrame:
    """Sizes offered per product among items whose name has the word 'Standard'."""
    parts = (
        events.select(F.explode("items").alias("item"))
        .where(F.col("item").isNotNull())
        .select(words(F.col("item.item_name")).alias("w"))
        .where(F.array_contains("w", "Standard"))
        .select(
            F.try_element_at("w", F.lit(2)).alias("size"),
            F.try_element_at("w", F.lit(3)).alias("product"),
        )
    )
    return parts.groupBy("product").agg(F.sort_array(F.collect_set("size")).alias("size_options"))


def purchase_events(events: DataFrame) -> DataFrame:
    """One row per purchased item (revenue present) of each event."""
    return (
        events.select(
            "device", "user_id", "event_timestamp", "traffic_source", F.explode("items").alias("item")
        )
        .where(F.col("item").isNotNull() & F.col("item.item_revenue_in_usd").isNotNull())
        .select(
            "device",
            "user_id",
            "event_timestamp",
            "traffic_source",
            F.col("item.item_id").alias("item_id"),
            F.col("item.item_revenue_in_usd").alias("revenue"),
            F.col("item.price_in_usd").alias("price"),
            F.col("item.quantity").alias("quantity"),
        )
    )


def distinct_carts(events: DataFrame) -> DataFrame:
    """Each user's distinct non-empty carts, as arrays of item ids.

    The shuffle is on both columns, which spreads a user with very many events over many tasks.
    """
    return events.where(has_items(F.col("items"))).select("user_id", item_ids(F.col("items")).alias("cart")).distinct()


def cart_history(events: DataFrame) -> DataFrame:
    """Each user's distinct carts, concatenated; sorted, as their order has no meaning."""
    return distinct_carts(events).groupBy("user_id").agg(F.array_sort(F.flatten(F.collect_list("cart"))).alias("cart_items"))


# ---------------------------------------------------------------- jobs


def run_event_field_projection(spark: SparkSession, source_dir: str) -> DataFrame:
    return event_field_projection(ShopTables(spark, source_dir).site_events)


def run_event_predicate_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    return event_predicate_flags(ShopTables(spark, source_dir).site_events)


def run_mobile_purchase_events(spark: SparkSession, source_dir: str) -> DataFrame:
    return mobile_purchase_events(ShopTables(spark, source_dir).site_events)


def run_distinct_devices(spark: SparkSession, source_dir: str) -> DataFrame:
    return distinct_devices(ShopTables(spark, source_dir).site_events)


def run_top_mobile_purchases(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    return top_mobile_purchases(ShopTables(spark, source_dir).site_events, k)


def run_mobile_traffic_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return mobile_traffic_revenue(ShopTables(spark, source_dir).site_events)


def run_purchase_summary_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    return purchase_summary_stats(ShopTables(spark, source_dir).site_events)


def run_product_size_options(spark: SparkSession, source_dir: str) -> DataFrame:
    return product_size_options(ShopTables(spark, source_dir).site_events)


def run_purchase_events(spark: SparkSession, source_dir: str) -> DataFrame:
    return purchase_events(ShopTables(spark, source_dir).site_events)


def run_cart_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return cart_history(ShopTables(spark, source_dir).site_events)


# ---------------------------------------------------------------- expected results as DuckDB SQL, used by the tests

EVENT_FIELD_PROJECTION_SQL = """
SELECT event_name AS event, device, geo.city AS city, geo.state AS state,
       ecommerce.purchase_revenue_in_usd AS purchase_revenue_in_usd,
       ecommerce.total_item_quantity AS total_item_quantity,
       ecommerce.unique_items AS unique_items
FROM site_events
"""

EVENT_PREDICATE_FLAGS_SQL = """
SELECT event_name, device IN ('Android', 'iOS') AS mobile_user,
       ecommerce.purchase_revenue_in_usd IS NOT NULL AS purchase_event
FROM site_events
"""

MOBILE_PURCHASE_EVENTS_SQL = """
SELECT DISTINCT * FROM site_events
WHERE device IN ('Android', 'iOS') AND ecommerce.purchase_revenue_in_usd IS NOT NULL
"""

DISTINCT_DEVICES_SQL = "SELECT DISTINCT device FROM site_events"

PURCHASE_SUMMARY_STATS_SQL = """
SELECT min(ecommerce.purchase_revenue_in_usd) AS min_revenue,
       max(ecommerce.purchase_revenue_in_usd) AS max_revenue,
       round(avg(ecommerce.purchase_revenue_in_usd), 2) AS avg_purchase_revenue,
       min(ecommerce.total_item_quantity) AS min_quantity,
       max(ecommerce.total_item_quantity) AS max_quantity,
       round(avg(ecommerce.total_item_quantity), 2) AS avg_item_quantity
FROM site_events
"""

PURCHASE_EVENTS_SQL = """
SELECT device, user_id, event_timestamp, traffic_source, item.item_id AS item_id,
       item.item_revenue_in_usd AS revenue, item.price_in_usd AS price, item.quantity AS quantity
FROM (SELECT device, user_id, event_timestamp, traffic_source, unnest(items) AS item FROM site_events)
WHERE item IS NOT NULL AND item.item_revenue_in_usd IS NOT NULL
"""

CART_HISTORY_SQL = """
SELECT user_id, list_sort(flatten(list(cart)), 'ASC', 'NULLS LAST') AS cart_items
FROM (SELECT DISTINCT user_id, list_transform(items, lambda x: x.item_id) AS cart
      FROM site_events WHERE len(items) > 0)
GROUP BY user_id
"""

PRODUCT_SIZE_OPTIONS_SQL = """
WITH words AS (
  SELECT string_split(item.item_name, ' ') AS w
  FROM (SELECT unnest(items) AS item FROM site_events)
  WHERE item IS NOT NULL AND item.item_name IS NOT NULL
)
SELECT w[3] AS product,
       list_sort(list(DISTINCT w[2]) FILTER (WHERE w[2] IS NOT NULL), 'ASC', 'NULLS LAST') AS size_options
FROM words WHERE list_contains(w, 'Standard')
GROUP BY w[3]
"""
