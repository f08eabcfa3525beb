"""Customer reports: conversions, carts and abandoned carts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.operators.joins import lookup_join
from tidewater.plans.events import cart_history, distinct_carts
from tidewater.plans.loads import (
    PARSED_PAYLOADS_CTE,
    USERS_AFTER_UPDATE_CTE,
    events_after_promotion,
    orders_after_load,
    users_after_update,
)
from tidewater.session import ShopTables, new_workspace


def converted_emails(orders: DataFrame) -> DataFrame:
    """Distinct order emails (NULL included once), each flagged as converted."""
    return orders.select("email").distinct().withColumn("converted", F.lit(True))


def user_conversion_flags(users: DataFrame, orders: DataFrame) -> DataFrame:
    """For each user with an email, whether that exact email is on some order.

    A left semi/anti pair would scan the orders twice; a left join against the
    distinct order emails (already aggregated map-side) keeps it to one pass
    and never repeats a user.
    """
    buyers = converted_emails(orders.where(F.col("email").isNotNull()))
    return (
        users.where(F.col("email").isNotNull())
        .select("user_id", "email")
        .join(buyers, "email", "left")
        .select("user_id", "email", F.coalesce("converted", F.lit(False)).alias("converted"))
    )


def user_conversions(flags: DataFrame) -> DataFrame:
    return flags.groupBy("converted").agg(F.count(F.lit(1)).alias("num_users"))


def unconverted_users(users: DataFrame, orders: DataFrame) -> DataFrame:
    """Users with an email that appears on no order."""
    return (
        users.where(F.col("email").isNotNull())
        .select("user_id", "email")
        .join(orders.select("email").where(F.col("email").isNotNull()), "email", "left_anti")
        .select("user_id", "email")
    )


def abandoned_carts(users: DataFrame, orders: DataFrame, events: DataFrame) -> DataFrame:
    """Users with an email and a cart who never placed an order, with their cart items."""
    return unconverted_users(users, orders).join(cart_history(events), "user_id", "inner").select(
        "user_id", "email", "cart_items"
    )


def item_lookup(products: DataFrame) -> DataFrame:
    """Products keyed by item id, each packed into one struct."""
    return products.select("item_id", F.struct("item_id", "name", "price").alias("item"))


def cart_details(carts: DataFrame, lookup: DataFrame, strategy: str = "auto") -> DataFrame:
    """Each user's carts (user_id, cart; several rows for a user are joined) with item ids replaced by product structs.

    Unknown ids are dropped, and so are users without any known one.
    The lookup is the product catalog, a list that does not grow with the
    traffic; by default it is broadcast once its size is measured.
    """
    exploded = carts.select("user_id", F.explode("cart").alias("item_id"))
    return (
        lookup_join(exploded, lookup, "item_id", "inner", strategy)
        .groupBy("user_id")
        .agg(F.array_sort(F.collect_list("item")).alias("cart_items"))
    )


def items_ordered_together(orders: DataFrame) -> DataFrame:
    """For each two different items, ``together``: the orders that hold both. Repeated order rows count once.

    Orders of the same items are counted first, so frequent baskets are paired up once.
    """
    items = orders.select("order_id", F.explode("items.item_id").alias("item_id")).dropna().distinct()
    baskets = items.groupBy("order_id").agg(F.array_sort(F.collect_list("item_id")).alias("basket")).groupBy("basket").count()
    pairs = baskets.select("basket", F.explode("basket").alias("item_id"), "count").select(
        "item_id", F.explode("basket").alias("other"), "count"
    )
    return pairs.where(F.col("item_id") != F.col("other")).groupBy("item_id", "other").agg(F.sum("count").alias("together"))


def cart_suggestions(carts: DataFrame, orders: DataFrame, most: int = 3) -> DataFrame:
    """Up to ``most`` items for each cart (user_id, email, cart_items) that are most often ordered with those in it.

    Carts of the same items get the same suggestions, which are worked out once.
    """
    carts = carts.select("user_id", "email", F.array_sort(F.array_distinct(F.array_compact("cart_items"))).alias("cart"))
    scored = (
        carts.select("cart").distinct().select("cart", F.explode("cart").alias("item_id"))
        .join(items_ordered_together(orders), "item_id")
        .where(~F.array_contains("cart", F.col("other")))
        .groupBy("cart", F.col("other").alias("item_id"))
        .agg(F.sum("together").alias("score"))
    )
    best_first = Window.partitionBy("cart").orderBy(F.desc("score"), "item_id")
    best = scored.withColumn("suggestion", F.row_number().over(best_first)).where(F.col("suggestion") <= most)
    return carts.join(best, "cart").select("user_id", "email", "suggestion", "item_id", "score")


def user_email_history(users: DataFrame, updates: DataFrame) -> DataFrame:
    """Every email a user has had, with the time from which and to which it was valid.

    Known users start with their email, valid since ever; others with their first update. Later
    updates count when they bring another email; one without an email withdraws nothing.
    """
    first = users.select("user_id", "email", F.lit(None).cast("timestamp").alias("valid_from"), F.lit(0).alias("step"))
    later = updates.groupBy("user_id", F.col("updated").alias("valid_from")).agg(F.max("email").alias("email"))
    in_order = Window.partitionBy("user_id").orderBy("step", "valid_from")
    current = F.last("email", ignorenulls=True).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    changes = F.col("email").isNotNull() & ~F.col("email").eqNullSafe(F.col("current"))
    versions = (
        first.unionByName(later.withColumn("step", F.lit(1)))
        .select("*", current.alias("current"), F.row_number().over(in_order).alias("place"))
        .where((F.col("place") == 1) | changes)
    )
    return versions.select(
        "user_id", F.row_number().over(in_order).alias("version"), "email", "valid_from", F.lead("valid_from").over(in_order).alias("valid_to")
    )


# ---------------------------------------------------------------- jobs


def run_converted_emails(spark: SparkSession, source_dir: str) -> DataFrame:
    return converted_emails(orders_after_load(ShopTables(spark, source_dir)))


def run_user_conversion_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    tables = ShopTables(spark, source_dir)
    return user_conversion_flags(users_after_update(tables), orders_after_load(tables))


def run_user_conversions(spark: SparkSession, source_dir: str) -> DataFrame:
    return user_conversions(run_user_conversion_flags(spark, source_dir))


def run_unconverted_users(spark: SparkSession, source_dir: str) -> DataFrame:
    tables = ShopTables(spark, source_dir)
    return unconverted_users(users_after_update(tables), orders_after_load(tables))


def run_abandoned_carts(spark: SparkSession, source_dir: str) -> DataFrame:
    tables = ShopTables(spark, source_dir)
    return abandoned_carts(users_after_update(tables), orders_after_load(tables), events_after_promotion(tables))


def run_abandoned_cart_suggestions(spark: SparkSession, source_dir: str) -> DataFrame:
    return cart_suggestions(run_abandoned_carts(spark, source_dir), orders_after_load(ShopTables(spark, source_dir)))


def run_user_email_history(spark: SparkSession, source_dir: str) -> DataFrame:
    tables = ShopTables(spark, source_dir)
    return user_email_history(tables.shop_users, tables.user_updates)


def run_item_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the lookup table and return it as read back."""
    path = f"{new_workspace(spark, 'item-lookup')}/item_lookup"
    item_lookup(ShopTables(spark, source_dir).product_catalog).write.parquet(path)
    return spark.read.parquet(path)


def run_cart_details(spark: SparkSession, source_dir: str) -> DataFrame:
    tables = ShopTables(spark, source_dir)
    return cart_details(distinct_carts(events_after_promotion(tables)), item_lookup(tables.product_catalog))


# ---------------------------------------------------------------- expected results as DuckDB SQL, used by the tests

CONVERTED_EMAILS_SQL = """
SELECT DISTINCT email, true AS converted
FROM (SELECT email FROM order_history UNION ALL SELECT email FROM recent_orders)
"""

ITEM_LOOKUP_SQL = """
SELECT item_id, struct_pack(item_id := item_id, name := name, price := price) AS item FROM product_catalog
"""


USER_CONVERSION_FLAGS_SQL = "WITH " + USERS_AFTER_UPDATE_CTE + """
SELECT user_id, email, email IN (SELECT email FROM orders WHERE email IS NOT NULL) AS converted
FROM users WHERE email IS NOT NULL
"""

USER_CONVERSIONS_SQL = "WITH " + USERS_AFTER_UPDATE_CTE + """
SELECT converted, count(*) AS num_users FROM (
  SELECT email IN (SELECT email FROM orders WHERE email IS NOT NULL) AS converted
  FROM users WHERE email IS NOT NULL)
GROUP BY converted
"""

UNCONVERTED_USERS_SQL = "WITH " + USERS_AFTER_UPDATE_CTE + """
SELECT user_id, email FROM users
WHERE email IS NOT NULL AND email NOT IN (SELECT email FROM orders WHERE email IS NOT NULL)
"""

CARTS_AFTER_PROMOTION_CTE = """
carts AS (
  SELECT user_id, list_sort(flatten(list(cart)), 'ASC', 'NULLS LAST') AS cart_items
  FROM (SELECT DISTINCT user_id, list_transform(items, lambda x: x.item_id) AS cart
        FROM promoted WHERE len(items) > 0)
  GROUP BY user_id
)"""

ABANDONED_CARTS_SQL = "WITH " + PARSED_PAYLOADS_CTE + "," + USERS_AFTER_UPDATE_CTE + "," + CARTS_AFTER_PROMOTION_CTE + """
SELECT u.user_id, u.email, c.cart_items
FROM users u JOIN carts c ON u.user_id = c.user_id
WHERE u.email IS NOT NULL AND u.email NOT IN (SELECT email FROM orders WHERE email IS NOT NULL)
"""

CART_DETAILS_SQL = "WITH " + PARSED_PAYLOADS_CTE + "," + CARTS_AFTER_PROMOTION_CTE + """
SELECT c.user_id,
       list_sort(list(struct_pack(item_id := p.item_id, name := p.name, price := p.price)), 'ASC', 'NULLS LAST')
         AS cart_items
FROM (SELECT user_id, unnest(cart_items) AS item_id FROM carts) c JOIN product_catalog p ON p.item_id = c.item_id
GROUP BY c.user_id
"""

ABANDONED_CART_SUGGESTIONS_SQL = "WITH " + PARSED_PAYLOADS_CTE + "," + USERS_AFTER_UPDATE_CTE + "," + CARTS_AFTER_PROMOTION_CTE + """,
ordered AS (
  SELECT DISTINCT order_id, item_id FROM (SELECT order_id, unnest(items).item_id AS item_id FROM orders) WHERE item_id IS NOT NULL
),
wanted AS (
  SELECT DISTINCT u.user_id, u.email, unnest(c.cart_items) AS item_id
  FROM users u JOIN carts c ON u.user_id = c.user_id
  WHERE u.email IS NOT NULL AND u.email NOT IN (SELECT email FROM orders WHERE email IS NOT NULL)
),
scored AS (
  SELECT w.user_id, w.email, b.item_id, count(*) AS score
  FROM wanted w JOIN ordered a ON w.item_id = a.item_id JOIN ordered b ON a.order_id = b.order_id
  WHERE NOT EXISTS (SELECT 1 FROM wanted o WHERE o.user_id = w.user_id AND o.item_id = b.item_id)
  GROUP BY ALL
)
SELECT user_id, email, CAST(row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id) AS INT) AS suggestion, item_id, score
FROM scored QUALIFY suggestion <= 3
"""
