"""Who the customers are: one profile each, and the accounts that belong together."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.joins import anti_join_large
from tidewater.operators.links import linked_groups
from tidewater.plans.loads import PARSED_PAYLOADS_CTE, USERS_AFTER_UPDATE_CTE, events_after_promotion, users_after_update
from tidewater.session import ShopTables


def orders_once(history: DataFrame, recent: DataFrame) -> DataFrame:
    """The order history, and each recent order that it lacks once, however often it was sent."""
    return history.unionByName(anti_join_large(recent.dropDuplicates(["order_id"]), history, ["order_id"]))


def customer_profiles(users: DataFrame, orders: DataFrame, events: DataFrame) -> DataFrame:
    """Orders, spending, favourite item and site activity of every user.

    Orders belong to all users with exactly their email. Each side is aggregated to one row per email or
    user before it is joined, so a reseller's orders and events never meet in one task.
    """
    known = orders.where("email IS NOT NULL")
    spending = known.groupBy("email").agg(
        F.count("*").alias("num_orders"), F.sum("purchase_revenue_in_usd").alias("revenue"),
        F.min("transaction_timestamp").alias("first_order"), F.max("transaction_timestamp").alias("last_order"),
    )
    bought = known.select("email", F.explode("items").alias("item")).select("email", "item.item_id", "item.quantity").dropna()
    totals = bought.groupBy("email", "item_id").agg(F.sum("quantity").alias("total"))
    favourites = totals.groupBy("email").agg(F.min(F.struct(-F.col("total"), "item_id")).alias("best")).select("email", F.col("best.item_id").alias("top_item"))
    activity = events.groupBy("user_id").agg(F.count_distinct("event_timestamp").alias("num_events"), F.max("event_timestamp").alias("last_event"))
    found = users.select("user_id", "email").join(spending.join(favourites, "email", "left"), "email", "left").join(activity, "user_id", "left")
    return found.select(
        "user_id", "email", F.coalesce("num_orders", F.lit(0)).alias("num_orders"), "revenue", "first_order", "last_order", "top_item",
        F.coalesce("num_events", F.lit(0)).alias("num_events"), "last_event",
    )


def link_accounts(accounts: DataFrame) -> DataFrame:
    """Groups of accounts that have shared an email, directly or through others. ``accounts`` has (user_id, email) rows.

    The case of A to Z in emails doesn't matter; null and empty emails link nothing. Rows without a user
    are left out. The lowest user id names the group.
    """
    accounts = accounts.where("user_id IS NOT NULL").select("user_id", F.translate("email", string.ascii_uppercase, string.ascii_lowercase).alias("email"))
    mailed = accounts.where("email != ''").distinct()
    first = mailed.groupBy("email").agg(F.min("user_id").alias("b"))
    groups = linked_groups(mailed.join(first, "email").select(F.col("user_id").alias("a"), "b"))
    members = accounts.select("user_id").distinct().join(groups.withColumnRenamed("node", "user_id"), "user_id", "left")
    members = members.select("user_id", F.coalesce("group_id", "user_id").alias("group_id"))
    return members.join(members.groupBy("group_id").agg(F.count("*").alias("group_size")), "group_id").select("user_id", "group_id", "group_size")


def run_customer_profiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profiles from the users, orders and events tables as the loads leave them."""
    tables = ShopTables(spark, source_dir)
    return customer_profiles(users_after_update(tables), orders_once(tables.order_history, tables.recent_orders), events_after_promotion(tables))


def run_link_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Linked accounts by all emails that users have or had."""
    tables = ShopTables(spark, source_dir)
    return link_accounts(tables.shop_users.select("user_id", "email").union(tables.user_updates.select("user_id", "email")))


# ---------------------------------------------------------------- expected results as DuckDB SQL, used by the tests

CUSTOMER_PROFILES_SQL = "WITH " + PARSED_PAYLOADS_CTE + "," + USERS_AFTER_UPDATE_CTE + """,
sent AS (SELECT * FROM order_history UNION SELECT * FROM recent_orders),
spending AS (
  SELECT email, count(*) AS n, sum(purchase_revenue_in_usd) AS revenue, min(transaction_timestamp) AS first_order, max(transaction_timestamp) AS last_order
  FROM sent GROUP BY email
),
bought AS (SELECT email, unnest(items) AS item FROM sent),
favourites AS (
  SELECT email, item.item_id AS item_id, row_number() OVER (PARTITION BY email ORDER BY sum(item.quantity) DESC, item.item_id) AS place
  FROM bought WHERE item.item_id IS NOT NULL AND item.quantity IS NOT NULL GROUP BY email, item.item_id
),
activity AS (SELECT user_id, count(DISTINCT event_timestamp) AS n, max(event_timestamp) AS last_event FROM promoted GROUP BY user_id)
SELECT u.user_id, u.email, coalesce(s.n, 0) AS num_orders, s.revenue, s.first_order, s.last_order, f.item_id AS top_item,
       coalesce(a.n, 0) AS num_events, a.last_event
FROM users u LEFT JOIN spending s ON u.email = s.email LEFT JOIN favourites f ON u.email = f.email AND f.place = 1
LEFT JOIN activity a ON u.user_id = a.user_id
"""

LINK_ACCOUNTS_SQL = """
WITH RECURSIVE accounts AS (
  SELECT user_id, translate(email, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS email
  FROM (SELECT user_id, email FROM shop_users UNION SELECT user_id, email FROM user_updates)
),
links AS (SELECT DISTINCT a.user_id AS a, b.user_id AS b FROM accounts a JOIN accounts b ON a.email = b.email AND a.email != ''),
reached AS (SELECT DISTINCT user_id, user_id AS other FROM accounts UNION SELECT r.user_id, l.b FROM reached r JOIN links l ON r.other = l.a)
SELECT user_id, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY user_id
"""
