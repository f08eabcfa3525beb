"""Copies of the tables for others to analyse: they can be joined, but name nobody."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import ShopTables, new_workspace

#: Columns that name a user, by table.
IDENTITIES = {"shop_users": ["user_id", "email"], "order_history": ["email"], "site_events": ["user_id"]}
DEFAULT_SECRET = "change-me"


def token(text: Column, secret: str) -> Column:
    """A digest that stands for the text wherever it occurs; without the secret it cannot be found by trying texts."""
    return F.sha2(F.concat(F.lit(secret), text), 256)


def write_shared_copies(tables: ShopTables, folder: str, secret: str) -> ShopTables:
    """Write all rows of users, orders and events with tokens in place of identities; returns the copies."""
    for name, columns in IDENTITIES.items():
        table = getattr(tables, name)
        table.withColumns({c: token(F.col(c), secret) for c in columns}).write.parquet(f"{folder}/{name}.parquet")
    return ShopTables(tables.spark, folder)


def activity_by_token(copies: ShopTables) -> DataFrame:
    """Events, orders and revenue of every user, from copies that hold tokens only."""
    events = copies.site_events.groupBy(F.col("user_id").alias("user_token")).agg(F.count("*").alias("num_events"))
    orders = copies.order_history.groupBy(F.col("email").alias("email_token")).agg(F.count("*").alias("num_orders"), F.sum("purchase_revenue_in_usd").alias("revenue"))
    users = copies.shop_users.select(F.col("user_id").alias("user_token"), F.col("email").alias("email_token"))
    found = users.join(events, "user_token", "left").join(orders, "email_token", "left")
    return found.select("user_token", "email_token", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("num_events", "num_orders")), "revenue")


def run_share_without_identities(spark: SparkSession, source_dir: str, secret: str = DEFAULT_SECRET) -> DataFrame:
    return activity_by_token(write_shared_copies(ShopTables(spark, source_dir), new_workspace(spark, "shared"), secret))


#: The same from the tables themselves, as DuckDB SQL used by the tests.
SHARE_WITHOUT_IDENTITIES_SQL = """
WITH orders AS (SELECT email, count(*) AS n, sum(purchase_revenue_in_usd) AS revenue FROM order_history WHERE email IS NOT NULL GROUP BY email),
events AS (SELECT user_id, count(*) AS n FROM site_events GROUP BY user_id)
SELECT sha256('change-me' || u.user_id) AS user_token, sha256('change-me' || u.email) AS email_token,
       coalesce(e.n, 0) AS num_events, coalesce(o.n, 0) AS num_orders, o.revenue
FROM shop_users u LEFT JOIN events e ON u.user_id = e.user_id LEFT JOIN orders o ON u.email = o.email
"""
