"""Pivoted and grouped reports: revenue by source, quantities, rollups, transactions, click paths."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.reshape import grouping_sets_total, label_subtotals, pivot
from tidewater.plans.events import purchase_events
from tidewater.plans.loads import PARSED_PAYLOADS_CTE, USERS_AFTER_UPDATE_CTE, events_after_promotion, orders_after_load, users_after_update
from tidewater.schemas import EVENT_NAMES, TRAFFIC_SOURCES, TRANSACTION_ITEM_IDS, USER_QUANTITY_ITEM_IDS
from tidewater.session import ShopTables

ORDER_COLUMNS = ["order_id", "transaction_timestamp", "total_item_quantity", "purchase_revenue_in_usd", "unique_items"]
SUBTOTAL_LABELS = {"device": "All devices", "traffic_source": "All traffic sources"}


def revenue_by_device_source(purchases: DataFrame) -> DataFrame:
    return pivot(
        purchases, ["device"], "traffic_source", TRAFFIC_SOURCES,
        lambda match: F.round(F.sum(F.when(match, F.col("revenue"))), 2),
    )


def quantity_by_user_item(purchases: DataFrame) -> DataFrame:
    return pivot(
        purchases, ["user_id"], "item_id", USER_QUANTITY_ITEM_IDS, lambda match: F.sum(F.when(match, F.col("quantity")))
    )


def quantity_rollup(purchases: DataFrame) -> DataFrame:
    return grouping_sets_total(purchases, "device", "traffic_source", "quantity", "quantity", "rollup").orderBy(
        F.col("device").asc_nulls_first(), F.col("traffic_source").asc_nulls_first()
    )


def quantity_rollup_labelled(purchases: DataFrame) -> DataFrame:
    totals = grouping_sets_total(purchases, "device", "traffic_source", "quantity", "total_quantity", "rollup")
    return label_subtotals(totals, SUBTOTAL_LABELS)


def quantity_cube(purchases: DataFrame) -> DataFrame:
    totals = grouping_sets_total(purchases, "device", "traffic_source", "quantity", "total_quantity", "cube")
    return label_subtotals(totals, SUBTOTAL_LABELS)


def transactions(orders: DataFrame, users: DataFrame) -> DataFrame:
    """One row per user and order with item quantities pivoted across the known items.

    Orders meet their users while each is still one row, and are split into
    items only then, so that one aggregation adds up the quantities.
    Orders with a NULL email can never match and are dropped before the join.
    """
    items = F.transform("items", lambda item: F.struct(item.item_id.alias("item_id"), item.quantity.alias("quantity")))
    carts = orders.where(F.col("email").isNotNull()).select("email", *ORDER_COLUMNS, items.alias("items"))
    paired = users.where(F.col("email").isNotNull()).select("user_id", "email").join(carts, "email", "inner")
    return pivot(
        paired.select("user_id", *ORDER_COLUMNS, F.explode("items").alias("item")).select("user_id", *ORDER_COLUMNS, "item.*"),
        ["user_id", *ORDER_COLUMNS],
        "item_id",
        TRANSACTION_ITEM_IDS,
        lambda match: F.sum(F.when(match, F.col("quantity"))),
    )


def event_counts(events: DataFrame) -> DataFrame:
    """Events per user across the known event names (NULL when zero)."""
    return pivot(events, ["user_id"], "event_name", EVENT_NAMES, lambda match: F.sum(F.when(match, F.lit(1).cast("bigint"))))


def clickpaths(events: DataFrame, transactions_df: DataFrame) -> DataFrame:
    """Each user's event counts beside each of that user's transactions."""
    counts = event_counts(events).where(F.col("user_id").isNotNull())
    joined = counts.join(transactions_df, "user_id", "inner")
    return joined.select(
        F.col("user_id").alias("user"), *EVENT_NAMES, "user_id", *ORDER_COLUMNS, *TRANSACTION_ITEM_IDS
    )


def clickpaths_single_login(paths: DataFrame) -> DataFrame:
    return paths.where(F.col("login") == 1)


# ---------------------------------------------------------------- jobs


def _purchases(spark: SparkSession, source_dir: str) -> DataFrame:
    return purchase_events(ShopTables(spark, source_dir).site_events)


def run_revenue_by_device_source(spark: SparkSession, source_dir: str) -> DataFrame:
    return revenue_by_device_source(_purchases(spark, source_dir))


def run_quantity_by_user_item(spark: SparkSession, source_dir: str) -> DataFrame:
    return quantity_by_user_item(_purchases(spark, source_dir))


def run_quantity_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    return quantity_rollup(_purchases(spark, source_dir))


def run_quantity_rollup_labelled(spark: SparkSession, source_dir: str) -> DataFrame:
    return quantity_rollup_labelled(_purchases(spark, source_dir))


def run_quantity_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    return quantity_cube(_purchases(spark, source_dir))


def run_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    tables = ShopTables(spark, source_dir)
    return transactions(orders_after_load(tables), users_after_update(tables))


def run_clickpaths(spark: SparkSession, source_dir: str) -> DataFrame:
    tables = ShopTables(spark, source_dir)
    return clickpaths(events_after_promotion(tables), run_transactions(spark, source_dir))


def run_clickpaths_single_login(spark: SparkSession, source_dir: str) -> DataFrame:
    return clickpaths_single_login(run_clickpaths(spark, source_dir))


# ---------------------------------------------------------------- expected results as DuckDB SQL, used by the tests

_PURCHASES = """
purchases AS (
  SELECT device, user_id, traffic_source, item.item_id AS item_id,
         item.item_revenue_in_usd AS revenue, item.quantity AS quantity
  FROM (SELECT device, user_id, traffic_source, unnest(items) AS item FROM site_events)
  WHERE item IS NOT NULL AND item.item_revenue_in_usd IS NOT NULL
)"""

REVENUE_BY_DEVICE_SOURCE_SQL = "WITH " + _PURCHASES + """
SELECT device,
  round(sum(revenue) FILTER (WHERE traffic_source = 'google'), 2) AS google,
  round(sum(revenue) FILTER (WHERE traffic_source = 'email'), 2) AS email,
  round(sum(revenue) FILTER (WHERE traffic_source = 'instagram'), 2) AS instagram,
  round(sum(revenue) FILTER (WHERE traffic_source = 'direct'), 2) AS direct,
  round(sum(revenue) FILTER (WHERE traffic_source = 'youtube'), 2) AS youtube,
  round(sum(revenue) FILTER (WHERE traffic_source = 'facebook'), 2) AS facebook
FROM purchases GROUP BY device
"""

QUANTITY_BY_USER_ITEM_SQL = "WITH " + _PURCHASES + """
SELECT user_id,
""" + ",\n".join(
    f"  CAST(sum(quantity) FILTER (WHERE item_id = '{i}') AS BIGINT) AS {i}" for i in USER_QUANTITY_ITEM_IDS
) + """
FROM purchases GROUP BY user_id
"""

QUANTITY_ROLLUP_SQL = "WITH " + _PURCHASES + """
SELECT device, traffic_source, CAST(sum(quantity) AS BIGINT) AS quantity,
       CAST(grouping(device, traffic_source) AS INTEGER) AS level
FROM purchases GROUP BY ROLLUP (device, traffic_source)
"""

QUANTITY_ROLLUP_LABELLED_SQL = "WITH " + _PURCHASES + """
SELECT coalesce(device, 'All devices') AS device, coalesce(traffic_source, 'All traffic sources') AS traffic_source,
       CAST(sum(quantity) AS BIGINT) AS total_quantity, CAST(grouping(device, traffic_source) AS INTEGER) AS level
FROM purchases GROUP BY ROLLUP (device, traffic_source)
"""

QUANTITY_CUBE_SQL = "WITH " + _PURCHASES + """
SELECT coalesce(device, 'All devices') AS device, coalesce(traffic_source, 'All traffic sources') AS traffic_source,
       CAST(sum(quantity) AS BIGINT) AS total_quantity, CAST(grouping(device, traffic_source) AS INTEGER) AS level
FROM purchases GROUP BY CUBE (device, traffic_source)
"""

# Order lines of orders with an email, then one row per user and order with item quantities.
TRANSACTIONS_CTE = """
lines AS (
  SELECT email, order_id, transaction_timestamp, total_item_quantity, purchase_revenue_in_usd, unique_items,
         unnest(items) AS item
  FROM orders WHERE email IS NOT NULL
),
tx AS (
  SELECT u.user_id, l.order_id, l.transaction_timestamp, l.total_item_quantity, l.purchase_revenue_in_usd,
         l.unique_items,
""" + ",\n".join(
    f"    CAST(sum(l.item.quantity) FILTER (WHERE l.item.item_id = '{i}') AS BIGINT) AS {i}" for i in TRANSACTION_ITEM_IDS
) + """
  FROM lines l JOIN users u ON u.email = l.email
  GROUP BY u.user_id, l.order_id, l.transaction_timestamp, l.total_item_quantity, l.purchase_revenue_in_usd,
           l.unique_items
)"""

TRANSACTIONS_SQL = "WITH " + USERS_AFTER_UPDATE_CTE + "," + TRANSACTIONS_CTE + "\nSELECT * FROM tx"

CLICKPATHS_SQL = "WITH " + PARSED_PAYLOADS_CTE + "," + USERS_AFTER_UPDATE_CTE + "," + TRANSACTIONS_CTE + """,
counts AS (
  SELECT user_id,
""" + ",\n".join(
    f'    CAST(sum(CASE WHEN event_name = \'{n}\' THEN 1 END) AS BIGINT) AS "{n}"' for n in EVENT_NAMES
) + """
  FROM promoted WHERE user_id IS NOT NULL GROUP BY user_id
)
SELECT c.user_id AS "user", """ + ", ".join(f'c."{n}"' for n in EVENT_NAMES) + """, t.*
FROM counts c JOIN tx t ON c.user_id = t.user_id
"""

CLICKPATHS_SINGLE_LOGIN_SQL = "SELECT * FROM (" + CLICKPATHS_SQL + ") WHERE login = 1"
