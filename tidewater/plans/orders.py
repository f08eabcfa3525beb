"""Reports over orders: time parts, email domains, king-size revenue, flags and masked views."""

from __future__ import annotations


from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.arrays import any_name_endswith, items_with_id_suffix, truncated_cents_total
from tidewater.functions.masking import is_member, mask_column, plain_number
from tidewater.functions.text import email_domain_label
from tidewater.functions.time import micros_to_date, micros_to_timestamp, utc_minute, utc_second, utc_time_string
from tidewater.session import ShopTables

# Display format of sale dates: 'April 05, 2026' (times are 'HH:mm:ss.SSSSSS').
DATE_STRING_FORMAT = "MMMM dd, yyyy"

DEFAULT_READER_GROUP = "pii_readers"


def sale_time_parts(orders: DataFrame) -> DataFrame:
    """Each order's epoch-microsecond time as a timestamp, strings, calendar parts and dates (UTC)."""
    micros = F.col("transaction_timestamp")
    day = micros_to_date(micros)
    return orders.select(
        "order_id",
        "transaction_timestamp",
        micros_to_timestamp(micros).alias("ts"),
        F.date_format(day, DATE_STRING_FORMAT).alias("date_string"),
        utc_time_string(micros).alias("time_string"),
        F.year(day).alias("year"),
        F.month(day).alias("month"),
        F.dayofweek(day).alias("dayofweek"),
        utc_minute(micros).alias("minute"),
        utc_second(micros).alias("second"),
        day.alias("dt"),
        F.date_add(day, 2).alias("plus_two_days"),
    )


def email_domain_counts(orders: DataFrame) -> DataFrame:
    """Orders per email domain label, most frequent first."""
    return (
        orders.groupBy(email_domain_label(F.col("email")).alias("domain"))
        .count()
        .orderBy(F.col("count").desc())
    )


def king_size_revenue(orders: DataFrame) -> DataFrame:
    """Per order, the king-size items and their revenue, computed inside the item array."""
    return (
        orders.select("order_id", items_with_id_suffix(F.col("items"), "K").alias("king_items"))
        .where(F.array_size("king_items") > 0)
        .select("order_id", "king_items", truncated_cents_total(F.col("king_items")).alias("total_king_revenue"))
    )


def order_item_flags(orders: DataFrame) -> DataFrame:
    """Whether each order holds a mattress and whether it holds a pillow."""
    return orders.select(
        "order_id",
        any_name_endswith(F.col("items"), "Mattress").alias("mattress"),
        any_name_endswith(F.col("items"), "Pillow").alias("pillow"),
    )


def masked_sales(orders: DataFrame, member: bool) -> DataFrame:
    """Orders with email and revenue shown to group members and 'REDACTED' to others."""
    return orders.select(
        "order_id",
        "transaction_timestamp",
        mask_column(F.col("email"), member).alias("email"),
        mask_column(plain_number(F.col("purchase_revenue_in_usd")), member).alias("purchase_revenue_in_usd"),
    )


def masked_sales_rows(orders: DataFrame, member: bool, public_rows: Column | None = None) -> DataFrame:
    """Orders limited to the rows a reader may see.

    Members see every order. Everyone else sees only rows that pass
    ``public_rows``, by default orders that carry no email address.
    """
    visible = orders.select("order_id", "transaction_timestamp", "email", "purchase_revenue_in_usd")
    if member:
        return visible
    if public_rows is None:
        public_rows = F.col("email").isNull()
    return visible.where(F.coalesce(public_rows, F.lit(False)))


def run_sale_time_parts(spark: SparkSession, source_dir: str) -> DataFrame:
    return sale_time_parts(ShopTables(spark, source_dir).order_history)


def run_email_domain_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return email_domain_counts(ShopTables(spark, source_dir).order_history)


def run_king_size_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return king_size_revenue(ShopTables(spark, source_dir).order_history)


def run_order_item_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    return order_item_flags(ShopTables(spark, source_dir).order_history)


def _reader(spark: SparkSession, principal: str | None) -> str | None:
    if principal is not None:
        return principal
    return spark.sql("SELECT current_user()").head()[0]


def run_masked_sales(
    spark: SparkSession,
    source_dir: str,
    principal: str | None = None,
    group: str = DEFAULT_READER_GROUP,
) -> DataFrame:
    """Masked orders for ``principal`` (default: the session's current user)."""
    tables = ShopTables(spark, source_dir)
    member = is_member(tables.group_members, _reader(spark, principal), group)
    return masked_sales(tables.order_history, member)


def run_masked_sales_rows(
    spark: SparkSession,
    source_dir: str,
    principal: str | None = None,
    group: str = DEFAULT_READER_GROUP,
) -> DataFrame:
    tables = ShopTables(spark, source_dir)
    member = is_member(tables.group_members, _reader(spark, principal), group)
    return masked_sales_rows(tables.order_history, member)




# ---------------------------------------------------------------- expected results as DuckDB SQL, used by the tests

SALE_TIME_PARTS_SQL = """
SELECT order_id, transaction_timestamp, make_timestamp(transaction_timestamp) AS ts,
       strftime(make_timestamp(transaction_timestamp), '%B %d, %Y') AS date_string,
       strftime(make_timestamp(transaction_timestamp), '%H:%M:%S.%f') AS time_string,
       CAST(year(make_timestamp(transaction_timestamp)) AS INTEGER) AS year,
       CAST(month(make_timestamp(transaction_timestamp)) AS INTEGER) AS month,
       CAST(dayofweek(make_timestamp(transaction_timestamp)) + 1 AS INTEGER) AS dayofweek,
       CAST(minute(make_timestamp(transaction_timestamp)) AS INTEGER) AS minute,
       CAST(second(make_timestamp(transaction_timestamp)) AS INTEGER) AS second,
       CAST(make_timestamp(transaction_timestamp) AS DATE) AS dt,
       CAST(make_timestamp(transaction_timestamp) AS DATE) + 2 AS plus_two_days
FROM order_history
"""

EMAIL_DOMAIN_COUNTS_SQL = r"""
SELECT CASE WHEN email IS NULL THEN NULL ELSE regexp_extract(email, '@([^.]+)\.', 1) END AS domain,
       count(*) AS count
FROM order_history GROUP BY 1
"""

KING_SIZE_REVENUE_SQL = """
WITH k AS (
  SELECT order_id, list_filter(items, lambda x: x IS NOT NULL AND x.item_id LIKE '%K') AS king_items
  FROM order_history
)
SELECT order_id, king_items,
       CASE WHEN list_bool_or(list_transform(king_items, lambda x: x.item_revenue_in_usd IS NULL)) THEN NULL
            ELSE round(list_sum(list_transform(king_items,
                   lambda x: CAST(trunc(x.item_revenue_in_usd * 100) AS BIGINT))) / 100.0, 2) END AS total_king_revenue
FROM k WHERE len(king_items) > 0
"""

ORDER_ITEM_FLAGS_SQL = """
SELECT order_id,
  CASE WHEN items IS NULL THEN NULL
       WHEN len(items) = 0 THEN false
       WHEN list_bool_or(list_transform(items, lambda x: coalesce(x.item_name LIKE '%Mattress', false))) THEN true
       WHEN list_bool_or(list_transform(items, lambda x: x IS NULL OR x.item_name IS NULL)) THEN NULL
       ELSE false END AS mattress,
  CASE WHEN items IS NULL THEN NULL
       WHEN len(items) = 0 THEN false
       WHEN list_bool_or(list_transform(items, lambda x: coalesce(x.item_name LIKE '%Pillow', false))) THEN true
       WHEN list_bool_or(list_transform(items, lambda x: x IS NULL OR x.item_name IS NULL)) THEN NULL
       ELSE false END AS pillow
FROM order_history
"""
