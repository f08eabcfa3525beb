"""Jobs over the orders export: parsing, validation, typed and dated tables."""

from __future__ import annotations

import uuid
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.time import epoch_text_to_date
from tidewater.lakehouse import Lakehouse
from tidewater.plans.loads import DEFAULT_LOAD_TIME
from tidewater.sources.catalog import create_database, create_table_as, register_location
from tidewater.sources.export import parse_order_export, text_rows, validate_export
from tidewater.session import ShopTables, new_workspace

DATE_COMMENT = "generated based on timestamp column"
DEFAULT_SALES_DAY = date(2026, 4, 15)
SALES_DATES = "sales_dates"


def purchases(parsed: DataFrame) -> DataFrame:
    return parsed.select("order_id", "transactions_timestamp", "purchase_revenue_in_usd")


def with_generated_date(rows: DataFrame) -> DataFrame:
    """Fill the table's generated ``date`` column from the epoch-microsecond text.

    Applied on every write, so writers supply only the three source columns and
    the table computes the date itself, binding columns by name.
    """
    date_col = epoch_text_to_date(F.col("transactions_timestamp")).alias("date", metadata={"comment": DATE_COMMENT})
    return rows.select(
        F.col("order_id").cast("string"),
        F.col("transactions_timestamp").cast("string"),
        F.col("purchase_revenue_in_usd").cast("string"),
        date_col,
    )


def loose_sales(lines: DataFrame) -> DataFrame:
    """The three loosely typed columns a writer supplies for the dated sales table."""
    return text_rows(lines).select("order_id", "transactions_timestamp", "purchase_revenue_in_usd")


def users_with_metadata(users: DataFrame, loaded_at: datetime, dataset: str = "users") -> DataFrame:
    return users.select(
        F.lit(loaded_at).cast("timestamp").alias("updated"),
        F.lit(dataset).alias("dataset"),
        "user_id",
        "user_first_touch_timestamp",
        "email",
    )


# ---------------------------------------------------------------- jobs


def run_parse_order_export(spark: SparkSession, source_dir: str) -> DataFrame:
    return parse_order_export(ShopTables(spark, source_dir).order_export)


def quarantine_export(lh: Lakehouse, lines: DataFrame) -> tuple[int, int]:
    """Write passing lines to the typed orders table and failing lines to a quarantine table.

    Both tables come from one validated, materialised pass over the lines.
    """
    checked = validate_export(lines)
    staged_path = f"{lh.root}/_staging/export_checked-{uuid.uuid4().hex[:8]}"
    checked.write.mode("errorifexists").parquet(staged_path)
    staged = lh.spark.read.parquet(staged_path)
    good = lh.replace("export_orders", staged.where(F.col("reason").isNull()).select("r.*"))
    bad = lh.replace("export_quarantine", staged.where(F.col("reason").isNotNull()).select("value", "reason"))
    return good, bad


def run_quarantine_order_export(spark: SparkSession, source_dir: str) -> DataFrame:
    lh = Lakehouse(spark, new_workspace(spark, "export-quarantine"))
    quarantine_export(lh, ShopTables(spark, source_dir).order_export)
    return lh.read("export_quarantine")


def run_purchases_from_export(spark: SparkSession, source_dir: str) -> DataFrame:
    lh = Lakehouse(spark, new_workspace(spark, "export-purchases"))
    lh.replace("purchases", purchases(parse_order_export(ShopTables(spark, source_dir).order_export)))
    return lh.read("purchases")


def run_users_with_load_metadata(
    spark: SparkSession, source_dir: str, loaded_at: datetime = DEFAULT_LOAD_TIME
) -> DataFrame:
    root = new_workspace(spark, "users-pii")
    db = create_database(spark, f"{root}/db")
    rows = users_with_metadata(ShopTables(spark, source_dir).shop_users, loaded_at)
    return create_table_as(
        spark, f"{db}.users_pii", rows, f"{root}/users_pii",
        comment="Contains PII", properties={"contains_pii": "true"},
    )


def write_sales_dates(lh: Lakehouse, lines: DataFrame) -> int:
    """Append export rows to the dated sales table, the date computed on write."""
    return lh.append(SALES_DATES, with_generated_date(loose_sales(lines)))


def run_sales_dates_generated(spark: SparkSession, source_dir: str) -> DataFrame:
    lh = Lakehouse(spark, new_workspace(spark, "sales-dates"))
    write_sales_dates(lh, ShopTables(spark, source_dir).order_export)
    return lh.read(SALES_DATES)


def write_sales_by_date(lh: Lakehouse, lines: DataFrame, table: str = "sales_by_date") -> str:
    """Overwrite the date-partitioned sales table; returns its folder."""
    lh.replace(table, with_generated_date(loose_sales(lines)), partition_by=["date"])
    return lh.versions(table)[-1]


def read_sales_on(spark: SparkSession, path: str, day: date) -> DataFrame:
    """Rows of one day, reading only that day's partition folder."""
    return spark.read.parquet(path).where(F.col("date") == F.lit(day))


def run_sales_partitioned_by_date(spark: SparkSession, source_dir: str) -> DataFrame:
    lh = Lakehouse(spark, new_workspace(spark, "sales-by-date"))
    return spark.read.parquet(write_sales_by_date(lh, ShopTables(spark, source_dir).order_export))


def run_sales_on_date(spark: SparkSession, source_dir: str, day: date = DEFAULT_SALES_DAY) -> DataFrame:
    lh = Lakehouse(spark, new_workspace(spark, "sales-on-date"))
    path = write_sales_by_date(lh, ShopTables(spark, source_dir).order_export)
    return read_sales_on(spark, path, day)


def run_register_sales_location(spark: SparkSession, source_dir: str) -> DataFrame:
    root = new_workspace(spark, "sales-location")
    db = create_database(spark, f"{root}/db")
    path = f"{root}/sales_external"
    rows = with_generated_date(loose_sales(ShopTables(spark, source_dir).order_export))
    create_table_as(spark, f"{db}.sales_at_location", rows, path)
    return register_location(spark, f"{db}.sales_alias", path)


# ---------------------------------------------------------------- expected results as DuckDB SQL, used by the tests

USERS_WITH_LOAD_METADATA_SQL = """
SELECT TIMESTAMPTZ '2026-06-01 00:00:00+00' AS updated, 'users' AS dataset, user_id, user_first_touch_timestamp, email
FROM shop_users
"""

# Export lines split into fields: a field starting with a double quote runs to the closing quote.
EXPORT_FIELDS_CTE = """
export_lines AS (
  SELECT value,
         list_transform(regexp_extract_all(value, '(?:^|\\|)("[^"]*"|[^|]*)', 1),
                        lambda f: CASE WHEN f LIKE '"%"' AND length(f) >= 2 THEN f[2:-2] ELSE f END) AS f
  FROM order_export
  WHERE value <> 'order_id|email|transactions_timestamp|total_item_quantity|purchase_revenue_in_usd|unique_items|items'
    AND value <> ''
),
export_text AS (
  SELECT value, len(f) AS n,
         nullif(f[1], '') AS order_id, nullif(f[2], '') AS email, nullif(f[3], '') AS transactions_timestamp,
         nullif(f[4], '') AS total_item_quantity, nullif(f[5], '') AS purchase_revenue_in_usd,
         nullif(f[6], '') AS unique_items, nullif(f[7], '') AS items
  FROM export_lines
),
export_typed AS (
  SELECT value, n, TRY_CAST(order_id AS BIGINT) AS order_id, email,
         TRY_CAST(transactions_timestamp AS BIGINT) AS transactions_timestamp,
         TRY_CAST(total_item_quantity AS INTEGER) AS total_item_quantity,
         TRY_CAST(purchase_revenue_in_usd AS DOUBLE) AS purchase_revenue_in_usd,
         TRY_CAST(unique_items AS INTEGER) AS unique_items, items
  FROM export_text
)"""

PARSE_ORDER_EXPORT_SQL = "WITH " + EXPORT_FIELDS_CTE + """
SELECT order_id, email, transactions_timestamp, total_item_quantity, purchase_revenue_in_usd, unique_items, items
FROM export_typed
"""

QUARANTINE_ORDER_EXPORT_SQL = "WITH " + EXPORT_FIELDS_CTE + """
SELECT value, reason FROM (
  SELECT value,
         CASE WHEN n <> 7 THEN 'field_count'
              WHEN order_id IS NULL OR transactions_timestamp IS NULL OR total_item_quantity IS NULL
                   OR purchase_revenue_in_usd IS NULL OR unique_items IS NULL THEN 'bad_value' END AS reason
  FROM export_typed)
WHERE reason IS NOT NULL
"""

PURCHASES_FROM_EXPORT_SQL = "WITH " + EXPORT_FIELDS_CTE + """
SELECT order_id, transactions_timestamp, purchase_revenue_in_usd FROM export_typed
"""

SALES_DATES_GENERATED_SQL = "WITH " + EXPORT_FIELDS_CTE + """
SELECT order_id, transactions_timestamp, purchase_revenue_in_usd,
       CASE WHEN regexp_full_match(transactions_timestamp, '[+-]?[0-9]+')
            THEN CAST(make_timestamp(CAST(transactions_timestamp AS BIGINT)) AS DATE) END AS date
FROM export_text
"""

SALES_ON_DATE_SQL = "SELECT * FROM (" + SALES_DATES_GENERATED_SQL + ") WHERE date = DATE '2026-04-15'"
