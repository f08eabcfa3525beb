"""The pipe-delimited orders export.

Each export line is parsed with Spark's own CSV parser (``from_csv``), so the
work runs in the JVM, line by line, with no shuffle: fields split on ``|``, a
field that starts with a double quote runs to its closing quote and loses the
quotes, and a field that is not a valid literal of its declared type becomes
NULL while the rest of the row stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.schemas import EXPORT_DDL, EXPORT_HEADER

# A quoted field ends at its closing quote even behind a backslash; a quote inside it is doubled.
CSV_OPTIONS = {"sep": "|", "quote": '"', "escape": '"'}
# Spark's CSV writer trims values unless told not to; exported values must stay as they are.
# JSON text is full of quotes, and the export leaves it unquoted.
WRITE_OPTIONS = {**CSV_OPTIONS, "escapeQuotes": "false", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
EXPORT_FIELDS = [
    "order_id", "email", "transactions_timestamp", "total_item_quantity",
    "purchase_revenue_in_usd", "unique_items", "items",
]
NUMERIC_FIELDS = ["order_id", "transactions_timestamp", "total_item_quantity", "purchase_revenue_in_usd", "unique_items"]
# As decimals first: a double would also be read from "12.5d" and "NaN".
EXACT_DDL = EXPORT_DDL.replace("DOUBLE", "DECIMAL(38, 18)")
TEXT_DDL = ", ".join(f"{name} STRING" for name in EXPORT_FIELDS)


def data_lines(lines: DataFrame) -> DataFrame:
    """Export lines without header lines and empty lines."""
    return lines.where((F.col("value") != F.lit(EXPORT_HEADER)) & (F.col("value") != F.lit("")))


def typed_fields(value: Column) -> Column:
    """A struct of the declared export columns."""
    return F.from_csv(value, EXACT_DDL, CSV_OPTIONS).cast(f"struct<{EXPORT_DDL}>")


def text_fields(value: Column) -> Column:
    """A struct of the seven export fields as text (empty fields NULL)."""
    return F.from_csv(value, TEXT_DDL, CSV_OPTIONS)


def parse_order_export(lines: DataFrame) -> DataFrame:
    """Typed rows of the export, one per data line."""
    return data_lines(lines).select(typed_fields(F.col("value")).alias("r")).select("r.*")


def field_count(value: Column) -> Column:
    """Number of '|'-separated fields, a quoted field counting once whatever it holds."""
    unquoted = F.regexp_replace(value, r'(^|\|)"[^"]*"', "$1")
    return F.length(unquoted) - F.length(F.replace(unquoted, F.lit("|"), F.lit(""))) + 1


def field_count_ok(value: Column) -> Column:
    """True when the line has exactly the seven export fields."""
    return field_count(value) == len(EXPORT_FIELDS)


def validate_export(lines: DataFrame) -> DataFrame:
    """Data lines with ``reason``: NULL when the line fits the layout, else why not."""
    typed = typed_fields(F.col("value"))
    bad_value = F.lit(False)
    for name in NUMERIC_FIELDS:
        bad_value = bad_value | typed[name].isNull()
    reason = (
        F.when(~field_count_ok(F.col("value")), F.lit("field_count"))
        .when(bad_value, F.lit("bad_value"))
    )
    return data_lines(lines).select("value", reason.alias("reason"), typed.alias("r"))


def text_rows(lines: DataFrame) -> DataFrame:
    """Data lines with every field as text."""
    return data_lines(lines).select(text_fields(F.col("value")).alias("r")).select("r.*")


def register_export_table(spark: SparkSession, table: str, folder: str) -> DataFrame:
    """Name a folder of export text files as ``table``, read with the export layout.

    The files are registered as a text table ``<table>_lines`` and ``table`` is
    a view over it that drops header and empty lines wherever they occur (a
    file need not start with its header) and parses the rest as
    :func:`parse_order_export` does.
    """
    lines = f"{table}_lines"
    spark.catalog.createTable(lines, path=folder, source="text")
    options = ", ".join(f"'{k}', '{v}'" for k, v in CSV_OPTIONS.items())
    header = EXPORT_HEADER.replace("'", "\\'")
    spark.sql(
        f"CREATE OR REPLACE VIEW {table} AS "
        f"SELECT r.* FROM (SELECT CAST(from_csv(value, '{EXACT_DDL}', map({options})) AS STRUCT<{EXPORT_DDL}>) AS r FROM {lines} "
        f"WHERE value <> '{header}' AND value <> '')"
    )
    return spark.table(table)


def orders_as_export_rows(orders: DataFrame) -> DataFrame:
    """Orders in export layout: the time as ``transactions_timestamp`` and items as JSON text."""
    return orders.select(
        "order_id",
        "email",
        F.col("transaction_timestamp").alias("transactions_timestamp"),
        "total_item_quantity",
        "purchase_revenue_in_usd",
        "unique_items",
        F.to_json("items", {"ignoreNullFields": "false"}).alias("items"),
    )


def append_export_files(orders: DataFrame, folder: str) -> None:
    """Append orders as new pipe-delimited files, with the same header, delimiter and quoting."""
    (
        orders_as_export_rows(orders)
        .write.mode("append")
        .options(header="true", **WRITE_OPTIONS)
        .csv(folder)
    )


def append_and_refresh(spark: SparkSession, table: str, orders: DataFrame, folder: str) -> DataFrame:
    """Append orders to an export table's folder, then refresh the table's cached file listing."""
    append_export_files(orders, folder)
    spark.catalog.refreshTable(f"{table}_lines")
    return spark.table(table)
