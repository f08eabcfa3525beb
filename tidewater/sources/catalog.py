"""Catalog registration of tables over existing folders."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


class SchemaConflict(ValueError):
    """A declared schema that disagrees with the data already at a location."""


def create_database(spark: SparkSession, location: str, prefix: str = "tidewater") -> str:
    """A new database whose tables live under ``location`` (never the local warehouse folder)."""
    name = f"{prefix}_{uuid.uuid4().hex[:10]}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{location}'")
    return name


def _comparable(schema: T.StructType) -> list[tuple[str, str]]:
    return [(f.name.lower(), f.dataType.simpleString()) for f in schema.fields]


def register_location(
    spark: SparkSession, table: str, path: str, schema: T.StructType | str | None = None, fmt: str = "parquet"
) -> DataFrame:
    """Name the data at ``path``; without a schema the table inherits the data's own.

    A declared schema is compared with the data's schema first and a conflict
    raises :class:`SchemaConflict` before anything is registered (stock
    Parquet tables would otherwise accept it and fail only when read).
    Partition folders are recovered so the table shows its rows at once.
    """
    found = spark.read.format(fmt).load(path).schema
    if schema is not None:
        declared = T.DataType.fromDDL(schema) if isinstance(schema, str) else schema
        if _comparable(declared) != _comparable(found):
            raise SchemaConflict(
                f"declared schema {declared.simpleString()} conflicts with {found.simpleString()} at {path}"
            )
    spark.catalog.createTable(table, path=path, source=fmt)
    try:
        spark.catalog.recoverPartitions(table)
    except Exception:
        pass
    return spark.table(table)


def create_table_as(
    spark: SparkSession,
    table: str,
    df: DataFrame,
    location: str,
    comment: str | None = None,
    properties: dict[str, str] | None = None,
    partitioned_by: list[str] | None = None,
) -> DataFrame:
    """CREATE TABLE ... USING parquet [COMMENT] [TBLPROPERTIES] LOCATION ... AS the DataFrame."""
    view = f"tw_src_{uuid.uuid4().hex[:10]}"
    df.createOrReplaceTempView(view)
    clauses = []
    if partitioned_by:
        clauses.append(f"PARTITIONED BY ({', '.join(partitioned_by)})")
    if comment is not None:
        clauses.append("COMMENT '" + comment.replace("'", "\\'") + "'")
    if properties:
        props = ", ".join(f"'{k}' = '{v}'" for k, v in properties.items())
        clauses.append(f"TBLPROPERTIES ({props})")
    clauses.append(f"LOCATION '{location}'")
    try:
        spark.sql(f"CREATE TABLE {table} USING parquet {' '.join(clauses)} AS SELECT * FROM {view}")
    finally:
        spark.catalog.dropTempView(view)
    return spark.table(table)
