"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb

SHOP_TABLES = [
    "site_events", "kafka_feed", "next_feed", "order_history", "recent_orders", "order_export",
    "shop_users", "user_updates", "product_catalog", "group_members",
]


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in SHOP_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    return con


def _norm(v, unordered: bool = False):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict") and hasattr(v, "__fields__"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (list, tuple)):
        items = [_norm(x) for x in v]
        if unordered:
            items = sorted(items, key=lambda x: (x is None, repr(x)))
        return tuple(items)
    return v


def normalise(rows, unordered_columns=()):
    out = []
    for r in rows:
        values = list(r)
        names = list(r.__fields__) if hasattr(r, "__fields__") else None
        norm = []
        for i, v in enumerate(values):
            name = names[i] if names else None
            norm.append(_norm(v, unordered=name in unordered_columns))
        out.append(tuple(norm))
    return Counter(out)


def duck_rows(con, sql: str, unordered_columns=()):
    rel = con.sql(sql)
    names = rel.columns
    rows = rel.fetchall()
    out = []
    for r in rows:
        out.append(tuple(_norm(v, unordered=names[i] in unordered_columns) for i, v in enumerate(r)))
    return names, Counter(out)


def assert_same(spark_df, con, sql: str, unordered_columns=()):
    got = normalise(spark_df.collect(), unordered_columns)
    names, want = duck_rows(con, sql, unordered_columns)
    assert spark_df.columns == names, f"columns {spark_df.columns} != {names}"
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} unexpected, e.g. {list(extra)[:3]}"
    )
