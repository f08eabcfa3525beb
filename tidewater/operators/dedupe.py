"""Deduplication by key with aggregates (map-side combined, so a hot key stays cheap)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def max_per_key(df: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """One row per key (NULL equal to NULL) with each column's greatest non-NULL value.

    The maxima are taken separately, so they may come from different rows.
    """
    return df.groupBy(*keys).agg(*[F.max(c).alias(c) for c in columns])


def greatest_record_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One whole row per key: the greatest row, comparing fields in column order.

    Comparison is Spark's struct ordering: NULL lowest, nested structs field by
    field, arrays element by element with a shorter prefix lower, strings by
    code point. Every field of the result comes from the same input row.
    """
    columns = df.columns
    record = F.struct(*[F.col(c) for c in columns])
    return df.groupBy(*keys).agg(F.max(record).alias("__record")).select("__record.*")
