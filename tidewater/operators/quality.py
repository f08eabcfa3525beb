"""Data-quality checks: profiles, distinct counts, repeated keys and uniqueness."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def null_profile(df: DataFrame, columns: dict[str, tuple[str, str]]) -> DataFrame:
    """One row: ``total_rows``, then a non-NULL count and a NULL count per column.

    ``columns`` maps a source column to the names of its (non-NULL, NULL) counts.
    """
    counts: list[Column] = [F.count(F.lit(1)).alias("total_rows")]
    counts += [F.count(c).alias(names[0]) for c, names in columns.items()]
    nulls = [
        (F.count(F.lit(1)) - F.count(c)).alias(names[1]) for c, names in columns.items()
    ]
    return df.agg(*counts, *nulls)


def distinct_row_and_key_counts(df: DataFrame, key: str) -> DataFrame:
    """Distinct whole rows (rows holding a NULL are skipped) and distinct non-NULL keys."""
    return df.agg(
        F.count_distinct(*[F.col(c) for c in df.columns]).alias("distinct_rows"),
        F.count_distinct(key).alias("distinct_users"),
    ).withColumn("duplicate_users", F.col("distinct_rows") - F.col("distinct_users"))


def repeated_keys(df: DataFrame, keys: Sequence[str], count_name: str, count_of: str | None = None) -> DataFrame:
    """Keys that occur in two or more rows, with their row count.

    With ``count_of`` set, rows are counted by that column's non-NULL values,
    so a NULL key (count 0) is never listed; otherwise NULL keys form a group.
    """
    counter = F.count(count_of) if count_of else F.count(F.lit(1))
    return df.groupBy(*keys).agg(counter.alias(count_name)).where(F.col(count_name) > 1)


def is_unique(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row: true when no key (NULL equal to NULL) occurs twice; NULL for empty input."""
    return (
        df.groupBy(*keys)
        .count()
        .agg((F.max("count") <= 1).alias("is_unique"))
    )


def at_most_one_per(df: DataFrame, key: str, counted: str) -> DataFrame:
    """One row: true when no non-NULL ``key`` has more than one non-NULL ``counted``."""
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(counted).alias("n"))
        .agg((F.max("n") <= 1).alias("at_most_one"))
    )
