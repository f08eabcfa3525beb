"""Pivots and grouping sets."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pivot(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    values: Sequence[str],
    aggregate: Callable[[Column], Column],
) -> DataFrame:
    """Group by ``keys`` with one output column per listed value of ``column``.

    ``aggregate(match)`` builds one column's aggregate from the condition
    ``column == value``, for example ``lambda m: F.sum(F.when(m, F.col("qty")))``,
    which is NULL when no row matches. With the values known up front this is a
    single aggregation (one shuffle, combined map-side), where ``groupBy().pivot()``
    on numeric aggregates plans two. Values outside the list add to no column,
    but their rows still give their key a row.
    """
    target = F.col(column)
    return df.groupBy(*keys).agg(*[aggregate(target == F.lit(v)).alias(v) for v in values])


def grouping_sets_total(
    df: DataFrame, a: str, b: str, value: str, total_name: str, kind: str = "rollup"
) -> DataFrame:
    """Sums over (a, b), (a) and () for a rollup, plus (b) for a cube.

    ``level`` is the grouping id: 0 for (a, b), 1 for an ``a`` subtotal, 2 for a
    ``b`` subtotal and 3 for the grand total, so real NULL keys stay distinguishable.
    """
    grouped = df.rollup(a, b) if kind == "rollup" else df.cube(a, b)
    return grouped.agg(
        F.sum(value).alias(total_name),
        F.grouping_id().cast("int").alias("level"),
    )


def label_subtotals(df: DataFrame, labels: dict[str, str]) -> DataFrame:
    """Replace NULLs in the grouping columns with readable labels."""
    return df.select(
        *[F.coalesce(F.col(c), F.lit(labels[c])).alias(c) if c in labels else F.col(c) for c in df.columns]
    )
