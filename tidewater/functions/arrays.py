"""Expressions over the item arrays of events and orders, evaluated inside each row."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def item_ids(items: Column) -> Column:
    """The item_id of every element, in order; a NULL element gives a NULL id."""
    return F.transform(items, lambda x: x["item_id"])


def has_items(items: Column) -> Column:
    """True for a non-empty array; false for an empty or NULL one."""
    return F.coalesce(F.array_size(items) > 0, F.lit(False))


def items_with_id_suffix(items: Column, suffix: str) -> Column:
    """Non-NULL elements whose item_id ends with ``suffix`` (case-sensitive), in order."""
    return F.filter(items, lambda x: x.isNotNull() & x["item_id"].endswith(suffix))


def truncated_cents_total(items: Column) -> Column:
    """Sum of each element's revenue in whole cents, truncated toward zero, back in dollars.

    Each revenue is multiplied by 100 in double precision and cast to an integer
    (19.99 * 100 = 1998.999... gives 1998), the cents are added up, divided by
    100 and rounded half up to 2 decimals. Any NULL revenue makes the total NULL.
    """
    cents = F.aggregate(
        items,
        F.lit(0).cast("bigint"),
        lambda acc, x: acc + (x["item_revenue_in_usd"] * F.lit(100.0)).cast("bigint"),
    )
    return F.round(cents / F.lit(100.0), 2)


def any_name_endswith(items: Column, suffix: str) -> Column:
    """Whether some element's item_name ends with ``suffix``, in three-valued logic.

    An empty array gives false and a NULL array NULL; when nothing matches and
    some element or its name is NULL the answer is NULL.
    """
    return F.exists(items, lambda x: x["item_name"].endswith(suffix))
