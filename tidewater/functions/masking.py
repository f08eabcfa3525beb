"""Column and row masking driven by group membership."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REDACTED = "REDACTED"


def is_member(group_members: DataFrame, principal: str | None, group: str) -> bool:
    """Whether ``principal`` belongs to ``group`` (exact, case-sensitive).

    Reads at most one row of the membership table, so the answer costs one
    small job whatever the table size. An unknown or missing principal is not
    a member.
    """
    if principal is None:
        return False
    hit = group_members.where(
        (F.col("principal") == F.lit(principal)) & (F.col("group_name") == F.lit(group))
    ).limit(1)
    return len(hit.select(F.lit(1)).collect()) > 0


def mask_column(value: Column, member: bool) -> Column:
    """The value as text for members, 'REDACTED' for everyone else."""
    return value.cast("string") if member else F.lit(REDACTED)


def plain_number(value: Column) -> Column:
    """A double as its shortest decimal text, never in exponent form; whole numbers end in '.0'."""
    text = value.cast("string")
    digits = F.regexp_replace(text.try_cast("decimal(38, 18)").cast("string"), r"(\.\d+?)0*$", "$1")
    return F.when(text.contains("E"), F.coalesce(digits, text)).otherwise(text)
