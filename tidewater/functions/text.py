"""String expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Domain label of an email: the characters after an '@' up to the next dot.
EMAIL_DOMAIN_LABEL = r"@([^.]+)\."


def email_domain_label(email: Column) -> Column:
    """First domain label of an email ('' when there is none, NULL for NULL)."""
    return F.regexp_extract(email, EMAIL_DOMAIN_LABEL, 1)


def words(text: Column) -> Column:
    """Split on each single space; two spaces give an empty word."""
    return F.split(text, " ")
