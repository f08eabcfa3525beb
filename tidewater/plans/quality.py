"""Data-quality reports on user updates and raw events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.quality import (
    at_most_one_per,
    distinct_row_and_key_counts,
    is_unique,
    null_profile,
    repeated_keys,
)
from tidewater.plans.loads import PARSED_PAYLOADS_CTE, dedupe_event_payloads, dedupe_user_updates, event_payloads
from tidewater.schemas import EVENT_KEY
from tidewater.session import ShopTables


def profile_user_updates(updates: DataFrame) -> DataFrame:
    return null_profile(
        updates,
        {
            "user_id": ("user_ids", "null_user_ids"),
            "user_first_touch_timestamp": ("user_timestamps", "null_user_timestamps"),
            "email": ("emails", "null_emails"),
        },
    )


def user_update_distinct_counts(updates: DataFrame) -> DataFrame:
    return distinct_row_and_key_counts(updates, "user_id")


def duplicate_user_ids(updates: DataFrame) -> DataFrame:
    """User ids in two or more update rows, most frequent first (NULL ids never listed)."""
    return repeated_keys(updates, ["user_id"], "user_count", count_of="user_id").orderBy(F.col("user_count").desc())


def duplicate_event_keys(raw: DataFrame) -> DataFrame:
    """(user_id, event_timestamp) pairs of two or more parsed payloads; NULLs form a group."""
    return repeated_keys(event_payloads(raw), EVENT_KEY, "num_rows")


def validate_unique_keys(tables: ShopTables) -> DataFrame:
    """One uniqueness verdict per subject (NULL for an empty subject)."""
    checks = [
        ("shop_users", tables.shop_users, ["user_id"]),
        ("user_updates", tables.user_updates, ["user_id"]),
        ("site_events", tables.site_events, EVENT_KEY),
        ("dedupe_user_updates", dedupe_user_updates(tables.user_updates), ["user_id"]),
        ("dedupe_event_payloads", dedupe_event_payloads(tables.kafka_feed), EVENT_KEY),
    ]
    out = None
    for subject, df, keys in checks:
        verdict = is_unique(df, keys).select(F.lit(subject).alias("subject"), "is_unique")
        out = verdict if out is None else out.unionByName(verdict)
    return out


def validate_one_user_per_email(updates: DataFrame) -> DataFrame:
    return at_most_one_per(dedupe_user_updates(updates), "email", "user_id")


def reconcile_user_dedupe(updates: DataFrame) -> DataFrame:
    """NULL-email counts before and after deduplication beside the number of repeated users.

    The three inputs are tagged and aggregated in one pass instead of joining
    one-row results.
    """
    before = updates.select(F.lit("before").alias("side"), "email", F.lit(0).alias("repeated"))
    after = dedupe_user_updates(updates).select(F.lit("after").alias("side"), "email", F.lit(0).alias("repeated"))
    repeated = (
        repeated_keys(updates, ["user_id"], "n", count_of="user_id")
        .select(F.lit("repeated").alias("side"), F.lit(None).cast("string").alias("email"), F.lit(1).alias("repeated"))
    )
    tagged = before.unionByName(after).unionByName(repeated)

    def count_where(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")

    side = F.col("side")
    return tagged.agg(
        count_where((side == "before") & F.col("email").isNull()).alias("null_emails_before"),
        count_where((side == "before") & F.col("email").isNotNull()).alias("non_null_emails_before"),
        count_where((side == "after") & F.col("email").isNull()).alias("null_emails_after"),
        count_where((side == "after") & F.col("email").isNotNull()).alias("non_null_emails_after"),
        F.sum("repeated").cast("bigint").alias("duplicate_users"),
    ).select(
        "null_emails_before",
        "non_null_emails_before",
        "null_emails_after",
        "non_null_emails_after",
        (F.col("null_emails_before") - F.col("null_emails_after")).alias("removed_null_rows"),
        F.coalesce("duplicate_users", F.lit(0).cast("bigint")).alias("duplicate_users"),
    )


def run_profile_user_updates(spark: SparkSession, source_dir: str) -> DataFrame:
    return profile_user_updates(ShopTables(spark, source_dir).user_updates)


def run_user_update_distinct_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return user_update_distinct_counts(ShopTables(spark, source_dir).user_updates)


def run_duplicate_user_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    return duplicate_user_ids(ShopTables(spark, source_dir).user_updates)


def run_duplicate_event_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return duplicate_event_keys(ShopTables(spark, source_dir).kafka_feed)


def run_validate_unique_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return validate_unique_keys(ShopTables(spark, source_dir))


def run_validate_one_user_per_email(spark: SparkSession, source_dir: str) -> DataFrame:
    return validate_one_user_per_email(ShopTables(spark, source_dir).user_updates)


def run_reconcile_user_dedupe(spark: SparkSession, source_dir: str) -> DataFrame:
    return reconcile_user_dedupe(ShopTables(spark, source_dir).user_updates)


# ---------------------------------------------------------------- expected results as DuckDB SQL, used by the tests

PROFILE_USER_UPDATES_SQL = """
SELECT count(*) AS total_rows, count(user_id) AS user_ids, count(user_first_touch_timestamp) AS user_timestamps,
       count(email) AS emails, count(*) - count(user_id) AS null_user_ids,
       count(*) - count(user_first_touch_timestamp) AS null_user_timestamps, count(*) - count(email) AS null_emails
FROM user_updates
"""

USER_UPDATE_DISTINCT_COUNTS_SQL = """
WITH r AS (SELECT count(*) AS n FROM (SELECT DISTINCT * FROM user_updates
           WHERE user_id IS NOT NULL AND user_first_touch_timestamp IS NOT NULL
             AND email IS NOT NULL AND updated IS NOT NULL)),
     u AS (SELECT count(DISTINCT user_id) AS n FROM user_updates)
SELECT r.n AS distinct_rows, u.n AS distinct_users, r.n - u.n AS duplicate_users FROM r, u
"""

DUPLICATE_USER_IDS_SQL = """
SELECT user_id, count(user_id) AS user_count FROM user_updates
GROUP BY user_id HAVING count(user_id) > 1
"""

VALIDATE_ONE_USER_PER_EMAIL_SQL = """
WITH d AS (SELECT user_id, user_first_touch_timestamp, max(email) AS email
           FROM user_updates GROUP BY user_id, user_first_touch_timestamp),
     g AS (SELECT email, count(user_id) AS n FROM d WHERE email IS NOT NULL GROUP BY email)
SELECT max(n) <= 1 AS at_most_one FROM g
"""

RECONCILE_USER_DEDUPE_SQL = """
WITH d AS (SELECT user_id, user_first_touch_timestamp, max(email) AS email
           FROM user_updates GROUP BY user_id, user_first_touch_timestamp),
     b AS (SELECT count(*) - count(email) AS nb, count(email) AS vb FROM user_updates),
     a AS (SELECT count(*) - count(email) AS na, count(email) AS va FROM d),
     r AS (SELECT count(*) AS n FROM (SELECT user_id FROM user_updates WHERE user_id IS NOT NULL
                                      GROUP BY user_id HAVING count(*) > 1))
SELECT b.nb AS null_emails_before, b.vb AS non_null_emails_before, a.na AS null_emails_after,
       a.va AS non_null_emails_after, b.nb - a.na AS removed_null_rows, r.n AS duplicate_users
FROM b, a, r
"""

DUPLICATE_EVENT_KEYS_SQL = """
WITH payloads AS (SELECT decode(value) AS v FROM kafka_feed),
keys AS (
  SELECT CASE WHEN json_valid(v) THEN
              CASE WHEN json_type(v, '$.user_id') = 'VARCHAR' THEN json_extract_string(v, '$.user_id') END END AS user_id,
         CASE WHEN json_valid(v) THEN
              CASE WHEN json_type(v, '$.event_timestamp') IN ('UBIGINT', 'BIGINT')
                   THEN CAST(json_extract(v, '$.event_timestamp') AS BIGINT) END END AS event_timestamp
  FROM payloads
)
SELECT user_id, event_timestamp, count(*) AS num_rows FROM keys
GROUP BY user_id, event_timestamp HAVING count(*) > 1
"""

VALIDATE_UNIQUE_KEYS_SQL = "WITH " + PARSED_PAYLOADS_CTE + """,
d AS (SELECT user_id, user_first_touch_timestamp, max(email) AS email, max(updated) AS updated
      FROM user_updates GROUP BY user_id, user_first_touch_timestamp)
SELECT 'shop_users' AS subject, (SELECT max(n) <= 1 FROM (SELECT count(*) AS n FROM shop_users GROUP BY user_id)) AS is_unique
UNION ALL SELECT 'user_updates', (SELECT max(n) <= 1 FROM (SELECT count(*) AS n FROM user_updates GROUP BY user_id))
UNION ALL SELECT 'site_events', (SELECT max(n) <= 1 FROM (SELECT count(*) AS n FROM site_events GROUP BY user_id, event_timestamp))
UNION ALL SELECT 'dedupe_user_updates', (SELECT max(n) <= 1 FROM (SELECT count(*) AS n FROM d GROUP BY user_id))
UNION ALL SELECT 'dedupe_event_payloads',
  (SELECT max(n) <= 1 FROM (SELECT count(*) AS n FROM greatest GROUP BY user_id, event_timestamp))
"""
