"""MERGE-style upserts as DataFrame plans over plain Parquet data.

``merge_rows`` returns the target's new contents. Only target rows whose key
occurs in the source can change, so the target is first split into touched
and untouched rows by a semi/anti join against the source's distinct keys,
broadcast when that key set is measured to be small. The full outer join
that decides each row's fate then runs on the touched rows only, and the
untouched (usually almost all) rows pass through without a shuffle.

``merge_into`` merges into a stored table. A small merge writes only the touched
rows and their keys; the others stay in their files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.lakehouse import Lakehouse
from tidewater.operators.joins import anti_join_large, broadcast_row_limit, non_null_keys

ACTION = "_merge_action"
#: Merges that readers of a table apply themselves; the next one rewrites it.
MAX_PENDING_MERGES = 8
KEEP, UPDATE, INSERT, DELETE, SKIP = "keep", "update", "insert", "delete", "skip"


class MergeError(ValueError):
    """A merge whose source would change one target row more than once."""


def key_stats(df: DataFrame, keys: Sequence[str]) -> tuple[int, int]:
    """(distinct non-NULL keys, largest number of rows sharing one key), in one aggregate job."""
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    row = (
        df.groupBy(*keys)
        .count()
        .agg(
            F.count(F.when(cond, F.lit(1))).alias("keys"),
            F.coalesce(F.max("count"), F.lit(0)).alias("widest"),
        )
        .head()
    )
    return int(row["keys"]), int(row["widest"])


def assert_unique_keys(df: DataFrame, keys: Sequence[str], what: str = "merge source") -> int:
    """Fail when some key (NULL equal to NULL) occurs in more than one row; returns the distinct non-NULL keys."""
    distinct, widest = key_stats(df, keys)
    if widest > 1:
        dup = df.groupBy(*keys).count().where(F.col("count") > 1).limit(1).collect()[0]
        shown = ", ".join(f"{k}={dup[k]!r}" for k in keys)
        raise MergeError(f"{what} holds {dup['count']} rows for {shown}")
    return distinct


def t(name: str) -> Column:
    """A target column inside merge conditions and assignments."""
    return F.col(f"__t.{name}")


def s(name: str) -> Column:
    """A source column inside merge conditions and assignments."""
    return F.col(f"__s.{name}")


def merge_rows(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    *,
    update: dict[str, Column] | None = None,
    update_when: Column | None = None,
    delete_when: Column | None = None,
    insert: bool = True,
    insert_when: Column | None = None,
    max_broadcast_rows: int | None = None,
    source_keys: int | None = None,
    touched_only: bool = False,
) -> DataFrame:
    """New target contents after a merge, with the action of each row in ``_merge_action``.

    Matching uses plain equality on ``keys``, so NULL keys never match. For a
    matched row the first applicable clause wins: delete (when
    ``delete_when``), update (when ``update`` is given and ``update_when`` is
    true or absent), else the row is kept. Unmatched source rows are inserted,
    bound by column name, when ``insert`` and ``insert_when`` allow. A NULL
    condition counts as false. When it can update or delete, the source must
    hold at most one row per key, or :class:`MergeError` is raised before
    anything is computed; a caller that has already checked passes the key
    count from ``assert_unique_keys`` as ``source_keys``. With ``touched_only``,
    target rows whose key the source lacks are left out.
    """
    spark = source.sparkSession
    keys = list(keys)
    columns = target.columns
    if not update and delete_when is None:
        if touched_only:
            raise ValueError("a merge that only inserts touches no row: append its new rows")
        return _insert_only(target, source, keys, insert, insert_when, max_broadcast_rows)
    limit = broadcast_row_limit(spark) if max_broadcast_rows is None else max_broadcast_rows
    src_keys = non_null_keys(source, keys).distinct()
    if source_keys is None:
        if update or delete_when is not None:
            source_keys = assert_unique_keys(source, keys)
        else:
            source_keys = src_keys.limit(limit + 1).count() if limit > 0 else limit + 1
    small = limit > 0 and source_keys <= limit
    lookup = F.broadcast(src_keys) if small else src_keys

    untouched = target.join(lookup, keys, "left_anti").select(*columns).withColumn(ACTION, F.lit(KEEP))
    touched = target.join(lookup, keys, "left_semi").select(*columns)

    tgt = touched.select(F.struct(*[F.col(c) for c in columns]).alias("__t"))
    src = source.select(F.struct(*[F.col(c) for c in source.columns]).alias("__s"))
    on = [F.col(f"__t.{k}") == F.col(f"__s.{k}") for k in keys]
    cond = on[0]
    for c in on[1:]:
        cond = cond & c
    joined = tgt.join(src, cond, "full_outer")

    in_t = F.col("__t").isNotNull()
    in_s = F.col("__s").isNotNull()

    def holds(c: Column | None) -> Column:
        return F.lit(True) if c is None else F.coalesce(c, F.lit(False))

    action = F.when(in_t & in_s & holds(delete_when) & F.lit(delete_when is not None), F.lit(DELETE))
    if update:
        action = action.when(in_t & in_s & holds(update_when), F.lit(UPDATE))
    action = action.when(in_t, F.lit(KEEP))
    if insert:
        action = action.when(holds(insert_when), F.lit(INSERT))
    action = action.otherwise(F.lit(SKIP))

    update = update or {}
    source_columns = set(source.columns)
    staged = joined.withColumn(ACTION, action)
    out = []
    for c in columns:
        inserted = s(c) if c in source_columns else F.lit(None)
        value = (
            F.when(F.col(ACTION) == UPDATE, update.get(c, t(c)))
            .when(F.col(ACTION) == INSERT, inserted)
            .otherwise(t(c))
        )
        out.append(value.cast(target.schema[c].dataType).alias(c))
    changed = staged.select(*out, ACTION).where(F.col(ACTION).isin(KEEP, UPDATE, INSERT))
    return changed if touched_only else untouched.unionByName(changed)


def _insert_only(target, source, keys, insert, insert_when, max_broadcast_rows) -> DataFrame:
    """A merge without update or delete: the target unchanged plus unmatched source rows.

    No outer join is needed, so a key repeated in the source can never repeat
    a target row; every unmatched source row is inserted, repeats included.
    """
    kept = target.withColumn(ACTION, F.lit(KEEP))
    if not insert:
        return kept
    candidates = source if insert_when is None else source.where(F.coalesce(insert_when, F.lit(False)))
    candidates = candidates.select(
        *[(F.col(c) if c in source.columns else F.lit(None)).cast(target.schema[c].dataType).alias(c) for c in target.columns]
    )
    new = anti_join_large(candidates, target, keys, max_broadcast_rows).withColumn(ACTION, F.lit(INSERT))
    return kept.unionByName(new)


def merge_counts(merged: DataFrame) -> list[Column]:
    """Aggregates counting inserted and updated rows of a ``merge_rows`` result."""
    return [
        F.sum(F.when(F.col(ACTION) == INSERT, 1).otherwise(0)).alias("inserted"),
        F.sum(F.when(F.col(ACTION) == UPDATE, 1).otherwise(0)).alias("updated"),
    ]


def merge_into(lh: Lakehouse, table: str, source: DataFrame, keys: Sequence[str], skip_unchanged: bool = False, **clauses) -> int:
    """Merge ``source`` into a stored table by the clauses of :func:`merge_rows`. Returns rows inserted plus updated.

    While the source has few enough keys to be broadcast, only touched rows and these keys are written,
    and readers put them in place. Larger merges, and the one after ``MAX_PENDING_MERGES`` small ones,
    rewrite the table, so that reading never shuffles it and never applies more than these.
    """
    known = assert_unique_keys(source, keys)
    small = known <= broadcast_row_limit(source.sparkSession) and lh.pending_merges(table) < MAX_PENDING_MERGES
    merged = merge_rows(lh.read(table), source, keys, source_keys=known, touched_only=small, **clauses)
    if small:
        return lh.merge_touched(table, merged, non_null_keys(source, keys).distinct(), ACTION, merge_counts(merged), skip_unchanged)
    return lh.rewrite_merged(table, merged, ACTION, merge_counts(merged), skip_unchanged)
