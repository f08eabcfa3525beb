"""Join helpers that keep the large side of a join where it is.

A load usually brings a small increment to a large table. Shuffling the large
table to find the few keys it shares with the increment costs as much as
rewriting it, so the helpers broadcast the increment's distinct keys and scan
the large table once, map-side, when that key set is provably small. The key
count is measured before anything is broadcast; above the limit the plain
shuffle join runs instead.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Bytes a broadcast key row is assumed to take (two short columns plus row overhead).
KEY_ROW_BYTES = 64
DEFAULT_BROADCAST_BYTES = 10 * 1024 * 1024


_UNITS = {"": 1, "b": 1, "k": 1 << 10, "kb": 1 << 10, "m": 1 << 20, "mb": 1 << 20, "g": 1 << 30, "gb": 1 << 30}


def _bytes(text: str) -> int:
    """A Spark size setting ('10485760', '10MB', '64k', '-1') in bytes."""
    value = str(text).strip().lower()
    number = value.rstrip("bkmg")
    unit = value[len(number):]
    return int(number) * _UNITS[unit] if unit in _UNITS else int(value)


def broadcast_row_limit(spark, row_bytes: int = KEY_ROW_BYTES) -> int:
    """Rows that fit under the session's broadcast threshold (0 when broadcasting is off)."""
    raw = spark.conf.get("spark.sql.autoBroadcastJoinThreshold", str(DEFAULT_BROADCAST_BYTES))
    try:
        threshold = _bytes(raw)
    except ValueError:
        threshold = DEFAULT_BROADCAST_BYTES
    return max(threshold, 0) // row_bytes


def non_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return df.select(*keys).where(cond)


def in_ranges_of(rows: DataFrame, key: str, low: int, high: int, most: int = 16) -> Column:
    """A filter that passes every value of the integer ``key`` in ``rows``, but not the widest gaps between them.

    ``low`` and ``high`` are the least and the greatest value. One stray value far from the others
    then adds only itself to what a scan must read, where a plain range would take in all between.
    """
    steps, passed = 1000, F.col(key).between(low, high)
    width = (high - low) // steps + 1
    found = rows.groupBy(F.floor((F.col(key).cast("double") - float(low)) / width)).agg(F.min(key).alias("first"), F.max(key).alias("last"))
    spans = sorted((r["first"], r["last"]) for r in found.collect())  # one for each step at most
    gaps = sorted(((after - end, end, after) for (_, end), (after, _) in pairwise(spans)), reverse=True)
    for gap, end, after in gaps[: most - 1]:
        if gap > width:
            passed = passed & ((F.col(key) <= end) | (F.col(key) >= after))
    return passed


def _present_keys(large, small, keys, max_broadcast_rows, range_key) -> tuple[DataFrame, bool]:
    """Distinct keys of ``small`` that also occur in ``large``, and whether their count is proven under the broadcast limit.

    Plain equality; NULL never matches. With ``range_key`` (one of ``keys``), the large side is first
    limited to the ranges of that column that the small side has, a filter Parquet pushes down to skip row
    groups by their statistics: a recent increment then reads only the recent part of a large history.
    """
    spark = small.sparkSession
    limit = broadcast_row_limit(spark) if max_broadcast_rows is None else max_broadcast_rows
    wanted = non_null_keys(small, keys).distinct()
    measures = [F.count(F.lit(1)).alias("n")]
    if range_key is not None:
        measures += [F.min(range_key).alias("lo"), F.max(range_key).alias("hi")]
    stats = wanted.agg(*measures).head()
    bounded = limit > 0 and stats["n"] <= limit
    candidates = non_null_keys(large, keys)
    if range_key is not None:
        if stats["lo"] is None:
            return wanted.limit(0), bounded
        candidates = candidates.where(in_ranges_of(wanted, range_key, stats["lo"], stats["hi"]))
    if bounded:
        return candidates.join(F.broadcast(wanted), list(keys), "left_semi").distinct(), True
    return candidates.distinct().join(wanted, list(keys), "left_semi"), False


def anti_join_large(
    small: DataFrame,
    large: DataFrame,
    keys: Sequence[str],
    max_broadcast_rows: int | None = None,
    range_key: str | None = None,
) -> DataFrame:
    """Rows of ``small`` whose key matches no row of ``large`` (NULL keys never match).

    ``small`` is used twice (its key set, then its rows), so it is first
    materialised with a reliable checkpoint in the shared checkpoint folder:
    computed once, and a lost executor's part is re-read rather than recomputed.
    """
    small = small.checkpoint(eager=True)
    present, bounded = _present_keys(large, small, keys, max_broadcast_rows, range_key)
    # The matched keys are a subset of the small side's keys, so their count is bounded too.
    side = F.broadcast(present) if bounded else present
    return small.join(side, list(keys), "left_anti").select(*small.columns)


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    strategy: str = "auto",
    row_bytes: int = 256,
) -> DataFrame:
    """Join a lookup table, choosing the join strategy.

    ``auto`` broadcasts the lookup only after counting that it fits under the
    session's broadcast threshold, else leaves the choice to Spark;
    ``broadcast`` always broadcasts (for lookups bounded by design);
    ``merge`` forces a sort-merge join, for lookups that grow with the data.
    """
    if strategy == "broadcast":
        side = F.broadcast(lookup)
    elif strategy == "merge":
        side = lookup.hint("merge")
    elif strategy == "auto":
        limit = broadcast_row_limit(lookup.sparkSession, row_bytes)
        small = limit > 0 and lookup.limit(limit + 1).count() <= limit
        side = F.broadcast(lookup) if small else lookup
    else:
        raise ValueError(f"unknown join strategy {strategy!r}")
    return df.join(side, on, how)
