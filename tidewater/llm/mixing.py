"""Mix sources to target weights by repeating or thinning their documents.

The words of all documents are shared among the sources by weight. No source gives more than
`most_repeats` times its words; what it cannot take goes to the others by weight. A source's target
over its size is its rate: each document is taken floor(rate) times, and once more with a
probability equal to the fraction.

Those last copies are drawn by hashes, so reruns agree. Within groups of about a thousand
documents of a source, sorted by size, the draws are evenly spaced behind a hashed start: every
document keeps its probability, and long documents are taken in proportion, so the mix lands nearer to
its target than by independent draws.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from tidewater.llm.columns import keeping_columns

MOST_REPEATS = 3
GROUP_DOCUMENTS = 1_000
#: More sources than this are not broadcast.
BROADCAST_SOURCES = 100_000


def word_count(text: Column) -> Column:
    """Words between ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: Column, most_repeats: int = MOST_REPEATS) -> DataFrame:
    """Add `target` to rows of (source, source_size, ...); `weights` gives each source's weight, over 0.

    Sources are sorted by how soon they reach their limit. Those before the first one that can take its
    share of what is left are full. One row per source passes through a single task.
    """
    limit = most_repeats * F.col("source_size")
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0))
    shared = (
        sizes.withColumn("weight", weights.cast("double"))
        .withColumn("limit", limit)
        .withColumn("level", left / F.sum("weight").over(after))
        .withColumn("open", F.col("limit") / F.col("weight") >= F.col("level"))
    )
    level = F.max(F.when(F.col("open"), F.struct(-F.col("limit") / F.col("weight"), "level"))).over(everything)["level"]
    target = F.when(F.col("open"), F.least(level * F.col("weight"), F.col("limit"))).otherwise(F.col("limit"))
    return shared.select(*sizes.columns, target.cast("double").alias("target"))


def cycling_weights(cycle: int = 3) -> Column:
    """1, 2, ... `cycle`, 1, 2, ... over the sources by code point, null last."""
    return (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % cycle + 1


def plan_mix(docs: DataFrame, weights: Column | None = None, id_column: str = "doc_id", source_column: str = "source", text_column: str = "text", seed: int = 0) -> DataFrame:
    """`docs` with `size`, `source_size`, `target` (its source's) and `copies`, the times the mix takes it (replacing such columns).

    Null texts and texts without words have size 0; a source of only such texts has target 0. Null is a
    source of its own. Rows without an id are drawn like others.
    """
    docs = docs.drop("size", "source_size", "target", "copies")
    names = [f"c{i}" for i in range(len(docs.columns))]
    ident, source, text = (F.col(names[docs.columns.index(c)]) for c in (id_column, source_column, text_column))
    rows = docs.toDF(*names).withColumn("size", word_count(text))
    sizes = rows.groupBy(source.alias("source")).agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    targets = source_targets(sizes, cycling_weights() if weights is None else weights).checkpoint()
    if targets.count() <= BROADCAST_SOURCES:
        targets = F.broadcast(targets)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    group = F.pmod(F.xxhash64(F.lit(seed), ident), F.ceil(F.col("documents") / GROUP_DOCUMENTS))
    rows = rows.join(targets, source.eqNullSafe(F.col("source"))).withColumn("rate", rate).withColumn("group", group)
    start = F.pmod(F.xxhash64(F.lit(seed), "source", "group"), F.lit(2**30)) / 2**30
    in_size_order = Window.partitionBy("source", "group").orderBy(F.desc("size"), F.xxhash64(F.lit(seed), ident), ident)
    place, part = F.row_number().over(in_size_order), F.col("rate") - F.floor("rate")
    extra = F.floor(place * part + start) - F.floor((place - 1) * part + start)
    return rows.select(*names, "size", "source_size", "target", (F.floor("rate") + extra).alias("copies")).toDF(
        *docs.columns, "size", "source_size", "target", "copies"
    )


def mix_sources(docs: DataFrame, id_column: str = "doc_id", source_column: str = "source", text_column: str = "text", **options) -> DataFrame:
    """The mix itself: each document as often as `plan_mix` takes it; columns unchanged."""

    def taken(rows: DataFrame) -> DataFrame:
        planned = plan_mix(rows, id_column=id_column, source_column=source_column, text_column=text_column, **options)
        return planned.where("copies > 0").withColumn("copies", F.explode(F.sequence(F.lit(1).cast("bigint"), "copies")))

    return keeping_columns(docs, (id_column, source_column, text_column), taken)
