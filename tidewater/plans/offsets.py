"""Load message deliveries that overlap, by the offset ranges that are already in.

A message is named by topic, partition and offset. What the raw events table holds is kept as ranges
of offsets beside its folders, so a load compares new messages with a few ranges and never reads
old ones. Offsets are handled in blocks, as a topic may have few partitions of very many messages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.lakehouse import Lakehouse
from tidewater.plans.loads import EVENTS_RAW, raw_events
from tidewater.session import path_exists

BLOCK = 1_000_000
_LOG = ["topic", "partition"]
RANGES = "topic string, partition bigint, first_offset bigint, last_offset bigint"


def _block(offset: str):
    return F.floor(F.col(offset) / BLOCK)


def joined_ranges(ranges: DataFrame) -> DataFrame:
    """Ranges that overlap or follow each other as one."""
    order = Window.partitionBy(*_LOG).orderBy("first_offset", "last_offset")
    reached = F.max("last_offset").over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.when(F.col("first_offset") <= reached + 1, 0).otherwise(1)
    numbered = ranges.withColumn("begins", begins).withColumn("number", F.sum("begins").over(order))
    return numbered.groupBy(*_LOG, "number").agg(F.min("first_offset").alias("first_offset"), F.max("last_offset").alias("last_offset")).drop("number")


def offset_ranges(messages: DataFrame) -> DataFrame:
    """The unbroken ranges of offsets in ``messages``, per topic and partition."""
    offsets = messages.select(*_LOG, "offset", _block("offset").alias("block")).distinct()
    place = F.row_number().over(Window.partitionBy(*_LOG, "block").orderBy("offset"))
    runs = offsets.withColumn("run", F.col("offset") - place).groupBy(*_LOG, "block", "run")
    return joined_ranges(runs.agg(F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset")).drop("block", "run"))


def unseen_messages(messages: DataFrame, ranges: DataFrame) -> DataFrame:
    """The messages whose offset lies in none of the ranges."""
    last = F.floor(F.col("last_offset") / BLOCK)
    known = ranges.select(*_LOG, "first_offset", "last_offset", F.explode(F.sequence(_block("first_offset"), last)).alias("block"))
    same = [messages[c] == known[c] for c in _LOG] + [F.floor(messages["offset"] / BLOCK) == known["block"]]
    inside = messages["offset"].between(known["first_offset"], known["last_offset"])
    return messages.join(known, [*same, inside], "left_anti")


def loaded_ranges(lh: Lakehouse) -> DataFrame:
    """The ranges of offsets in the raw events table.

    Each folder's ranges are stored when first asked for. A stop in between costs only that they are
    found again: a folder belongs to the table by its audit row, with or without stored ranges.
    """
    paths = []
    for folder in lh.segments(EVENTS_RAW) if lh.exists(EVENTS_RAW) else []:
        path = lh.segment_path(EVENTS_RAW, "_offsets/" + folder.rstrip("/").rsplit("/", 1)[-1])
        if not path_exists(lh.spark, f"{path}/_SUCCESS"):
            offset_ranges(lh.spark.read.parquet(folder)).coalesce(1).write.mode("append").parquet(path)
        paths.append(path)
    if not paths:
        return lh.spark.createDataFrame([], RANGES)
    return joined_ranges(lh.spark.read.schema(RANGES).parquet(*paths))


def load_unseen(lh: Lakehouse, messages: DataFrame, once: bool = False) -> int:
    """Append the messages that the raw events table lacks; returns their number.

    A delivery may repeat messages: with ``once`` each is stored once, else as often as it came.
    """
    new = unseen_messages(messages, loaded_ranges(lh))
    if once:
        new = new.dropDuplicates([*_LOG, "offset"])
    rows = lh.append(EVENTS_RAW, raw_events(new), skip_empty=True)
    loaded_ranges(lh)
    return rows


def load_and_report_ranges(lh: Lakehouse, messages: DataFrame) -> DataFrame:
    """Load new messages once each; returns the table's ranges afterwards with the messages that this load ``added`` to each."""
    before = loaded_ranges(lh).checkpoint()
    load_unseen(lh, messages, once=True)
    after = loaded_ranges(lh)
    held = before.select(*_LOG, F.col("first_offset").alias("first"), (F.col("last_offset") - F.col("first_offset") + 1).alias("held"), F.lit(False).alias("whole"))
    spans = after.select(*_LOG, F.col("first_offset").alias("first"), F.lit(None).cast("bigint").alias("held"), F.lit(True).alias("whole"), "last_offset")
    rows = spans.unionByName(held, allowMissingColumns=True)
    order = Window.partitionBy(*_LOG).orderBy("first", F.desc("whole"))  # each old range lies within the last new one that begins before it
    numbered = rows.withColumn("number", F.sum(F.col("whole").cast("int")).over(order))
    sums = numbered.groupBy(*_LOG, "number").agg(F.min("first").alias("first_offset"), F.max("last_offset").alias("last_offset"), F.coalesce(F.sum("held"), F.lit(0)).alias("held"))
    return sums.select(*_LOG, "first_offset", "last_offset", (F.col("last_offset") - F.col("first_offset") + 1 - F.col("held")).alias("added"))
