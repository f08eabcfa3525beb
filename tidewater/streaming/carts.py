"""Every visitor's open cart, kept up to date as messages arrive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.lakehouse import Lakehouse
from tidewater.operators.merge import merge_into, s, t
from tidewater.plans.loads import EVENTS_SET_ASIDE, event_payloads, keyed, unkeyed
from tidewater.schemas import EVENT
from tidewater.streaming.loads import run_batches

LATEST_CARTS = "latest_carts"
_LATEST = T.StructType([T.StructField("event_timestamp", T.LongType()), T.StructField("event", EVENT)])
_TABLE = T.StructType([T.StructField("user_id", T.StringType()), T.StructField("latest", _LATEST)])


def _bought(event_name: Column) -> Column:
    return F.coalesce(event_name == "finalize", F.lit(False))


def latest_carts(events: DataFrame) -> DataFrame:
    """Each user's latest event with a cart or a purchase; of several at that time the greatest record."""
    carts = events.where((F.size("items") > 0) | _bought(F.col("event_name")))
    return carts.groupBy("user_id").agg(F.max(F.struct("event_timestamp", F.struct(*events.columns).alias("event"))).alias("latest"))


def stream_latest_carts(lh: Lakehouse, records: DataFrame, name: str = "carts") -> None:
    """Merge a stream of message records into the table of latest carts; payloads without a key are set aside.

    Bought carts stay in the table, as an older cart may still arrive. A user's row only ever moves to a
    greater record, so batches that arrive late, or are run again after a stop, change nothing.
    """
    if not lh.exists(LATEST_CARTS):
        lh.create(LATEST_CARTS, _TABLE)

    def merge_batch(batch: DataFrame, number: int) -> int:
        payloads = event_payloads(batch)
        lh.append_batch(EVENTS_SET_ASIDE, unkeyed(payloads), name, number)
        latest = latest_carts(keyed(payloads)).checkpoint()
        return merge_into(lh, LATEST_CARTS, latest, ["user_id"], skip_unchanged=True, update={"latest": s("latest")}, update_when=s("latest") > t("latest"))

    run_batches(records, lh.segment_path(LATEST_CARTS, f"_checkpoint-{name}"), merge_batch)


def open_carts(lh: Lakehouse) -> DataFrame:
    """One row for each user whose latest cart was not bought."""
    event = lh.read(LATEST_CARTS).select("latest.event.*").where(~_bought(F.col("event_name")))
    return event.select("user_id", "event_timestamp", "event_name", "items")
