"""Open carts don't depend on the order of arrival, on replays or on stops."""

import json

from tidewater.lakehouse import Lakehouse
from tidewater.plans.loads import EVENTS_SET_ASIDE
from tidewater.schemas import RAW_RECORD
from tidewater.streaming.carts import open_carts, stream_latest_carts
from tidewater.streaming.loads import raw_record_stream

# Made-up messages.
CART = [{"item_id": "M_STAN_K", "quantity": 1}, None]
EVENTS = [
    {"user_id": "a", "event_timestamp": 5, "event_name": "cart", "items": CART},
    {"user_id": "a", "event_timestamp": 9, "event_name": "main", "items": []},
    {"user_id": "b", "event_timestamp": 5, "event_name": "cart", "items": CART},
    {"user_id": "b", "event_timestamp": 6, "event_name": "finalize", "items": []},
    {"user_id": "c", "event_timestamp": 7, "event_name": "finalize", "items": CART},
    {"user_id": "c", "event_timestamp": 8, "items": CART},
    {"user_id": "d", "event_timestamp": 8, "event_name": "main"},
    {"user_id": None, "event_timestamp": 8, "event_name": "cart", "items": CART},
]


def test_any_order_of_arrival(spark, scratch):
    for turn, events in enumerate([EVENTS, EVENTS[::-1]]):
        lh, folder = Lakehouse(spark, f"{scratch}/tables{turn}"), f"{scratch}/feed{turn}"
        for half in (events[:4], events[4:], events[2:6]):  # the last one only replays
            rows = [(None, i, 0, 0, "clickstream", json.dumps(e).encode()) for i, e in enumerate(half)]
            spark.createDataFrame(rows, RAW_RECORD).write.mode("append").parquet(folder)
            stream_latest_carts(lh, raw_record_stream(spark, folder))
            lh = Lakehouse(spark, lh.root)  # go on as a new process would
        got = sorted((r.user_id, r.event_timestamp, r.event_name, len(r["items"])) for r in open_carts(lh).collect())
        assert got == [("a", 5, "cart", 2), ("c", 8, None, 2)]
        assert lh.read(EVENTS_SET_ASIDE).count() == 1
