"""Dropping tables with their data, and erasing users from every table."""

import pytest

from tidewater import lakehouse
from tidewater.lakehouse import Lakehouse
from tidewater.plans.lifecycle import erase_users, run_empty_table_lifecycle
from tidewater.plans.loads import EVENTS_CLEAN, EVENTS_RAW, ORDERS, USERS, ingest_raw
from tidewater.schemas import EVENT, ORDER, RAW_RECORD
from tidewater.session import path_exists


def test_lifecycle_states(spark, sf0001):
    states = [(r.action, r.table_exists, r.num_rows and r.num_rows > 0) for r in run_empty_table_lifecycle(spark, sf0001).orderBy("step").collect()]
    assert states == [("create", True, 0), ("append", True, True), ("replace", True, 0), ("drop", False, None), ("drop_if_exists", False, None)]


def test_drop_deletes_only_what_this_process_wrote(spark, scratch, monkeypatch):
    first = Lakehouse(spark, scratch)
    first.replace("t", spark.range(3))
    earlier = first.segments("t")
    monkeypatch.setattr(lakehouse, "_made", set())  # as if that was an earlier process
    second = Lakehouse(spark, scratch)
    second.replace("t", spark.range(5))
    own = second.segments("t")
    assert second.drop("t") == earlier
    assert path_exists(spark, earlier[0]) and not path_exists(spark, own[0])
    assert second.drop("t", if_exists=True) == []


def test_users_are_erased_everywhere(spark, scratch):
    # Made-up users for the test.
    lh = Lakehouse(spark, scratch)
    users = spark.createDataFrame([("u", "Gone@x"), ("v", "gone@X"), ("w", None), ("k", None)], "user_id string, email string")
    lh.replace(USERS, users)
    lh.replace(ORDERS, spark.createDataFrame([(n, e, 1, 1, 1.0, 1, []) for n, e in enumerate(["gone@x", "GONE@x", "stays@x", None])], ORDER))
    event = [None] * 9
    lh.replace(EVENTS_CLEAN, spark.createDataFrame([(*event, user) for user in ("u", "u", "v")], EVENT))
    payloads = [(b"u", b"{}"), (None, b'{"user_id":"u"}'), (b"v", b'{"user_id":"v"}'), (None, b"u"), (b"w", b"{")]
    ingest_raw(lh, spark.createDataFrame([(k and bytearray(k), n, 0, 1, "t", bytearray(v)) for n, (k, v) in enumerate(payloads)], RAW_RECORD))
    listed = users.where("user_id in ('u', 'w')")
    counts = {r.table_name: tuple(r)[1:] for r in erase_users(lh, listed).collect()}
    assert counts == {USERS: (4, 2, 0, 2), ORDERS: (4, 0, 2, 4), EVENTS_CLEAN: (3, 2, 0, 1), EVENTS_RAW: (5, 3, 0, 2)}
    with pytest.raises(KeyError):
        lh.snapshot(USERS)
    again = erase_users(lh, spark.createDataFrame([("u", "gone@x"), ("w", None)], "user_id string, email string")).collect()
    assert all(r.rows_deleted == r.rows_masked == 0 for r in again)
