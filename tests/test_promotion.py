"""Promotion and insertion of raw payloads against a brute-force model."""

import json


from tidewater.plans.loads import (
    dedupe_event_payloads,
    event_payloads,
    insert_new_events,
    promote_events,
)
from tidewater.schemas import EVENT, RAW_RECORD


def _payload(user, ts, name="cart", device="iOS"):
    return json.dumps({"device": device, "event_name": name, "event_timestamp": ts, "user_id": user, "items": []})


# Made-up message records for the test, including broken payloads.
PAYLOADS = [
    _payload("u1", 10),             # already in the target
    _payload("u2", 20, "a"),        # new, three versions: the greatest wins
    _payload("u2", 20, "b"),
    _payload("u2", 20, "b", device=None),
    _payload("u3", 30),             # new, replayed twice
    _payload("u3", 30),
    _payload(None, 40),             # no user: set aside
    '{"device":"iOS","event_timestamp":"50","user_id":"u5"}',   # time as text: NULL key
    '{"device":"iOS","event_timestamp":60,"user_id":"u6"',      # truncated
    '{"device":"iOS","event_name":"cart","event_timestamp":70,"geo":{"city":"X","state":"Y"},"items":[{"coupon":null,"item_id"',
    "{}",
]


def _raw(spark):
    rows = [(b"k", i, 0, 1780000000000, "clickstream", p.encode()) for i, p in enumerate(PAYLOADS)]
    return spark.createDataFrame(rows, RAW_RECORD)


def _target(spark):
    row = ("Linux", None, "main", None, 10, None, [], "google", None, "u1")
    return spark.createDataFrame([row], EVENT)


def test_promote_inserts_greatest_payload_per_new_key(spark):
    inserted = promote_events(_target(spark), _raw(spark)).collect()
    got = sorted((r.user_id, r.event_timestamp, r.event_name, r.device) for r in inserted)
    assert got == [("u2", 20, "b", "iOS"), ("u3", 30, "cart", "iOS")]


def test_insert_without_dedupe_keeps_repeats_and_null_keys(spark):
    inserted = insert_new_events(_target(spark), _raw(spark)).collect()
    keys = sorted(((r.user_id, r.event_timestamp) for r in inserted), key=repr)
    assert keys == sorted(
        [("u2", 20)] * 3 + [("u3", 30)] * 2 + [(None, 40), ("u5", None)] + [(None, None)] * 3, key=repr
    )


def test_parse_keeps_other_fields_of_bad_values(spark):
    rows = event_payloads(_raw(spark)).collect()
    text_time = [r for r in rows if r.user_id == "u5"][0]
    assert text_time.event_timestamp is None and text_time.device == "iOS"
    truncated = [r for r in rows if r.user_id is None and r.event_timestamp is None]
    assert len(truncated) == 3
    assert all(all(v is None for v in r) for r in truncated)


def test_dedupe_groups_null_keys(spark):
    deduped = dedupe_event_payloads(_raw(spark)).collect()
    keys = sorted(((r.user_id, r.event_timestamp) for r in deduped), key=repr)
    assert keys == sorted([("u1", 10), ("u2", 20), ("u3", 30), (None, 40), ("u5", None), (None, None)], key=repr)


def test_matching_reads_only_the_increments_time_range(spark, sf0001):
    from tidewater.session import read_table

    history = read_table(spark, sf0001, "site_events")
    df = promote_events(history, read_table(spark, sf0001, "kafka_feed"))
    plan = spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    assert "GreaterThanOrEqual(event_timestamp" in plan and "LessThanOrEqual(event_timestamp" in plan
