"""MERGE semantics against a brute-force model, plus the user-update merge."""

from datetime import datetime, timezone

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tidewater.operators.merge import ACTION, MergeError, assert_unique_keys, merge_rows, s, t
from tidewater.plans.loads import update_users, users_with_load_time

SCHEMA = "k string, v string"


def model(target, source, delete_on_none):
    """Expected multiset after: update v when matched (delete when source v is None), insert unmatched."""
    src = {}
    for k, v in source:
        src.setdefault(k, []).append(v)
    out = []
    for k, v in target:
        if k is not None and k in src:
            sv = src[k][0]
            if delete_on_none and sv is None:
                continue
            out.append((k, sv))
        else:
            out.append((k, v))
    target_keys = {k for k, _ in target if k is not None}
    for k, v in source:
        if k is None or k not in target_keys:
            out.append((k, v))
    return sorted(out, key=repr)


keys = st.sampled_from([None, "a", "b", "c", "d"])
vals = st.sampled_from([None, "x", "y", "z"])


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    target=st.lists(st.tuples(keys, vals), max_size=6),
    source=st.lists(st.tuples(keys, vals), max_size=5, unique_by=lambda r: r[0]),
    delete_on_none=st.booleans(),
    broadcast_rows=st.sampled_from([0, 1000]),
)
def test_merge_matches_model(spark, target, source, delete_on_none, broadcast_rows):
    tgt = spark.createDataFrame(target, SCHEMA)
    src = spark.createDataFrame(source, SCHEMA)
    merged = merge_rows(
        tgt, src, ["k"], update={"v": s("v")},
        delete_when=s("v").isNull() if delete_on_none else None,
        max_broadcast_rows=broadcast_rows,
    ).drop(ACTION)
    got = sorted([tuple(r) for r in merged.collect()], key=repr)
    assert got == model(target, source, delete_on_none)


def test_duplicate_source_keys_fail(spark):
    src = spark.createDataFrame([("a", "x"), ("a", "y"), (None, "z"), (None, "w")], SCHEMA)
    with pytest.raises(MergeError):
        assert_unique_keys(src, ["k"])


def test_merge_conditional_update_and_insert(spark):
    # Made-up users for the test.
    target = spark.createDataFrame(
        [("u1", None, "x"), ("u2", "old@x", "x")], "user_id string, email string, note string"
    )
    source = spark.createDataFrame([("u1", "new@x", "y"), ("u2", "other@x", "y"), ("u3", None, "y")],
                                   "user_id string, email string, note string")
    merged = merge_rows(
        target, source, ["user_id"],
        update={"email": s("email"), "note": s("note")},
        update_when=t("email").isNull() & s("email").isNotNull(),
    )
    rows = {r.user_id: (r.email, r.note, r[ACTION]) for r in merged.collect()}
    assert rows == {
        "u1": ("new@x", "y", "update"),
        "u2": ("old@x", "x", "keep"),
        "u3": (None, "y", "insert"),
    }


def _updates(spark, rows):
    return spark.createDataFrame(
        rows, "user_id string, user_first_touch_timestamp bigint, email string, updated timestamp"
    )


def test_update_users_fills_emails_and_reruns_unchanged(spark):
    loaded = datetime(2026, 6, 1, tzinfo=timezone.utc)
    day = datetime(2026, 6, 1, 5, tzinfo=timezone.utc)
    # Made-up users and updates for the test.
    known = spark.createDataFrame(
        [("u1", 1, None), ("u2", 2, "b@x"), ("u3", 3, None)],
        "user_id string, user_first_touch_timestamp bigint, email string",
    )
    updates = _updates(spark, [
        ("u1", 1, None, day), ("u1", 1, "a@x", day), ("u2", 2, "changed@x", day),
        ("u4", 4, None, day), ("u4", 4, None, day),
    ])
    users = users_with_load_time(known, loaded)
    once = update_users(users, updates).drop(ACTION)
    got = {r.user_id: (r.email, r.updated.replace(tzinfo=None)) for r in once.collect()}
    assert got["u1"][0] == "a@x"
    assert got["u2"][0] == "b@x"
    assert got["u3"][0] is None
    assert got["u4"][0] is None and "u4" in got
    assert len(got) == 4
    twice = update_users(once, updates).drop(ACTION)
    assert sorted(map(tuple, twice.collect()), key=repr) == sorted(map(tuple, once.collect()), key=repr)


def test_update_users_takes_the_earliest_of_several_first_touches(spark):
    # Made-up users and updates for the test.
    early, late = datetime(2026, 6, 1, tzinfo=timezone.utc), datetime(2026, 6, 2, tzinfo=timezone.utc)
    known = spark.createDataFrame([("u1", 5, None)], "user_id string, user_first_touch_timestamp bigint, email string")
    updates = _updates(spark, [("u1", 1, "a@x", late), ("u1", 9, "b@x", early), ("u2", 9, None, late), ("u2", 3, "c@x", early)])
    merged = update_users(users_with_load_time(known), updates).collect()
    rows = {r.user_id: (r.user_first_touch_timestamp, r.email, r[ACTION]) for r in merged}
    assert len(merged) == 2 and rows == {"u1": (5, "b@x", "update"), "u2": (3, "c@x", "insert")}


def test_updating_merge_refuses_duplicate_source_keys(spark):
    target = spark.createDataFrame([("a", "x")], SCHEMA)
    source = spark.createDataFrame([("a", "y"), ("a", "z")], SCHEMA)
    with pytest.raises(MergeError):
        merge_rows(target, source, ["k"], update={"v": s("v")})
    inserted = merge_rows(target, source, ["k"], insert=True).drop(ACTION)
    assert sorted(tuple(r) for r in inserted.collect()) == [("a", "x")]
