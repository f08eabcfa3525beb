"""Reports that follow users through time, on small hand-made rows and against a plain model."""

from datetime import datetime, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tidewater.plans.customers import cart_suggestions, user_email_history
from tidewater.plans.feed_audit import feed_load_accounting, promotion_window_audit
from tidewater.plans.visits import order_attribution, user_sessions
from tidewater.schemas import EVENT, ORDER, RAW_RECORD

START = datetime(2026, 6, 1)
MINUTE, DAY = 60_000_000, 86_400_000_000
UPDATES = "user_id string, user_first_touch_timestamp bigint, email string, updated timestamp"


def _event(user, at, source=None, revenue=None):
    return (None, (revenue, None, None), None, None, at, None, None, source, None, user)


def _order(number, email, at, items=()):
    return (number, email, at, 1, float(number), 1, [(None, i, None, None, None, 1) for i in items])


def _email_versions(known, updates):
    """The expected history, update by update."""
    result = []
    for user in sorted({*known, *(u for u, _, _ in updates)}):
        times = sorted({at for u, _, at in updates if u == user})
        steps = [(known[user], None)] if user in known else []
        steps += [(max((e for u, e, t in updates if (u, t) == (user, at) and e), default=None), at) for at in times]
        versions = steps[:1]
        versions += [s for i, s in enumerate(steps) if i and s[0] and s[0] != next((e for e, _ in reversed(steps[:i]) if e), None)]
        ends = [at for _, at in versions[1:]] + [None]
        result += [(user, n, email, at, end) for n, ((email, at), end) in enumerate(zip(versions, ends, strict=True), 1)]
    return result


emails = st.sampled_from([None, "a@x", "b@x", "c@x"])


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    known=st.dictionaries(st.sampled_from("pq"), emails),
    updates=st.lists(st.tuples(st.sampled_from("pqr"), emails, st.integers(0, 4).map(lambda h: START + timedelta(hours=h))), max_size=12),
)
def test_email_history_matches_a_model(spark, known, updates):
    users = spark.createDataFrame([(u, 1, e) for u, e in known.items()], "user_id string, user_first_touch_timestamp bigint, email string")
    rows = spark.createDataFrame([(u, 1, e, at) for u, e, at in updates], UPDATES)
    assert sorted(map(tuple, user_email_history(users, rows).collect()), key=lambda r: r[:2]) == _email_versions(known, updates)


def test_sessions_run_over_midnight_and_end_after_a_gap(spark):
    rows = [
        _event("u", DAY - MINUTE, None, 2.0),
        _event("u", DAY + 29 * MINUTE, "email", None),  # exactly the gap
        _event("u", DAY + 60 * MINUTE, "google", 5.0),
        _event("u", DAY + 60 * MINUTE, "direct", 7.0),  # the same event again, from elsewhere
        _event("v", 5, "email"),
        _event("v", 5, "email"),
    ]
    got = {tuple(r) for r in user_sessions(spark.createDataFrame(rows, EVENT)).collect()}
    assert got == {
        ("u", DAY - MINUTE, DAY + 29 * MINUTE, 2, None, 2.0),
        ("u", DAY + 60 * MINUTE, DAY + 60 * MINUTE, 1, "direct", 7.0),
        ("v", 5, 5, 1, "email", None),
    }


def test_orders_are_owed_to_the_latest_event_of_any_buyer(spark):
    users = spark.createDataFrame([("u", "a@x"), ("v", "a@x"), ("w", "b@x")], "user_id string, email string")
    events = [_event("u", 10, "google"), _event("v", 20, "email"), _event("u", 20, "direct"), _event("v", 30, None), _event("u", 9 * DAY, "youtube")]
    orders = [
        _order(1, "a@x", 20),
        _order(2, "a@x", 19),
        _order(3, "a@x", 5),  # before any event
        _order(4, "a@x", 3 * DAY),  # days after
        _order(5, "b@x", 50),
        _order(6, None, 50),
        _order(7, "nobody@x", 50),
    ]
    got = order_attribution(spark.createDataFrame(orders, ORDER), users, spark.createDataFrame(events, EVENT)).collect()
    assert {r.order_id: (r.traffic_source, r.touch_timestamp) for r in got} == {
        1: ("direct", 20), 2: ("google", 10), 3: (None, None), 4: ("direct", 20), 5: (None, None), 6: (None, None), 7: (None, None),
    }
    assert len(got) == 7


def test_suggestions_count_orders_once_and_skip_the_cart(spark):
    orders = [_order(1, None, 1, "ABC"), _order(1, None, 1, "ABC"), _order(2, None, 1, ["A", "B", "B", None]), _order(3, None, 1, "AD"), _order(4, None, 1, "EF")]
    carts = spark.createDataFrame([("u", "u@x", ["A", "A", None]), ("v", "v@x", ["A", "B"]), ("w", "w@x", ["Z"])], "user_id string, email string, cart_items array<string>")
    got = cart_suggestions(carts, spark.createDataFrame(orders, ORDER)).collect()
    assert {(r.user_id, r.suggestion): (r.item_id, r.score) for r in got} == {
        ("u", 1): ("B", 2), ("u", 2): ("C", 1), ("u", 3): ("D", 1), ("v", 1): ("C", 2), ("v", 2): ("D", 1),
    }


def _message(offset, day, user, event_day):
    """A made-up message; without a user its payload is broken."""
    value = f'{{"user_id":"{user}","event_timestamp":{event_day * DAY}}}' if user else "{"
    return (None, offset, 0, day * 86_400_000, "t", bytearray(value.encode()))


def test_every_message_of_a_load_is_accounted_for(spark):
    feed = spark.createDataFrame(
        [
            _message(1, 10, "new", 9), _message(1, 10, "new", 9),  # replayed
            _message(2, 10, "new", 9),  # sent again by the producer
            _message(3, 10, "old", 1), _message(4, 10, None, 0), _message(5, 10, "late", 2),
            _message(6, 11, "new", 9), _message(7, 11, "late", 2),
        ],
        RAW_RECORD,
    )
    history = spark.createDataFrame([_event("old", DAY)], EVENT)
    got = sorted(tuple(r)[1:] for r in feed_load_accounting(feed, history).collect())
    assert got == [(2, 0, 0, 2, 0, 0), (6, 1, 1, 1, 1, 2)]
    late = promotion_window_audit(feed, history).collect()
    assert sorted((r.user_id, r.days_late) for r in late) == [("late", 8), ("late", 9)]
