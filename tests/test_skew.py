"""A user holding a third of all events: results stay exact and aggregation is combined map-side."""

import random

from tidewater.operators.dedupe import greatest_record_per_key
from tidewater.plans.events import cart_history
from tidewater.plans.reshaping import event_counts
from tidewater.schemas import EVENT, EVENT_NAMES


def _events(n=3000, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        user = "hot" if i % 3 == 0 else f"u{i % 97}"
        cart = [(None, f"I{rnd.randrange(4)}", None, None, None, 1) for _ in range(rnd.randrange(0, 3))]
        name = rnd.choice(EVENT_NAMES[:5])
        rows.append(("iOS", None, name, None, i // 2, None, cart, "google", None, user))
    return rows


def test_hot_user_results_match_brute_force(spark):
    rows = _events()
    df = spark.createDataFrame(rows, EVENT).repartition(8)
    carts = {r.user_id: sorted(r.cart_items) for r in cart_history(df).collect()}
    expected = {}
    for r in rows:
        if r[6]:
            expected.setdefault(r[9], set()).add(tuple(x[1] for x in r[6]))
    assert carts == {u: sorted(i for cart in cs for i in cart) for u, cs in expected.items()}

    counts = {r.user_id: r.cart for r in event_counts(df).collect()}
    hot = sum(1 for r in rows if r[9] == "hot" and r[2] == "cart")
    assert counts["hot"] == (hot or None)

    best = {r.event_timestamp: r.event_name for r in greatest_record_per_key(df.where("user_id = 'hot'"), ["user_id", "event_timestamp"]).collect()}
    want = {}
    for r in rows:
        if r[9] == "hot":
            want[r[4]] = max(want.get(r[4], ""), r[2])
    assert best == want


def test_per_user_aggregates_are_partial_before_the_shuffle(spark):
    df = spark.createDataFrame(_events(300), EVENT)
    for plan_df in (event_counts(df), cart_history(df)):
        text = plan_df._jdf.queryExecution().executedPlan().toString()
        assert text.count("HashAggregate") + text.count("ObjectHashAggregate") + text.count("SortAggregate") >= 2
