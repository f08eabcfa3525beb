"""Reports on small hand-built rows, including NULLs, empty arrays and repeats."""


from tidewater.operators.dedupe import greatest_record_per_key
from tidewater.plans.events import cart_history, product_size_options
from tidewater.plans.orders import email_domain_counts, king_size_revenue, order_item_flags
from tidewater.plans.reshaping import event_counts, quantity_rollup, transactions
from tidewater.schemas import EVENT, ORDER


def _item(item_id, name=None, revenue=None, qty=1):
    return (None, item_id, name, revenue, None, qty)


def _event(user, ts, items, name="cart", device="iOS", source="google"):
    return (device, None, name, None, ts, None, items, source, None, user)


def test_cart_history_keeps_repeats_of_distinct_carts(spark):
    # Made-up events for the test: carts [A], [A,B], [A] again, an empty and a NULL cart.
    rows = [
        _event("u1", 1, [_item("A")]),
        _event("u1", 2, [_item("A"), _item("B")]),
        _event("u1", 3, [_item("A")]),
        _event("u2", 4, []),
        _event("u3", 5, None),
        _event("u4", 6, [None, _item("C")]),
    ]
    got = {r.user_id: sorted(r.cart_items, key=repr) for r in cart_history(spark.createDataFrame(rows, EVENT)).collect()}
    assert got == {"u1": ["A", "A", "B"], "u4": sorted([None, "C"], key=repr)}


def test_product_size_options_words(spark):
    rows = [
        _event("u", 1, [_item("1", "Standard King Mattress"), _item("2", "Standard  Queen Mattress"),
                         _item("3", "Standard Pillow"), _item("4", "standard Twin Mattress"), None]),
    ]
    got = {r.product: r.size_options for r in product_size_options(spark.createDataFrame(rows, EVENT)).collect()}
    assert got == {"Mattress": ["King"], "Queen": [""], None: ["Pillow"]}


def _order(order_id, items, email="a@b.c"):
    return (order_id, email, 1, 1, 1.0, 1, items)


def test_king_size_revenue_truncates_cents(spark):
    rows = [
        _order(1, [_item("M_K", "x", 19.99), _item("M_Q", "y", 5.0), _item("P_K", "z", 0.29)]),
        _order(2, [_item("M_Q", "y", 5.0)]),
        _order(3, [_item("P_K", "z", None), _item("M_K", "x", 1.0)]),
        _order(4, None),
    ]
    got = {r.order_id: (len(r.king_items), r.total_king_revenue) for r in king_size_revenue(spark.createDataFrame(rows, ORDER)).collect()}
    assert got == {1: (2, 20.26), 3: (2, None)}


def test_order_item_flags_three_valued(spark):
    rows = [
        _order(1, [_item("a", "Standard King Mattress")]),
        _order(2, []),
        _order(3, None),
        _order(4, [_item("a", None), _item("b", "Foam King Pillow")]),
        _order(5, [None]),
    ]
    got = {r.order_id: (r.mattress, r.pillow) for r in order_item_flags(spark.createDataFrame(rows, ORDER)).collect()}
    assert got == {1: (True, False), 2: (False, False), 3: (None, None), 4: (None, True), 5: (None, None)}


def test_email_domain_label(spark):
    rows = [_order(i, [], e) for i, e in enumerate(["a@Mail.example", "b@mail.example", "c@nodot", None, "d@x.y.z", "e@@q.r"])]
    got = {r.domain: r["count"] for r in email_domain_counts(spark.createDataFrame(rows, ORDER)).collect()}
    assert got == {"Mail": 1, "mail": 1, "": 1, None: 1, "x": 1, "@q": 1}


def test_greatest_record_per_key_prefers_non_null(spark):
    rows = [("k", None, [1, 2]), ("k", "a", None), ("k", "a", [1]), ("j", None, None)]
    df = spark.createDataFrame(rows, "key string, s string, arr array<int>")
    got = {r.key: (r.s, r.arr) for r in greatest_record_per_key(df, ["key"]).collect()}
    assert got == {"k": ("a", [1]), "j": (None, None)}


def test_transactions_add_up_in_one_aggregation(spark):
    # Made-up orders and users for the test: a repeated order, a shared address, missing items and addresses.
    orders = [
        _order(1, [_item("P_FOAM_K", qty=2), _item("P_FOAM_K"), _item("M_STAN_Q", qty=None), _item("other"), None]),
        _order(2, [_item("P_DOWN_S")], "x@b.c"), _order(2, [_item("P_DOWN_S")], "x@b.c"),
        _order(3, []), _order(4, None), _order(5, [None]), _order(6, [_item("P_DOWN_S")], None), _order(7, [_item("P_DOWN_S")], "gone@b.c"),
    ]
    users = [("u1", "a@b.c"), ("u2", "x@b.c"), ("u3", "x@b.c"), ("u3", "x@b.c"), (None, "a@b.c"), ("u4", None)]
    found = transactions(spark.createDataFrame(orders, ORDER), spark.createDataFrame(users, "user_id string, email string"))
    got = {(r.user_id, r.order_id, r.P_FOAM_K, r.M_STAN_Q, r.P_DOWN_S) for r in found.collect()}
    assert found.count() == 6 and got == {
        ("u1", 1, 3, None, None), (None, 1, 3, None, None), ("u1", 5, None, None, None), (None, 5, None, None, None),
        ("u2", 2, None, None, 2), ("u3", 2, None, None, 4),
    }
    assert found._jdf.queryExecution().optimizedPlan().toString().count("Aggregate [") == 1


def test_event_counts_null_when_zero(spark):
    rows = [_event("u1", 1, [], name="login"), _event("u1", 2, [], name="login"), _event("u2", 3, [], name="Login")]
    got = {r.user_id: (r.login, r.cart) for r in event_counts(spark.createDataFrame(rows, EVENT)).collect()}
    assert got == {"u1": (2, None), "u2": (None, None)}


def test_rollup_levels_tell_real_nulls_from_subtotals(spark):
    rows = [("d1", "s1", 1), ("d1", None, 2), (None, "s1", 4)]
    df = spark.createDataFrame(rows, "device string, traffic_source string, quantity bigint")
    got = sorted(((r.device, r.traffic_source, r.quantity, r.level) for r in quantity_rollup(df).collect()), key=repr)
    want = sorted([
        ("d1", "s1", 1, 0), ("d1", None, 2, 0), (None, "s1", 4, 0),
        ("d1", None, 3, 1), (None, None, 4, 1), (None, None, 7, 3),
    ], key=repr)
    assert got == want
