"""With broadcasting off (as for increments too large to broadcast) results stay the same."""

import pytest

from tidewater.operators.merge import ACTION
from tidewater.plans.customers import cart_details, item_lookup
from tidewater.plans.events import distinct_carts
from tidewater.plans.loads import promote_events, update_users, users_with_load_time
from tidewater.session import ShopTables


def _bag(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture()
def no_broadcast(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def _results(spark, source_dir):
    tables = ShopTables(spark, source_dir)
    promoted = promote_events(tables.site_events, tables.kafka_feed).select("user_id", "event_timestamp", "event_name")
    users = update_users(users_with_load_time(tables.shop_users), tables.user_updates).drop(ACTION)
    details = cart_details(distinct_carts(tables.site_events), item_lookup(tables.product_catalog)).selectExpr(
        "user_id", "size(cart_items) AS n"
    )
    return _bag(promoted), _bag(users), _bag(details)


def test_same_results_without_broadcast(spark, sf0001, request):
    with_broadcast = _results(spark, sf0001)
    request.getfixturevalue("no_broadcast")
    plan = promote_events(ShopTables(spark, sf0001).site_events, ShopTables(spark, sf0001).kafka_feed)
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastExchange" not in text
    assert _results(spark, sf0001) == with_broadcast
