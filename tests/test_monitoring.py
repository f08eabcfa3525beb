"""Operational reports against brute-force computations and expected-result SQL."""

import json

import pytest

from tests.compare import assert_same, duck
from tidewater.plans import monitoring
from tidewater.session import read_table


def test_feed_arrival_lag_against_brute_force(spark, sf001):
    got = {r.arrival_date: r for r in monitoring.run_feed_arrival_lag(spark, sf001).collect()}
    by_day = {}
    for r in read_table(spark, sf001, "kafka_feed").dropDuplicates(["topic", "partition", "offset"]).collect():
        day = r.timestamp // 86_400_000
        try:
            ts = json.loads(bytes(r.value).decode())["event_timestamp"]
        except (ValueError, KeyError, TypeError):
            ts = None
        lag = None if not isinstance(ts, int) or isinstance(ts, bool) else (r.timestamp * 1000 - ts) / 3.6e9
        by_day.setdefault(day, []).append(lag)
    assert len(got) == len(by_day)
    for row in got.values():
        lags = by_day[(row.arrival_date.toordinal() - 719163)]
        timed = [x for x in lags if x is not None]
        assert row.records == len(lags)
        assert row.timed_records == len(timed)
        assert row.max_lag_hours == pytest.approx(round(max(timed), 3), abs=1e-3)
        assert row.over_a_day == sum(1 for x in timed if x > 24)
        ordered = sorted(timed)
        lo = ordered[max(0, len(ordered) // 2 - 2)]
        hi = ordered[min(len(ordered) - 1, len(ordered) // 2 + 2)]
        assert lo - 1e-3 <= row.median_lag_hours <= hi + 1e-3


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_daily_revenue_matches_sql(spark, data_root, sf):
    source = str(data_root / sf)
    assert_same(monitoring.run_daily_revenue(spark, source), duck(source), monitoring.DAILY_REVENUE_SQL)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_checkout_funnel_matches_sql(spark, data_root, sf):
    source = str(data_root / sf)
    assert_same(monitoring.run_checkout_funnel(spark, source), duck(source), monitoring.CHECKOUT_FUNNEL_SQL)


def test_late_event_share_against_brute_force(spark, sf001):
    import datetime as dt

    got = {r.event_date: r for r in monitoring.run_late_event_share(spark, sf001).collect()}
    want = {}
    for r in read_table(spark, sf001, "kafka_feed").dropDuplicates(["topic", "partition", "offset"]).collect():
        try:
            payload = json.loads(bytes(r.value).decode())
        except ValueError:
            continue
        if not isinstance(payload, dict):
            continue
        ts, user = payload.get("event_timestamp"), payload.get("user_id")
        if not isinstance(ts, int) or isinstance(ts, bool) or not isinstance(user, str):
            continue
        event_day = dt.date(1970, 1, 1) + dt.timedelta(days=ts // 86_400_000_000)
        arrival_day = dt.date(1970, 1, 1) + dt.timedelta(days=r.timestamp // 86_400_000)
        total, late = want.get(event_day, (0, 0))
        want[event_day] = (total + 1, late + ((arrival_day - event_day).days > 7))
    assert {d: (r.events, r.late_events) for d, r in got.items()} == want
    assert all(r.late_share == round(r.late_events / r.events, 4) for r in got.values())


def test_repeated_orders_and_messages_count_once(spark):
    day = 1_780_000_000_000
    # Made-up orders and messages, one of each sent twice.
    orders = spark.createDataFrame([(1, day * 1000, 2, 10.5), (1, day * 1000, 2, 10.5), (2, day * 1000, 1, None)],
                                   "order_id bigint, transaction_timestamp bigint, total_item_quantity bigint, purchase_revenue_in_usd double")
    row = monitoring.daily_revenue(orders).first()
    assert (row.orders, row["items"], row.revenue) == (2, 3, 10.5)
    value = f'{{"user_id":"u","event_timestamp":{day * 1000}}}'.encode()
    feed = spark.createDataFrame([("t", 0, 5, day, value), ("t", 0, 5, day, value), ("t", 1, 5, day, value)],
                                 "topic string, partition bigint, offset bigint, timestamp bigint, value binary")
    assert monitoring.feed_arrival_lag(feed).first().records == 2
    assert monitoring.late_event_share(feed).first().events == 2
