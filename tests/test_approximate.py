"""Reports without fixed SQL results, checked against exact computations."""

import pytest

from tests.compare import duck
from tidewater.plans.events import run_mobile_traffic_revenue, run_top_mobile_purchases

MOBILE_PURCHASES = """
SELECT user_id, event_timestamp, device, ecommerce.purchase_revenue_in_usd AS revenue, traffic_source
FROM site_events WHERE device IN ('Android', 'iOS') AND ecommerce.purchase_revenue_in_usd IS NOT NULL
"""


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_top_mobile_purchases(spark, data_root, sf):
    source = str(data_root / sf)
    rows = duck(source).sql(MOBILE_PURCHASES).fetchall()
    got = run_top_mobile_purchases(spark, source, k=10).collect()
    revenues = [r.purchase_revenue_in_usd for r in got]
    assert revenues == sorted(revenues, reverse=True)
    assert revenues == sorted((r[3] for r in rows), reverse=True)[:10]
    existing = {(r[0], r[1], r[2], r[3]) for r in rows}
    assert all(tuple(r) in existing for r in got)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_mobile_traffic_revenue_within_tolerance(spark, data_root, sf):
    source = str(data_root / sf)
    exact = {
        r[0]: (r[1], r[2])
        for r in duck(source).sql(
            "SELECT traffic_source, count(DISTINCT user_id), avg(revenue) FROM (" + MOBILE_PURCHASES + ") GROUP BY 1"
        ).fetchall()
    }
    got = {r.traffic_source: r for r in run_mobile_traffic_revenue(spark, source).collect()}
    assert set(got) == set(exact)
    for source_name, (users, mean) in exact.items():
        row = got[source_name]
        assert abs(row.distinct_users - users) <= 0.1 * users
        assert row.avg_revenue == pytest.approx(round(mean, 2), abs=0.0051)
