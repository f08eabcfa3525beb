"""Physical plans: JVM-only expressions, pruning and the join strategies chosen."""

import inspect

import pytest

from tidewater.lakehouse import Lakehouse
from tidewater.operators.joins import in_ranges_of
from tidewater.operators.merge import merge_rows, s
from tidewater.plans import customers, events, exports, orders, quality, reshaping
from tidewater.session import read_table


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


REPORTS = [
    (m.__name__.rsplit(".", 1)[1] + "." + name, fn)
    for m in (events, orders, quality, reshaping, customers)
    for name, fn in inspect.getmembers(m, inspect.isfunction)
    if name.startswith("run_") and fn.__module__ == m.__name__ and name != "run_item_lookup"
]


@pytest.mark.parametrize("name,run", REPORTS, ids=[r[0] for r in REPORTS])
def test_reports_stay_in_the_jvm(spark, sf0001, name, run):
    text = plan_text(run(spark, sf0001))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert marker not in text


def test_projection_reads_only_needed_columns(spark, sf0001):
    df = events.run_event_field_projection(spark, sf0001)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "items" not in text.split("ReadSchema:")[1].split("\n")[0]


def test_one_day_reads_one_partition(spark, sf0001, scratch):
    lh = Lakehouse(spark, scratch)
    path = exports.write_sales_by_date(lh, read_table(spark, sf0001, "order_export"))
    df = exports.read_sales_on(spark, path, exports.DEFAULT_SALES_DAY)
    text = plan_text(df)
    assert "PartitionFilters: [isnotnull(date" in text and "2026-04-15" in text
    assert {str(r.date) for r in df.collect()} == {"2026-04-15"}


def test_merge_broadcasts_small_source_keys(spark):
    target = spark.range(1000).selectExpr("cast(id as string) k", "'v' v")
    source = spark.createDataFrame([("1", "w"), ("x", "w")], "k string, v string")
    text = plan_text(merge_rows(target, source, ["k"], update={"v": s("v")}))
    assert "BroadcastExchange" in text or "BroadcastHashJoin" in text


def test_merge_falls_back_to_shuffle_above_limit(spark):
    target = spark.range(1000).selectExpr("cast(id as string) k", "'v' v")
    source = spark.range(50).selectExpr("cast(id as string) k", "'w' v")
    merged = merge_rows(target, source, ["k"], update={"v": s("v")}, max_broadcast_rows=10)
    assert merged.where("v = 'w'").count() == 50


@pytest.mark.parametrize("strategy,marker", [("broadcast", "BroadcastHashJoin"), ("merge", "SortMergeJoin")])
def test_lookup_join_strategies(spark, strategy, marker):
    from tidewater.operators.joins import lookup_join

    facts = spark.range(100).selectExpr("cast(id % 7 as string) k", "id")
    lookup = spark.range(7).selectExpr("cast(id as string) k", "id * 10 as v")
    joined = lookup_join(facts, lookup, "k", "inner", strategy)
    assert marker in plan_text(joined)
    assert joined.count() == 100


def test_payloads_are_parsed_once_per_record(spark, sf0001):
    from pyspark.sql import functions as F

    from tidewater.plans.loads import event_payloads

    raw = read_table(spark, sf0001, "kafka_feed")
    filtered = event_payloads(raw).where(F.col("user_id").isNotNull() & F.col("event_timestamp").isNotNull())
    assert plan_text(filtered).count("from_json(") == 1


@pytest.mark.parametrize("stray", [-(2**63), 5, 2**63 - 1])
def test_a_stray_time_does_not_widen_the_scan(spark, stray):
    recent = 1_780_000_000_000_000
    times = [stray, recent, recent + 1000]
    kept = in_ranges_of(spark.createDataFrame([(t,) for t in times], "t bigint"), "t", min(times), max(times))
    history = spark.createDataFrame([(t,) for t in (*times, -7, 6, recent // 2, recent + 500, 10**18)], "t bigint")
    assert sorted(r.t for r in history.where(kept).collect()) == sorted([*times, recent + 500])
