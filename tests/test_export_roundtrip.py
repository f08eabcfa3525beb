"""Export files written by the library read back unchanged; dated partitions; reruns of raw landing."""

import json
import os

from pyspark.sql import functions as F

from tidewater.lakehouse import Lakehouse
from tidewater.plans import exports
from tidewater.plans.loads import EVENTS_RAW, ingest_raw
from tidewater.schemas import EXPORT_HEADER, ORDER
from tidewater.session import read_table
from tidewater.sources.catalog import create_database
from tidewater.sources.export import append_and_refresh, register_export_table


def _item(item_id, name):
    return (None, item_id, name, 19.99, 19.99, 1)


def test_appended_orders_read_back_unchanged(spark, scratch):
    folder = f"{scratch}/export"
    spark.createDataFrame([(EXPORT_HEADER,), ("1|a@x.example|17|1|1.5|1|[]",)], "value string").coalesce(1).write.text(folder)
    db = create_database(spark, f"{scratch}/db")
    table = f"{db}.orders_text"
    assert register_export_table(spark, table, folder).count() == 1
    # Made-up orders for the test, with delimiters and quotes inside values.
    orders = spark.createDataFrame(
        [
            (2, 'quote"in@x.example', 1780000000000001, 2, 39.98, 1, [_item("M_K", 'King "Deluxe", Mattress')]),
            (3, "pipe|in@x.example", 1780000000000002, 1, 19.99, 1, []),
            (4, None, 1780000000000003, None, None, None, None),
        ],
        ORDER,
    )
    got = {r.order_id: r for r in append_and_refresh(spark, table, orders, folder).collect()}
    assert sorted(got) == [1, 2, 3, 4]
    assert got[2].email == 'quote"in@x.example' and got[3].email == "pipe|in@x.example"
    assert json.loads(got[2].items) == [
        {"coupon": None, "item_id": "M_K", "item_name": 'King "Deluxe", Mattress',
         "item_revenue_in_usd": 19.99, "price_in_usd": 19.99, "quantity": 1}
    ]
    assert got[2].items.startswith('[{"coupon":null,')
    assert got[4].email is None and got[4].purchase_revenue_in_usd is None
    assert got[2].purchase_revenue_in_usd == 39.98 and got[2].transactions_timestamp == 1780000000000001


def test_null_dates_get_their_own_partition(spark, sf0001, scratch):
    lines = read_table(spark, sf0001, "order_export").unionByName(
        spark.createDataFrame([("9|z@x.example|not-a-time|1|1.0|1|[]",)], "value string")
    )
    lh = Lakehouse(spark, scratch)
    path = exports.write_sales_by_date(lh, lines)
    table = spark.read.parquet(path)
    assert table.where(F.col("date").isNull()).count() >= 1
    folders = {d for d in os.listdir(path.replace("file:", "")) if d.startswith("date=")}
    assert "date=__HIVE_DEFAULT_PARTITION__" in folders
    assert table.count() == exports.loose_sales(lines).count()


def test_raw_landing_appends_on_every_run(spark, sf0001, scratch):
    raw = read_table(spark, sf0001, "kafka_feed")
    lh = Lakehouse(spark, scratch)
    ingest_raw(lh, raw)
    ingest_raw(lh, raw)
    assert lh.read(EVENTS_RAW).count() == 2 * raw.count()
