"""Parsing and validating the pipe-delimited orders export."""

from tidewater.schemas import EXPORT_HEADER
from tidewater.sources.export import parse_order_export, text_rows, validate_export
from tidewater.functions.time import epoch_text_to_date
from pyspark.sql import functions as F

# Made-up export lines for the test, including broken ones.
LINES = [
    EXPORT_HEADER,
    "",
    '1|a@x.example|1780195865736712|2|19.99|1|[{"item_id":"A","q":"x, y"}]',
    '2|"b@x.example | gift"|1780195865736712|1|5.0|1|[]',
    "3|c@x.example|2026-05-01 10:00:00|1|N/A|1|[]",
    "4|d@x.example|17",
    "5||1780195865736712||1.5||",
    EXPORT_HEADER,
    "6|e|1|1|1|1|[]|extra",
]


def _lines(spark):
    return spark.createDataFrame([(v,) for v in LINES], "value string")


def test_parse(spark):
    rows = {r.order_id: r for r in parse_order_export(_lines(spark)).collect()}
    assert sorted(rows) == [1, 2, 3, 4, 5, 6]
    assert rows[1].items == '[{"item_id":"A","q":"x, y"}]'
    assert rows[2].email == "b@x.example | gift"
    assert rows[3].transactions_timestamp is None and rows[3].purchase_revenue_in_usd is None
    assert rows[3].total_item_quantity == 1
    assert rows[4].transactions_timestamp == 17 and rows[4].items is None
    assert rows[5].email is None and rows[5].total_item_quantity is None and rows[5].purchase_revenue_in_usd == 1.5


def test_quarantine_reasons(spark):
    checked = validate_export(_lines(spark)).where("reason IS NOT NULL").collect()
    reasons = {r.value.split("|")[0]: r.reason for r in checked}
    assert reasons == {"3": "bad_value", "4": "field_count", "5": "bad_value", "6": "field_count"}


def test_text_fields_and_generated_date(spark):
    rows = text_rows(_lines(spark)).select(
        "order_id", epoch_text_to_date(F.col("transactions_timestamp")).alias("d")
    ).collect()
    got = {r.order_id: r.d for r in rows}
    assert str(got["1"]) == "2026-05-31"
    assert got["3"] is None


def test_quotes_end_fields_and_numbers_are_plain(spark):
    # Made-up lines: a backslash before a closing quote, and numbers that only a lenient parser takes.
    lines = ['1|"a\\"|17|1|2.5|1|[]', "2|b|17|1|12.5d|1|[]", "3|c|17|1|NaN|1|[]", "4|d|17|1|1.25E3|1|[]"]
    df = spark.createDataFrame([(v,) for v in lines], "value string")
    rows = {r.order_id: r for r in parse_order_export(df).collect()}
    assert (rows[1].email, rows[1].transactions_timestamp, rows[1]["items"]) == ("a\\", 17, "[]")
    assert [rows[i].purchase_revenue_in_usd for i in (1, 2, 3, 4)] == [2.5, None, None, 1250.0]
    assert {r.value[0]: r.reason for r in validate_export(df).collect()} == {"1": None, "2": "bad_value", "3": "bad_value", "4": None}


def test_appended_files_keep_the_form_of_the_export(spark, scratch):
    from tidewater.schemas import ORDER
    from tidewater.sources.export import append_export_files

    # A made-up order with one item.
    item = dict.fromkeys(ORDER["items"].dataType.elementType.names) | {"item_id": "M", "quantity": 1}
    order = dict.fromkeys(ORDER.names) | {"order_id": 1, "email": "a@x.example", "items": [item]}
    append_export_files(spark.createDataFrame([order], ORDER), f"{scratch}/out")
    line = [r.value for r in spark.read.text(f"{scratch}/out").collect() if r.value != EXPORT_HEADER]
    assert len(line) == 1 and line[0].startswith("1|a@x.example|") and '|[{"' in line[0] and "\\" not in line[0]
