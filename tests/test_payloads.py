"""Payloads that are not what they should be. All of them are made up for the test."""

import pytest

from tidewater.functions.json import with_parsed_columns

SCHEMA = "user_id string, event_timestamp bigint, ecommerce struct<purchase_revenue_in_usd double>, geo struct<city string>, items array<struct<item_id string, quantity bigint>>"
GOOD = '{"user_id":"u","event_timestamp":5,"ecommerce":{"purchase_revenue_in_usd":1.5},"geo":{"city":"é"},"items":[{"item_id":"m","quantity":2}]}'
PARSED = ("u", 5, (1.5,), ("é",), [("m", 2)])
NOTHING = (None,) * 5


@pytest.mark.parametrize(("payload", "expected"), [
    (GOOD, PARSED),
    (f" {GOOD}\n", PARSED),
    (f"\n\t{GOOD}\r\n", PARSED),
    (GOOD + " trailing", NOTHING),
    (GOOD + "]", NOTHING),
    (GOOD + "] trailing", NOTHING),
    (GOOD + "}", NOTHING),
    (GOOD + "} trailing", NOTHING),
    (GOOD + "]}", NOTHING),
    (GOOD + ",", NOTHING),
    (f'{GOOD},"w":{GOOD}', NOTHING),
    (f"{GOOD}\n5", NOTHING),
    (GOOD + GOOD, NOTHING),
    (f"{GOOD},{GOOD}", NOTHING),
    (f"[{GOOD}]", NOTHING),
    (GOOD[:-1], NOTHING),
    (GOOD.replace('"', "'"), NOTHING),
    ("5", NOTHING),
    ("", NOTHING),
    (None, NOTHING),
    ("{}", NOTHING),
    (GOOD.replace('"u"', "123"), (None, *PARSED[1:])),
    (GOOD.replace('"u"', '{"a":1}'), (None, *PARSED[1:])),
    (GOOD.replace('"u"', "null"), (None, *PARSED[1:])),
    (GOOD.replace(":5,", ':"5",'), ("u", None, *PARSED[2:])),
    (GOOD.replace("1.5", '"NaN"'), ("u", 5, (None,), *PARSED[3:])),
    (GOOD.replace('"é"', "7"), (*PARSED[:3], (None,), PARSED[4])),
])
def test_payload(spark, payload, expected):
    from pyspark.sql.types import _parse_datatype_string

    df = spark.createDataFrame([(None if payload is None else payload.encode(),)], "value binary")
    row = with_parsed_columns(df, "value", _parse_datatype_string(SCHEMA)).first()
    plain = lambda x: tuple(map(plain, x)) if isinstance(x, tuple) else [plain(i) for i in x] if isinstance(x, list) else x
    assert plain(tuple(row)) == expected
