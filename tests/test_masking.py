"""Masked views for members, non-members and principals differing only in case."""

import pytest
from pyspark.sql import functions as F

from tidewater.plans.orders import run_masked_sales, run_masked_sales_rows
from tidewater.session import read_table

# Principals below come from the shop's own membership table.
MEMBER = "ops.lead@retailco.example"
CASE_VARIANT = "Analyst.Ivy@retailco.example"  # in 'finance' only; 'analyst.ivy@...' is the reader


@pytest.mark.parametrize("principal,member", [(MEMBER, True), (CASE_VARIANT, False), ("nobody@example", False), (None, False)])
def test_masked_sales(spark, sf001, principal, member):
    orders = read_table(spark, sf001, "order_history")
    got = {r.order_id: r for r in run_masked_sales(spark, sf001, principal=principal).collect()}
    assert len(got) == orders.count()
    for o in orders.collect():
        row = got[o.order_id]
        assert row.transaction_timestamp == o.transaction_timestamp
        if member:
            assert row.email == o.email
            assert (row.purchase_revenue_in_usd is None) == (o.purchase_revenue_in_usd is None)
            if o.purchase_revenue_in_usd is not None:
                assert float(row.purchase_revenue_in_usd) == o.purchase_revenue_in_usd
                assert "." in row.purchase_revenue_in_usd
        else:
            assert row.email == "REDACTED" and row.purchase_revenue_in_usd == "REDACTED"


def test_masked_rows(spark, sf001):
    orders = read_table(spark, sf001, "order_history")
    assert run_masked_sales_rows(spark, sf001, principal=MEMBER).count() == orders.count()
    hidden = run_masked_sales_rows(spark, sf001, principal="nobody@example")
    assert hidden.count() == orders.where(F.col("email").isNull()).count()


def test_numbers_show_as_plain_decimals(spark):
    from tidewater.functions.masking import plain_number

    numbers = {12345678.0: "12345678.0", 0.0001: "0.0001", 19.99: "19.99", 5.0: "5.0", 123456789.25: "123456789.25", -0.00025: "-0.00025", None: None}
    rows = spark.createDataFrame([(n,) for n in numbers], "n double").select("n", plain_number(F.col("n")).alias("text")).collect()
    assert {r.n: r.text for r in rows} == numbers
