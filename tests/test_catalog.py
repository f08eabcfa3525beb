"""Catalog features: table comment and properties, column comments, registering a location."""

import pytest

from tidewater.lakehouse import Lakehouse
from tidewater.plans import exports
from tidewater.sources.catalog import SchemaConflict, create_database, register_location
from tidewater.session import read_table


def test_users_table_is_marked_as_personal_data(spark, sf0001):
    df = exports.run_users_with_load_metadata(spark, sf0001)
    assert df.columns == ["updated", "dataset", "user_id", "user_first_touch_timestamp", "email"]
    name = [t for t in spark.catalog.listDatabases() if t.name.startswith("tidewater_")]
    assert name
    found = None
    for db in name:
        for t in spark.catalog.listTables(db.name):
            if t.name == "users_pii":
                found = f"{db.name}.{t.name}"
    assert found is not None
    props = {r.key: r.value for r in spark.sql(f"SHOW TBLPROPERTIES {found}").collect()}
    assert props.get("contains_pii") == "true"
    described = {r.col_name: r.data_type for r in spark.sql(f"DESCRIBE TABLE EXTENDED {found}").collect()}
    assert described.get("Comment") == "Contains PII"


def test_generated_date_carries_its_comment(spark, sf0001, scratch):
    lh = Lakehouse(spark, scratch)
    exports.write_sales_dates(lh, read_table(spark, sf0001, "order_export"))
    field = lh.read(exports.SALES_DATES).schema["date"]
    assert field.metadata.get("comment") == exports.DATE_COMMENT


def test_conflicting_schema_registers_nothing(spark, sf0001, scratch):
    db = create_database(spark, f"{scratch}/db")
    path = f"{scratch}/sales"
    exports.with_generated_date(exports.loose_sales(read_table(spark, sf0001, "order_export"))).write.parquet(path)
    with pytest.raises(SchemaConflict):
        register_location(
            spark, f"{db}.wrong", path,
            "order_id STRING, transactions_timestamp BIGINT, purchase_revenue_in_usd STRING, date DATE",
        )
    assert not spark.catalog.tableExists(f"{db}.wrong")
    same = register_location(spark, f"{db}.alias", path)
    assert same.count() == spark.read.parquet(path).count()
