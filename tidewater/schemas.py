"""Schemas of the shop's tables and the fixed value lists that reports pivot on."""

from pyspark.sql import types as T

ITEM = T.StructType(
    [
        T.StructField("coupon", T.StringType()),
        T.StructField("item_id", T.StringType()),
        T.StructField("item_name", T.StringType()),
        T.StructField("item_revenue_in_usd", T.DoubleType()),
        T.StructField("price_in_usd", T.DoubleType()),
        T.StructField("quantity", T.LongType()),
    ]
)

# Field order matters: whole-record comparisons (max of a struct) follow it.
EVENT = T.StructType(
    [
        T.StructField("device", T.StringType()),
        T.StructField(
            "ecommerce",
            T.StructType(
                [
                    T.StructField("purchase_revenue_in_usd", T.DoubleType()),
                    T.StructField("total_item_quantity", T.LongType()),
                    T.StructField("unique_items", T.LongType()),
                ]
            ),
        ),
        T.StructField("event_name", T.StringType()),
        T.StructField("event_previous_timestamp", T.LongType()),
        T.StructField("event_timestamp", T.LongType()),
        T.StructField(
            "geo",
            T.StructType([T.StructField("city", T.StringType()), T.StructField("state", T.StringType())]),
        ),
        T.StructField("items", T.ArrayType(ITEM)),
        T.StructField("traffic_source", T.StringType()),
        T.StructField("user_first_touch_timestamp", T.LongType()),
        T.StructField("user_id", T.StringType()),
    ]
)
EVENT_COLUMNS = [f.name for f in EVENT.fields]
EVENT_KEY = ["user_id", "event_timestamp"]

# Message-queue envelope, declared so that key and value stay bytes.
RAW_RECORD = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("offset", T.LongType()),
        T.StructField("partition", T.LongType()),
        T.StructField("timestamp", T.LongType()),
        T.StructField("topic", T.StringType()),
        T.StructField("value", T.BinaryType()),
    ]
)

ORDER = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("email", T.StringType()),
        T.StructField("transaction_timestamp", T.LongType()),
        T.StructField("total_item_quantity", T.LongType()),
        T.StructField("purchase_revenue_in_usd", T.DoubleType()),
        T.StructField("unique_items", T.LongType()),
        T.StructField("items", T.ArrayType(ITEM)),
    ]
)

# The orders export: pipe-delimited text, fields bound by position.
EXPORT_DDL = (
    "order_id BIGINT, email STRING, transactions_timestamp BIGINT, total_item_quantity INT, "
    "purchase_revenue_in_usd DOUBLE, unique_items INT, items STRING"
)
EXPORT_HEADER = (
    "order_id|email|transactions_timestamp|total_item_quantity|purchase_revenue_in_usd|unique_items|items"
)

# Traffic sources that revenue reports pivot on, in report column order.
TRAFFIC_SOURCES = ["google", "email", "instagram", "direct", "youtube", "facebook"]

# Item ids of the transactions report, in report column order.
TRANSACTION_ITEM_IDS = [
    "P_FOAM_K", "M_STAN_Q", "P_FOAM_S", "M_PREM_Q", "M_STAN_F", "M_STAN_T",
    "M_PREM_K", "M_PREM_F", "M_STAN_K", "M_PREM_T", "P_DOWN_S", "P_DOWN_K",
]

# Item ids of the per-user quantity report, in report column order.
USER_QUANTITY_ITEM_IDS = [
    "P_FOAM_S", "P_DOWN_S", "M_STAN_K", "M_STAN_Q", "M_PREM_Q", "M_PREM_K",
    "M_PREM_T", "M_STAN_T", "M_STAN_F", "P_FOAM_K", "P_DOWN_K", "M_PREM_F",
]

# Event names counted by the click-path report, in report column order.
EVENT_NAMES = [
    "cart", "pillows", "login", "main", "careers", "guest", "faq", "down", "warranty",
    "finalize", "register", "shipping_info", "checkout", "mattresses", "add_item", "press",
    "email_coupon", "cc_info", "foam", "reviews", "original", "delivery", "premium",
]

MOBILE_DEVICES = ["Android", "iOS"]
