"""Declared schemas of the five feeds and of the tables derived from them.

Every column is nullable and no key is declared: integrity is checked by
the cleansing operators, not by the storage.
"""

from __future__ import annotations

from pyspark.sql import types as T

ORDERS = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("order_date", T.DateType()),
        T.StructField("promised_ship_date", T.DateType()),
        T.StructField("order_value", T.DecimalType(10, 2)),
        T.StructField("item_count", T.LongType()),
        T.StructField("order_channel", T.StringType()),
        T.StructField("priority_flag", T.LongType()),
        T.StructField("status", T.StringType()),
    ]
)

CUSTOMERS = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("customer_name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("phone", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("segment", T.StringType()),
        T.StructField("registration_date", T.DateType()),
    ]
)

EMPLOYEES = T.StructType(
    [
        T.StructField("employee_id", T.LongType()),
        T.StructField("employee_name", T.StringType()),
        T.StructField("role", T.StringType()),
        T.StructField("shift_start", T.TimestampNTZType()),
        T.StructField("shift_end", T.TimestampNTZType()),
        T.StructField("hub_id", T.StringType()),
        T.StructField("join_date", T.DateType()),
        T.StructField("status", T.StringType()),
    ]
)

INVENTORY = T.StructType(
    [
        T.StructField("inventory_id", T.LongType()),
        T.StructField("sku_id", T.StringType()),
        T.StructField("sku_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("on_hand_qty", T.LongType()),
        T.StructField("reserved_qty", T.LongType()),
        T.StructField("reorder_level", T.LongType()),
        T.StructField("last_restock_date", T.DateType()),
        T.StructField("warehouse_id", T.StringType()),
    ]
)

EVENTS = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("employee_id", T.LongType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("event_time", T.TimestampNTZType()),
        T.StructField("remarks", T.StringType()),
    ]
)

# Feed name -> (declared schema, business key column).
FEEDS: dict[str, tuple[T.StructType, str]] = {
    "orders": (ORDERS, "order_id"),
    "customers": (CUSTOMERS, "customer_id"),
    "employees": (EMPLOYEES, "employee_id"),
    "inventory": (INVENTORY, "inventory_id"),
    "events": (EVENTS, "event_id"),
}

FEED_ORDER = ["orders", "customers", "employees", "inventory", "events"]

ANOMALIES = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("issue_type", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("detected_at", T.TimestampNTZType()),
    ]
)

SCD2_COLUMNS = ["effective_date", "end_date", "is_active"]


def columns(feed: str) -> list[str]:
    """Column names of a feed, in declared order."""
    return FEEDS[feed][0].fieldNames()


def key_of(feed: str) -> str:
    """Business key column of a feed."""
    return FEEDS[feed][1]
