"""Load jobs: landing feeds, the first load, change feeds, merges and the
incremental refresh, each run in a fresh warehouse root inside the shared
checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow import schemas
from dockflow.plans import quality
from dockflow.plans.loads import first_load_sql, refreshed_sql
from dockflow.plans.pipeline import Pipeline
from dockflow.sources.warehouse import new_root


def _pipeline(spark: SparkSession, folder: str, name: str) -> Pipeline:
    return Pipeline(spark, folder, new_root(spark, name))


def _feed_counts(pipe: Pipeline, suffix: str) -> DataFrame:
    out = None
    for feed in schemas.FEED_ORDER:
        part = pipe.wh.read("raw", f"{feed}_{suffix}").agg(F.count(F.lit(1)).alias("rows"))
        part = part.select(F.lit(feed).alias("feed"), "rows")
        out = part if out is None else out.unionByName(part)
    return out


def ingest_master_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Land the five master feeds unchanged; report rows landed per feed."""
    pipe = _pipeline(spark, folder, "ingest_master")
    pipe.land_masters()
    return _feed_counts(pipe, "master")


def ingest_delimited_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Land the five master feeds from delimited text (``<feed>_master.csv``)
    bound to their declared schemas; a malformed value fails the load."""
    pipe = Pipeline(spark, folder, new_root(spark, "ingest_delimited"), fmt="csv")
    pipe.land_masters()
    return _feed_counts(pipe, "master")


def ingest_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the five increment feeds into raw storage; report rows held."""
    pipe = _pipeline(spark, folder, "ingest_incremental")
    pipe.land_increments()
    return _feed_counts(pipe, "inc")


def initial_load(spark: SparkSession, folder: str) -> DataFrame:
    return _pipeline(spark, folder, "initial_load").initial_load()


def gold_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the clean orders, scans and stock list, then count them back."""
    pipe = _pipeline(spark, folder, "gold_snapshot")
    pipe.land_masters()
    pipe.first_clean(["orders", "events", "inventory"])
    pipe.publish()
    return pipe.table_counts(list(("fact_orders", "fact_events", "dim_inventory")))


def change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Pending rows of the raw orders change stream, peeked without consuming."""
    pipe = _pipeline(spark, folder, "change_feed")
    pipe.land_master("orders")
    pipe.land_increment("orders")
    return pipe.pending_changes("orders", "merge_orders")


# Feeds each merge needs merged before it, in refresh order.
_MERGE_INPUTS = {
    "customers": ["customers"],
    "employees": ["employees"],
    "inventory": ["inventory"],
    "orders": ["customers", "orders"],
    "events": ["customers", "employees", "orders", "events"],
}


def _refreshed(spark: SparkSession, folder: str, name: str, upto: str) -> Pipeline:
    """Clean tables of the first load, then the merges ``upto`` depends on, in
    refresh order, each fed by its landed change stream."""
    pipe = _pipeline(spark, folder, name)
    feeds = _MERGE_INPUTS[upto]
    pipe.land_masters(feeds)
    pipe.first_clean(feeds)
    pipe.land_increments(feeds)
    for feed in feeds:
        getattr(pipe, f"merge_{feed}")()
    return pipe


def merge_customers(spark: SparkSession, folder: str) -> DataFrame:
    return _refreshed(spark, folder, "merge_customers", "customers").clean("customers")


def merge_employees(spark: SparkSession, folder: str) -> DataFrame:
    return _refreshed(spark, folder, "merge_employees", "employees").clean("employees")


def merge_inventory(spark: SparkSession, folder: str) -> DataFrame:
    return _refreshed(spark, folder, "merge_inventory", "inventory").clean("inventory")


def merge_orders(spark: SparkSession, folder: str) -> DataFrame:
    return _refreshed(spark, folder, "merge_orders", "orders").clean("orders")


def merge_events(spark: SparkSession, folder: str) -> DataFrame:
    """Clean scans after the merge; changes that contradict each other are quarantined."""
    return _refreshed(spark, folder, "merge_events", "events").clean("events")


def merge_rejected_events(spark: SparkSession, folder: str) -> DataFrame:
    """Increment scans the events merge rejected, as appended to quarantine."""
    pipe = _refreshed(spark, folder, "merge_rejected_events", "events")
    return pipe.quarantined("events", "merge").where(F.col("reason") != "conflicting_change")


def bronze_to_silver(spark: SparkSession, folder: str) -> DataFrame:
    pipe = _pipeline(spark, folder, "bronze_to_silver")
    pipe.initial_load()
    return pipe.bronze_to_silver()


def incremental_refresh(spark: SparkSession, folder: str) -> DataFrame:
    pipe = _pipeline(spark, folder, "incremental_refresh")
    pipe.initial_load()
    return pipe.refresh()


# Reference SQL (DuckDB) of the jobs above.

_FEEDS = ["orders", "customers", "employees", "inventory", "events"]

INGEST_MASTER_FEEDS_SQL = " UNION ALL ".join(
    f"SELECT '{f}' AS feed, count(*) AS rows FROM {f}_master" for f in _FEEDS
)
INGEST_INCREMENTAL_SQL = " UNION ALL ".join(
    f"SELECT '{f}' AS feed, count(*) AS rows FROM {f}_inc" for f in _FEEDS
)
CHANGE_FEED_SQL = "SELECT * FROM orders_inc"

GOLD_SNAPSHOT_SQL = first_load_sql(
    "SELECT 'fact_orders' AS table_name, count(*) AS rows FROM clean_orders UNION ALL "
    "SELECT 'fact_events', count(*) FROM clean_events UNION ALL "
    "SELECT 'dim_inventory', count(*) FROM clean_inventory"
)

_QUARANTINED = "(" + " + ".join(
    f"(SELECT count(*) FROM ({q}) q{i})"
    for i, q in enumerate(
        [
            quality.QUARANTINE_ORDERS_SQL,
            quality.QUARANTINE_CUSTOMERS_SQL,
            quality.QUARANTINE_EMPLOYEES_SQL,
            quality.QUARANTINE_INVENTORY_SQL,
            quality.QUARANTINE_EVENTS_SQL,
        ]
    )
) + ")"

INITIAL_LOAD_SQL = first_load_sql(
    "SELECT table_name, CAST(rows AS BIGINT) AS rows FROM ("
    + " UNION ALL ".join(
        [f"SELECT '{f}_raw' AS table_name, count(*) AS rows FROM {f}_master" for f in _FEEDS]
        + [f"SELECT '{f}_clean', count(*) FROM clean_{f}" for f in _FEEDS]
        + [
            "SELECT 'fact_orders', count(*) FROM clean_orders",
            "SELECT 'fact_events', count(*) FROM clean_events",
            "SELECT 'dim_inventory', count(*) FROM clean_inventory",
            "SELECT 'dim_customers', count(*) FROM clean_customers",
            "SELECT 'dim_employees', count(*) FROM clean_employees",
            "SELECT 'anomalies', count(*) FROM anomalies_all",
            f"SELECT 'quarantine', {_QUARANTINED}",
            "SELECT 'order_lifecycle', count(*) FROM order_lifecycle",
        ]
    )
    + ") c",
    findings=True,
)

MERGE_CUSTOMERS_SQL = refreshed_sql("SELECT * FROM merged_customers")
MERGE_EMPLOYEES_SQL = refreshed_sql("SELECT * FROM merged_employees")
MERGE_INVENTORY_SQL = refreshed_sql("SELECT * FROM merged_inventory")
MERGE_ORDERS_SQL = refreshed_sql("SELECT * FROM merged_orders")
MERGE_EVENTS_SQL = refreshed_sql("SELECT * FROM merged_events")

_REJECTED_EVENTS = """
SELECT *, CASE
    WHEN event_type IS NULL OR event_type NOT IN ('pick', 'pack', 'qc', 'ship')
      THEN 'event_type_invalid'
    WHEN order_id IS NULL OR order_id NOT IN
         (SELECT order_id FROM merged_orders WHERE order_id IS NOT NULL) THEN 'order_unknown'
    WHEN employee_id IS NULL OR employee_id NOT IN
         (SELECT employee_id FROM merged_employees) THEN 'employee_unknown'
  END AS reason
FROM (SELECT DISTINCT * FROM events_inc) d WHERE reason IS NOT NULL
"""

MERGE_REJECTED_EVENTS_SQL = refreshed_sql(_REJECTED_EVENTS)

BRONZE_TO_SILVER_SQL = refreshed_sql(
    "SELECT 'orders_clean' AS table_name, count(*) AS rows FROM merged_orders UNION ALL "
    "SELECT 'events_clean', count(*) FROM merged_events",
    order_parents="clean_customers",
    event_parents="clean_employees",
)

_MERGE_REJECTS = "(" + " + ".join(
    [
        "(SELECT count(*) FROM (SELECT DISTINCT * FROM customers_inc) d WHERE customer_id IS NULL)",
        "(SELECT count(*) FROM (SELECT DISTINCT * FROM employees_inc) d WHERE employee_id IS NULL "
        "OR shift_start IS NULL OR shift_end IS NULL OR shift_start > shift_end)",
        "(SELECT count(*) FROM (SELECT DISTINCT * FROM inventory_inc) d WHERE reserved_qty IS NULL "
        "OR on_hand_qty IS NULL OR reserved_qty > on_hand_qty)",
        "(SELECT count(*) FROM (SELECT DISTINCT * FROM orders_inc) d WHERE customer_id IS NULL "
        "OR customer_id NOT IN (SELECT customer_id FROM merged_customers) OR order_value IS NULL "
        "OR order_value < 0 OR item_count IS NULL OR item_count < 1)",
        f"(SELECT count(*) FROM ({_REJECTED_EVENTS}) r)",
        "(SELECT count(*) FROM accepted_orders WHERE order_id IN (SELECT order_id FROM clean_orders) "
        "AND order_id NOT IN (SELECT order_id FROM order_updates))",
        "(SELECT count(*) FROM accepted_events WHERE event_id IN (SELECT event_id FROM clean_events) "
        "AND event_id NOT IN (SELECT event_id FROM event_updates))",
    ]
) + ")"

INCREMENTAL_REFRESH_SQL = refreshed_sql(
    "SELECT table_name, CAST(rows AS BIGINT) AS rows FROM ("
    + " UNION ALL ".join(
        [
            f"SELECT '{f}_raw' AS table_name, (SELECT count(*) FROM {f}_master) + "
            f"(SELECT count(*) FROM {f}_inc) AS rows"
            for f in _FEEDS
        ]
        + [f"SELECT '{f}_clean', count(*) FROM merged_{f}" for f in _FEEDS]
        + [
            "SELECT 'fact_orders', count(*) FROM merged_orders",
            "SELECT 'fact_events', count(*) FROM merged_events",
            "SELECT 'dim_inventory', count(*) FROM merged_inventory",
            "SELECT 'dim_customers', count(*) FROM scd2_customers",
            "SELECT 'dim_employees', count(*) FROM scd2_employees",
            "SELECT 'anomalies', count(*) FROM anomalies_all",
            f"SELECT 'quarantine', {_QUARANTINED} + {_MERGE_REJECTS}",
            "SELECT 'order_lifecycle', count(*) FROM order_lifecycle",
        ]
    )
    + ") c",
    findings=True,
    dimensions=True,
)
