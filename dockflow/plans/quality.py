"""Data-quality jobs over the master feeds: de-duplication, validation,
quarantine and integrity reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow import schemas
from dockflow.operators import cleansing, reports
from dockflow.plans.loads import FirstLoad, first_load_sql
from dockflow.plans.pipeline import Pipeline
from dockflow.sources.feeds import feed_path, read_feed, read_feeds
from dockflow.sources.warehouse import new_root


def dedup_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Exact copies removed from the raw customer feed; nothing else checked."""
    return cleansing.dedup(read_feed(spark, feed_path(folder, "customers_master"), "customers"))


def append_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The raw order feed appended to itself: every row twice as often."""
    raw = read_feed(spark, feed_path(folder, "orders_master"), "orders")
    return raw.unionByName(raw)


def clean_orders(spark: SparkSession, folder: str) -> DataFrame:
    return FirstLoad(spark, folder).orders


def clean_customers(spark: SparkSession, folder: str) -> DataFrame:
    return FirstLoad(spark, folder).customers


def clean_employees(spark: SparkSession, folder: str) -> DataFrame:
    return FirstLoad(spark, folder).employees


def clean_inventory(spark: SparkSession, folder: str) -> DataFrame:
    return FirstLoad(spark, folder).inventory


def clean_events(spark: SparkSession, folder: str) -> DataFrame:
    return FirstLoad(spark, folder).events


# Parent feeds each feed's rules check against.
_PARENTS = {"orders": ["customers"], "events": ["orders", "employees"]}


def _quarantine(spark: SparkSession, folder: str, feed: str) -> DataFrame:
    """Land a master feed (and its parents), write its rejected rows to
    quarantine with the first failed rule, and read them back."""
    pipe = Pipeline(spark, folder, new_root(spark, f"quarantine_{feed}"))
    for name in [feed, *_PARENTS.get(feed, [])]:
        pipe.land_master(name)
    if feed == "orders":
        rules = cleansing.order_rules(pipe.raw_master("customers"))
    elif feed == "events":
        rules = cleansing.event_rules(pipe.raw_master("orders"), pipe.raw_master("employees"))
    else:
        rules = {
            "customers": cleansing.customer_rules,
            "employees": cleansing.employee_rules,
            "inventory": cleansing.inventory_rules,
        }[feed]()
    pipe.quarantine(cleansing.rejected(pipe.raw_master(feed), rules), feed, "initial", 0)
    return pipe.quarantined(feed, "initial", 0)


def quarantine_orders(spark: SparkSession, folder: str) -> DataFrame:
    return _quarantine(spark, folder, "orders")


def quarantine_customers(spark: SparkSession, folder: str) -> DataFrame:
    return _quarantine(spark, folder, "customers")


def quarantine_employees(spark: SparkSession, folder: str) -> DataFrame:
    return _quarantine(spark, folder, "employees")


def quarantine_inventory(spark: SparkSession, folder: str) -> DataFrame:
    return _quarantine(spark, folder, "inventory")


def quarantine_events(spark: SparkSession, folder: str) -> DataFrame:
    return _quarantine(spark, folder, "events")


def validation_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per master feed: copies, accepted rows and rejected rows per reason."""
    load = FirstLoad(spark, folder)
    out = None
    for feed in schemas.FEED_ORDER:
        raw = load.raw.get(feed)
        part = reports.validation_summary(feed, raw, cleansing.classify(raw, load.rules(feed)))
        out = part if out is None else out.unionByName(part)
    return out


def duplicate_key_report(spark: SparkSession, folder: str) -> DataFrame:
    """Keys held by two or more raw rows, per master feed."""
    raw = read_feeds(spark, folder, "master")
    out = None
    for feed in schemas.FEED_ORDER:
        part = reports.duplicate_keys(feed, raw.get(feed), schemas.key_of(feed))
        out = part if out is None else out.unionByName(part)
    return out


def referential_integrity_report(spark: SparkSession, folder: str) -> DataFrame:
    """References in the master feeds that point at no parent row."""
    raw = read_feeds(spark, folder, "master")
    return (
        reports.orphan_references(
            "orders.customer_id", raw.orders, "customer_id", raw.customers, "customer_id"
        )
        .unionByName(
            reports.orphan_references(
                "events.order_id", raw.events, "order_id", raw.orders, "order_id"
            )
        )
        .unionByName(
            reports.orphan_references(
                "events.employee_id", raw.events, "employee_id", raw.employees, "employee_id"
            )
        )
    )


def late_event_report(spark: SparkSession, folder: str) -> DataFrame:
    """Increment scans timed before the newest master scan, with hours late."""
    master = read_feed(spark, feed_path(folder, "events_master"), "events")
    inc = read_feed(spark, feed_path(folder, "events_inc"), "events")
    return reports.late_events(master, inc)


# Reference SQL (DuckDB) of the jobs above.

DEDUP_ROWS_SQL = "SELECT DISTINCT * FROM customers_master"

APPEND_ROWS_SQL = "SELECT * FROM orders_master UNION ALL SELECT * FROM orders_master"

CLEAN_ORDERS_SQL = first_load_sql("SELECT * FROM clean_orders")
CLEAN_CUSTOMERS_SQL = first_load_sql("SELECT * FROM clean_customers")
CLEAN_EMPLOYEES_SQL = first_load_sql("SELECT * FROM clean_employees")
CLEAN_INVENTORY_SQL = first_load_sql("SELECT * FROM clean_inventory")
CLEAN_EVENTS_SQL = first_load_sql("SELECT * FROM clean_events")

QUARANTINE_ORDERS_SQL = """
SELECT *, CASE
    WHEN order_id IS NULL THEN 'order_id_null'
    WHEN customer_id IS NULL OR customer_id NOT IN
         (SELECT customer_id FROM customers_master WHERE customer_id IS NOT NULL)
      THEN 'customer_unknown'
    WHEN order_value IS NULL OR order_value < 0 THEN 'order_value_invalid'
    WHEN item_count IS NULL OR item_count < 1 THEN 'item_count_invalid'
    WHEN order_date IS NULL OR promised_ship_date IS NULL OR order_date > promised_ship_date
      THEN 'promise_date_invalid'
  END AS reason
FROM (SELECT DISTINCT * FROM orders_master) d
WHERE reason IS NOT NULL
"""

QUARANTINE_CUSTOMERS_SQL = """
SELECT *, 'customer_id_null' AS reason
FROM (SELECT DISTINCT * FROM customers_master) d WHERE customer_id IS NULL
"""

QUARANTINE_EMPLOYEES_SQL = """
SELECT *, CASE
    WHEN employee_id IS NULL THEN 'employee_id_null'
    WHEN shift_start IS NULL OR shift_end IS NULL OR shift_start > shift_end THEN 'shift_invalid'
  END AS reason
FROM (SELECT DISTINCT * FROM employees_master) d
WHERE reason IS NOT NULL
"""

QUARANTINE_INVENTORY_SQL = """
SELECT *, 'reserved_exceeds_on_hand' AS reason
FROM (SELECT DISTINCT * FROM inventory_master) d
WHERE reserved_qty IS NULL OR on_hand_qty IS NULL OR reserved_qty > on_hand_qty
"""

QUARANTINE_EVENTS_SQL = """
SELECT *, CASE
    WHEN event_type IS NULL OR event_type NOT IN ('pick', 'pack', 'qc', 'ship')
      THEN 'event_type_invalid'
    WHEN event_time IS NULL THEN 'event_time_null'
    WHEN order_id IS NULL OR order_id NOT IN
         (SELECT order_id FROM orders_master WHERE order_id IS NOT NULL) THEN 'order_unknown'
    WHEN employee_id IS NULL OR employee_id NOT IN
         (SELECT employee_id FROM employees_master WHERE employee_id IS NOT NULL)
      THEN 'employee_unknown'
  END AS reason
FROM (SELECT DISTINCT * FROM events_master) d
WHERE reason IS NOT NULL
"""


def _summary_sql(feed: str, quarantine_sql: str) -> str:
    return f"""
SELECT '{feed}' AS feed, 'accepted' AS outcome, (SELECT count(*) FROM clean_{feed}) AS rows
UNION ALL
SELECT '{feed}', reason, count(*) FROM ({quarantine_sql}) q GROUP BY reason
UNION ALL
SELECT '{feed}', 'copy',
       (SELECT count(*) FROM {feed}_master) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {feed}_master) d)
"""


VALIDATION_SUMMARY_SQL = first_load_sql(
    "SELECT feed, outcome, CAST(rows AS BIGINT) AS rows FROM ("
    + " UNION ALL ".join(
        _summary_sql(f, q)
        for f, q in [
            ("orders", QUARANTINE_ORDERS_SQL),
            ("customers", QUARANTINE_CUSTOMERS_SQL),
            ("employees", QUARANTINE_EMPLOYEES_SQL),
            ("inventory", QUARANTINE_INVENTORY_SQL),
            ("events", QUARANTINE_EVENTS_SQL),
        ]
    )
    + ") s WHERE rows > 0"
)

DUPLICATE_KEY_REPORT_SQL = " UNION ALL ".join(
    f"""
SELECT '{feed}' AS feed, {key} AS key_value, CAST(count(*) AS BIGINT) AS rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM {feed}_master d
              WHERE d.{key} = m.{key}) v) AS BIGINT) AS versions
FROM {feed}_master m WHERE {key} IS NOT NULL GROUP BY {key} HAVING count(*) >= 2
"""
    for feed, key in [
        ("orders", "order_id"),
        ("customers", "customer_id"),
        ("employees", "employee_id"),
        ("inventory", "inventory_id"),
        ("events", "event_id"),
    ]
)

REFERENTIAL_INTEGRITY_REPORT_SQL = " UNION ALL ".join(
    f"""
SELECT '{name}' AS relation,
       CAST(count(*) AS BIGINT) AS child_rows,
       CAST(count(*) FILTER (WHERE c.{col} IS NULL) AS BIGINT) AS null_refs,
       CAST(count(*) FILTER (WHERE c.{col} IS NOT NULL AND c.{col} NOT IN
            (SELECT {pcol} FROM {parent} WHERE {pcol} IS NOT NULL)) AS BIGINT) AS orphan_refs,
       CAST(count(DISTINCT c.{col}) FILTER (WHERE c.{col} IS NOT NULL AND c.{col} NOT IN
            (SELECT {pcol} FROM {parent} WHERE {pcol} IS NOT NULL)) AS BIGINT) AS distinct_orphans
FROM {child} c
"""
    for name, child, col, parent, pcol in [
        ("orders.customer_id", "orders_master", "customer_id", "customers_master", "customer_id"),
        ("events.order_id", "events_master", "order_id", "orders_master", "order_id"),
        ("events.employee_id", "events_master", "employee_id", "employees_master", "employee_id"),
    ]
)

LATE_EVENT_REPORT_SQL = """
SELECT d.*, epoch_us((SELECT max(event_time) FROM events_master) - d.event_time) / 3600000000.0
       AS hours_late
FROM (SELECT DISTINCT * FROM events_inc) d
WHERE d.event_time < (SELECT max(event_time) FROM events_master)
"""


def quarantine_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every rejected distinct master row of the five feeds in one table:
    (feed, reason, record), the record being the row as JSON."""
    load = FirstLoad(spark, folder)
    out = None
    for feed in schemas.FEED_ORDER:
        rejected = load.quarantine(feed)
        data_cols = [c for c in rejected.columns if c != "reason"]
        part = rejected.select(
            F.lit(feed).alias("feed"),
            "reason",
            F.to_json(F.struct(*data_cols), {"ignoreNullFields": "false"}).alias("record"),
        )
        out = part if out is None else out.unionByName(part)
    return out
