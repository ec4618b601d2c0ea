"""The first load and the refreshed state, composed lazily as DataFrames.

``FirstLoad`` derives every clean, published and derived table of the
first full load from the five master feeds. ``RefreshedLoad`` applies the
five increments on top of it in the order the refresh uses: customers,
employees and stock, then orders, then scans. Both are plain plans; the
jobs in ``dockflow.plans.pipeline`` run the same operators against
stored tables and change streams.
"""

from __future__ import annotations

import datetime as dt
import re
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from dockflow.operators import anomalies, cleansing, scd2, upserts
from dockflow.operators.lifecycle import order_lifecycle
from dockflow.sources.feeds import FeedSet, read_feeds
from dockflow.sources.warehouse import ensure_checkpoint_dir

FIRST_RUN_DATE = dt.date(2024, 7, 1)
REFRESH_RUN_DATE = dt.date(2024, 7, 11)


def midnight(day: dt.date) -> dt.datetime:
    return dt.datetime(day.year, day.month, day.day)


class FirstLoad:
    """Clean, published and derived tables of the first load.

    With ``materialize=True`` the clean tables and the lifecycle are
    checkpointed into the shared folder when first used, so a job that
    derives several results from them (the overview cards, the findings)
    cleans each feed once instead of once per result.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        run_date: dt.date = FIRST_RUN_DATE,
        materialize: bool = False,
    ):
        self.spark = spark
        self.folder = folder
        self.run_date = run_date
        self.detected_at = midnight(run_date)
        self.materialize = materialize
        if materialize:
            ensure_checkpoint_dir(spark)

    def _keep(self, df: DataFrame) -> DataFrame:
        return df.checkpoint() if self.materialize else df

    @cached_property
    def raw(self) -> FeedSet:
        return read_feeds(self.spark, self.folder, "master")

    # Clean tables.

    @cached_property
    def orders(self) -> DataFrame:
        return self._keep(cleansing.clean_orders(self.raw.orders, self.raw.customers))

    @cached_property
    def customers(self) -> DataFrame:
        return self._keep(cleansing.clean_customers(self.raw.customers))

    @cached_property
    def employees(self) -> DataFrame:
        return self._keep(cleansing.clean_employees(self.raw.employees))

    @cached_property
    def inventory(self) -> DataFrame:
        return self._keep(cleansing.clean_inventory(self.raw.inventory))

    @cached_property
    def events(self) -> DataFrame:
        return self._keep(cleansing.clean_events(self.raw.events, self.raw.orders, self.raw.employees))

    def clean(self, feed: str) -> DataFrame:
        return getattr(self, feed)

    # Rejected rows.

    def rules(self, feed: str) -> list[cleansing.Rule]:
        return {
            "orders": lambda: cleansing.order_rules(self.raw.customers),
            "customers": cleansing.customer_rules,
            "employees": cleansing.employee_rules,
            "inventory": cleansing.inventory_rules,
            "events": lambda: cleansing.event_rules(self.raw.orders, self.raw.employees),
        }[feed]()

    def quarantine(self, feed: str) -> DataFrame:
        return cleansing.rejected(self.raw.get(feed), self.rules(feed))

    # Derived tables.

    @cached_property
    def lifecycle(self) -> DataFrame:
        return self._keep(order_lifecycle(self.orders, self.events))

    @cached_property
    def anomalies(self) -> DataFrame:
        return anomalies.all_anomalies(self.lifecycle, self.events, self.inventory, self.detected_at)

    @cached_property
    def dim_customers(self) -> DataFrame:
        ensure_checkpoint_dir(self.spark)
        return scd2.scd2_initial(self.customers, "customer_id", "customer_sk", self.run_date)

    @cached_property
    def dim_employees(self) -> DataFrame:
        ensure_checkpoint_dir(self.spark)
        return scd2.scd2_initial(self.employees, "employee_id", "employee_sk", self.run_date)


class RefreshedLoad:
    """The first load with the five increments merged, as of the refresh date."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        run_date: dt.date = REFRESH_RUN_DATE,
        first: FirstLoad | None = None,
    ):
        self.spark = spark
        self.folder = folder
        self.run_date = run_date
        self.detected_at = midnight(run_date)
        # The first-load clean tables are merge targets, read once by the
        # conflict check and once by the merge, so they are stored first.
        self.first = first or FirstLoad(spark, folder, materialize=True)

    @cached_property
    def changes(self) -> FeedSet:
        ensure_checkpoint_dir(self.spark)
        return read_feeds(self.spark, self.folder, "inc")

    @cached_property
    def _customers(self) -> tuple[DataFrame, DataFrame]:
        return upserts.merge_customers(self.first.customers, self.changes.customers)

    @cached_property
    def _employees(self) -> tuple[DataFrame, DataFrame]:
        return upserts.merge_employees(self.first.employees, self.changes.employees)

    @cached_property
    def _inventory(self) -> tuple[DataFrame, DataFrame]:
        return upserts.merge_inventory(self.first.inventory, self.changes.inventory)

    @cached_property
    def _orders(self) -> tuple[DataFrame, DataFrame]:
        return upserts.merge_orders(self.first.orders, self.changes.orders, self.customers)

    @cached_property
    def _events(self) -> tuple[DataFrame, DataFrame]:
        return upserts.merge_events(
            self.first.events, self.changes.events, self.orders, self.employees
        )

    # Each merged table is checkpointed into the shared folder once: later
    # merges, the lifecycle and the five rules then start from stored rows
    # instead of re-planning every merge beneath them.

    @cached_property
    def customers(self) -> DataFrame:
        return self._customers[0].checkpoint()

    @cached_property
    def employees(self) -> DataFrame:
        return self._employees[0].checkpoint()

    @cached_property
    def inventory(self) -> DataFrame:
        return self._inventory[0].checkpoint()

    @cached_property
    def orders(self) -> DataFrame:
        return self._orders[0].checkpoint()

    @cached_property
    def events(self) -> DataFrame:
        return self._events[0].checkpoint()

    def rejected(self, feed: str) -> DataFrame:
        return getattr(self, f"_{feed}")[1]

    def materialize(self) -> RefreshedLoad:
        """Store the merged tables now: the three independent parent merges as
        concurrent jobs, then orders, then scans."""
        from concurrent.futures import ThreadPoolExecutor

        with ThreadPoolExecutor(max_workers=3) as pool:
            done = [pool.submit(lambda a=a: getattr(self, a)) for a in ("customers", "employees", "inventory")]
        for f in done:
            f.result()
        self.orders
        self.events
        return self

    @cached_property
    def lifecycle(self) -> DataFrame:
        return order_lifecycle(self.orders, self.events).checkpoint()

    @cached_property
    def anomalies(self) -> DataFrame:
        return anomalies.all_anomalies(self.lifecycle, self.events, self.inventory, self.detected_at)

    @cached_property
    def dim_customers(self) -> DataFrame:
        return scd2.scd2_apply(
            self.first.dim_customers,
            self.customers,
            "customer_id",
            ["city", "segment"],
            "customer_sk",
            self.run_date,
        )

    @cached_property
    def dim_employees(self) -> DataFrame:
        return scd2.scd2_apply(
            self.first.dim_employees,
            self.employees,
            "employee_id",
            ["role"],
            "employee_sk",
            self.run_date,
        )


# Reference SQL (DuckDB) of the first-load tables, as common table
# expressions over the master feeds. The job modules compose their
# reference statements from these.

FIRST_LOAD_CTES = """
clean_orders AS (
  SELECT DISTINCT * FROM orders_master
  WHERE order_id IS NOT NULL AND order_value >= 0 AND item_count >= 1
    AND order_date <= promised_ship_date
    AND customer_id IN (SELECT customer_id FROM customers_master WHERE customer_id IS NOT NULL)
),
clean_customers AS (
  SELECT DISTINCT * FROM customers_master WHERE customer_id IS NOT NULL
),
clean_employees AS (
  SELECT DISTINCT * FROM employees_master
  WHERE employee_id IS NOT NULL AND shift_start <= shift_end
),
clean_inventory AS (
  SELECT DISTINCT * FROM inventory_master WHERE reserved_qty <= on_hand_qty
),
clean_events AS (
  SELECT DISTINCT * FROM events_master
  WHERE event_type IN ('pick', 'pack', 'qc', 'ship') AND event_time IS NOT NULL
    AND order_id IN (SELECT order_id FROM orders_master WHERE order_id IS NOT NULL)
    AND employee_id IN (SELECT employee_id FROM employees_master WHERE employee_id IS NOT NULL)
)
"""

LIFECYCLE_CTE = """
order_lifecycle AS (
  SELECT k.order_id, k.customer_id, k.order_date, k.promised_ship_date,
         f.pick_time, f.pack_time, f.qc_time, f.ship_time
  FROM (SELECT DISTINCT order_id, customer_id, order_date, promised_ship_date FROM {orders}) k
  LEFT JOIN (
    SELECT order_id,
           min(CASE WHEN event_type = 'pick' THEN event_time END) AS pick_time,
           min(CASE WHEN event_type = 'pack' THEN event_time END) AS pack_time,
           min(CASE WHEN event_type = 'qc' THEN event_time END) AS qc_time,
           min(CASE WHEN event_type = 'ship' THEN event_time END) AS ship_time
    FROM {events} GROUP BY order_id
  ) f ON k.order_id = f.order_id
)
"""

ANOMALIES_CTE = """
employee_loads AS (
  SELECT employee_id, count(*) AS n FROM {events} GROUP BY employee_id
),
anomalies_all AS (
  SELECT CAST(order_id AS VARCHAR) AS id, 'SLA_BREACH' AS issue_type,
         'Order shipped late' AS description, TIMESTAMP '{at}' AS detected_at
  FROM order_lifecycle WHERE ship_time > CAST(promised_ship_date AS TIMESTAMP)
  UNION ALL
  SELECT CAST(order_id AS VARCHAR), 'MIS_PICK', 'QC Failed', TIMESTAMP '{at}'
  FROM {events} WHERE event_type = 'qc' AND lower(remarks) LIKE '%fail%'
  UNION ALL
  SELECT CAST(employee_id AS VARCHAR), 'PRODUCTIVITY', 'Abnormal event count', TIMESTAMP '{at}'
  FROM employee_loads, (SELECT count(*) AS k, sum(n) AS total FROM employee_loads) t
  WHERE 2 * n * k < total OR n * k > 2 * total
  UNION ALL
  SELECT CAST(inventory_id AS VARCHAR), 'INVENTORY', 'Reserved exceeds stock', TIMESTAMP '{at}'
  FROM {inventory} WHERE reserved_qty > on_hand_qty
  UNION ALL
  SELECT CAST(order_id AS VARCHAR), 'SEQUENCE_ERROR', 'Incorrect event order', TIMESTAMP '{at}'
  FROM (
    SELECT order_id, string_agg(event_type, '->' ORDER BY event_time NULLS LAST,
                                event_id NULLS LAST, event_type NULLS LAST) AS path
    FROM {events} GROUP BY order_id
  ) p WHERE path NOT LIKE 'pick%pack%qc%ship%'
)
"""


def first_load_sql(
    select: str, lifecycle: bool = False, findings: bool = False, extra: list[str] | None = None
) -> str:
    """A reference statement over the first-load tables."""
    ctes = [FIRST_LOAD_CTES, *(extra or [])]
    if lifecycle or findings:
        ctes.append(LIFECYCLE_CTE.format(orders="clean_orders", events="clean_events"))
    if findings:
        ctes.append(
            ANOMALIES_CTE.format(
                events="clean_events", inventory="clean_inventory", at="2024-07-01 00:00:00"
            )
        )
    return "WITH " + ",".join(ctes) + "\n" + select


def percent_sql(part: str, whole: str) -> str:
    """DuckDB form of percent_2dp for a non-negative part."""
    return (
        f"CASE WHEN ({whole}) > 0 THEN "
        f"CAST((20000 * ({part}) + ({whole})) // (2 * ({whole})) AS DOUBLE) / 100 END"
    )


_ENTITY_ORDER = {
    "customers": "customer_id, customer_name NULLS LAST, email NULLS LAST, phone NULLS LAST, "
    "city NULLS LAST, state NULLS LAST, segment NULLS LAST, registration_date NULLS LAST",
    "employees": "employee_id, employee_name NULLS LAST, role NULLS LAST, shift_start NULLS LAST, "
    "shift_end NULLS LAST, hub_id NULLS LAST, join_date NULLS LAST, status NULLS LAST",
}


def first_dimension_cte(feed: str, sk: str) -> str:
    """Reference SQL of the first-load dimension of ``feed`` as ``dim_<feed>``."""
    return f"""
dim_{feed} AS (
  SELECT row_number() OVER (ORDER BY {_ENTITY_ORDER[feed]}) AS {sk}, *,
         DATE '2024-07-01' AS effective_date, CAST(NULL AS DATE) AS end_date, TRUE AS is_active
  FROM clean_{feed}
)
"""


REFRESH_CTES = """
merged_customers AS (
  SELECT DISTINCT * FROM (
    SELECT * FROM clean_customers WHERE customer_id NOT IN
      (SELECT customer_id FROM customers_inc WHERE customer_id IS NOT NULL)
    UNION ALL SELECT * FROM customers_inc WHERE customer_id IS NOT NULL
  ) u
),
accepted_employees AS (
  SELECT DISTINCT * FROM employees_inc
  WHERE employee_id IS NOT NULL AND shift_start <= shift_end
),
merged_employees AS (
  SELECT DISTINCT * FROM (
    SELECT * FROM clean_employees WHERE employee_id NOT IN
      (SELECT employee_id FROM accepted_employees)
    UNION ALL SELECT * FROM accepted_employees
  ) u
),
accepted_inventory AS (
  SELECT DISTINCT * FROM inventory_inc WHERE reserved_qty <= on_hand_qty
),
merged_inventory AS (
  SELECT DISTINCT * FROM (
    SELECT * FROM clean_inventory WHERE inventory_id IS NULL OR inventory_id NOT IN
      (SELECT inventory_id FROM accepted_inventory WHERE inventory_id IS NOT NULL)
    UNION ALL SELECT * FROM accepted_inventory
  ) u
),
accepted_orders AS (
  SELECT DISTINCT * FROM orders_inc
  WHERE customer_id IN (SELECT customer_id FROM {order_parents})
    AND order_value >= 0 AND item_count >= 1
),
order_updates AS (
  SELECT order_id, first(customer_id) AS customer_id, first(order_value) AS order_value, first(status) AS status
  FROM accepted_orders WHERE order_id IS NOT NULL GROUP BY order_id
  HAVING count(DISTINCT row(customer_id, order_value, status)) = 1
),
merged_orders AS (
  SELECT t.order_id,
         CASE WHEN u.order_id IS NOT NULL THEN u.customer_id ELSE t.customer_id END AS customer_id,
         t.order_date, t.promised_ship_date,
         CASE WHEN u.order_id IS NOT NULL THEN u.order_value ELSE t.order_value END AS order_value,
         t.item_count, t.order_channel, t.priority_flag,
         CASE WHEN u.order_id IS NOT NULL THEN u.status ELSE t.status END AS status
  FROM clean_orders t LEFT JOIN order_updates u ON t.order_id = u.order_id
  UNION ALL
  SELECT * FROM accepted_orders WHERE order_id IS NULL OR order_id NOT IN
    (SELECT order_id FROM clean_orders WHERE order_id IS NOT NULL)
),
accepted_events AS (
  SELECT DISTINCT * FROM events_inc
  WHERE event_type IN ('pick', 'pack', 'qc', 'ship')
    AND order_id IN (SELECT order_id FROM merged_orders WHERE order_id IS NOT NULL)
    AND employee_id IN (SELECT employee_id FROM {event_parents})
),
event_updates AS (
  SELECT event_id, first(event_type) AS event_type, first(event_time) AS event_time
  FROM accepted_events WHERE event_id IS NOT NULL GROUP BY event_id
  HAVING count(DISTINCT row(event_type, event_time)) = 1
),
merged_events AS (
  SELECT t.event_id, t.order_id, t.employee_id,
         CASE WHEN u.event_id IS NOT NULL THEN u.event_type ELSE t.event_type END AS event_type,
         CASE WHEN u.event_id IS NOT NULL THEN u.event_time ELSE t.event_time END AS event_time,
         t.remarks
  FROM clean_events t LEFT JOIN event_updates u ON t.event_id = u.event_id
  UNION ALL
  SELECT * FROM accepted_events WHERE event_id IS NULL OR event_id NOT IN
    (SELECT event_id FROM clean_events WHERE event_id IS NOT NULL)
)
"""


def scd2_cte(feed: str, sk: str, tracked: list[str]) -> str:
    """Reference SQL of the refreshed dimension of ``feed`` as ``scd2_<feed>``."""
    differs = " OR ".join(f"coalesce(s.{c}, '') <> coalesce(d.{c}, '')" for c in tracked)
    key = {"customers": "customer_id", "employees": "employee_id"}[feed]
    return f"""
judged_{feed} AS (
  SELECT d.*, d.is_active AND EXISTS (SELECT 1 FROM merged_{feed} s WHERE s.{key} = d.{key} AND ({differs}))
         AS closing
  FROM dim_{feed} d
),
opening_{feed} AS (
  SELECT * FROM merged_{feed} WHERE {key} NOT IN
    (SELECT {key} FROM judged_{feed} WHERE is_active AND NOT closing)
),
scd2_{feed} AS (
  SELECT * EXCLUDE (closing) FROM judged_{feed} WHERE NOT closing
  UNION ALL
  SELECT * EXCLUDE (closing, end_date, is_active), DATE '2024-07-11' AS end_date,
         FALSE AS is_active
  FROM judged_{feed} WHERE closing
  UNION ALL
  SELECT (SELECT coalesce(max({sk}), 0) FROM dim_{feed})
         + row_number() OVER (ORDER BY {_ENTITY_ORDER[feed]}) AS {sk}, *,
         DATE '2024-07-11' AS effective_date, CAST(NULL AS DATE) AS end_date, TRUE AS is_active
  FROM opening_{feed}
)
"""


def refreshed_sql(
    select: str,
    lifecycle: bool = False,
    findings: bool = False,
    dimensions: bool = False,
    order_parents: str = "merged_customers",
    event_parents: str = "merged_employees",
) -> str:
    """A reference statement over the state the refresh leaves."""
    ctes = [FIRST_LOAD_CTES, REFRESH_CTES.format(order_parents=order_parents, event_parents=event_parents)]
    if lifecycle or findings:
        ctes.append(LIFECYCLE_CTE.format(orders="merged_orders", events="merged_events"))
    if findings:
        ctes.append(
            ANOMALIES_CTE.format(
                events="merged_events", inventory="merged_inventory", at="2024-07-11 00:00:00"
            )
        )
    if dimensions:
        ctes += [
            first_dimension_cte("customers", "customer_sk"),
            first_dimension_cte("employees", "employee_sk"),
            scd2_cte("customers", "customer_sk", ["city", "segment"]),
            scd2_cte("employees", "employee_sk", ["role"]),
        ]
    return "WITH " + ",".join(ctes) + "\n" + select


def second_refresh_sql(select: str) -> str:
    """A reference statement over the states after the first load (``clean_``,
    ``dim_``), one refresh (``merged_``, ``scd2_``) and two (``twice_``,
    ``scd2_twice_``), with the findings of each as ``findings_0`` to ``findings_2``."""
    refresh = [
        REFRESH_CTES.format(order_parents="merged_customers", event_parents="merged_employees"),
        scd2_cte("customers", "customer_sk", ["city", "segment"]),
        scd2_cte("employees", "employee_sk", ["role"]),
    ]
    later = {
        "clean_": "merged_",
        "merged_": "twice_",
        "dim_": "scd2_",
        "scd2_": "scd2_twice_",
        "accepted_": "accepted_twice_",
        "judged_": "judged_twice_",
        "opening_": "opening_twice_",
        "order_updates": "order_updates_twice",
        "event_updates": "event_updates_twice",
    }
    again = [re.sub(r"\b(" + "|".join(later) + ")", lambda m: later[m[1]], cte) for cte in refresh]
    again = [re.sub(r"_inc\b", "_inc2", c).replace("2024-07-11", "2024-07-21") for c in again]
    findings = []
    for n, state in enumerate(["clean", "merged", "twice"]):
        for cte in (LIFECYCLE_CTE, ANOMALIES_CTE):
            cte = cte.format(
                orders=f"{state}_orders",
                events=f"{state}_events",
                inventory=f"{state}_inventory",
                at="2024-07-01",
            )
            for name in ("order_lifecycle", "employee_loads"):
                cte = cte.replace(name, f"{name}_{n}")
            findings.append(cte.replace("anomalies_all", f"findings_{n}"))
    first = [
        FIRST_LOAD_CTES,
        first_dimension_cte("customers", "customer_sk"),
        first_dimension_cte("employees", "employee_sk"),
    ]
    return "WITH " + ",".join([*first, *refresh, *again, *findings]) + "\n" + select
