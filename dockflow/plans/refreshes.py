"""Jobs over a warehouse that has been refreshed twice: version history,
changes of findings, KPIs after every load, sales by the customer of the
time, and scans replayed from quarantine."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.operators import kpis
from dockflow.operators.scd2 import with_version_then
from dockflow.plans.loads import FIRST_RUN_DATE, REFRESH_RUN_DATE, second_refresh_sql
from dockflow.plans.operations import KPI_CARDS_REFRESHED_SQL, KPI_CARDS_SQL
from dockflow.plans.pipeline import Pipeline, released
from dockflow.sources.releases import Release
from dockflow.sources.warehouse import new_root

SECOND_REFRESH_DATE = dt.date(2024, 7, 21)


def refreshed_twice(spark: SparkSession, folder: str, name: str) -> Pipeline:
    pipe = Pipeline(spark, folder, new_root(spark, name))
    pipe.initial_load()
    pipe.refresh()
    pipe.refresh(SECOND_REFRESH_DATE, "inc2")
    return pipe


def refresh_twice(spark: SparkSession, folder: str) -> DataFrame:
    """Version history of both dimensions after two successive refreshes."""
    return version_history(refreshed_twice(spark, folder, "refresh_twice"))


def version_history(pipe: Pipeline) -> DataFrame:
    """All versions of both dimensions in one table."""
    none = F.lit(None).cast("string")
    validity = ["effective_date", "end_date", "is_active"]
    customers = pipe.dimension("dim_customers").select(
        F.lit("dim_customers").alias("dimension"),
        F.col("customer_sk").alias("sk"),
        F.col("customer_id").alias("id"),
        "city",
        "segment",
        none.alias("role"),
        *validity,
    )
    employees = pipe.dimension("dim_employees").select(
        F.lit("dim_employees").alias("dimension"),
        F.col("employee_sk").alias("sk"),
        F.col("employee_id").alias("id"),
        none.alias("city"),
        none.alias("segment"),
        "role",
        *validity,
    )
    return customers.unionByName(employees)


def finding_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Which findings each of two refreshes opened, left open or resolved."""
    return both_finding_changes(refreshed_twice(spark, folder, "finding_changes"))


def both_finding_changes(pipe: Pipeline) -> DataFrame:
    first = pipe.finding_changes(FIRST_RUN_DATE, REFRESH_RUN_DATE)
    return first.unionByName(pipe.finding_changes(REFRESH_RUN_DATE, SECOND_REFRESH_DATE))


def stored_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """The five KPIs of the published tables after the first load and two refreshes."""
    pipe = Pipeline(spark, folder, new_root(spark, "stored_kpis"))
    pipe.initial_load()
    after_load = pipe.store_kpis(FIRST_RUN_DATE)
    pipe.refresh()
    after_first = pipe.store_kpis(REFRESH_RUN_DATE)
    pipe.refresh(SECOND_REFRESH_DATE, "inc2")
    return after_load.unionByName(after_first).unionByName(pipe.store_kpis(SECOND_REFRESH_DATE))


def order_customer_history(spark: SparkSession, folder: str) -> DataFrame:
    """Published orders with the city and segment their customer had on the order day."""
    return orders_by_version(refreshed_twice(spark, folder, "order_customer_history"))


def orders_by_version(pipe: Pipeline) -> DataFrame:
    orders = pipe.published("fact_orders").select(
        "order_id", "customer_id", "order_date", "order_value"
    )
    return with_version_then(
        orders,
        pipe.dimension("dim_customers"),
        "customer_id",
        "order_date",
        ["city", "segment", "effective_date"],
    )


def reprocess_quarantined_events(spark: SparkSession, folder: str) -> DataFrame:
    """Scans replayed because a later increment supplied their order."""
    pipe = refreshed_twice(spark, folder, "reprocess_quarantined_events")
    return pipe.replay_events(SECOND_REFRESH_DATE)


def read_during_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """The overview cards as readers see them before a refresh, while it stands still
    half done, and after its restart."""
    root = new_root(spark, "read_during_refresh")
    pipe = Pipeline(spark, folder, root)
    pipe.initial_load()
    before = release_cards(pipe.release(), "before")
    pipe.merge_increments()  # orders and scans are written, findings are not
    restarted = Pipeline(spark, folder, root)
    stopped = release_cards(restarted.release(), "stopped")
    restarted.refresh()
    after = release_cards(restarted.release(), "after")
    # All three are computed now, the first two from tables that are no longer the newest.
    return before.unionByName(stopped).unionByName(after)


def release_cards(release: Release, moment: str) -> DataFrame:
    tables = [released(release, t) for t in ("order_lifecycle", "fact_orders", "dim_inventory", "anomalies")]
    return kpis.kpi_cards(*tables).select(F.lit(moment).alias("moment"), "*")


# Reference SQL (DuckDB) of the jobs above.

REFRESH_TWICE_SQL = second_refresh_sql("""
SELECT 'dim_customers' AS dimension, customer_sk AS sk, customer_id AS id, city, segment,
       CAST(NULL AS VARCHAR) AS role, effective_date, end_date, is_active
FROM scd2_twice_customers
UNION ALL
SELECT 'dim_employees', employee_sk, employee_id, NULL, NULL, role, effective_date, end_date,
       is_active
FROM scd2_twice_employees
""")

FINDING_CHANGES_SQL = second_refresh_sql("""
SELECT run_date, issue_type, id, CAST(sum(b) AS BIGINT) AS before, CAST(sum(a) AS BIGINT) AS after,
       CASE WHEN sum(b) = 0 THEN 'new' WHEN sum(a) = 0 THEN 'resolved' ELSE 'open' END AS change
FROM (
  SELECT DATE '2024-07-11' AS run_date, issue_type, id, 1 AS b, 0 AS a FROM findings_0
  UNION ALL SELECT DATE '2024-07-11', issue_type, id, 0, 1 FROM findings_1
  UNION ALL SELECT DATE '2024-07-21', issue_type, id, 1, 0 FROM findings_1
  UNION ALL SELECT DATE '2024-07-21', issue_type, id, 0, 1 FROM findings_2
) f GROUP BY run_date, issue_type, id
""")

READ_DURING_REFRESH_SQL = f"""
SELECT 'before' AS moment, * FROM ({KPI_CARDS_SQL}) a
UNION ALL SELECT 'stopped', * FROM ({KPI_CARDS_SQL}) b
UNION ALL SELECT 'after', * FROM ({KPI_CARDS_REFRESHED_SQL}) c
"""

ORDER_CUSTOMER_HISTORY_SQL = second_refresh_sql("""
SELECT o.order_id, o.customer_id, o.order_date, o.order_value, v.city, v.segment, v.effective_date
FROM twice_orders o LEFT JOIN (
  SELECT *, min(effective_date) OVER (PARTITION BY customer_id) AS first FROM scd2_twice_customers
) v ON v.customer_id = o.customer_id AND CASE
  WHEN o.order_date IS NULL OR o.order_date < v.first THEN v.effective_date = v.first
  ELSE v.effective_date <= o.order_date AND (v.end_date IS NULL OR v.end_date > o.order_date) END
""")

REPROCESS_QUARANTINED_EVENTS_SQL = second_refresh_sql("""
SELECT * FROM (
  SELECT * FROM events_master WHERE event_time IS NOT NULL AND (order_id IS NULL OR order_id NOT IN
    (SELECT order_id FROM orders_master WHERE order_id IS NOT NULL))
  UNION SELECT * FROM events_inc WHERE order_id IS NULL OR order_id NOT IN
    (SELECT order_id FROM merged_orders WHERE order_id IS NOT NULL)
) q
WHERE event_type IN ('pick', 'pack', 'qc', 'ship')
  AND order_id IN (SELECT order_id FROM twice_orders)
  AND employee_id IN (SELECT employee_id FROM twice_employees)
  AND (event_id IS NULL OR event_id NOT IN
    (SELECT event_id FROM twice_events WHERE event_id IS NOT NULL))
""")
