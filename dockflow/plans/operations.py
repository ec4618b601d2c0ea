"""Operational jobs: the order lifecycle, anomaly rules, KPIs and dashboard
datasets, over the first load (or the refreshed state where noted)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dockflow.operators import (
    anomalies,
    cleansing,
    delays,
    kpis,
    lifecycle,
    reports,
    transfers,
    upserts,
)
from dockflow.plans.loads import FirstLoad, RefreshedLoad, first_load_sql, percent_sql, refreshed_sql
from dockflow.plans.pipeline import Pipeline
from dockflow.sources.feeds import feed_path, read_feed
from dockflow.sources.warehouse import new_root

# Lifecycle.


def order_lifecycle(spark: SparkSession, folder: str) -> DataFrame:
    return FirstLoad(spark, folder).lifecycle


def order_cycle_times(spark: SparkSession, folder: str) -> DataFrame:
    return lifecycle.cycle_times(FirstLoad(spark, folder).lifecycle)


def stage_dwell_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.stage_dwell_summary(lifecycle.cycle_times(FirstLoad(spark, folder).lifecycle))


def approx_cycle_time_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return reports.approx_cycle_time_quantiles(
        lifecycle.cycle_times(FirstLoad(spark, folder).lifecycle)
    )


def stage_path_counts(spark: SparkSession, folder: str) -> DataFrame:
    return lifecycle.path_counts(FirstLoad(spark, folder).events)


def open_order_backlog(spark: SparkSession, folder: str) -> DataFrame:
    load = FirstLoad(spark, folder)
    return lifecycle.open_backlog(load.lifecycle, load.run_date)


def order_funnel(spark: SparkSession, folder: str) -> DataFrame:
    return reports.order_funnel(FirstLoad(spark, folder).lifecycle)


# Anomalies.


def anomaly_sla_breach(spark: SparkSession, folder: str) -> DataFrame:
    load = FirstLoad(spark, folder)
    return anomalies.sla_breaches(load.lifecycle, load.detected_at)


def anomaly_mispick(spark: SparkSession, folder: str) -> DataFrame:
    load = FirstLoad(spark, folder)
    return anomalies.mispicks(load.events, load.detected_at)


def anomaly_productivity(spark: SparkSession, folder: str) -> DataFrame:
    load = FirstLoad(spark, folder)
    return anomalies.workload_outliers(load.events, load.detected_at)


def anomaly_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Over-reserved stock rows of the de-duplicated raw list (cleaning would
    remove every one of them)."""
    load = FirstLoad(spark, folder)
    return anomalies.over_reserved(load.raw.inventory.distinct(), load.detected_at)


def anomaly_sequence(spark: SparkSession, folder: str) -> DataFrame:
    load = FirstLoad(spark, folder)
    return anomalies.sequence_errors(load.events, load.detected_at)


def anomalies_all(spark: SparkSession, folder: str) -> DataFrame:
    """Empty and refill the findings table from the published first-load tables."""
    pipe = Pipeline(spark, folder, new_root(spark, "anomalies_all"))
    pipe.land_masters()
    pipe.first_clean()
    pipe.detect(FirstLoad(spark, folder).run_date)
    pipe.publish(FirstLoad(spark, folder).run_date)
    return pipe.published("anomalies")


def anomaly_detail(spark: SparkSession, folder: str) -> DataFrame:
    return anomalies.anomaly_detail(FirstLoad(spark, folder, materialize=True).anomalies)


def qc_failure_by_employee(spark: SparkSession, folder: str) -> DataFrame:
    return reports.qc_failure_by_employee(FirstLoad(spark, folder).events)


# KPIs.


def kpi_sla(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.sla_score(FirstLoad(spark, folder).lifecycle)


def kpi_throughput(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.throughput(FirstLoad(spark, folder).events)


def kpi_productivity(spark: SparkSession, folder: str) -> DataFrame:
    load = FirstLoad(spark, folder)
    return kpis.productivity(load.events, load.dim_employees)


def kpi_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Inventory health over the de-duplicated raw stock list."""
    return kpis.inventory_score(read_feed(spark, feed_path(folder, "inventory_master"), "inventory").distinct())


def kpi_anomaly_rate(spark: SparkSession, folder: str) -> DataFrame:
    load = FirstLoad(spark, folder, materialize=True)
    return kpis.anomaly_rate(load.anomalies, load.orders)


def kpi_total_orders(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.total_orders(FirstLoad(spark, folder).orders)


def kpi_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.revenue(FirstLoad(spark, folder).orders)


def kpi_inventory_utilization(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.inventory_utilization(FirstLoad(spark, folder).inventory)


def kpi_cards(spark: SparkSession, folder: str) -> DataFrame:
    load = FirstLoad(spark, folder, materialize=True)
    return kpis.kpi_cards(load.lifecycle, load.orders, load.inventory, load.anomalies)


def kpi_cards_refreshed(spark: SparkSession, folder: str) -> DataFrame:
    state = RefreshedLoad(spark, folder).materialize()
    return kpis.kpi_cards(state.lifecycle, state.orders, state.inventory, state.anomalies)


def late_order_causes(spark: SparkSession, folder: str) -> DataFrame:
    """The stage that held up every late order most, against orders shipped on time."""
    return delays.late_causes(FirstLoad(spark, folder, materialize=True).lifecycle)


def stage_queue_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Orders waiting for each stage at the end of every working hour."""
    load = FirstLoad(spark, folder, materialize=True)
    return delays.stage_queues(load.lifecycle, load.events)


def stock_transfer_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Which warehouses send spare units of an article to which others, from current stock."""
    changes = read_feed(spark, feed_path(folder, "inventory_inc"), "inventory")
    stock = cleansing.clean_inventory(read_feed(spark, feed_path(folder, "inventory_master"), "inventory"))
    return transfers.transfer_plan(upserts.merge_inventory(stock, changes)[0])


# Dashboard datasets.


def order_trend(spark: SparkSession, folder: str) -> DataFrame:
    return reports.order_trend(FirstLoad(spark, folder).orders)


def event_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return reports.event_distribution(FirstLoad(spark, folder).events)


def customer_segmentation(spark: SparkSession, folder: str) -> DataFrame:
    load = FirstLoad(spark, folder)
    return reports.customer_segmentation(load.dim_customers, load.orders)


def inventory_insights(spark: SparkSession, folder: str) -> DataFrame:
    return reports.inventory_insights(FirstLoad(spark, folder).inventory)


def inventory_reorder_list(spark: SparkSession, folder: str) -> DataFrame:
    return reports.reorder_list(FirstLoad(spark, folder).inventory)


def hourly_stage_throughput(spark: SparkSession, folder: str) -> DataFrame:
    return reports.hourly_stage_throughput(FirstLoad(spark, folder).events)


def hub_daily_workload(spark: SparkSession, folder: str) -> DataFrame:
    load = FirstLoad(spark, folder)
    return reports.hub_daily_workload(load.events, load.dim_employees)


def customer_order_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.customer_order_summary(FirstLoad(spark, folder).orders)


def sla_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    load = FirstLoad(spark, folder)
    return reports.sla_by_channel(load.orders, load.lifecycle)


def sla_daily_trend(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sla_daily_trend(FirstLoad(spark, folder).lifecycle)


def approx_daily_active_customers(spark: SparkSession, folder: str) -> DataFrame:
    return reports.approx_daily_active_customers(FirstLoad(spark, folder).orders)


# Reference SQL (DuckDB) of the jobs above.

_PATHS = """
SELECT order_id, string_agg(event_type, '->' ORDER BY event_time NULLS LAST,
                            event_id NULLS LAST, event_type NULLS LAST) AS path
FROM clean_events GROUP BY order_id
"""

_ON_TIME = "ship_time IS NOT NULL AND ship_time <= CAST(promised_ship_date AS TIMESTAMP)"

_HOURS = "epoch_us({b} - {a}) / 3600000000.0"

_WAITS = """
SELECT *, ship_time > CAST(promised_ship_date AS TIMESTAMP) AS late,
  epoch_us(pick_time) - epoch_us(CAST(order_date AS TIMESTAMP)) AS w0,
  epoch_us(pack_time) - epoch_us(coalesce(pick_time, CAST(order_date AS TIMESTAMP))) AS w1,
  epoch_us(qc_time) - epoch_us(coalesce(pack_time, pick_time, CAST(order_date AS TIMESTAMP))) AS w2,
  epoch_us(ship_time)
    - epoch_us(coalesce(qc_time, pack_time, pick_time, CAST(order_date AS TIMESTAMP))) AS w3
FROM order_lifecycle WHERE ship_time IS NOT NULL
"""

LATE_ORDER_CAUSES_SQL = first_load_sql(
    f"""
SELECT order_id, customer_id, order_date, promised_ship_date,
  (epoch_us(ship_time) - epoch_us(CAST(promised_ship_date AS TIMESTAMP))) / 3.6e9 AS hours_late,
  CASE WHEN e IS NULL THEN NULL WHEN e = w0 - m0 THEN 'pick' WHEN e = w1 - m1 THEN 'pack'
       WHEN e = w2 - m2 THEN 'qc' ELSE 'ship' END AS cause,
  e / 3.6e9 AS excess_hours
FROM (SELECT *, greatest(w0 - m0, w1 - m1, w2 - m2, w3 - m3) AS e FROM ({_WAITS}) w, (
  SELECT median(w0) AS m0, median(w1) AS m1, median(w2) AS m2, median(w3) AS m3
  FROM ({_WAITS}) t WHERE NOT late) m WHERE late) x
""",
    lifecycle=True,
)

STAGE_QUEUE_BY_HOUR_SQL = first_load_sql(
    """
SELECT h AS hour, stage, (SELECT count(*) FROM order_lifecycle
  WHERE CAST(order_date AS TIMESTAMP) <= h + INTERVAL 1 HOUR AND stage = CASE
    WHEN ship_time < h + INTERVAL 1 HOUR THEN NULL WHEN qc_time < h + INTERVAL 1 HOUR THEN 'ship'
    WHEN pack_time < h + INTERVAL 1 HOUR THEN 'qc' WHEN pick_time < h + INTERVAL 1 HOUR THEN 'pack'
    ELSE 'pick' END) AS waiting
FROM (SELECT DISTINCT date_trunc('hour', event_time) AS h FROM clean_events),
     (SELECT unnest(['pick', 'pack', 'qc', 'ship']) AS stage)
""",
    lifecycle=True,
)

ORDER_LIFECYCLE_SQL = first_load_sql("SELECT * FROM order_lifecycle", lifecycle=True)

ORDER_CYCLE_TIMES_SQL = first_load_sql(
    f"""
SELECT order_id, customer_id, order_date, promised_ship_date,
       {_HOURS.format(a="pick_time", b="pack_time")} AS pick_to_pack,
       {_HOURS.format(a="pack_time", b="qc_time")} AS pack_to_qc,
       {_HOURS.format(a="qc_time", b="ship_time")} AS qc_to_ship,
       {_HOURS.format(a="CAST(order_date AS TIMESTAMP)", b="ship_time")} AS order_to_ship
FROM order_lifecycle
""",
    lifecycle=True,
)

STAGE_PATH_COUNTS_SQL = first_load_sql(
    f"SELECT path, count(*) AS orders FROM ({_PATHS}) p GROUP BY path"
)

OPEN_ORDER_BACKLOG_SQL = first_load_sql(
    """
SELECT order_id, customer_id, order_date, promised_ship_date,
       CASE WHEN qc_time IS NOT NULL THEN 'qc' WHEN pack_time IS NOT NULL THEN 'pack'
            WHEN pick_time IS NOT NULL THEN 'pick' ELSE 'none' END AS last_stage,
       CAST(DATE '2024-07-01' - order_date AS INTEGER) AS days_open,
       promised_ship_date < DATE '2024-07-01' AS overdue
FROM order_lifecycle WHERE ship_time IS NULL
""",
    lifecycle=True,
)

ORDER_FUNNEL_SQL = first_load_sql(
    f"""
SELECT stage, orders, {percent_sql("orders", "total")} AS share FROM (
  SELECT 'ordered' AS stage, count(*) AS orders, count(*) AS total FROM order_lifecycle
  UNION ALL SELECT 'pick', count(pick_time), count(*) FROM order_lifecycle
  UNION ALL SELECT 'pack', count(pack_time), count(*) FROM order_lifecycle
  UNION ALL SELECT 'qc', count(qc_time), count(*) FROM order_lifecycle
  UNION ALL SELECT 'ship', count(ship_time), count(*) FROM order_lifecycle
) f
""",
    lifecycle=True,
)

STAGE_DWELL_SUMMARY_SQL = first_load_sql(
    " UNION ALL ".join(
        f"""
SELECT '{t}' AS transition, count(d) AS orders, avg(d) AS avg_hours,
       min(d) AS min_hours, max(d) AS max_hours
FROM (SELECT {_HOURS.format(a=a, b=b)} AS d FROM order_lifecycle) x
"""
        for t, a, b in [
            ("pick_to_pack", "pick_time", "pack_time"),
            ("pack_to_qc", "pack_time", "qc_time"),
            ("qc_to_ship", "qc_time", "ship_time"),
            ("order_to_ship", "CAST(order_date AS TIMESTAMP)", "ship_time"),
        ]
    ),
    lifecycle=True,
)

ANOMALY_SLA_BREACH_SQL = first_load_sql(
    "SELECT * FROM anomalies_all WHERE issue_type = 'SLA_BREACH'", findings=True
)
ANOMALY_MISPICK_SQL = first_load_sql(
    "SELECT * FROM anomalies_all WHERE issue_type = 'MIS_PICK'", findings=True
)
ANOMALY_PRODUCTIVITY_SQL = first_load_sql(
    "SELECT * FROM anomalies_all WHERE issue_type = 'PRODUCTIVITY'", findings=True
)
ANOMALY_SEQUENCE_SQL = first_load_sql(
    "SELECT * FROM anomalies_all WHERE issue_type = 'SEQUENCE_ERROR'", findings=True
)
ANOMALY_INVENTORY_SQL = """
SELECT CAST(inventory_id AS VARCHAR) AS id, 'INVENTORY' AS issue_type,
       'Reserved exceeds stock' AS description, TIMESTAMP '2024-07-01 00:00:00' AS detected_at
FROM (SELECT DISTINCT * FROM inventory_master) d WHERE reserved_qty > on_hand_qty
"""
ANOMALIES_ALL_SQL = first_load_sql("SELECT * FROM anomalies_all", findings=True)

ANOMALY_DETAIL_SQL = first_load_sql(
    """
SELECT id, issue_type, description, detected_at,
       CASE issue_type WHEN 'SLA_BREACH' THEN 'order' WHEN 'MIS_PICK' THEN 'order'
            WHEN 'SEQUENCE_ERROR' THEN 'order' WHEN 'PRODUCTIVITY' THEN 'employee'
            WHEN 'INVENTORY' THEN 'inventory' END AS entity,
       count(*) AS occurrences
FROM anomalies_all GROUP BY id, issue_type, description, detected_at
""",
    findings=True,
)

QC_FAILURE_BY_EMPLOYEE_SQL = first_load_sql(
    f"""
SELECT employee_id, qc_events, failed, {percent_sql("failed", "qc_events")} AS failure_pct FROM (
  SELECT employee_id, count(*) AS qc_events,
         count(*) FILTER (WHERE lower(remarks) LIKE '%fail%') AS failed
  FROM clean_events WHERE event_type = 'qc' GROUP BY employee_id
) q
"""
)

KPI_SLA_SQL = first_load_sql(
    f"""
SELECT {percent_sql("count(*) FILTER (WHERE " + _ON_TIME + ")", "count(*)")} AS sla_score
FROM order_lifecycle
""",
    lifecycle=True,
)

KPI_THROUGHPUT_SQL = first_load_sql(
    "SELECT date_trunc('hour', event_time) AS hour, count(*) AS events_per_hour "
    "FROM clean_events GROUP BY 1 ORDER BY 1"
)

KPI_PRODUCTIVITY_SQL = first_load_sql(
    """
SELECT c.employee_id, e.role, c.total_events,
       CAST(datediff('hour', date_trunc('hour', e.shift_start), date_trunc('hour', e.shift_end))
            AS BIGINT) AS shift_hours,
       CASE WHEN datediff('hour', date_trunc('hour', e.shift_start), date_trunc('hour', e.shift_end)) > 0
            THEN CAST((200 * c.total_events + datediff('hour', date_trunc('hour', e.shift_start), date_trunc('hour', e.shift_end)))
                 // (2 * datediff('hour', date_trunc('hour', e.shift_start), date_trunc('hour', e.shift_end))) AS DOUBLE) / 100
       END AS productivity_index
FROM (SELECT employee_id, count(*) AS total_events FROM clean_events GROUP BY employee_id) c
JOIN clean_employees e ON c.employee_id = e.employee_id
"""
)

KPI_INVENTORY_SQL = f"""
SELECT {percent_sql("count(*) FILTER (WHERE on_hand_qty >= reserved_qty)", "count(*)")}
       AS inventory_score
FROM (SELECT DISTINCT * FROM inventory_master) d
"""

_RATE = percent_sql(
    "(SELECT count(DISTINCT id) FROM anomalies_all)", "(SELECT count(*) FROM clean_orders)"
)

KPI_ANOMALY_RATE_SQL = first_load_sql(f"SELECT {_RATE} AS anomaly_rate", findings=True)

KPI_TOTAL_ORDERS_SQL = first_load_sql("SELECT count(*) AS total_orders FROM clean_orders")

KPI_REVENUE_SQL = first_load_sql(
    "SELECT CAST(sum(order_value) AS DECIMAL(20,2)) AS revenue FROM clean_orders"
)

KPI_INVENTORY_UTILIZATION_SQL = first_load_sql(
    """
SELECT CASE WHEN h <> 0 THEN sign(r) * sign(h) *
            CAST((200 * abs(100 * r) + abs(h)) // (2 * abs(h)) AS DOUBLE) / 100 END AS utilization
FROM (SELECT sum(reserved_qty) AS r, sum(on_hand_qty) AS h FROM clean_inventory) s
"""
)

KPI_CARDS_SQL = first_load_sql(
    f"""
SELECT (SELECT {percent_sql("count(*) FILTER (WHERE " + _ON_TIME + ")", "count(*)")}
        FROM order_lifecycle) AS sla_score,
       (SELECT count(*) FROM clean_orders) AS total_orders,
       (SELECT CAST(sum(order_value) AS DECIMAL(20,2)) FROM clean_orders) AS revenue,
       (SELECT {percent_sql("count(*) FILTER (WHERE on_hand_qty >= reserved_qty)", "count(*)")}
        FROM clean_inventory) AS inventory_score,
       {_RATE} AS anomaly_rate
""",
    findings=True,
)

ORDER_TREND_SQL = first_load_sql(
    "SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, count(*) AS orders, "
    "CAST(sum(order_value) AS DECIMAL(20,2)) AS revenue FROM clean_orders GROUP BY 1"
)

EVENT_DISTRIBUTION_SQL = first_load_sql(
    f"""
SELECT event_type, events, {percent_sql("events", "total")} AS share FROM (
  SELECT event_type, count(*) AS events, sum(count(*)) OVER () AS total
  FROM clean_events GROUP BY event_type
) d
"""
)

CUSTOMER_SEGMENTATION_SQL = first_load_sql(
    """
SELECT m.segment, count(DISTINCT m.customer_id) AS customers,
       CAST(coalesce(sum(o.n), 0) AS BIGINT) AS orders,
       CAST(sum(o.v) AS DECIMAL(20,2)) AS revenue
FROM (SELECT DISTINCT segment, customer_id FROM clean_customers) m
LEFT JOIN (SELECT customer_id, count(*) AS n, sum(order_value) AS v
           FROM clean_orders GROUP BY customer_id) o ON m.customer_id = o.customer_id
GROUP BY m.segment
"""
)

INVENTORY_INSIGHTS_SQL = first_load_sql(
    """
SELECT warehouse_id, category, CAST(sum(on_hand_qty) AS BIGINT) AS on_hand,
       CAST(sum(reserved_qty) AS BIGINT) AS reserved,
       CAST(sum(on_hand_qty) - sum(reserved_qty) AS BIGINT) AS available,
       count(*) FILTER (WHERE on_hand_qty - reserved_qty <= reorder_level) AS low_stock_rows
FROM clean_inventory GROUP BY warehouse_id, category
"""
)

INVENTORY_REORDER_LIST_SQL = first_load_sql(
    """
SELECT inventory_id, sku_id, warehouse_id, on_hand_qty - reserved_qty AS available,
       reorder_level, reorder_level - (on_hand_qty - reserved_qty) AS shortfall
FROM clean_inventory WHERE on_hand_qty - reserved_qty <= reorder_level
"""
)

HOURLY_STAGE_THROUGHPUT_SQL = first_load_sql(
    "SELECT date_trunc('hour', event_time) AS hour, event_type, count(*) AS events "
    "FROM clean_events GROUP BY 1, 2"
)

HUB_DAILY_WORKLOAD_SQL = first_load_sql(
    """
SELECT e.hub_id, CAST(v.event_time AS DATE) AS event_date, count(*) AS events,
       count(DISTINCT v.employee_id) AS employees
FROM clean_events v JOIN clean_employees e ON v.employee_id = e.employee_id
GROUP BY 1, 2
"""
)

CUSTOMER_ORDER_SUMMARY_SQL = first_load_sql(
    """
SELECT customer_id, count(*) AS orders, CAST(sum(order_value) AS DECIMAL(20,2)) AS revenue,
       min(order_date) AS first_order_date, max(order_date) AS last_order_date
FROM clean_orders GROUP BY customer_id
"""
)

SLA_BY_CHANNEL_SQL = first_load_sql(
    f"""
SELECT order_channel, orders, on_time, {percent_sql("on_time", "orders")} AS sla_score FROM (
  SELECT o.order_channel, count(*) AS orders,
         count(*) FILTER (WHERE l.ship_time IS NOT NULL
                          AND l.ship_time <= CAST(l.promised_ship_date AS TIMESTAMP)) AS on_time
  FROM clean_orders o JOIN order_lifecycle l
    ON o.order_id = l.order_id AND o.customer_id = l.customer_id
   AND o.order_date = l.order_date AND o.promised_ship_date = l.promised_ship_date
  GROUP BY o.order_channel
) s
""",
    lifecycle=True,
)

SLA_DAILY_TREND_SQL = first_load_sql(
    f"""
SELECT order_date, orders, shipped, on_time, {percent_sql("on_time", "orders")} AS sla_score FROM (
  SELECT order_date, count(*) AS orders, count(ship_time) AS shipped,
         count(*) FILTER (WHERE {_ON_TIME}) AS on_time
  FROM order_lifecycle GROUP BY order_date
) s
""",
    lifecycle=True,
)

KPI_CARDS_REFRESHED_SQL = refreshed_sql(
    f"""
SELECT (SELECT {percent_sql("count(*) FILTER (WHERE " + _ON_TIME + ")", "count(*)")}
        FROM order_lifecycle) AS sla_score,
       (SELECT count(*) FROM merged_orders) AS total_orders,
       (SELECT CAST(sum(order_value) AS DECIMAL(20,2)) FROM merged_orders) AS revenue,
       (SELECT {percent_sql("count(*) FILTER (WHERE on_hand_qty >= reserved_qty)", "count(*)")}
        FROM merged_inventory) AS inventory_score,
       {percent_sql("(SELECT count(DISTINCT id) FROM anomalies_all)", "(SELECT count(*) FROM merged_orders)")}
       AS anomaly_rate
""",
    findings=True,
)


def late_shipment_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Open orders of the first load scored by their risk of shipping late."""
    from dockflow.operators import risk

    load = FirstLoad(spark, folder, materialize=True)
    return risk.late_shipment_risk(load.orders, load.lifecycle, load.events, load.run_date)


def post_ship_scans(spark: SparkSession, folder: str) -> DataFrame:
    """Clean scans of the first load recorded after their order first shipped."""
    return reports.post_ship_scans(FirstLoad(spark, folder).events)


def repeat_scan_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per stage, how many orders were scanned there more than once."""
    return reports.repeat_scan_summary(FirstLoad(spark, folder).events)


POST_SHIP_SCANS_SQL = first_load_sql(
    """
SELECT e.event_id, e.order_id, e.employee_id, e.event_type, e.event_time, f.first_ship_time,
       epoch_us(e.event_time - f.first_ship_time) / 3600000000.0 AS hours_after_ship
FROM clean_events e
JOIN (SELECT order_id, min(event_time) AS first_ship_time FROM clean_events
      WHERE event_type = 'ship' GROUP BY order_id) f ON e.order_id = f.order_id
WHERE e.event_time > f.first_ship_time
"""
)

REPEAT_SCAN_SUMMARY_SQL = first_load_sql(
    """
SELECT event_type, count(*) AS orders, CAST(sum(n - 1) AS BIGINT) AS extra_scans FROM (
  SELECT order_id, event_type, count(*) AS n FROM clean_events GROUP BY order_id, event_type
) p WHERE n > 1 GROUP BY event_type
"""
)
