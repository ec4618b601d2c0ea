"""Headline KPIs. Each returns one row or a small grouped table.

Percentages are rounded half up to two decimals in integer arithmetic
(``percent_2dp``) and returned as double; an empty denominator gives NULL.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.functions.columns import hour_boundaries, hour_start, percent_2dp, ratio_2dp
from dockflow.operators.anomalies import on_time
from dockflow.operators.scd2 import active_versions


def sla_score(lifecycle: DataFrame) -> DataFrame:
    """Percent of all lifecycle rows shipped by their promised date."""
    return lifecycle.agg(
        percent_2dp(
            F.count_if(on_time("ship_time", "promised_ship_date")), F.count(F.lit(1))
        ).alias("sla_score")
    )


def throughput(events: DataFrame) -> DataFrame:
    """Scans per clock hour, ascending; hours without scans are absent."""
    return (
        events.groupBy(hour_start("event_time").alias("hour"))
        .agg(F.count(F.lit(1)).alias("events_per_hour"))
        .orderBy("hour")
    )


def productivity(events: DataFrame, dim_employees: DataFrame) -> DataFrame:
    """All-time scans per active employee version divided by shift hours.

    Scans are counted per employee first, so the join sees one row per
    employee; shift hours count clock-hour boundaries crossed.
    """
    counts = events.groupBy("employee_id").agg(F.count(F.lit(1)).alias("total_events"))
    active = active_versions(dim_employees).select(
        F.col("employee_id").alias("_eid"),
        "role",
        hour_boundaries("shift_start", "shift_end").alias("shift_hours"),
    )
    joined = counts.join(active, counts["employee_id"] == active["_eid"])
    return joined.select(
        "employee_id",
        "role",
        "total_events",
        F.col("shift_hours").cast("long").alias("shift_hours"),
        ratio_2dp("total_events", "shift_hours").alias("productivity_index"),
    )


def inventory_score(inventory: DataFrame) -> DataFrame:
    """Percent of stock rows whose quantity on hand covers the reserved one."""
    covered = F.count_if(F.coalesce(F.col("on_hand_qty") >= F.col("reserved_qty"), F.lit(False)))
    return inventory.agg(percent_2dp(covered, F.count(F.lit(1))).alias("inventory_score"))


def anomaly_rate(anomalies: DataFrame, orders: DataFrame) -> DataFrame:
    """100 x distinct non-NULL finding ids / order rows."""
    n = orders.agg(F.count(F.lit(1))).scalar()
    return anomalies.agg(percent_2dp(F.count_distinct("id"), n).alias("anomaly_rate"))


def total_orders(orders: DataFrame) -> DataFrame:
    return orders.agg(F.count(F.lit(1)).alias("total_orders"))


def revenue(orders: DataFrame) -> DataFrame:
    """Exact decimal sum of order values over every status."""
    return orders.agg(F.sum("order_value").cast("decimal(20,2)").alias("revenue"))


def inventory_utilization(inventory: DataFrame) -> DataFrame:
    """100 x total reserved / total on hand; NULL when on hand sums to 0 or NULL."""
    sums = inventory.agg(
        F.sum("reserved_qty").alias("_reserved"), F.sum("on_hand_qty").alias("_on_hand")
    )
    return sums.select(
        ratio_2dp(F.col("_reserved") * 100, F.col("_on_hand")).alias("utilization")
    )


def kpi_cards(
    lifecycle: DataFrame, orders: DataFrame, inventory: DataFrame, anomalies: DataFrame
) -> DataFrame:
    """The overview cards as one row: four more cards as scalar subqueries
    beside the SLA score."""
    return sla_score(lifecycle).select(
        "sla_score",
        total_orders(orders).scalar().alias("total_orders"),
        revenue(orders).scalar().alias("revenue"),
        inventory_score(inventory).scalar().alias("inventory_score"),
        anomaly_rate(anomalies, orders).scalar().alias("anomaly_rate"),
    )


def all_kpis(
    lifecycle: DataFrame,
    events: DataFrame,
    dim_employees: DataFrame,
    inventory: DataFrame,
    anomalies: DataFrame,
    orders: DataFrame,
) -> DataFrame:
    """The five KPIs as rows (kpi, item, value): single scores without an item,
    throughput by hour and productivity by employee."""
    none = F.lit(None).cast("string")
    parts = [
        (sla_score(lifecycle), "sla_score", none),
        (throughput(events), "events_per_hour", F.col("hour").cast("string")),
        (productivity(events, dim_employees), "productivity_index", F.col("employee_id").cast("string")),
        (inventory_score(inventory), "inventory_score", none),
        (anomaly_rate(anomalies, orders), "anomaly_rate", none),
    ]
    rows = [
        df.select(F.lit(kpi).alias("kpi"), item.alias("item"), F.col(kpi).cast("double").alias("value"))
        for df, kpi, item in parts
    ]
    return reduce(DataFrame.unionByName, rows)
