"""Dashboard datasets and data-quality reports.

Everything here is a grouped aggregation. Large inputs are reduced per
key before any join (scans per employee and day, orders per customer), so
joins see pre-aggregated rows and skewed keys are absorbed by partial
aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockflow import schemas
from dockflow.functions.columns import hour_start, hours_between, lower_contains, percent_2dp
from dockflow.functions.columns import STAGES
from dockflow.operators.anomalies import on_time
from dockflow.operators.lifecycle import ORDER_KEYS, TRANSITIONS
from dockflow.operators.scd2 import active_versions


def _count() -> F.Column:
    return F.count(F.lit(1))


def order_trend(orders: DataFrame) -> DataFrame:
    """Orders and revenue per calendar month."""
    return orders.groupBy(F.trunc("order_date", "month").alias("month")).agg(
        _count().alias("orders"), F.sum("order_value").cast("decimal(20,2)").alias("revenue")
    )


def _with_share(grouped: DataFrame, count_col: str) -> DataFrame:
    # ``grouped`` has one row per group of a small closed set (stages), so
    # the total over an empty window spec stays tiny.
    total = F.sum(count_col).over(Window.partitionBy())
    return grouped.withColumn("share", percent_2dp(F.col(count_col), total))


def event_distribution(events: DataFrame) -> DataFrame:
    """Number and share of scans per stage."""
    grouped = events.groupBy("event_type").agg(_count().alias("events"))
    return _with_share(grouped, "events")


def customer_segmentation(dim_customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Active customers, their orders and revenue per segment as stored."""
    members = active_versions(dim_customers).select("segment", "customer_id").distinct()
    per_customer = orders.groupBy(F.col("customer_id").alias("_cid")).agg(
        _count().alias("_orders"), F.sum("order_value").alias("_revenue")
    )
    joined = members.join(per_customer, members["customer_id"] == per_customer["_cid"], "left")
    return joined.groupBy("segment").agg(
        F.count_distinct("customer_id").alias("customers"),
        F.coalesce(F.sum("_orders"), F.lit(0)).cast("long").alias("orders"),
        F.sum("_revenue").cast("decimal(20,2)").alias("revenue"),
    )


def _available() -> F.Column:
    return F.col("on_hand_qty") - F.col("reserved_qty")


def inventory_insights(inventory: DataFrame) -> DataFrame:
    """Stock on hand, reserved, available and low-stock rows per warehouse and category."""
    low = F.coalesce(_available() <= F.col("reorder_level"), F.lit(False))
    return (
        inventory.groupBy("warehouse_id", "category")
        .agg(
            F.sum("on_hand_qty").alias("on_hand"),
            F.sum("reserved_qty").alias("reserved"),
            F.count_if(low).alias("low_stock_rows"),
        )
        .select(
            "warehouse_id",
            "category",
            "on_hand",
            "reserved",
            (F.col("on_hand") - F.col("reserved")).alias("available"),
            "low_stock_rows",
        )
    )


def reorder_list(inventory: DataFrame) -> DataFrame:
    """Stock rows whose available quantity is at or below the reorder level."""
    return inventory.where(_available() <= F.col("reorder_level")).select(
        "inventory_id",
        "sku_id",
        "warehouse_id",
        _available().alias("available"),
        "reorder_level",
        (F.col("reorder_level") - _available()).alias("shortfall"),
    )


def order_funnel(lifecycle: DataFrame) -> DataFrame:
    """Orders reaching each stage and their share of all orders."""
    counts = lifecycle.agg(
        _count().alias("ordered"), *[F.count(f"{s}_time").alias(s) for s in STAGES]
    )
    stages = ["ordered", *STAGES]
    long = counts.select(
        F.col("ordered").alias("_all"),
        F.explode(
            F.array(*[F.struct(F.lit(s).alias("stage"), F.col(s).alias("orders")) for s in stages])
        ).alias("_s"),
    )
    return long.select(
        F.col("_s.stage").alias("stage"),
        F.col("_s.orders").alias("orders"),
        percent_2dp(F.col("_s.orders"), F.col("_all")).alias("share"),
    )


def hourly_stage_throughput(events: DataFrame) -> DataFrame:
    return events.groupBy(hour_start("event_time").alias("hour"), "event_type").agg(
        _count().alias("events")
    )


def hub_daily_workload(events: DataFrame, dim_employees: DataFrame) -> DataFrame:
    """Scans and distinct scanning employees per hub and day.

    Scans are first counted per (employee, day); only those counts meet the
    small roster of active versions.
    """
    per_day = events.groupBy(
        "employee_id", F.to_date("event_time").alias("event_date")
    ).agg(_count().alias("_n"))
    roster = active_versions(dim_employees).select(F.col("employee_id").alias("_eid"), "hub_id")
    joined = per_day.join(roster, per_day["employee_id"] == roster["_eid"])
    return joined.groupBy("hub_id", "event_date").agg(
        F.sum("_n").cast("long").alias("events"),
        F.count_distinct("employee_id").alias("employees"),
    )


def customer_order_summary(orders: DataFrame) -> DataFrame:
    return orders.groupBy("customer_id").agg(
        _count().alias("orders"),
        F.sum("order_value").cast("decimal(20,2)").alias("revenue"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )


def qc_failure_by_employee(events: DataFrame) -> DataFrame:
    qc = events.where(F.col("event_type") == "qc")
    failed = F.count_if(F.coalesce(lower_contains("remarks", "fail"), F.lit(False)))
    return qc.groupBy("employee_id").agg(
        _count().alias("qc_events"), failed.alias("failed")
    ).withColumn("failure_pct", percent_2dp("failed", "qc_events"))


def _sla_groups(rows: DataFrame, group: str, shipped: bool) -> DataFrame:
    aggs = [_count().alias("orders")]
    if shipped:
        aggs.append(F.count("ship_time").alias("shipped"))
    aggs.append(F.count_if(on_time("ship_time", "promised_ship_date")).alias("on_time"))
    return rows.groupBy(group).agg(*aggs).withColumn(
        "sla_score", percent_2dp("on_time", "orders")
    )


def sla_by_channel(orders: DataFrame, lifecycle: DataFrame) -> DataFrame:
    """On-time rate per order channel over clean order rows joined to the lifecycle."""
    times = lifecycle.select(*[F.col(c).alias(f"_{c}") for c in ORDER_KEYS], "ship_time")
    cond = None
    for c in ORDER_KEYS:
        term = orders[c] == times[f"_{c}"]
        cond = term if cond is None else cond & term
    joined = orders.join(times, cond)
    return _sla_groups(joined, "order_channel", shipped=False)


def sla_daily_trend(lifecycle: DataFrame) -> DataFrame:
    return _sla_groups(lifecycle, "order_date", shipped=True)


def stage_dwell_summary(cycle: DataFrame) -> DataFrame:
    """Count, mean, minimum and maximum hours of each stage transition."""
    aggs = []
    for t in TRANSITIONS:
        aggs += [
            F.count(t).alias(f"{t}__n"),
            F.avg(t).alias(f"{t}__avg"),
            F.min(t).alias(f"{t}__min"),
            F.max(t).alias(f"{t}__max"),
        ]
    wide = cycle.agg(*aggs)
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(t).alias("transition"),
                    F.col(f"{t}__n").alias("orders"),
                    F.col(f"{t}__avg").alias("avg_hours"),
                    F.col(f"{t}__min").alias("min_hours"),
                    F.col(f"{t}__max").alias("max_hours"),
                )
                for t in TRANSITIONS
            ]
        )
    )
    return wide.select(rows.alias("_r")).select("_r.*")


def approx_cycle_time_quantiles(cycle: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of each transition (relative rank error
    about 1 / accuracy), with exact counts."""
    qs = [0.5, 0.9, 0.99]
    aggs = []
    for t in TRANSITIONS:
        aggs += [
            F.count(t).alias(f"{t}__n"),
            F.percentile_approx(t, qs, accuracy).alias(f"{t}__q"),
        ]
    wide = cycle.agg(*aggs)
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(t).alias("transition"),
                    F.col(f"{t}__n").alias("orders"),
                    F.col(f"{t}__q")[0].alias("p50_hours"),
                    F.col(f"{t}__q")[1].alias("p90_hours"),
                    F.col(f"{t}__q")[2].alias("p99_hours"),
                )
                for t in TRANSITIONS
            ]
        )
    )
    return wide.select(rows.alias("_r")).select("_r.*")


def approx_daily_active_customers(orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct buyers per order day."""
    return orders.groupBy("order_date").agg(
        F.approx_count_distinct("customer_id", rsd).alias("customers")
    )


def late_events(master: DataFrame, increment: DataFrame) -> DataFrame:
    """Distinct increment scans timed before the newest master scan."""
    newest = master.agg(F.max("event_time")).scalar()
    late = increment.distinct().where(F.col("event_time") < newest)
    return late.select(
        *schemas.columns("events"),
        hours_between(F.col("event_time"), newest).alias("hours_late"),
    )


def validation_summary(feed: str, raw: DataFrame, judged: DataFrame) -> DataFrame:
    """Rows per outcome of one feed: accepted, each reject reason, and copies.

    ``judged`` holds the distinct raw rows with their first failed rule
    (``cleansing.classify``), so one pass gives every outcome; copies are the
    raw rows beyond the distinct ones.
    """
    outcomes = judged.groupBy(
        F.coalesce(F.col("reason"), F.lit("accepted")).alias("outcome")
    ).agg(_count().alias("rows"))
    distinct_n = outcomes.agg(F.sum("rows")).scalar()
    copies = raw.agg(
        F.lit("copy").alias("outcome"),
        (_count() - F.coalesce(distinct_n, F.lit(0))).cast("long").alias("rows"),
    )
    return (
        outcomes.unionByName(copies)
        .where(F.col("rows") > 0)
        .select(F.lit(feed).alias("feed"), "outcome", "rows")
    )


def duplicate_keys(feed: str, raw: DataFrame, key: str) -> DataFrame:
    """Non-NULL keys held by two or more raw rows, with their distinct versions."""
    per_row = raw.groupBy(*raw.columns).agg(_count().alias("_copies"))
    per_key = per_row.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.sum("_copies").cast("long").alias("rows"), _count().alias("versions")
    )
    return per_key.where(F.col("rows") >= 2).select(
        F.lit(feed).alias("feed"), F.col(key).alias("key_value"), "rows", "versions"
    )


def orphan_references(
    relation: str, child: DataFrame, column: str, parent: DataFrame, parent_column: str
) -> DataFrame:
    """Rows of ``child`` whose reference is NULL or matches no parent key."""
    refs = child.groupBy(F.col(column).alias("_ref")).agg(_count().alias("_n"))
    keys = (
        parent.select(F.col(parent_column).alias("_pk"))
        .where(F.col("_pk").isNotNull())
        .distinct()
        .withColumn("_found", F.lit(True))
    )
    judged = refs.join(keys, refs["_ref"] == keys["_pk"], "left")
    orphan = F.col("_ref").isNotNull() & F.col("_found").isNull()
    return judged.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("child_rows"),
        F.coalesce(F.sum(F.when(F.col("_ref").isNull(), F.col("_n"))), F.lit(0))
        .cast("long")
        .alias("null_refs"),
        F.coalesce(F.sum(F.when(orphan, F.col("_n"))), F.lit(0)).cast("long").alias("orphan_refs"),
        F.count_if(orphan).alias("distinct_orphans"),
    ).select(F.lit(relation).alias("relation"), "*")


def post_ship_scans(events: DataFrame) -> DataFrame:
    """Scans timed after the first ship scan of their order, with hours after it.

    The first ship time is aggregated per order before the join, so each scan
    meets one row of its order.
    """
    firsts = (
        events.where(F.col("event_type") == "ship")
        .groupBy(F.col("order_id").alias("_oid"))
        .agg(F.min("event_time").alias("first_ship_time"))
    )
    joined = events.join(firsts, events["order_id"] == firsts["_oid"])
    return joined.where(F.col("event_time") > F.col("first_ship_time")).select(
        "event_id",
        "order_id",
        "employee_id",
        "event_type",
        "event_time",
        "first_ship_time",
        hours_between("first_ship_time", "event_time").alias("hours_after_ship"),
    )


def repeat_scan_summary(events: DataFrame) -> DataFrame:
    """Per stage: orders scanned more than once at it, and the extra scans."""
    per_order = events.groupBy("order_id", "event_type").agg(_count().alias("_n"))
    repeated = per_order.where(F.col("_n") > 1)
    return repeated.groupBy("event_type").agg(
        _count().alias("orders"), F.sum(F.col("_n") - 1).cast("long").alias("extra_scans")
    )
