"""Each order's path from pick to ship.

The lifecycle aggregates scans per order first (a partial aggregation, so
a hot order never lands whole in one task) and joins the much smaller
per-order result to the distinct order keys.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockflow.functions.columns import (
    STAGES,
    date_lit,
    day_start,
    hours_between,
    stage_order_key,
)
from dockflow.operators.lookups import maybe_among

ORDER_KEYS = ["order_id", "customer_id", "order_date", "promised_ship_date"]
STAGE_TIMES = [f"{s}_time" for s in STAGES]
TRANSITIONS = ["pick_to_pack", "pack_to_qc", "qc_to_ship", "order_to_ship"]
#: Orders with more scans are judged in several tasks.
LONG_ORDER = 10_000


def stage_firsts(events: DataFrame) -> DataFrame:
    """Per order_id, the earliest time of each stage (NULL when absent)."""
    return events.groupBy("order_id").agg(
        *[
            F.min(F.when(F.col("event_type") == s, F.col("event_time"))).alias(f"{s}_time")
            for s in STAGES
        ]
    )


def order_lifecycle(orders: DataFrame, events: DataFrame) -> DataFrame:
    """One row per distinct (order_id, customer_id, order_date,
    promised_ship_date) with the earliest pick, pack, qc and ship times.
    Orders without scans keep four NULL times; scans of unknown orders are
    ignored."""
    keys = orders.select(*ORDER_KEYS).distinct()
    firsts = stage_firsts(events).withColumnRenamed("order_id", "_oid")
    return keys.join(firsts, keys["order_id"] == firsts["_oid"], "left").select(
        *[keys[c] for c in ORDER_KEYS], *STAGE_TIMES
    )


def cycle_times(lifecycle: DataFrame) -> DataFrame:
    """Stage-to-stage durations in hours; NULL when an end is missing."""
    return lifecycle.select(
        *ORDER_KEYS,
        hours_between("pick_time", "pack_time").alias("pick_to_pack"),
        hours_between("pack_time", "qc_time").alias("pack_to_qc"),
        hours_between("qc_time", "ship_time").alias("qc_to_ship"),
        hours_between(day_start("order_date"), "ship_time").alias("order_to_ship"),
    )


def stage_paths(events: DataFrame) -> DataFrame:
    """Per order_id, its scanned stages in scan order joined with '->'.

    The path is the output itself, so each order's scans are gathered into
    one array; orders have a handful of scans.
    """
    ordered = F.array_sort(F.collect_list(F.struct(stage_order_key().alias("k"), "event_type")))
    return events.groupBy("order_id").agg(
        F.array_join(F.transform(ordered, lambda x: x["event_type"]), "->").alias("path")
    )


def path_counts(events: DataFrame) -> DataFrame:
    """How many orders follow each distinct stage path."""
    return stage_paths(events).groupBy("path").agg(F.count(F.lit(1)).alias("orders"))


def _advance(scans: Column, start: Column) -> Column:
    """How many of pack, qc and ship an order has passed in turn after more scans."""
    after_pick = F.array(*[F.lit(s) for s in STAGES[1:]])
    return F.aggregate(
        scans,
        start,
        lambda done, scan: F.when(scan["s"] == F.get(after_pick, done), done + 1).otherwise(done),
    )


def path_slices(events: DataFrame) -> DataFrame:
    """Every order's scans in order, cut where one range-partitioned sort cuts them.

    Each slice has its place, its first stage, and what it makes of an order that has passed
    none, one or two of pack, qc and ship before. An order with a few scans is one slice; one
    with millions has a slice in each of its partitions.
    """
    k = stage_order_key()
    ranged = events.select("order_id", k.alias("_k")).repartitionByRange("order_id", "_k")
    slices = ranged.groupBy("order_id", F.spark_partition_id().alias("place")).agg(
        F.array_sort(F.collect_list("_k")).alias("_scans")
    )
    return slices.select(
        "order_id",
        "place",
        F.get("_scans", F.lit(0))["s"].alias("first"),
        F.array(*[_advance(F.col("_scans"), F.lit(done)) for done in range(3)]).alias("after"),
    )


def sequence_violations(events: DataFrame) -> DataFrame:
    """order_id of every order whose scan path does not match
    ``pick%pack%qc%ship%``: the first scan must be a pick, and pack, qc and
    ship must follow in turn.

    The first and last times of the stages decide most orders, which takes one small row of
    each. Where they don't, as with equal or missing times, all scans of the order are looked at.
    """
    at = {s: F.when(F.col("event_type") == s, F.col("event_time")) for s in STAGES}
    placed = F.col("event_time").isNotNull() & F.col("event_type").isin(*STAGES)
    spans = events.groupBy("order_id").agg(
        *[F.min(at[s]).alias(s) for s in STAGES],
        *[F.max(at[s]).alias(f"last_{s}") for s in ("qc", "ship")],
        F.min("event_time").alias("_first"),
        F.count_if(~F.coalesce(placed, F.lit(False))).alias("_unplaced"),
    )
    well_formed = "pick < least(pack, qc, ship) and pick = _first and pack < qc and qc < last_ship"
    violated = (
        "pack is null or qc is null or ship is null or pick is null or _first < pick"
        " or last_qc < pack or last_ship < greatest(pack, qc)"
    )
    verdict = F.when(F.expr("_unplaced > 0"), None).when(F.expr(violated), True).when(F.expr(well_formed), False)
    judged = spans.select("order_id", verdict.alias("_violated"))
    unclear = judged.where("_violated is null").select(F.col("order_id").alias("_unclear"))
    scans = maybe_among(events, "order_id", unclear).join(
        unclear, F.col("order_id").eqNullSafe(F.col("_unclear")), "left_semi"
    )
    return judged.where("_violated").select("order_id").unionByName(_path_violations(scans))


def _path_violations(events: DataFrame) -> DataFrame:
    """``sequence_violations`` by all scans.

    The few scans of most orders are gathered in one shuffle. Those of a long order
    stay in several tasks: what it has passed is carried from slice to slice.
    """
    counts = events.groupBy("order_id").agg(F.count(F.lit(1)).alias("_n"))
    # One row per LONG_ORDER scans at most.
    long = F.broadcast(counts.where(F.col("_n") > LONG_ORDER).select(F.struct("order_id").alias("_long")))
    same = F.col("order_id").eqNullSafe(F.col("_long.order_id"))
    gathered = (
        events.join(long, same, "left_anti")
        .select("order_id", stage_order_key().alias("_k"))
        .groupBy("order_id")
        .agg(F.array_sort(F.collect_list("_k")).alias("_scans"))
    )
    first = F.get("_scans", F.lit(0))["s"]
    well_formed = (first == "pick") & (_advance(F.col("_scans"), F.lit(0)) == 3)
    short = gathered.where(~F.coalesce(well_formed, F.lit(False))).select("order_id")
    return short.unionByName(_long_violations(events.join(long, same, "left_semi")))


def _long_violations(events: DataFrame) -> DataFrame:
    """``_path_violations`` for orders with so many scans that several tasks share them."""
    slices = F.array_sort(F.collect_list(F.struct("place", "first", "after")))
    passed = F.aggregate(
        "_slices", F.lit(0), lambda done, x: F.coalesce(F.get(x["after"], done), F.lit(3))
    )
    well_formed = (F.get("_slices", F.lit(0))["first"] == "pick") & (passed == 3)
    return (
        path_slices(events)
        .groupBy("order_id")
        .agg(slices.alias("_slices"))
        .where(~F.coalesce(well_formed, F.lit(False)))
        .select("order_id")
    )


def open_backlog(lifecycle: DataFrame, as_of: str | dt.date) -> DataFrame:
    """Unshipped orders with the last stage reached, days open and overdue flag."""
    day = date_lit(as_of)
    last_stage = (
        F.when(F.col("qc_time").isNotNull(), "qc")
        .when(F.col("pack_time").isNotNull(), "pack")
        .when(F.col("pick_time").isNotNull(), "pick")
        .otherwise("none")
    )
    return lifecycle.where(F.col("ship_time").isNull()).select(
        *ORDER_KEYS,
        last_stage.alias("last_stage"),
        F.datediff(day, F.col("order_date")).alias("days_open"),
        (F.col("promised_ship_date") < day).alias("overdue"),
    )
