"""Late-shipment risk of open orders, learned from shipped orders.

Past orders are looked at as they stood at every midnight between order and
shipment: the days left to the promise, the last stage scanned by then and whether
a QC scan had failed. So they are compared with open orders at the same point of
their way, and nothing that was scanned later counts. Channel (trimmed, lower
case) and priority belong to the order itself.

The model is naive Bayes on log-odds: for each feature value, the smoothed late
rate of past orders with that value shifts the overall log-odds. Stage and days
left depend on each other, so they are one feature, ``standing``. Learning is one
aggregation over all features, and the model is a table with one row per feature and
value. Channel text is free-form, so the planner, not a hint, decides whether to
broadcast it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockflow.functions.columns import date_lit, day_start
from dockflow.operators.anomalies import failed_qc, shipped_late
from dockflow.operators.lifecycle import ORDER_KEYS

FEATURES = ["channel", "priority", "standing", "qc_failed"]
SMOOTHING = 20.0  # pseudo-orders pulling a feature value's rate toward the overall rate


def order_history(orders: DataFrame, lifecycle: DataFrame, events: DataFrame) -> DataFrame:
    """Lifecycle rows with channel, priority, the first failed QC scan and the late label."""
    attrs = orders.groupBy(*ORDER_KEYS).agg(
        F.max(F.lower(F.trim(F.col("order_channel")))).alias("channel"),
        F.max("priority_flag").cast("string").alias("priority"),
    )
    failures = failed_qc(events).groupBy("order_id").agg(F.min("event_time").alias("qc_failed_time"))
    return (
        lifecycle.join(attrs, ORDER_KEYS, "left")
        .join(failures, "order_id", "left")
        .withColumn("late", F.coalesce(shipped_late("ship_time", "promised_ship_date"), F.lit(False)))
        .fillna("unknown", ["channel", "priority"])
    )


def as_of(history: DataFrame, day: Column) -> DataFrame:
    """Orders with their features as they stood when ``day`` began."""
    now = day_start(day)
    stage = F.lit("none")
    for name in ("pick", "pack", "qc"):
        stage = F.when(F.col(f"{name}_time") < now, name).otherwise(stage)
    left = F.coalesce(F.datediff("promised_ship_date", day).cast("string"), F.lit("unknown"))
    return history.select(
        *ORDER_KEYS,
        "channel",
        "priority",
        F.concat_ws(", days left: ", stage, left).alias("standing"),
        F.coalesce(F.col("qc_failed_time") < now, F.lit(False)).cast("string").alias("qc_failed"),
        "late",
    )


def past_standings(history: DataFrame) -> DataFrame:
    """Shipped orders at each midnight after their order day on which they were open and
    could still keep their promise; orders shipped on their first day, at its end."""
    first = F.date_add("order_date", 1)
    last = F.greatest(first, F.least(F.col("ship_time").cast("date"), F.col("promised_ship_date")))
    shipped = history.where("ship_time is not null and order_date is not null")
    days = shipped.withColumn("_day", F.explode(F.sequence(first, last)))
    return as_of(days, F.col("_day"))


def fit(past: DataFrame) -> DataFrame:
    """Model table (feature, value, shift, base): log-odds shift of each feature value."""
    values = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("value")) for f in FEATURES])
    counts = (
        past.select("late", F.inline(values))
        .groupBy("feature", "value")
        .agg(F.count(F.lit(1)).alias("n"), F.count_if("late").alias("k"))
    )
    # Every row counts once for each feature, so one feature's counts give the overall rate.
    total = counts.where(F.col("feature") == FEATURES[0]).agg(
        ((F.sum("k") + 1.0) / (F.sum("n") + 2.0)).alias("prior")
    )
    rate = (F.col("k") + SMOOTHING * F.col("prior")) / (F.col("n") + SMOOTHING)
    base = F.log(F.col("prior") / (1 - F.col("prior")))
    return counts.join(F.broadcast(total)).select(
        "feature", "value", (F.log(rate / (1 - rate)) - base).alias("shift"), base.alias("base")
    )


def score(standings: DataFrame, model: DataFrame) -> DataFrame:
    """Add risk_score in (0, 1): the overall log-odds plus each feature's shift."""
    scored = standings
    logit = model.agg(F.first("base")).scalar()
    for f in FEATURES:
        m = model.where(F.col("feature") == f).select(
            F.col("value").alias(f"_{f}_v"), F.col("shift").alias(f"_{f}_s")
        )
        scored = scored.join(m, scored[f] == m[f"_{f}_v"], "left")
        logit = logit + F.coalesce(F.col(f"_{f}_s"), F.lit(0.0))
    return scored.withColumn("risk_score", 1 / (1 + F.exp(-logit))).select(
        *standings.columns, "risk_score"
    )


def late_shipment_risk(
    orders: DataFrame, lifecycle: DataFrame, events: DataFrame, today: dt.date
) -> DataFrame:
    """Open orders with their features, risk score and band, learned from shipped ones.

    An order that is open after its promised day has missed it: its score is 1
    and its band "missed".
    """
    history = order_history(orders, lifecycle, events)
    model = fit(past_standings(history)).checkpoint()
    missed = F.coalesce(F.col("promised_ship_date") < F.lit(today), F.lit(False))
    standing = as_of(history.where("ship_time is null"), date_lit(today))
    open_orders = score(standing, model).withColumn(
        "risk_score", F.when(missed, 1.0).otherwise(F.col("risk_score"))
    )
    band = (
        F.when(missed, "missed")
        .when(F.col("risk_score") >= 0.5, "high")
        .when(F.col("risk_score") >= 0.25, "medium")
        .otherwise("low")
    )
    return open_orders.select(
        *ORDER_KEYS, *FEATURES, F.round("risk_score", 4).alias("risk_score"), band.alias("risk_band")
    )
