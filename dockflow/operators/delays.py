"""Where orders wait: causes of late shipment, and queues before each stage by hour."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockflow.functions.columns import (
    MICROS_PER_HOUR,
    STAGES,
    day_start,
    hour_start,
    hours_between,
    micros_between,
)
from dockflow.operators.anomalies import shipped_late
from dockflow.operators.keys import assign_keys
from dockflow.operators.lifecycle import ORDER_KEYS


def _waits() -> list[Column]:
    """Microseconds each stage came after the nearest earlier one that has a time, or after
    the order day began."""
    earlier, out = [day_start("order_date")], []
    for stage in STAGES:
        out.append(micros_between(F.coalesce(*reversed(earlier)), f"{stage}_time"))
        earlier.append(F.col(f"{stage}_time"))
    return out


def middle_sums(rows: DataFrame, group: str, value: str) -> dict[object, int]:
    """Twice the exact median of each of a few groups: the sum of its two middle values.

    One distributed sort ranks all values, so no task holds a group.
    """
    ranked = assign_keys(rows.select(group, value), [group, value], "_rank").checkpoint()
    ends = ranked.groupBy(group).agg(F.min("_rank").alias("_lo"), F.max("_rank").alias("_hi"))
    middle = ranked.join(F.broadcast(ends), group).where(
        "_rank in (floor((_lo + _hi) / 2), ceil((_lo + _hi) / 2))"
    )
    found = middle.groupBy(group).agg(F.min(value) + F.max(value)).collect()  # a row per group
    return {key: total for key, total in found}


def late_causes(lifecycle: DataFrame) -> DataFrame:
    """For every late order, the stage whose wait exceeds its usual wait most.

    The usual wait is the median over orders shipped on time. Of equal excesses the
    earlier stage counts. Stages without a time, or without a usual wait, are
    passed over; if none remains, cause and excess are NULL.
    """
    shipped = lifecycle.where(F.col("ship_time").isNotNull()).select(
        "*",
        F.coalesce(shipped_late("ship_time", "promised_ship_date"), F.lit(False)).alias("_late"),
        F.array(*_waits()).alias("_waits"),
    )
    timely = shipped.where("not _late").select(F.posexplode("_waits").alias("stage", "wait"))
    usual = middle_sums(timely.where("wait is not null"), "stage", "wait")
    excesses = F.array(
        *[
            # Twice the excess, so that the median of an even count stays whole.
            F.struct((2 * F.col("_waits")[k] - usual[k]).alias("excess"), F.lit(-k).alias("place"))
            for k in range(len(STAGES))
            if k in usual
        ]
    )
    most = F.array_max(F.filter(excesses, lambda x: x["excess"].isNotNull())) if usual else None
    late = shipped.where("_late")
    keys = [*ORDER_KEYS, hours_between(day_start("promised_ship_date"), "ship_time").alias("hours_late")]
    if most is None:
        none = [F.lit(None).cast("string").alias("cause"), F.lit(None).cast("double").alias("excess_hours")]
        return late.select(*keys, *none)
    names = F.array(*[F.lit(s) for s in STAGES])
    return late.withColumn("_most", most).select(
        *keys,
        F.get(names, -F.col("_most.place")).alias("cause"),
        (F.col("_most.excess") / F.lit(2.0 * MICROS_PER_HOUR)).alias("excess_hours"),
    )


def stage_queues(lifecycle: DataFrame, events: DataFrame) -> DataFrame:
    """Orders waiting for each stage at the end of every clock hour with scans.

    An order waits from the midnight that starts its day, always for the stage after the
    furthest one scanned, until it is shipped. Each order is turned into the few hours at
    which its queue changes, so the work doesn't grow with how long orders stay open.
    """
    hour = F.expr("interval 1 hour")
    # The first hour at whose end the furthest stage is at least this one.
    scanned = [hour_start(f"{s}_time") for s in STAGES]
    reached = [F.least(*scanned[k:], F.lit(None).cast("timestamp_ntz")) for k in range(len(STAGES))]
    begin = day_start("order_date") - hour
    changes = []
    for k, stage in enumerate(STAGES):
        enter = F.greatest(begin, reached[k - 1]) if k else begin
        known = F.col("order_date").isNotNull() & (reached[k - 1].isNotNull() if k else F.lit(True))
        leave = reached[k]
        waits = known & (leave.isNull() | (enter < leave))
        for at, change in ((enter, 1), (leave, -1)):
            changes.append(F.struct(F.when(waits, at).alias("hour"), F.lit(stage).alias("stage"), F.lit(change).alias("n")))
    moves = lifecycle.select(F.inline(F.array(*changes))).where("hour is not null")
    hours = events.select(hour_start("event_time").alias("hour")).where("hour is not null").distinct()
    shown = hours.select("hour", F.explode(F.array(*[F.lit(s) for s in STAGES])).alias("stage"))
    both = moves.withColumn("shown", F.lit(0)).unionByName(shown.select("*", F.lit(0).alias("n"), F.lit(1).alias("shown")))
    # One row per hour and stage, however many orders there are.
    sums = both.groupBy("hour", "stage").agg(F.sum("n").alias("n"), F.max("shown").alias("shown"))
    so_far = Window.partitionBy("stage").orderBy("hour")
    return sums.select("hour", "stage", F.sum("n").over(so_far).alias("waiting"), "shown").where("shown = 1").drop("shown")
