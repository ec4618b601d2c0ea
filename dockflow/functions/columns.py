"""Column expressions used across operators.

All of them are built-in Spark expressions, so they stay inside
whole-stage code generation; none needs a Python UDF.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The four process stages, in the order an order should pass them.
STAGES = ["pick", "pack", "qc", "ship"]

MICROS_PER_HOUR = 3_600_000_000


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ntz(value: str | dt.date | dt.datetime) -> Column:
    """A TIMESTAMP_NTZ literal, independent of the session time zone."""
    if isinstance(value, dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    elif isinstance(value, dt.date):
        value = value.isoformat() + " 00:00:00"
    return F.lit(value).cast("timestamp_ntz")


def date_lit(value: str | dt.date) -> Column:
    """A DATE literal."""
    if isinstance(value, dt.date):
        value = value.isoformat()
    return F.lit(value).cast("date")


def day_start(date_col: Column | str) -> Column:
    """Midnight starting a DATE, as TIMESTAMP_NTZ."""
    return col(date_col).cast("timestamp_ntz")


def hour_start(ts: Column | str) -> Column:
    """Truncate a TIMESTAMP_NTZ to the start of its hour, staying zone-free.

    ``date_trunc`` returns a zoned timestamp, which would shift wall-clock
    hours around daylight-saving changes; building the value from its
    fields does not.
    """
    c = col(ts)
    return F.make_timestamp_ntz(
        F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0)
    )


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Wall-clock microseconds from start to end of two TIMESTAMP_NTZ values.

    Subtracting zone-free timestamps gives a day-time interval without any
    zone; ``timestamp_diff`` would pass through the session zone and lose an
    hour across a daylight-saving gap.
    """
    iv = col(end) - col(start)
    return (
        F.extract(F.lit("DAY"), iv).cast("long") * 86_400_000_000
        + F.extract(F.lit("HOUR"), iv).cast("long") * MICROS_PER_HOUR
        + F.extract(F.lit("MINUTE"), iv).cast("long") * 60_000_000
        + (F.extract(F.lit("SECOND"), iv) * 1_000_000).cast("long")
    )


def hour_boundaries(start: Column | str, end: Column | str) -> Column:
    """Clock-hour boundaries crossed from start to end (08:59 -> 17:01 is 9)."""
    return (micros_between(hour_start(start), hour_start(end)) / MICROS_PER_HOUR).cast("long")


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Exact duration end - start in hours, as double; NULL if either is NULL."""
    return micros_between(start, end) / F.lit(float(MICROS_PER_HOUR))


def ratio_2dp(num: Column | str, den: Column | str) -> Column:
    """num / den rounded half away from zero to 2 decimals, as double.

    Computed in whole numbers, floor((200|n| + |d|) / (2|d|)), so the result is
    exact; a quotient could round twice. They are decimals of 24 digits, as sums of
    64-bit numbers outgrow 64 bits here. NULL when den is 0 or NULL.
    """
    n = col(num).cast("decimal(24,0)")
    d = col(den).cast("decimal(24,0)")
    an, ad = F.abs(n), F.abs(d)
    a = an * 200 + ad
    b = ad * 2
    q = (a - F.pmod(a, b)) / b  # exact: a - pmod(a, b) is a multiple of b
    sign = F.when((n < 0) != (d < 0), F.lit(-1.0)).otherwise(F.lit(1.0))
    return F.when(d != 0, sign * q.cast("double") / F.lit(100.0))


def percent_2dp(part: Column | str, whole: Column | str) -> Column:
    """100 * part / whole, rounded half up to 2 decimals, as double."""
    return ratio_2dp(col(part).cast("decimal(20,0)") * 100, whole)


def id_text(c: Column | str) -> Column:
    """An integer id written as decimal digits (NULL stays NULL)."""
    return col(c).cast("string")


def lower_contains(c: Column | str, needle: str) -> Column:
    """True when the lower-cased text contains needle; NULL text gives NULL."""
    return F.lower(col(c)).contains(needle)


def stage_order_key() -> Column:
    """Sort key of a scan within its order: time, then id, then stage, NULLs last."""
    return F.struct(
        F.col("event_time").isNull().alias("t_null"),
        F.col("event_time").alias("t"),
        F.col("event_id").isNull().alias("i_null"),
        F.col("event_id").alias("i"),
        F.col("event_type").isNull().alias("s_null"),
        F.col("event_type").alias("s"),
    )
