"""Type-2 slowly changing dimensions.

A dimension row is a version: a surrogate key, the entity's columns and
the validity interval [effective_date, end_date) with an active flag.
``scd2_apply`` computes the next dimension from the current one and a
source snapshot, without pairing rows: the source is reduced to one row
per key holding the smallest and largest tracked signature, so an active
version is kept exactly when every source row of its key carries its own
signature.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockflow.functions.columns import date_lit
from dockflow.operators.keys import assign_keys
from dockflow.operators.lookups import maybe_among, split_among


def _signature(tracked: list[str], prefix: str = "") -> Column:
    # NULL and the empty string compare equal.
    return F.struct(*[F.coalesce(F.col(prefix + c), F.lit("")).alias(c) for c in tracked])


def scd2_initial(
    rows: DataFrame, key: str, sk_name: str, as_of: str | dt.date, start: int = 0
) -> DataFrame:
    """Every row becomes an active version effective ``as_of`` with no end."""
    keyed = assign_keys(rows, [key], sk_name, start=start)
    return keyed.select(
        *keyed.columns,
        date_lit(as_of).alias("effective_date"),
        F.lit(None).cast("date").alias("end_date"),
        F.lit(True).alias("is_active"),
    )


def max_key(dim: DataFrame, sk_name: str) -> int:
    """Largest surrogate key given so far (0 for an empty dimension)."""
    value = dim.agg(F.max(sk_name)).first()[0]
    return int(value or 0)


def scd2_apply(
    dim: DataFrame,
    source: DataFrame,
    key: str,
    tracked: list[str],
    sk_name: str,
    as_of: str | dt.date,
) -> DataFrame:
    """Next version of a type-2 dimension.

    An active version is closed (end_date = as_of, inactive) when some source
    row with its key differs from it in a tracked column. Each source row
    whose key then has no active version gets a new version with a key above
    every existing one, effective ``as_of``. Untracked changes open nothing,
    keys missing from the source stay active and history is kept.

    Keys and tracked columns alone tell which keys need that; only their rows are paired.
    """
    entity_cols = source.columns
    dim_cols = dim.columns
    active_flag = F.coalesce(F.col("is_active"), F.lit(False))
    history = dim.where(~active_flag)
    active = dim.where(active_flag)
    unsettled = _unsettled(active, source, key, tracked).checkpoint()
    active, settled = split_among(active, key, unsettled)
    source = maybe_among(source, key, unsettled).join(
        unsettled, F.col(key).eqNullSafe(F.col("_unsettled")), "left_semi"
    )

    src_sig = (
        source.where(F.col(key).isNotNull())
        .groupBy(F.col(key).alias("_sk_key"))
        .agg(F.min(_signature(tracked)).alias("_lo"), F.max(_signature(tracked)).alias("_hi"))
    )
    judged = active.join(src_sig, active[key] == src_sig["_sk_key"], "left").withColumn(
        "_close",
        F.col("_lo").isNotNull()
        & ~((F.col("_lo") == _signature(tracked)) & (F.col("_hi") == _signature(tracked))),
    )
    kept = judged.where(~F.col("_close")).select(*dim_cols)
    closed = judged.where(F.col("_close")).select(
        *[
            date_lit(as_of).alias(c)
            if c == "end_date"
            else F.lit(False).alias(c)
            if c == "is_active"
            else F.col(c)
            for c in dim_cols
        ]
    )
    still_active = kept.select(F.col(key).alias("_ak")).distinct()
    opening = source.join(still_active, source[key] == still_active["_ak"], "left_anti")
    start = max_key(dim, sk_name)
    new_versions = scd2_initial(opening.select(*entity_cols), key, sk_name, as_of, start=start)
    kept = settled.unionByName(kept)
    return history.unionByName(kept).unionByName(closed).unionByName(new_versions)


def _unsettled(active: DataFrame, source: DataFrame, key: str, tracked: list[str]) -> DataFrame:
    """The keys of source rows (``_unsettled``), but for those whose rows and active versions all agree."""
    both = [
        rows.select(F.col(key).alias("_unsettled"), _signature(tracked).alias("_s"), F.lit(given).alias("_given"))
        for rows, given in ((source, True), (active, False))
    ]
    found = both[0].unionByName(both[1]).groupBy("_unsettled").agg(
        F.min("_s").alias("_lo"), F.max("_s").alias("_hi"), F.max("_given").alias("_new"), F.min("_given").alias("_only")
    )
    return found.where("_new and (_only or _lo <> _hi or _unsettled is null)").select("_unsettled")


def versions_as_of(dim: DataFrame, day: str | dt.date) -> DataFrame:
    """Versions valid on ``day``; intervals are half-open [effective, end)."""
    d = date_lit(day)
    return dim.where(
        (F.col("effective_date") <= d) & (F.col("end_date").isNull() | (F.col("end_date") > d))
    )


def active_versions(dim: DataFrame) -> DataFrame:
    return dim.where(F.coalesce(F.col("is_active"), F.lit(False)))


def with_version_then(
    rows: DataFrame, dim: DataFrame, key: str, day: str, version_cols: list[str]
) -> DataFrame:
    """Each row with the ``version_cols`` of its key's versions valid on its ``day``.

    Without a day, or with one before the key's first version, the first
    versions count. A row without any version is kept with NULLs; one with
    several valid versions appears once for each.
    """
    first = F.min("effective_date").over(Window.partitionBy(key))
    versions = dim.where(F.col(key).isNotNull()).select(
        F.col(key).alias("_key"),
        first.alias("_first"),
        F.col("effective_date").alias("_from"),
        F.col("end_date").alias("_to"),
        *[F.col(c).alias(f"_version_{c}") for c in version_cols],
    )
    early = F.coalesce(F.col(day) < F.col("_first"), F.lit(True))
    valid = (F.col("_from") <= F.col(day)) & (F.col("_to").isNull() | (F.col("_to") > F.col(day)))
    matches = F.when(early, F.col("_from") == F.col("_first")).otherwise(valid)
    joined = rows.join(versions, (F.col(key) == F.col("_key")) & matches, "left")
    return joined.select(*rows.columns, *[F.col(f"_version_{c}").alias(c) for c in version_cols])
