"""Upserts of change rows into clean tables.

Parquet has no MERGE. The change keys that a table has tell updates from
inserts; large tables store just those (see ``dockflow.sources.releases``). A
left join applies updates and a union adds inserts where the whole table is read.

Keys match with ``==``: a NULL key never matches, so a change row with a
NULL key is always inserted and a target row with a NULL key is never
updated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.operators import cleansing
from dockflow.operators.lookups import maybe_among, split_among
from dockflow.sources.warehouse import ensure_checkpoint_dir


class MergeConflictError(RuntimeError):
    """Two different change rows would update the same target row."""


def _known(target: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """One row per change key that the target has (``_ck``): how many change rows."""
    per_key = changes.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("_ck"))
    keys = target.select(F.col(key).alias("_tk"))
    return per_key.agg(F.count(F.lit(1)).alias("_n")).join(
        keys, F.col("_ck") == F.col("_tk"), "left_semi"
    )


def check_conflicts(target: DataFrame, changes: DataFrame, key: str) -> None:
    """Fail when a key matching a target row has more than one distinct change row."""
    sample = _known(target, changes, key).where(F.col("_n") > 1).limit(1).collect()
    if sample:
        raise MergeConflictError(
            f"several different change rows match target {key} {sample[0]['_ck']}"
        )


def find_changes(
    keys: DataFrame, changes: DataFrame, key: str, update_cols: list[str]
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """What distinct change rows do to a table: (updates, inserts, conflicting rows).

    Of the table only its ``keys``, one column, are read. Updates have one row per
    known key with the new values. Change rows for one known key that disagree in
    ``update_cols`` are all conflicting. Change rows with other keys are
    inserts, all of them, even when several share a key.

    The table's keys are read once, now, for all three, and mostly stay where they are read.
    """
    ensure_checkpoint_dir(changes.sparkSession)
    values = F.struct(*update_cols)
    per_key = (
        changes.where(F.col(key).isNotNull())
        .groupBy(F.col(key).alias("_ck"))
        .agg(F.min(values).alias("_new"), F.max(values).alias("_last"))
    )
    near = maybe_among(keys.toDF("_tk"), "_tk", changes.select(key))
    known = per_key.join(near, F.col("_ck") == F.col("_tk"), "left_semi").select(
        "_ck", "_new", (F.col("_new") == F.col("_last")).alias("_agreed")
    ).checkpoint()
    updates = known.where("_agreed").select(F.col("_ck").alias(key), "_new.*")
    judged = changes.join(known.drop("_new"), changes[key] == known["_ck"], "left")
    inserts = judged.where(F.col("_ck").isNull()).select(*changes.columns)
    return updates, inserts, judged.where(~F.col("_agreed")).select(*changes.columns)


def apply_updates(rows: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """Give every row whose key is among the updates the values there, NULL included."""
    new = {c: f"_new_{c}" for c in updates.columns}
    joined = rows.join(updates.withColumnsRenamed(new), F.col(key) == F.col(new[key]), "left")
    changed = F.col(new[key]).isNotNull()
    return joined.select(
        *[
            F.when(changed, F.col(new[c])).otherwise(F.col(c)).alias(c) if c in new and c != key else c
            for c in rows.columns
        ]
    )


def upsert(
    target: DataFrame, changes: DataFrame, key: str, update_cols: list[str]
) -> tuple[DataFrame, DataFrame]:
    """Apply distinct change rows to a target table: (next table, conflicting rows).

    See ``find_changes``; columns that aren't updated keep the target's values.
    """
    changes = changes.select(*target.columns)
    updates, inserts, clash = find_changes(target.select(key), changes, key, update_cols)
    return apply_updates(target, updates, key).unionByName(inserts), clash


def replace_by_key(target: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Replace every target row whose key occurs among the change rows by
    those change rows, add change rows with new keys, keep the rest.

    Output rows are distinct, as the target's rows are. Change rows with a NULL key are added
    and replace nothing. Only target rows with a key like theirs are shuffled.
    """
    cols = target.columns
    changes = changes.select(*cols)
    ck = changes.select(F.col(key).alias("_ck")).where(F.col("_ck").isNotNull()).distinct()
    near, others = split_among(target, key, changes.select(key))
    kept = near.join(ck, F.col(key) == F.col("_ck"), "left_anti")
    return cleansing.dedup(kept.unionByName(changes)).unionByName(others)


# Entity merges: (next clean table, rejected change rows with reason).


def _judged(changes: DataFrame, rules: list[cleansing.Rule]) -> tuple[DataFrame, DataFrame]:
    """Accepted change rows, and rejected ones with their reason. Both are read several
    times, so the parents are looked up once, now."""
    ensure_checkpoint_dir(changes.sparkSession)
    judged = cleansing.classify(changes, rules).checkpoint()
    return judged.where("reason is null").drop("reason"), judged.where("reason is not null")


def _conflicting(changes: DataFrame) -> DataFrame:
    return changes.withColumn("reason", F.lit("conflicting_change"))


def merge_customers(target: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    rules = cleansing.customer_rules()
    ok = cleansing.accepted(changes, rules)
    return replace_by_key(target, ok, "customer_id"), cleansing.rejected(changes, rules)


def merge_employees(target: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    rules = cleansing.employee_rules()
    ok = cleansing.accepted(changes, rules)
    return replace_by_key(target, ok, "employee_id"), cleansing.rejected(changes, rules)


def merge_inventory(target: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    rules = cleansing.inventory_rules()
    ok = cleansing.accepted(changes, rules)
    return replace_by_key(target, ok, "inventory_id"), cleansing.rejected(changes, rules)


ORDER_UPDATES = ["customer_id", "order_value", "status"]
EVENT_UPDATES = ["event_type", "event_time"]


def order_changes(
    keys: DataFrame, changes: DataFrame, customers: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Known orders get a new customer, value and status; new ones are inserted:
    (updates, inserts, rejected rows with reason).

    Change rows need a customer present in ``customers`` (the merged clean
    customers), a value >= 0 and at least one item; nothing else is checked.
    """
    ok, rejected = _judged(changes, cleansing.order_change_rules(customers))
    updates, inserts, clash = find_changes(keys, ok, "order_id", ORDER_UPDATES)
    return updates, inserts, rejected.unionByName(_conflicting(clash))


def event_changes(
    keys: DataFrame, changes: DataFrame, orders: DataFrame, employees: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Known scans get a new stage and time; new scans are inserted whole:
    (updates, inserts, rejected rows with reason).

    Change rows need a valid stage, an order in ``orders`` and an employee in
    ``employees`` (the merged clean tables); a NULL time passes.
    """
    ok, rejected = _judged(changes, cleansing.event_change_rules(orders, employees))
    updates, inserts, clash = find_changes(keys, ok, "event_id", EVENT_UPDATES)
    return updates, inserts, rejected.unionByName(_conflicting(clash))


def merge_orders(
    target: DataFrame, changes: DataFrame, customers: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """The whole table after ``order_changes``, and the rejected rows."""
    updates, inserts, rejected = order_changes(target.select("order_id"), changes, customers)
    return apply_updates(target, updates, "order_id").unionByName(inserts), rejected


def merge_events(
    target: DataFrame, changes: DataFrame, orders: DataFrame, employees: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """The whole table after ``event_changes``, and the rejected rows."""
    updates, inserts, rejected = event_changes(target.select("event_id"), changes, orders, employees)
    return apply_updates(target, updates, "event_id").unionByName(inserts), rejected
