"""Validation of raw feeds: whole-row de-duplication, rule checks and
quarantine of rejected rows.

A feed's rules are an ordered list. Row rules are predicates on the row
itself; parent rules require a column value to occur among the keys of a
parent table. A rule that evaluates to NULL rejects the row. The clean
output and the quarantine output are built from the same rule list, so
together they partition the distinct input rows.

De-duplication is always whole-row (``distinct``), never by key: two
different rows for one key both survive, exactly as they arrived.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockflow.functions.columns import STAGES
from dockflow.sources.warehouse import ensure_checkpoint_dir


@dataclass(frozen=True)
class RowRule:
    """Rows pass when ``passes`` is true; false or NULL rejects with ``reason``."""

    reason: str
    passes: Column


@dataclass(frozen=True)
class ParentRule:
    """Rows pass when ``column`` equals some non-NULL ``parent_column`` of ``parents``.

    Where there are ``many`` parents, the keys without one are looked for first: they are
    mostly few, and then the rows needn't be shuffled to meet their parents.
    """

    reason: str
    column: str
    parents: DataFrame
    parent_column: str
    many: bool = False


Rule = RowRule | ParentRule
#: Keys without a parent that are sent to all executors; with more, rows and parents are shuffled.
MOST_ORPHANS = 4_000_000


def dedup(df: DataFrame) -> DataFrame:
    """Remove exact copies; rows are compared whole with NULL equal to NULL."""
    return df.distinct()


def _parent_keys(rule: ParentRule, alias: str) -> DataFrame:
    """The distinct parent keys, each as the only field of a struct.

    Keys that are made distinct as such lie where a join on them needs them. Then no
    shuffle stands between the two, and Spark can't split a hot key of the other side. As
    structs they are shuffled once more for the join, or broadcast if they are few.
    """
    key = F.col(rule.parent_column)
    return rule.parents.where(key.isNotNull()).select(F.struct(key.alias("key")).alias(alias)).distinct()


def _orphans(df: DataFrame, rule: Rule) -> DataFrame | None:
    """The keys of a rule with ``many`` parents that have none (``_orphan``), found now; None if they are many too."""
    if isinstance(rule, RowRule) or not rule.many:
        return None
    ensure_checkpoint_dir(df.sparkSession)
    keys = df.select(F.col(rule.column).alias("_orphan")).where("_orphan is not null").distinct()
    parents = rule.parents.select(F.col(rule.parent_column).alias("_parent"))
    found = keys.join(parents, F.col("_orphan") == F.col("_parent"), "left_anti").checkpoint()
    return F.broadcast(found) if found.count() <= MOST_ORPHANS else None


def accepted(df: DataFrame, rules: list[Rule]) -> DataFrame:
    """Distinct rows passing every rule.

    Conditions come first and plain, so that the reader can apply them, then
    copies go. The semi joins read parent keys as they are: nothing stands
    between a join and its shuffles, so Spark can split a hot key.
    """
    out = df
    for rule in rules:
        if isinstance(rule, RowRule):
            out = out.where(rule.passes)
    parent_rules = [rule for rule in rules if isinstance(rule, ParentRule)]
    orphans = [_orphans(out, rule) for rule in parent_rules]
    out = dedup(out)
    for i, rule in enumerate(parent_rules):
        if orphans[i] is not None:
            out = out.where(F.col(rule.column).isNotNull())
            out = out.join(orphans[i], F.col(rule.column) == F.col("_orphan"), "left_anti")
            continue
        keys = rule.parents.select(F.col(rule.parent_column).alias(f"_parent_{i}"))
        out = out.join(keys, out[rule.column] == keys[f"_parent_{i}"], "left_semi")
    return out


def classify(df: DataFrame, rules: list[Rule], together: str | None = None) -> DataFrame:
    """Distinct rows with ``reason``: the first rule they fail, NULL if none.

    Rows with the same value of ``together`` come to lie together, so that later steps can
    sum them up before they shuffle. All columns break ties: many such rows span several tasks.
    """
    cols = df.columns
    if together:
        base = dedup(df.repartitionByRange(together, *[c for c in cols if c != together]))
    else:
        base = dedup(df)
    checks: list[tuple[str, Column]] = []
    for i, rule in enumerate(rules):
        if isinstance(rule, RowRule):
            checks.append((rule.reason, F.coalesce(rule.passes, F.lit(False))))
        elif (orphans := _orphans(df, rule)) is not None:
            orphans = orphans.toDF(f"_orphan_{i}")
            base = base.join(F.broadcast(orphans), F.col(rule.column) == F.col(f"_orphan_{i}"), "left")
            known = F.col(rule.column).isNotNull() & F.col(f"_orphan_{i}").isNull()
            checks.append((rule.reason, known))
        else:
            alias, flag = f"_parent_{i}", f"_found_{i}"
            keys = _parent_keys(rule, alias)
            base = base.join(keys, F.col(rule.column) == F.col(f"{alias}.key"), "left")
            base = base.withColumn(flag, F.col(alias).isNotNull()).drop(alias)
            checks.append((rule.reason, F.col(flag)))
    reason: Column = F.lit(None).cast("string")
    for name, ok in reversed(checks):
        reason = F.when(~ok, F.lit(name)).otherwise(reason)
    return base.select(*[F.col(c) for c in cols], reason.alias("reason"))


def rejected(df: DataFrame, rules: list[Rule]) -> DataFrame:
    """Distinct rows failing some rule, with the first failed rule as ``reason``."""
    return classify(df, rules).where(F.col("reason").isNotNull())


# Rule lists of the first (full) load.


def order_rules(customers: DataFrame) -> list[Rule]:
    return [
        RowRule("order_id_null", F.col("order_id").isNotNull()),
        ParentRule("customer_unknown", "customer_id", customers, "customer_id", many=True),
        RowRule("order_value_invalid", F.col("order_value") >= 0),
        RowRule("item_count_invalid", F.col("item_count") >= 1),
        RowRule("promise_date_invalid", F.col("order_date") <= F.col("promised_ship_date")),
    ]


def customer_rules() -> list[Rule]:
    return [RowRule("customer_id_null", F.col("customer_id").isNotNull())]


def employee_rules() -> list[Rule]:
    return [
        RowRule("employee_id_null", F.col("employee_id").isNotNull()),
        RowRule("shift_invalid", F.col("shift_start") <= F.col("shift_end")),
    ]


def inventory_rules() -> list[Rule]:
    return [
        RowRule("reserved_exceeds_on_hand", F.col("reserved_qty") <= F.col("on_hand_qty")),
    ]


def event_rules(orders: DataFrame, employees: DataFrame, first: bool = True) -> list[Rule]:
    rules: list[Rule] = [RowRule("event_type_invalid", F.col("event_type").isin(*STAGES))]
    if first:
        rules.append(RowRule("event_time_null", F.col("event_time").isNotNull()))
    rules += [
        ParentRule("order_unknown", "order_id", orders, "order_id", many=first),
        ParentRule("employee_unknown", "employee_id", employees, "employee_id"),
    ]
    return rules


# Rule lists applied to increments before they are merged. They check less
# than the first load: no id or promise-date check on orders and no time
# check on scans, and parents are the already merged clean tables.


def order_change_rules(customers: DataFrame) -> list[Rule]:
    return [
        ParentRule("customer_unknown", "customer_id", customers, "customer_id"),
        RowRule("order_value_invalid", F.col("order_value") >= 0),
        RowRule("item_count_invalid", F.col("item_count") >= 1),
    ]


def event_change_rules(orders: DataFrame, employees: DataFrame) -> list[Rule]:
    return event_rules(orders, employees, first=False)


# Ready-made operators of the first load.


def clean_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders with an id, a customer known to the raw feed, value >= 0,
    at least one item and order_date <= promised_ship_date."""
    return accepted(orders, order_rules(customers))


def clean_customers(customers: DataFrame) -> DataFrame:
    return accepted(customers, customer_rules())


def clean_employees(employees: DataFrame) -> DataFrame:
    return accepted(employees, employee_rules())


def clean_inventory(inventory: DataFrame) -> DataFrame:
    """Stock records whose reserved quantity does not exceed the quantity on
    hand; NULL ids and negative quantities are not checked."""
    return accepted(inventory, inventory_rules())


def clean_events(events: DataFrame, orders: DataFrame, employees: DataFrame) -> DataFrame:
    """Scans with one of the four stages, a time, and an order and employee
    known to the raw feeds (not the clean ones)."""
    return accepted(events, event_rules(orders, employees))
