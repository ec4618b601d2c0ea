"""The five anomaly rules and the findings table.

Every rule returns (id string, issue_type, description, detected_at).
``detected_at`` is passed in, so a run is reproducible. Order, employee
and stock ids share the one ``id`` column, as text.
"""

from __future__ import annotations

import datetime as dt
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockflow.functions.columns import day_start, id_text, lower_contains, ntz
from dockflow.operators.lifecycle import sequence_violations

SLA_BREACH = ("SLA_BREACH", "Order shipped late")
MIS_PICK = ("MIS_PICK", "QC Failed")
PRODUCTIVITY = ("PRODUCTIVITY", "Abnormal event count")
INVENTORY = ("INVENTORY", "Reserved exceeds stock")
SEQUENCE_ERROR = ("SEQUENCE_ERROR", "Incorrect event order")

# Kind of entity a finding's id names.
ENTITY_OF = {
    "SLA_BREACH": "order",
    "MIS_PICK": "order",
    "SEQUENCE_ERROR": "order",
    "PRODUCTIVITY": "employee",
    "INVENTORY": "inventory",
}


def findings(
    df: DataFrame, id_col: str, kind: tuple[str, str], detected_at: str | dt.datetime
) -> DataFrame:
    issue, description = kind
    return df.select(
        id_text(id_col).alias("id"),
        F.lit(issue).alias("issue_type"),
        F.lit(description).alias("description"),
        ntz(detected_at).alias("detected_at"),
    )


def shipped_late(ship_time: Column | str, promised: Column | str) -> Column:
    """Shipped after midnight starting the promised day (NULL when unshipped)."""
    s = F.col(ship_time) if isinstance(ship_time, str) else ship_time
    return s > day_start(promised)


def on_time(ship_time: Column | str, promised: Column | str) -> Column:
    """Shipped, and no later than midnight starting the promised day."""
    s = F.col(ship_time) if isinstance(ship_time, str) else ship_time
    return F.coalesce(s <= day_start(promised), F.lit(False))


def sla_breaches(lifecycle: DataFrame, detected_at: str | dt.datetime) -> DataFrame:
    late = lifecycle.where(shipped_late("ship_time", "promised_ship_date"))
    return findings(late, "order_id", SLA_BREACH, detected_at)


def failed_qc(events: DataFrame) -> DataFrame:
    """qc scans whose lower-cased remarks contain 'fail' anywhere."""
    return events.where((F.col("event_type") == "qc") & lower_contains("remarks", "fail"))


def failure() -> Column:
    """The remarks that ``failed_qc`` looks for; NULL in place of any others."""
    return F.when(lower_contains("remarks", "fail"), F.col("remarks")).alias("remarks")


def mispicks(events: DataFrame, detected_at: str | dt.datetime) -> DataFrame:
    """One finding per failing qc scan, so an order can repeat."""
    return findings(failed_qc(events), "order_id", MIS_PICK, detected_at)


def workload_outliers(
    events: DataFrame,
    detected_at: str | dt.datetime,
    low: float | Fraction = Fraction(1, 2),
    high: float | Fraction = Fraction(2),
) -> DataFrame:
    """Employees whose scan count is below ``low`` or above ``high`` times the
    mean count of employees with scans; both bounds strict.

    count < low * total / n is tested as count * n * den < num * total in
    integer arithmetic, so no rounding enters the comparison. The number of
    employees and the total are scalar subqueries over the per-employee
    counts, computed once.
    """
    lo, hi = Fraction(str(low)), Fraction(str(high))
    counts = events.groupBy("employee_id").agg(F.count(F.lit(1)).alias("_n"))
    employees = counts.agg(F.count(F.lit(1))).scalar()
    total = counts.agg(F.sum("_n")).scalar()
    scaled = F.col("_n") * employees
    flagged = counts.where(
        (scaled * lo.denominator < total * lo.numerator)
        | (scaled * hi.denominator > total * hi.numerator)
    )
    return findings(flagged, "employee_id", PRODUCTIVITY, detected_at)


def over_reserved(inventory: DataFrame, detected_at: str | dt.datetime) -> DataFrame:
    rows = inventory.where(F.col("reserved_qty") > F.col("on_hand_qty"))
    return findings(rows, "inventory_id", INVENTORY, detected_at)


def sequence_errors(events: DataFrame, detected_at: str | dt.datetime) -> DataFrame:
    return findings(sequence_violations(events), "order_id", SEQUENCE_ERROR, detected_at)


def all_anomalies(
    lifecycle: DataFrame,
    events: DataFrame,
    inventory: DataFrame,
    detected_at: str | dt.datetime,
) -> DataFrame:
    """Union of the five rules; nothing is de-duplicated."""
    orders = order_findings(lifecycle, events, detected_at)
    return orders.unionByName(other_findings(events, inventory, detected_at))


def order_findings(
    lifecycle: DataFrame, events: DataFrame, detected_at: str | dt.datetime
) -> DataFrame:
    """The three rules that judge every order by itself."""
    return (
        sla_breaches(lifecycle, detected_at)
        .unionByName(mispicks(events, detected_at))
        .unionByName(sequence_errors(events, detected_at))
    )


def other_findings(
    events: DataFrame, inventory: DataFrame, detected_at: str | dt.datetime
) -> DataFrame:
    """Employees against the average of all, and stock records."""
    return workload_outliers(events, detected_at).unionByName(over_reserved(inventory, detected_at))


def anomaly_detail(anomalies: DataFrame) -> DataFrame:
    """Findings with the kind of entity named and the number of occurrences."""
    entity = F.lit(None).cast("string")
    for issue, kind in reversed(list(ENTITY_OF.items())):
        entity = F.when(F.col("issue_type") == issue, F.lit(kind)).otherwise(entity)
    return anomalies.groupBy("id", "issue_type", "description", "detected_at").agg(
        F.count(F.lit(1)).alias("occurrences")
    ).select(
        "id", "issue_type", "description", "detected_at",
        entity.alias("entity"), "occurrences",
    )


def finding_changes(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Compare two tables of finding counts (issue_type, id, count).

    A finding is 'new' without an earlier row, 'resolved' without a later one,
    else 'open'. A NULL id is an id of its own.
    """
    both = earlier.select("issue_type", "id", F.col("count").alias("before"), F.lit(0).alias("after"))
    both = both.unionByName(
        later.select("issue_type", "id", F.lit(0).alias("before"), F.col("count").alias("after"))
    )
    sums = both.groupBy("issue_type", "id").agg(
        F.sum("before").alias("before"), F.sum("after").alias("after")
    )
    change = F.when(F.col("before") == 0, "new").when(F.col("after") == 0, "resolved")
    return sums.select("*", change.otherwise("open").alias("change"))
