"""The approximate queries stay within their stated error of exact answers."""

import os

from pyspark.sql import functions as F

from dockflow.operators import lifecycle, reports
from dockflow.plans.loads import FirstLoad


def test_quantiles_are_data_values_of_allowed_rank(spark, data_root):
    load = FirstLoad(spark, os.path.join(data_root, "sf0.01"))
    cycle = lifecycle.cycle_times(load.lifecycle).cache()
    approx = {r.transition: r for r in reports.approx_cycle_time_quantiles(cycle).collect()}
    for t in lifecycle.TRANSITIONS:
        values = sorted(r[0] for r in cycle.where(F.col(t).isNotNull()).select(t).collect())
        n = len(values)
        assert approx[t].orders == n
        for q, got in [(0.5, approx[t].p50_hours), (0.9, approx[t].p90_hours), (0.99, approx[t].p99_hours)]:
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks, f"{t} {q}: {got} is not a data value"
            assert min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


def test_daily_customers_within_tolerance(spark, data_root):
    load = FirstLoad(spark, os.path.join(data_root, "sf0.01"))
    approx = reports.approx_daily_active_customers(load.orders)
    exact = load.orders.groupBy("order_date").agg(F.count_distinct("customer_id").alias("exact"))
    rows = approx.join(exact, "order_date", "full").collect()
    assert rows
    for r in rows:
        assert r.customers is not None and r.exact is not None
        if r.exact < 40:
            assert abs(r.customers - r.exact) <= 2
        else:
            assert abs(r.customers - r.exact) <= 0.05 * r.exact
