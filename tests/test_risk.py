"""Held-out accuracy of the late-shipment model."""

import datetime as dt
import os

from pyspark.sql import functions as F

from dockflow.operators import risk
from dockflow.plans.loads import FirstLoad


def _log_loss(df, p):
    clipped = F.least(F.greatest(p, F.lit(1e-6)), F.lit(1 - 1e-6))
    loss = -F.when(F.col("late"), F.log(clipped)).otherwise(F.log(1 - clipped))
    return df.agg(F.avg(loss)).first()[0]


def test_scanning_history_improves_the_score_of_later_orders(spark, data_root):
    load = FirstLoad(spark, os.path.join(data_root, "sf0.01"))
    history = risk.order_history(load.orders, load.lifecycle, load.events)
    past = risk.past_standings(history).checkpoint()
    earlier = F.col("order_date") < "2024-05-01"
    train, test = past.where(earlier), past.where(~earlier)
    model = risk.fit(train)
    scored = risk.score(test, model)
    blind = risk.score(test, model.where("feature not in ('standing', 'qc_failed')"))
    prior = train.agg(F.avg(F.col("late").cast("double"))).first()[0]
    loss = _log_loss(scored, F.col("risk_score"))
    assert loss < 0.9 * _log_loss(blind, F.col("risk_score"))
    assert loss < 0.9 * _log_loss(test, F.lit(prior))


def test_past_orders_show_only_what_was_scanned_by_each_midnight(spark):
    day = dt.date(2024, 3, 1)
    pick, pack, qc, ship = (dt.datetime(2024, 3, d, h) for d, h in ((1, 9), (2, 9), (3, 9), (3, 12)))
    row = (1, 7, day, dt.date(2024, 3, 4), pick, pack, qc, ship, "web", "1", qc, False)
    names = "order_id long, customer_id long, order_date date, promised_ship_date date, " + ", ".join(
        f"{s}_time timestamp_ntz" for s in ("pick", "pack", "qc", "ship")
    )
    history = spark.createDataFrame(
        [row], names + ", channel string, priority string, qc_failed_time timestamp_ntz, late boolean"
    )
    got = [(r.standing, r.qc_failed) for r in risk.past_standings(history).orderBy("standing").collect()]
    assert got == [("pack, days left: 1", "false"), ("pick, days left: 2", "false")]


def test_every_open_order_is_scored_and_overdue_ones_are_missed(spark, data_root):
    load = FirstLoad(spark, os.path.join(data_root, "sf0.001"))
    out = risk.late_shipment_risk(load.orders, load.lifecycle, load.events, load.run_date)
    open_orders = load.lifecycle.where(F.col("ship_time").isNull())
    assert out.count() == open_orders.count()
    assert out.where((F.col("risk_score") <= 0) | (F.col("risk_score") > 1)).count() == 0
    overdue = out.where(F.col("promised_ship_date") < F.lit(load.run_date))
    assert overdue.count() > 0 and overdue.where("risk_band != 'missed'").count() == 0
