"""Restarts and reruns of the streamed steps apply every increment row once."""

import os

from pyspark.sql import functions as F

from dockflow.plans.pipeline import Pipeline
from dockflow.sources.warehouse import new_root
from dockflow.streaming import monitors


def test_landing_twice_loads_each_file_once(spark, small):
    pipe = Pipeline(spark, small, new_root(spark, "test_landing"))
    pipe.land_increment("orders")
    first = pipe.raw_increment("orders").count()
    pipe.land_increment("orders")
    assert pipe.raw_increment("orders").count() == first
    assert pipe.raw_increment("orders").select("load_id").distinct().count() == 1
    pipe.land_master("orders")
    pipe.land_master("orders")
    assert pipe.raw_master("orders").count() == spark.read.parquet(
        os.path.join(small, "orders_master.parquet")
    ).count()


def test_peeking_does_not_consume_but_a_merge_does(spark, small):
    pipe = Pipeline(spark, small, new_root(spark, "test_peek"))
    pipe.initial_load()
    pipe.land_increments(["customers", "orders"])
    pending = pipe.pending_changes("orders", "merge_orders").count()
    assert pending == pipe.pending_changes("orders", "merge_orders").count() > 0
    pipe.merge_customers()
    pipe.merge_orders()
    assert pipe.pending_changes("orders", "merge_orders").count() == 0


def test_refresh_rerun_changes_nothing(spark, small):
    pipe = Pipeline(spark, small, new_root(spark, "test_rerun"))
    pipe.initial_load()
    first = sorted(pipe.refresh().collect())
    orders = pipe.changing["orders"]
    parts = orders.parts()
    second = sorted(pipe.refresh().collect())
    assert first == second
    assert orders.parts() == parts and orders.version() == 1


def test_stream_throughput_equals_batch_count(spark, small):
    streamed = monitors.stream_throughput(spark, small)
    batch = monitors.hourly_counts(spark.read.parquet(os.path.join(small, "events_inc.parquet")))
    assert sorted(streamed.collect()) == sorted(batch.collect())
    assert streamed.agg(F.sum("events_per_hour")).first()[0] > 0


def test_restart_mid_refresh_applies_each_row_once(spark, small):
    whole = Pipeline(spark, small, new_root(spark, "test_whole"))
    whole.initial_load()
    expected = sorted(whole.refresh().collect())

    root = new_root(spark, "test_restart")
    first = Pipeline(spark, small, root)
    first.initial_load()
    first.land_increments(["customers", "orders"])
    first.merge_customers()
    # A new process over the same root knows nothing but what is stored.
    restarted = Pipeline(spark, small, root)
    assert sorted(restarted.refresh().collect()) == expected
    assert restarted.wh.versions("clean/customers") == [0, 1]


def test_monitor_rerun_counts_nothing_twice(spark, small):
    from dockflow.sources.warehouse import Warehouse

    wh = Warehouse(spark, new_root(spark, "test_monitor_rerun"))
    stream = monitors.scan_stream(spark, small)
    monitors.run_partials(stream, wh, "throughput", monitors.hourly_counts)
    once = sorted(wh.read("partials", "throughput").drop("batch").collect())
    monitors.run_partials(monitors.scan_stream(spark, small), wh, "throughput", monitors.hourly_counts)
    assert sorted(wh.read("partials", "throughput").drop("batch").collect()) == once


def test_monitors_go_on_after_a_restart(spark, small, tmp_path):
    scans = spark.read.parquet(os.path.join(small, "events_inc.parquet"))
    early = F.coalesce(F.col("event_id") % 2 == 0, F.lit(True))
    runs = {
        monitors.stream_throughput: monitors.hourly_counts(scans),
        monitors.stream_event_dedup: scans.distinct(),
        monitors.stream_mispick_alerts: scans.where("event_type = 'qc' and lower(remarks) like '%fail%'"),
    }
    for part in (scans.where(early), scans.where(~early)):
        part.coalesce(1).write.mode("append").parquet(f"{tmp_path}/events_inc.parquet")
        for monitor in runs:
            found = monitor(spark, str(tmp_path), new_root_of(spark, monitor))
            assert found.count() > 0
    for monitor, whole in runs.items():
        again = monitor(spark, str(tmp_path), new_root_of(spark, monitor))
        assert sorted(map(repr, again.collect())) == sorted(map(repr, whole.select(*again.columns).collect()))


def new_root_of(spark, monitor, made={}):
    return made.setdefault(monitor, new_root(spark, monitor.__name__))


def test_late_shipments_are_the_same_after_a_restart(spark, small):
    root = new_root(spark, "test_late_shipments")
    first = sorted(monitors.stream_sla_breaches(spark, small, root).collect())
    assert first == sorted(monitors.stream_sla_breaches(spark, small, root).collect()) != []
