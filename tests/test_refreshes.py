"""Two successive refreshes of one warehouse, and what is read from it afterwards."""

import os

import pytest
from pyspark.sql import functions as F

from dockflow.operators import anomalies
from dockflow.operators.lifecycle import order_lifecycle
from dockflow.plans import refreshes
from dockflow.plans.loads import midnight
from tests.compare import diff, duckdb_rows, same


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def refreshed(request, spark, data_root):
    folder = os.path.join(data_root, request.param)
    return folder, refreshes.refreshed_twice(spark, folder, "test_refreshes")


def check(df, folder, sql):
    cols, want = duckdb_rows(folder, sql)
    got = df.collect()
    assert cols == df.columns
    assert same(got, want), diff(got, want)


def test_reports_match_their_statements(refreshed):
    folder, pipe = refreshed
    check(refreshes.version_history(pipe), folder, refreshes.REFRESH_TWICE_SQL)
    check(refreshes.both_finding_changes(pipe), folder, refreshes.FINDING_CHANGES_SQL)
    check(refreshes.orders_by_version(pipe), folder, refreshes.ORDER_CUSTOMER_HISTORY_SQL)


def test_upkeep_equals_a_rebuild(refreshed):
    _, pipe = refreshed
    orders, events = pipe.published("fact_orders"), pipe.published("fact_events")
    lifecycle = order_lifecycle(orders, events)
    at = midnight(refreshes.SECOND_REFRESH_DATE)
    found = anomalies.all_anomalies(lifecycle, events, pipe.published("dim_inventory"), at)
    for table, whole in (("order_lifecycle", lifecycle), ("anomalies", found)):
        kept, whole = pipe.published(table).collect(), whole.collect()
        assert same(kept, whole), diff(kept, whole)
    # Only orders that the second refresh touched were judged again.
    touched = pipe.wh.read_version("gold/touched_orders")
    assert 0 < touched.count() < orders.select("order_id").distinct().count() / 2


def test_new_values_are_not_joined_to_count_rows(refreshed):
    _, pipe = refreshed
    names = ["orders_clean", "events_clean", "fact_orders", "fact_events"]
    counts = pipe.table_counts(names)
    assert {r.table_name: r.rows for r in counts.collect()} == {n: pipe.table(n).count() for n in names}
    assert "Join" not in counts._jdf.queryExecution().optimizedPlan().toString()


def test_kpis_come_from_the_published_tables(refreshed):
    _, pipe = refreshed
    found = pipe.store_kpis(refreshes.SECOND_REFRESH_DATE)
    scans = found.where("kpi = 'events_per_hour'").agg(F.sum("value")).first()[0]
    assert scans == pipe.published("fact_events").count()
    single = found.where("item IS NULL AND kpi <> 'events_per_hour'")
    assert sorted(r.kpi for r in single.collect() if r.kpi != "productivity_index") == [
        "anomaly_rate",
        "inventory_score",
        "sla_score",
    ]


def test_replayed_scans_leave_the_quarantine_once(refreshed):
    folder, pipe = refreshed
    scans, held = pipe.clean("events").count(), pipe.quarantined("events").count()
    replayed = pipe.replay_events(refreshes.SECOND_REFRESH_DATE)
    check(replayed, folder, refreshes.REPROCESS_QUARANTINED_EVENTS_SQL)
    assert pipe.clean("events").count() == scans + replayed.count()
    assert pipe.published("fact_events").count() == scans + replayed.count()
    assert pipe.quarantined("events").count() <= held - replayed.count()
    assert pipe.replay_events(refreshes.SECOND_REFRESH_DATE).count() == 0
