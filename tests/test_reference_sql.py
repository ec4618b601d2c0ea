"""Every job with a reference statement returns what the statement returns."""

import os

import pytest

from dockflow.plans.oracles import reference_jobs
from tests.compare import diff, duckdb_rows, same

JOBS = reference_jobs()

# Jobs after the orders merge. The scan merge may stop on contradicting
# changes, so they are compared on the small tables only.
MERGE_DEPENDENT = {
    "merge_events",
    "merge_rejected_events",
    "bronze_to_silver",
    "incremental_refresh",
    "kpi_cards_refreshed",
    "stream_sla_breaches",
}


def _check(spark, folder, name):
    job, sql = JOBS[name]
    df = job(spark, folder)
    got = df.collect()
    cols, want = duckdb_rows(folder, sql)
    assert cols == df.columns
    assert same(got, want), diff(got, want)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_small_scale(spark, small, name):
    _check(spark, small, name)


# Jobs that store a whole warehouse are covered on the small tables only.
STORED = {
    "initial_load",
    "gold_snapshot",
    "anomalies_all",
    "merge_customers",
    "merge_employees",
    "merge_inventory",
    "ingest_master_feeds",
    "ingest_incremental",
}


@pytest.mark.parametrize("name", sorted(set(JOBS) - MERGE_DEPENDENT - STORED))
def test_odd_rows(spark, data_root, name):
    _check(spark, os.path.join(data_root, "odd"), name)


def test_quarantine_rows_gathers_every_feed(spark, small):
    from collections import Counter

    from dockflow.plans import quality

    got = Counter(
        (r.feed, r.reason) for r in quality.quarantine_rows(spark, small).collect()
    )
    want = Counter()
    for feed in ("orders", "customers", "employees", "inventory", "events"):
        _, rows = duckdb_rows(small, JOBS[f"quarantine_{feed}"][1])
        want.update((feed, r[-1]) for r in rows)
    assert got == want
