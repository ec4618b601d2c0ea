"""Laws of the operators, checked on generated and on odd rows."""

import datetime as dt
import os
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from dockflow import schemas
from dockflow.operators import cleansing, lifecycle
from dockflow.sources.feeds import read_feeds

STAGES = ["pick", "pack", "qc", "ship"]
PATTERN = re.compile(r"^pick.*pack.*qc.*ship.*$", re.S)
BASE = dt.datetime(2024, 1, 1)


def _key(scan):
    eid, _, _, kind, ts, _ = scan
    return (ts is None, ts or BASE, eid is None, eid or 0, kind)


scans = st.lists(
    st.tuples(
        st.integers(1, 6),  # order
        st.sampled_from(STAGES),
        st.one_of(st.none(), st.integers(0, 5)),  # hour; few values so times tie
        st.one_of(st.none(), st.integers(0, 4)),  # event id; repeats allowed
    ),
    min_size=1,
    max_size=40,
)


@settings(max_examples=30, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(scans)
def test_sequence_rule_equals_path_pattern(spark, generated):
    rows = [
        (eid, oid, 1, kind, None if h is None else BASE + dt.timedelta(hours=h), None)
        for oid, kind, h, eid in generated
    ]
    events = spark.createDataFrame(rows, schemas.EVENTS)
    got = {r.order_id for r in lifecycle.sequence_violations(events).collect()}
    by_order = {}
    for r in rows:
        by_order.setdefault(r[1], []).append(r)
    want = {
        oid
        for oid, rs in by_order.items()
        if not PATTERN.match("->".join(r[3] for r in sorted(rs, key=_key)))
    }
    assert got == want
    paths = {r.order_id: r.path for r in lifecycle.stage_paths(events).collect()}
    assert all(
        paths[oid] == "->".join(r[3] for r in sorted(rs, key=_key)) for oid, rs in by_order.items()
    )


def _rules(raw, feed):
    return {
        "orders": lambda: cleansing.order_rules(raw.customers),
        "customers": cleansing.customer_rules,
        "employees": cleansing.employee_rules,
        "inventory": cleansing.inventory_rules,
        "events": lambda: cleansing.event_rules(raw.orders, raw.employees),
    }[feed]()


def test_clean_and_rejected_partition_the_distinct_rows(spark, data_root):
    raw = read_feeds(spark, os.path.join(data_root, "odd"), "master")
    for feed in schemas.FEED_ORDER:
        rules = _rules(raw, feed)
        clean = cleansing.accepted(raw.get(feed), rules)
        rejected = cleansing.rejected(raw.get(feed), rules).drop("reason")
        distinct = raw.get(feed).distinct()
        assert clean.intersect(rejected).count() == 0, feed
        assert clean.unionByName(rejected).exceptAll(distinct).count() == 0, feed
        assert distinct.exceptAll(clean.unionByName(rejected)).count() == 0, feed


def test_cleaning_is_idempotent(spark, data_root):
    raw = read_feeds(spark, os.path.join(data_root, "odd"), "master")
    for feed in schemas.FEED_ORDER:
        rules = _rules(raw, feed)
        once = cleansing.accepted(raw.get(feed), rules)
        twice = cleansing.accepted(once, rules)
        assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0, feed
