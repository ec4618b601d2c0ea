"""Edge cases of the operators on small inputs built here."""

import datetime as dt
import random
import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from dockflow import schemas
from dockflow.operators import anomalies, cleansing, governance, kpis, lifecycle, scd2, upserts
from dockflow.operators.keys import assign_keys

D = dt.date
T = dt.datetime


def orders(spark, rows):
    return spark.createDataFrame(rows, schemas.ORDERS)


def events(spark, rows):
    return spark.createDataFrame(rows, schemas.EVENTS)


def order(oid, cust=1, od=D(2024, 1, 1), pd=D(2024, 1, 3), value="10.00", items=1, status="placed"):
    v = None if value is None else Decimal(value)
    return (oid, cust, od, pd, v, items, "web", 0, status)


def customer(cid, city="Pune", segment="Retail", email="a@x", state="AP"):
    return (cid, f"name{cid}", email, "555", city, state, segment, D(2023, 1, 1))


def scan(eid, oid, kind, ts, emp=100001, remarks=None):
    return (eid, oid, emp, kind, ts, remarks)


def test_dedup_is_whole_row(spark):
    df = spark.createDataFrame(
        [customer(1), customer(1), customer(1, city="Goa")], schemas.CUSTOMERS
    )
    assert cleansing.dedup(df).count() == 2
    assert cleansing.clean_customers(df).count() == 2


def test_clean_orders_rules(spark):
    custs = spark.createDataFrame([customer(1)], schemas.CUSTOMERS)
    raw = orders(
        spark,
        [
            order(1, value="0.00", pd=D(2024, 1, 1)),  # value 0, promised on the day: kept
            order(2, value=None),  # NULL value: dropped
            order(3, cust=99),  # unknown customer
            order(None),  # NULL id
            order(5, items=0),
            order(6, od=D(2024, 1, 5), pd=D(2024, 1, 4)),
        ],
    )
    kept = {r.order_id for r in cleansing.clean_orders(raw, custs).collect()}
    assert kept == {1}
    reasons = {
        r.order_id: r.reason
        for r in cleansing.rejected(raw, cleansing.order_rules(custs)).collect()
    }
    assert reasons == {
        2: "order_value_invalid",
        3: "customer_unknown",
        None: "order_id_null",
        5: "item_count_invalid",
        6: "promise_date_invalid",
    }


def test_clean_employees_shift_rules(spark):
    start = T(2024, 1, 1, 8)
    raw = spark.createDataFrame(
        [
            (1, "a", "picker", start, start, "H", D(2020, 1, 1), "active"),
            (2, "b", "picker", start, None, "H", D(2020, 1, 1), "active"),
            (None, "c", "picker", start, start, "H", D(2020, 1, 1), "active"),
        ],
        schemas.EMPLOYEES,
    )
    assert [r.employee_id for r in cleansing.clean_employees(raw).collect()] == [1]


def test_clean_inventory_checks_only_reservation(spark):
    raw = spark.createDataFrame(
        [
            (1, "S", "n", "c", 5, 5, 1, D(2024, 1, 1), "W"),
            (None, "S", "n", "c", 5, 1, 1, D(2024, 1, 1), "W"),
            (3, "S", "n", "c", None, 1, 1, D(2024, 1, 1), "W"),
        ],
        schemas.INVENTORY,
    )
    assert sorted(r.inventory_id or 0 for r in cleansing.clean_inventory(raw).collect()) == [0, 1]


def test_first_load_checks_raw_parents_but_merge_checks_clean(spark):
    raw_orders = orders(spark, [order(7, value="-1.00")])
    emps = spark.createDataFrame(
        [(100001, "a", "picker", T(2024, 1, 1, 8), T(2024, 1, 1, 16), "H", D(2020, 1, 1), "active")],
        schemas.EMPLOYEES,
    )
    ev = events(spark, [scan(1, 7, "pick", T(2024, 1, 1, 9))])
    assert cleansing.clean_events(ev, raw_orders, emps).count() == 1
    clean = cleansing.clean_orders(raw_orders, spark.createDataFrame([customer(1)], schemas.CUSTOMERS))
    merged, rejected = upserts.merge_events(ev.limit(0), ev, clean, emps)
    assert merged.count() == 0
    assert [r.reason for r in rejected.collect()] == ["order_unknown"]


def test_stage_names_are_exact(spark):
    raw_orders = orders(spark, [order(7)])
    emps = spark.createDataFrame(
        [(100001, "a", "picker", T(2024, 1, 1, 8), T(2024, 1, 1, 16), "H", D(2020, 1, 1), "active")],
        schemas.EMPLOYEES,
    )
    ev = events(spark, [scan(1, 7, "PICK", T(2024, 1, 1, 9)), scan(2, 7, " qc", T(2024, 1, 1, 9))])
    assert cleansing.clean_events(ev, raw_orders, emps).count() == 0


def test_upsert_updates_only_listed_columns(spark):
    target = orders(spark, [order(1, value="10.00", items=2)])
    change = orders(spark, [order(1, value="20.00", items=5, status=None), order(None), order(3, od=D(2024, 2, 2), pd=D(2024, 2, 1))])
    out, _ = upserts.upsert(target, change, "order_id", ["customer_id", "order_value", "status"])
    rows = {r.order_id: r for r in out.collect()}
    assert rows[1].order_value == Decimal("20.00") and rows[1].item_count == 2
    assert rows[1].status is None
    assert None in rows and 3 in rows


def test_upsert_leaves_conflicting_changes_out(spark):
    target = orders(spark, [order(1)])
    change = orders(spark, [order(1, value="1.00"), order(1, value="2.00")])
    merged, clash = upserts.upsert(target, change, "order_id", ["order_value"])
    assert merged.collect() == target.collect()
    assert sorted(clash.collect()) == sorted(change.collect())
    with pytest.raises(upserts.MergeConflictError):
        upserts.check_conflicts(target, change, "order_id")


def test_upsert_inserts_every_new_row(spark):
    target = orders(spark, [order(1)])
    change = orders(spark, [order(2, value="1.00"), order(2, value="2.00")])
    out, _ = upserts.upsert(target, change, "order_id", ["order_value"])
    assert out.count() == 3


def test_replace_by_key_is_idempotent(spark):
    target = spark.createDataFrame([customer(1), customer(2)], schemas.CUSTOMERS)
    change = spark.createDataFrame([customer(1, city="Goa"), customer(3)], schemas.CUSTOMERS)
    once = upserts.replace_by_key(target, change, "customer_id")
    twice = upserts.replace_by_key(once, change, "customer_id")
    assert sorted(once.collect()) == sorted(twice.collect())
    assert {(r.customer_id, r.city) for r in once.collect()} == {(1, "Goa"), (2, "Pune"), (3, "Pune")}


def test_assign_keys_dense_and_ordered(spark):
    # One hot key holding most rows, spread over many partitions.
    rows = [(1 if i % 3 else i, f"n{i}") for i in range(500)]
    df = spark.createDataFrame(rows, "k long, name string")
    keyed = assign_keys(df, ["k"], "sk", start=10, partitions=7).collect()
    sks = sorted(r.sk for r in keyed)
    assert sks == list(range(11, 511))
    by_sk = sorted(keyed, key=lambda r: r.sk)
    assert [r.k for r in by_sk] == sorted(r.k for r in by_sk)


def test_scd2_rules(spark):
    dim = scd2.scd2_initial(
        spark.createDataFrame(
            [customer(1, city=None), customer(2), customer(3), customer(4)], schemas.CUSTOMERS
        ),
        "customer_id",
        "customer_sk",
        "2024-02-01",
    )
    source = spark.createDataFrame(
        [
            customer(1, city=""),  # NULL -> empty string: no change
            customer(2, email="new@x"),  # untracked change only
            customer(3, city="Goa", email="b@x"),  # tracked change
            customer(5),  # new key; key 4 is missing from the source
        ],
        schemas.CUSTOMERS,
    )
    nxt = scd2.scd2_apply(dim, source, "customer_id", ["city", "segment"], "customer_sk", "2024-03-01")
    rows = sorted(nxt.collect(), key=lambda r: r.customer_sk)
    by_id = {}
    for r in rows:
        by_id.setdefault(r.customer_id, []).append(r)
    assert len(by_id[1]) == 1 and by_id[1][0].is_active and by_id[1][0].city is None
    assert len(by_id[2]) == 1 and by_id[2][0].email == "a@x"
    old, new = by_id[3]
    assert (old.is_active, old.end_date) == (False, D(2024, 3, 1))
    assert (new.is_active, new.effective_date, new.city, new.email) == (True, D(2024, 3, 1), "Goa", "b@x")
    assert new.customer_sk == 5 and by_id[5][0].customer_sk == 6
    assert by_id[4][0].is_active
    assert scd2.versions_as_of(nxt, "2024-03-01").where("customer_id = 3").first().city == "Goa"


def test_lifecycle_takes_earliest_and_keeps_unscanned(spark):
    o = orders(spark, [order(1), order(2)])
    ev = events(spark, [scan(1, 1, "pick", T(2024, 1, 1, 10)), scan(2, 1, "pick", T(2024, 1, 1, 9))])
    rows = {r.order_id: r for r in lifecycle.order_lifecycle(o, ev).collect()}
    assert rows[1].pick_time == T(2024, 1, 1, 9)
    assert rows[2].pick_time is None and rows[2].ship_time is None


def test_sla_breach_boundaries_and_score(spark):
    o = orders(spark, [order(i, pd=D(2024, 1, 3)) for i in range(1, 5)])
    ev = events(
        spark,
        [
            scan(1, 1, "ship", T(2024, 1, 2, 12)),
            scan(2, 2, "ship", T(2024, 1, 3, 0, 0, 0)),
            scan(3, 3, "ship", T(2024, 1, 3, 0, 0, 1)),
        ],
    )
    lc = lifecycle.order_lifecycle(o, ev)
    late = anomalies.sla_breaches(lc, "2024-07-01 00:00:00").collect()
    assert [r.id for r in late] == ["3"]
    assert kpis.sla_score(lc).first().sla_score == 50.0


def test_mispick_matches_substrings(spark):
    ev = events(
        spark,
        [
            scan(1, 7, "qc", T(2024, 1, 1), remarks="FAILED"),
            scan(2, 7, "qc", T(2024, 1, 1), remarks="no failure"),
            scan(3, 7, "qc", T(2024, 1, 1), remarks=None),
            scan(4, 7, "pick", T(2024, 1, 1), remarks="fail"),
        ],
    )
    assert anomalies.mispicks(ev, "2024-07-01 00:00:00").count() == 2


@pytest.mark.parametrize(
    "counts,flagged", [([1, 2, 5, 8], {"1"}), ([3, 3, 3, 15], {"4"})]
)
def test_workload_outliers(spark, counts, flagged):
    rows = []
    for emp, n in enumerate(counts, start=1):
        rows += [scan(len(rows) + i, 1, "pick", T(2024, 1, 1), emp=emp) for i in range(n)]
    found = anomalies.workload_outliers(events(spark, rows), "2024-07-01 00:00:00")
    assert {r.id for r in found.collect()} == flagged


def _seq(spark, stages):
    return events(
        spark, [scan(i, 1, s, T(2024, 1, 1, i)) for i, s in enumerate(stages)]
    )


@pytest.mark.parametrize(
    "stages,bad",
    [
        (["pick", "qc", "pack", "qc", "ship"], False),
        (["pick", "pack", "qc", "ship", "pick"], False),
        (["pack", "pick", "pack", "qc", "ship"], True),
        (["pick", "pack"], True),
        (["pick", "ship", "qc", "pack"], True),
    ],
)
def test_sequence_rule_matches_path_pattern(spark, stages, bad):
    ev = _seq(spark, stages)
    assert (lifecycle.sequence_violations(ev).count() == 1) == bad
    path = lifecycle.stage_paths(ev).first().path
    assert path == "->".join(stages)


def test_scans_of_one_order_are_judged_in_several_tasks(spark):
    ev = spark.range(12000).selectExpr(
        "id as event_id",
        "1L as order_id",
        "array('pick', 'pack', 'qc', 'ship')[int(id / 3000)] as event_type",
        "timestamp_ntz'2024-01-01 00:00:00' + make_dt_interval(0, 0, 0, id) as event_time",
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert lifecycle.path_slices(ev).count() > 4
        assert lifecycle.sequence_violations(ev).count() == 0
        assert lifecycle.sequence_violations(ev.where("event_type != 'qc'")).count() == 1
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_throughput_hours(spark):
    ev = events(
        spark,
        [scan(1, 1, "pick", T(2024, 1, 1, 8)), scan(2, 1, "pick", T(2024, 1, 1, 8, 59, 59)), scan(3, 1, "pick", T(2024, 1, 1, 10))],
    )
    assert [(r.hour, r.events_per_hour) for r in kpis.throughput(ev).collect()] == [
        (T(2024, 1, 1, 8), 2),
        (T(2024, 1, 1, 10), 1),
    ]


def test_productivity_counts_hour_boundaries(spark):
    emps = spark.createDataFrame(
        [
            (1, "a", "picker", T(2024, 1, 1, 8, 59), T(2024, 1, 1, 17, 1), "H", D(2020, 1, 1), "active"),
            (2, "b", "picker", T(2024, 1, 1, 8, 5), T(2024, 1, 1, 8, 55), "H", D(2020, 1, 1), "active"),
        ],
        schemas.EMPLOYEES,
    )
    dim = scd2.scd2_initial(emps, "employee_id", "employee_sk", "2024-02-01")
    ev = events(spark, [scan(i, 1, "pick", T(2024, 1, 1), emp=1 if i < 10 else 2) for i in range(11)])
    rows = {r.employee_id: r for r in kpis.productivity(ev, dim).collect()}
    assert (rows[1].shift_hours, rows[1].productivity_index) == (9, 1.11)
    assert (rows[2].shift_hours, rows[2].productivity_index) == (0, None)


def test_anomaly_rate_shares_id_space(spark):
    found = spark.createDataFrame(
        [("7", "SLA_BREACH"), ("7", "PRODUCTIVITY"), ("8", "MIS_PICK")], "id string, issue_type string"
    )
    o = orders(spark, [order(i) for i in range(4)])
    assert kpis.anomaly_rate(found, o).first().anomaly_rate == 50.0


def test_empty_inputs_give_null(spark):
    lc = lifecycle.order_lifecycle(orders(spark, []), events(spark, []))
    assert kpis.sla_score(lc).first().sla_score is None
    inv = spark.createDataFrame([], schemas.INVENTORY)
    assert kpis.inventory_score(inv).first().inventory_score is None
    found = spark.createDataFrame([], schemas.ANOMALIES)
    assert kpis.anomaly_rate(found, orders(spark, [])).first().anomaly_rate is None


def test_inventory_score_before_and_after_cleaning(spark):
    inv = spark.createDataFrame(
        [(i, "S", "n", "c", 5, r, 1, D(2024, 1, 1), "W") for i, r in [(1, 5), (2, 6), (3, 0)]],
        schemas.INVENTORY,
    )
    assert kpis.inventory_score(inv).first().inventory_score == 66.67
    assert anomalies.over_reserved(inv, "2024-07-01 00:00:00").count() == 1
    clean = cleansing.clean_inventory(inv)
    assert kpis.inventory_score(clean).first().inventory_score == 100.0


def test_governed_read_for_unprivileged_role(spark):
    dim = scd2.scd2_initial(
        spark.createDataFrame(
            [customer(1, state="AP", email=None), customer(2, state="TS"), customer(3, state=None), customer(4, state="AP ")],
            schemas.CUSTOMERS,
        ),
        "customer_id",
        "customer_sk",
        "2024-02-01",
    )
    rows = governance.governed_customers(dim, "ANALYST").collect()
    assert [(r.customer_id, r.email, r.phone) for r in rows] == [(1, "****@masked.com", "XXXXXX")]
    assert governance.governed_customers(dim, "SYSADMIN").count() == 4
    assert governance.governed_customers(dim, None).count() == 1
    assert governance.governed_customers(dim, "sysadmin").count() == 1


def test_a_feed_with_nothing_to_reject_has_an_empty_quarantine(spark, small, tmp_path):
    from dockflow.plans import quality

    for feed in ("orders", "customers", "employees", "inventory", "events"):
        rows = spark.read.parquet(f"{small}/{feed}_master.parquet")
        if feed == "customers":
            rows = rows.where("customer_id is not null")
        rows.write.parquet(f"{tmp_path}/{feed}_master.parquet")
    found = quality.quarantine_customers(spark, str(tmp_path))
    assert found.columns == [*rows_columns(spark, small), "reason"] and found.collect() == []


def rows_columns(spark, small):
    return spark.read.parquet(f"{small}/customers_master.parquet").columns


def test_hot_buyers_are_split_in_the_join_that_cleans_orders(spark, small, tmp_path):
    """With one buyer behind half of all orders, the final plan splits that buyer's partition."""
    from dockflow.operators import cleansing

    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        ids = spark.range(20_000).selectExpr("id", "if(id % 2 = 0, 7, id % 500) as customer_id")
        ids.repartition(8).write.parquet(f"{tmp_path}/orders")
        buyers = spark.range(500).withColumnRenamed("id", "customer_id")
        rule = cleansing.ParentRule("unknown buyer", "customer_id", buyers, "customer_id")
        orders = spark.read.parquet(f"{tmp_path}/orders")
        judged = cleansing.classify(orders, [rule])
        for checked in (cleansing.accepted(orders, [rule]), judged):
            assert len(checked.collect()) == 20_000
            assert "skew=true" in checked._jdf.queryExecution().executedPlan().toString()
        assert judged.where("reason is not null").count() == 0
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_long_and_short_orders_are_judged_alike(spark, monkeypatch):
    """Made-up scans: whatever counts as a long order, the same orders break the sequence."""
    rng = random.Random(5)
    scans = [
        (i, rng.choice([None, *range(40)]), rng.choice([*lifecycle.STAGES, None]), rng.choice([None, *range(50)]))
        for i in range(400)
    ]
    scans += [(1000 + 4 * o + i, 100 + o, stage, i) for o in range(9) for i, stage in enumerate(lifecycle.STAGES)]
    ev = spark.createDataFrame(scans, "event_id long, order_id long, event_type string, t long").selectExpr(
        "event_id", "order_id", "event_type", "cast(timestamp_seconds(t) as timestamp_ntz) as event_time"
    )
    paths = lifecycle.stage_paths(ev).collect()
    bad = {r.order_id for r in paths if not re.fullmatch("pick.*pack.*qc.*ship.*", r.path)}
    for most in (0, 9, 10_000):
        monkeypatch.setattr(lifecycle, "LONG_ORDER", most)
        found = [r.order_id for r in lifecycle.sequence_violations(ev).collect()]
        assert len(found) == len(bad) and set(found) == bad
    # Short orders are gathered by one shuffle of their scans, without a sort in ranges.
    assert "rangepartitioning" not in plan_that_ran(lifecycle.sequence_violations(ev))


def plan_that_ran(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


def test_rows_are_not_shuffled_to_meet_many_parents(spark, tmp_path, monkeypatch):
    settings = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"]
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k in settings:
            spark.conf.set(k, "-1")
        rows = spark.range(3000).selectExpr("id % 2900 as id", "if(id % 7 = 0, null, id % 500) as parent")
        rows.write.parquet(f"{tmp_path}/rows")
        rows = spark.read.parquet(f"{tmp_path}/rows")
        parents = spark.range(480).selectExpr("if(id = 3, null, id) as parent")
        plain, many = [cleansing.ParentRule("unknown", "parent", parents, "parent", many=m) for m in (False, True)]
        content = lambda df: sorted(map(repr, df.collect()))
        whole, ok = content(cleansing.classify(rows, [plain])), content(cleansing.accepted(rows, [plain]))
        for most in (cleansing.MOST_ORPHANS, 5):
            monkeypatch.setattr(cleansing, "MOST_ORPHANS", most)
            judged = [cleansing.classify(rows, [many]), cleansing.classify(rows, [many], "parent")]
            kept = cleansing.accepted(rows, [many])
            assert [content(df) for df in judged] == [whole, whole] and content(kept) == ok
            for df in (*judged, kept):
                assert ("SortMergeJoin" in plan_that_ran(df)) == (most == 5)
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
