"""Rows of large tables are found by key without joining whole tables; all rows are made up."""

from pyspark.sql import functions as F

from dockflow.operators import cleansing, lifecycle, scd2, upserts
from dockflow.operators.lookups import split_among
from dockflow.plans import pipeline
from dockflow.sources import releases
from dockflow.sources.warehouse import Warehouse, new_root


def numbered(spark, n, **columns):
    made = [F.lit(value).alias(name) for name, value in columns.items()]
    return spark.range(n).select("id", *made)


def test_few_other_rows_are_taken_for_known_ones(spark):
    rows = spark.range(50_000).select(F.when(F.col("id") > 0, F.col("id")).alias("id"))
    keys = spark.createDataFrame([(None,), (7,), (7,), (49_999,), (-3,)], "key int")
    near, others = split_among(rows, "id", keys)
    found = {r.id for r in near.collect()}
    assert {None, 7, 49_999} <= found and len(found) < 10
    assert near.count() + others.count() == 50_000
    assert near.unionByName(others).distinct().count() == 50_000


def test_reading_joins_changes_to_few_rows(spark, monkeypatch):
    joined = []

    def counted(rows, updates, key):
        joined.append(rows.count())
        return upserts.apply_updates(rows, updates, key)

    monkeypatch.setattr(releases, "apply_updates", counted)
    table = releases.ChangingTable(Warehouse(spark, new_root(spark, "test_few")), "scans", "id")
    table.wh.write_version(numbered(spark, 20_000, stage="pick"), table.base, 0)
    table.write_changes(numbered(spark, 5, stage="pack"), numbered(spark, 0, stage="qc"), 1)
    assert {r.stage: r["count"] for r in table.read().groupBy("stage").count().collect()} == {"pick": 19_995, "pack": 5}
    assert 5 <= joined[0] < 20


def test_merges_look_at_few_rows_of_a_table(spark, monkeypatch):
    seen = []
    dedup = cleansing.dedup
    monkeypatch.setattr(cleansing, "dedup", lambda rows: seen.append(rows.count()) or dedup(rows))
    table, changes = numbered(spark, 20_000, city="Pune"), numbered(spark, 5, city="Goa")
    merged = upserts.replace_by_key(table, changes, "id")
    assert {r.city: r["count"] for r in merged.groupBy("city").count().collect()} == {"Pune": 19_995, "Goa": 5}
    assert 5 <= seen[0] < 20


def test_change_keys_meet_few_keys_of_a_table(spark, monkeypatch):
    seen = []

    def counted(*lookup):
        found = split_among(*lookup)[0]
        seen.append(found.count())
        return found

    monkeypatch.setattr(upserts, "maybe_among", counted)
    changes = spark.range(19_990, 20_010).withColumn("city", F.lit("Goa"))
    updates, inserts, clash = upserts.find_changes(spark.range(20_000), changes, "id", ["city"])
    assert (updates.count(), inserts.count(), clash.count()) == (10, 10, 0)
    assert 10 <= seen[0] < 30


def test_only_keys_with_another_value_need_new_versions(spark):
    schema = "id long, city string"
    active = spark.createDataFrame([(1, None), (2, "Goa"), (3, "Goa"), (3, "Pune"), (4, "Goa"), (None, "Goa")], schema)
    source = spark.createDataFrame([(1, ""), (2, "Pune"), (3, "Goa"), (5, "Goa"), (None, "Goa")], schema)
    found = scd2._unsettled(active, source, "id", ["city"]).collect()
    assert {r[0] for r in found} == {2, 3, 5, None} and len(found) == 4


def test_stage_times_decide_most_sequences(spark, monkeypatch):
    looked_at = []
    by_path = lifecycle._path_violations

    def counted(scans):
        looked_at.append({r.order_id for r in scans.select("order_id").distinct().collect()})
        return by_path(scans)

    monkeypatch.setattr(lifecycle, "_path_violations", counted)
    paths = {
        1: "pick1 pack2 qc3 ship4",
        2: "pack1 pick2 pack3 qc4 ship5",  # begins with another stage
        3: "pick1 pack2 ship3 qc4",
        4: "pick1 qc2 pack3 qc4 ship5",  # in turn, but only all scans show it
        5: "pick1 pack1 qc2 ship3",  # the ids decide
        6: "pick1 pack2 qc3",
    }
    made = [(o, i, s[:-1], int(s[-1])) for o, path in paths.items() for i, s in enumerate(path.split())]
    scans = spark.createDataFrame(made, "order_id long, event_id long, event_type string, hour int")
    scans = scans.withColumn("event_time", F.expr("make_timestamp_ntz(2024, 1, 1, hour, 0, 0)"))
    assert {r.order_id for r in lifecycle.sequence_violations(scans).collect()} == {2, 3, 6}
    assert looked_at == [{4, 5}]


def test_landing_reads_a_feed_once(spark, small, monkeypatch):
    read = spark.sparkContext.accumulator(0)

    def counted(name):
        read.add(1)
        return name

    stream = pipeline.stream_feed
    named = F.udf(counted)
    monkeypatch.setattr(
        pipeline, "stream_feed", lambda *a, **k: stream(*a, **k).withColumn("load_id", named("load_id"))
    )
    pipe = pipeline.Pipeline(spark, small, new_root(spark, "test_landing"))
    pipe.land_master("employees")
    assert read.value == pipe.raw_master("employees").count() > 0
