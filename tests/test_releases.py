"""Tables stored as a base and changes, and releases of them; all rows are made up."""

import datetime as dt
import os
import random

import pytest

from dockflow.operators.upserts import find_changes, upsert
from dockflow.plans import refreshes
from dockflow.sources.releases import BASE, ChangingTable, Part, Releases
from dockflow.sources.warehouse import Warehouse, new_root
from tests.compare import diff, duckdb_rows, same

SCHEMA = "id long, a string, b long, c string"


def rows(rng, n, most=30):
    pick = lambda *values: rng.choice(values)
    return [(pick(None, *range(most)), pick(None, "x", "y"), pick(None, 1, 2), pick("k", "l")) for _ in range(n)]


def content(df):
    return sorted(map(repr, df.collect()))


def test_changes_give_the_same_table_as_whole_merges(spark):
    rng = random.Random(8)
    wh = Warehouse(spark, new_root(spark, "test_changes"))
    table = ChangingTable(wh, "orders", "id", compact_after=3)
    expected = spark.createDataFrame(rows(rng, 40), SCHEMA)
    wh.write_version(expected, table.base, 0)
    for version in range(1, 6):
        changes = spark.createDataFrame(rows(rng, 12, 30 + 5 * version), SCHEMA).distinct()
        expected, clash = upsert(expected, changes, "id", ["a", "b"])
        expected = expected.checkpoint()
        keys = table.rows(table.version(below=version)).select("id")
        updates, inserts, left_out = find_changes(keys, changes, "id", ["a", "b"])
        assert content(left_out) == content(clash)
        for _ in range(2):  # a retried merge leaves the same table
            table.write_changes(updates, inserts, version)
        assert content(table.read()) == content(expected)
        assert updates.count() + inserts.count() <= 12
        # The keys have been read already, and what isn't wanted meets no new values.
        assert not updates.inputFiles() and not inserts.inputFiles()
        few = lambda df: df.select("id", "a").where("id < 9")
        assert content(table.read(only=few)) == content(few(expected))
    assert wh.versions(table.base) == [0, 3]
    restarted = ChangingTable(Warehouse(spark, wh.root), "orders", "id")
    assert content(restarted.read()) == content(expected)


def test_readers_keep_their_release_until_it_is_removed(spark):
    wh = Warehouse(spark, new_root(spark, "test_release"))
    releases, day = Releases(wh, {}), dt.timedelta(days=1)
    assert releases.latest() is None
    for version in range(3):
        wh.write_version(spark.range(version + 1), "gold/facts", version)
        parts = {"facts": [Part(BASE, f"gold/facts/version={version}", version)]}
        if version < 2:
            releases.publish(parts, day)
        if version == 0:
            early = Releases(Warehouse(spark, wh.root), {}).latest()
    assert [early.table("facts").count(), releases.latest().table("facts").count()] == [1, 2]
    # Another process removes nothing that it didn't write.
    Releases(Warehouse(spark, wh.root), {}).publish(parts, dt.timedelta(0))
    assert early.table("facts").count() == 1
    releases.publish(parts, dt.timedelta(0))
    assert wh.versions("gold/facts") == [1, 2]
    assert releases.latest().table("facts").count() == 3
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        early.table("facts")


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_readers_during_a_refresh(spark, data_root, folder):
    folder = os.path.join(data_root, folder)
    found = refreshes.read_during_refresh(spark, folder)
    columns, expected = duckdb_rows(folder, refreshes.READ_DURING_REFRESH_SQL)
    assert found.columns == columns
    got = found.collect()
    assert same(got, expected), diff(got, expected)
