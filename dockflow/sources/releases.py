"""Large tables kept as a base and small changes, and releases that readers see whole.

A merge into a table of millions of rows touches few of them, so it stores only those:

    clean/<feed>/version=<n>      the whole table as of version n, the base
    changes/<feed>/inserts/...    rows that a later version added
    changes/<feed>/updates/...    new values, one row per key that a later version changed

Reading joins them. After some merges the joined table is written as the next base.
Tables derived from these, such as the lifecycle, store the keys whose rows were computed
anew in place of updates; earlier rows with these keys no longer count.

A release is a list of the folders that make up each published table. It is one small
file, so it appears at once, and no table is copied to publish it.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from dockflow.operators.lookups import split_among
from dockflow.operators.upserts import apply_updates
from dockflow.sources.warehouse import Warehouse

#: Merges after which a table is written whole again.
COMPACT_AFTER = 12

BASE, INSERTS, UPDATES, REPLACED = "base", "inserts", "updates", "replaced"
_RELEASE = "table_name string, role string, folder string, version int, as_of date"


@dataclass(frozen=True)
class Part:
    """A folder of a table: its base, rows added since, new values of known keys, or
    keys whose earlier rows were replaced."""

    role: str
    folder: str
    version: int


def read_parts(
    wh: Warehouse,
    parts: list[Part],
    key: str | None = None,
    only: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """A table from its parts. Of several new values for one key the latest counts.

    ``only`` takes what is wanted of the rows, by columns that don't change, before
    new values are joined to them.

    A key's rows all come from one version, and updates only exist for keys that were
    known by then, so an update belongs to every row with its key.

    Only rows that may have changed are joined to changes; the others aren't shuffled.
    """
    folders = {
        role: [p for p in parts if p.role == role] for role in (BASE, INSERTS, UPDATES, REPLACED)
    }
    rows = _together(wh, folders[BASE] + folders[INSERTS])
    if folders[REPLACED]:
        gone = _together(wh, folders[REPLACED]).groupBy(F.col(key).alias("_key"))
        gone = gone.agg(F.max("_version").alias("_gone"))
        near, others = split_among(rows, key, _together(wh, folders[REPLACED]).select(key))
        near = near.join(gone, F.col(key).eqNullSafe(F.col("_key")), "left")
        near = near.where("_gone is null or _version >= _gone").drop("_key", "_gone")
        rows = near.unionByName(others)
    rows = rows.drop("_version")
    rows = only(rows) if only else rows
    if not folders[UPDATES]:
        return rows
    updates = _together(wh, folders[UPDATES])
    if len(folders[UPDATES]) > 1:
        values = [c for c in updates.columns if c not in (key, "_version")]
        latest = updates.groupBy(key).agg(F.max_by(F.struct(*values), "_version").alias("_latest"))
        updates = latest.select(key, "_latest.*")
    updates = updates.drop("_version")
    if only:  # few rows are left
        return apply_updates(rows, updates, key)
    near, others = split_among(rows, key, _together(wh, folders[UPDATES]).select(key))
    return apply_updates(near, updates, key).unionByName(others)


def _together(wh: Warehouse, parts: list[Part]) -> DataFrame:
    """The rows of some parts, with the ``_version`` each came with."""
    frames = [wh.read(p.folder).withColumn("_version", F.lit(p.version)) for p in parts]
    out = frames[0]
    for rows in frames[1:]:
        out = out.unionByName(rows.select(*out.columns))
    return out


class ChangingTable:
    """A versioned table that is changed without being written anew.

    Changes are inserts with ``UPDATES``, for clean tables, or with ``REPLACED`` keys,
    for tables derived from them.
    """

    def __init__(
        self,
        wh: Warehouse,
        name: str,
        key: str,
        compact_after: int = COMPACT_AFTER,
        layer: str = "clean",
        change: str = UPDATES,
    ):
        self.wh, self.name, self.key, self.compact_after = wh, name, key, compact_after
        self.base, self.change = f"{layer}/{name}", change
        self.changes = {role: f"changes/{name}/{role}" for role in (INSERTS, change)}

    def version(self, below: int | None = None) -> int | None:
        """The newest version, of those below a given one."""
        found = [self.wh.latest_version(t, below) for t in (self.base, self.changes[self.change])]
        return max((v for v in found if v is not None), default=None)

    def parts(self, version: int | None = None, base_below: int | None = None) -> list[Part]:
        """The folders of a version, scans replayed onto it or its predecessors included."""
        version = self.version() if version is None else version
        below = version + 1 if base_below is None else base_below
        base = self.wh.latest_version(self.base, below)
        if base is None:
            raise FileNotFoundError(f"{self.wh.path(self.base)} has no version up to {version}")
        parts = [Part(BASE, f"{self.base}/version={base}", base)]
        for role, table in self.changes.items():
            later = [v for v in self.wh.versions(table) if base < v <= version]
            parts += [Part(role, f"{table}/version={v}", v) for v in later]
        for onto, run in self._replays():
            if base <= onto <= version:
                parts.append(Part(INSERTS, f"replays/{self.name}/onto={onto}/run={run}", onto))
        return parts

    def changed_since(self, before: list[Part]) -> list[Part]:
        """The changes that are newer than the given parts of this table."""
        last, known = max(p.version for p in before), {p.folder for p in before}
        parts = [
            Part(role, f"{table}/version={v}", v)
            for role, table in self.changes.items()
            for v in self.wh.versions(table)
            if v > last
        ]
        replays = [p for p in self.parts() if p.folder.startswith("replays/")]
        return parts + [p for p in replays if p.folder not in known]

    def _replays(self) -> list[tuple[int, str]]:
        try:
            files = self.wh.read("replays", self.name).inputFiles()
        except AnalysisException:  # nothing was replayed
            return []
        return sorted({(int(a), b) for a, b in re.findall(r"/onto=(\d+)/run=([^/]+)/", "\n".join(files))})

    def read(
        self, version: int | None = None, only: Callable[[DataFrame], DataFrame] | None = None
    ) -> DataFrame:
        """The table as of a version, or what ``only`` takes of it (see ``read_parts``)."""
        return read_parts(self.wh, self.parts(version), self.key, only)

    def added(self, version: int) -> DataFrame:
        """The rows that a version added: all of them, if it is the first."""
        inserts = self.changes[INSERTS]
        table = inserts if version in self.wh.versions(inserts) else self.base
        return self.wh.read_version(table, version)

    def rows(self, version: int | None = None) -> DataFrame:
        """As ``read``, but columns that merges change hold old values: for reading keys only."""
        parts = [p for p in self.parts(version) if p.role != UPDATES]
        return read_parts(self.wh, parts)

    def write_changes(self, changed: DataFrame, inserts: DataFrame, version: int) -> None:
        """Store updates, or replaced keys, and new rows as ``version``; a retry replaces
        its own folders."""
        self.wh.write_version(inserts, self.changes[INSERTS], version)
        self.wh.write_version(changed, self.changes[self.change], version)
        base = self.wh.latest_version(self.base, version)
        if version - base >= self.compact_after:
            whole = read_parts(self.wh, self.parts(version, base_below=version), self.key)
            self.wh.write_version(whole, self.base, version)


class Release:
    """Published tables of one load, made ``as_of`` a day. They stay as they are while
    later loads are published."""

    def __init__(
        self,
        wh: Warehouse,
        number: int,
        as_of: dt.date | None,
        tables: dict[str, list[Part]],
        keys: dict[str, str],
    ):
        self.wh, self.number, self.as_of, self.tables, self.keys = wh, number, as_of, tables, keys

    def table(self, name: str) -> DataFrame:
        return read_parts(self.wh, self.tables[name], self.keys.get(name))

    def rows(self, name: str) -> DataFrame:
        """As ``table``, but columns that merges change hold old values: for counting only."""
        parts = [p for p in self.tables[name] if p.role != UPDATES]
        return read_parts(self.wh, parts, self.keys.get(name))


class Releases:
    """The releases of a warehouse; ``keys`` names the key of tables that have changes."""

    def __init__(self, wh: Warehouse, keys: dict[str, str]):
        self.wh, self.keys = wh, keys

    def latest(self) -> Release | None:
        number = self.wh.latest_version("gold/releases", fresh=True)
        if number is None:
            return None
        tables: dict[str, list[Part]] = {}
        rows = self.wh.read_version("gold/releases", number).collect()  # a row per folder
        for r in rows:
            tables.setdefault(r.table_name, []).append(Part(r.role, r.folder, r.version))
        return Release(self.wh, number, rows[0].as_of, tables, self.keys)

    def publish(
        self, tables: dict[str, list[Part]], keep: dt.timedelta, as_of: dt.date | None = None
    ) -> None:
        """Make these the tables that readers see.

        Folders of the release before are removed once they have been replaced for
        as long as ``keep``, if this process wrote them.
        """
        before = self.latest()
        rows = [(t, p.role, p.folder, p.version, as_of) for t, parts in tables.items() for p in parts]
        listed = self.wh.spark.createDataFrame(rows, _RELEASE).coalesce(1)
        self.wh.write_version(listed, "gold/releases", before.number + 1 if before else 0)
        used = {p.folder for parts in tables.values() for p in parts}
        if before:
            self.wh.replaced({p.folder for parts in before.tables.values() for p in parts} - used)
        self.wh.remove_replaced(keep, used)
