"""Table layout of a warehouse root and versioned Parquet tables.

    <root>/raw/<feed>_master      landed rows and their source file (load_id),
    <root>/raw/<feed>_inc         partitioned by landing batch
    <root>/loads/<feed>_inc       what became of every landed file
    <root>/clean/<feed>           partitioned by version
    <root>/changes/<feed>         changes since a clean version (see ``releases``)
    <root>/gold/<table>           dimensions, lifecycle and findings by version
    <root>/gold/releases          which folders make up the published tables
    <root>/gold/finding_counts    findings per kind and id, by run date
    <root>/gold/kpis              KPIs after each load, by run date
    <root>/quarantine/<feed>      partitioned by stage and batch
    <root>/replays/events         scans taken out of quarantine, by clean version
    <root>/_checkpoints/<query>   one streaming checkpoint per consumer

Parquet cannot update a table that is being read, so a table that is
rewritten from its own previous state is kept in ``version=<n>``
partitions: version n+1 is computed from version n and written into its
own folder. A retry of the same step rewrites the same partition, so steps
are idempotent.
"""

from __future__ import annotations

import datetime as dt
import re
import tempfile
import uuid
import threading
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

_VERSION = re.compile(r"/version=(\d+)/")


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    In local mode, where no folder is configured, a private one is made and
    registered; on a cluster an unset folder is an error, because a
    machine-local folder would not survive the loss of an executor.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if folder:
        return folder.rstrip("/")
    master = spark.conf.get("spark.master", "")
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="dockflow-")
    spark.sparkContext.setCheckpointDir(folder)
    try:
        spark.conf.set("spark.checkpoint.dir", folder)
    except Exception:
        # Some deployments refuse runtime changes of core settings; the
        # context's checkpoint folder set above is what later calls use.
        return spark.sparkContext.getCheckpointDir().rsplit("/", 1)[0]
    return folder


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make DataFrame.checkpoint() usable: register the shared folder if needed."""
    folder = shared_folder(spark)
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)


def new_root(spark: SparkSession, name: str) -> str:
    """A fresh warehouse root for one run, inside the shared folder."""
    return f"{shared_folder(spark)}/dockflow/{name}-{uuid.uuid4().hex[:12]}"


@dataclass
class Warehouse:
    spark: SparkSession
    root: str
    # Versions known to this process, per table; filled from the file listing
    # on first use (e.g. after a restart) and kept current by write_version.
    _known: dict[str, set[int]] = field(default_factory=dict, repr=False)
    # Version folders that this process wrote, and when it replaced some of them.
    _written: set[str] = field(default_factory=set, repr=False)
    _replaced: dict[str, dt.datetime] = field(default_factory=dict, repr=False)
    _lock: threading.Lock = field(default_factory=threading.Lock, repr=False)

    def path(self, *parts: str) -> str:
        return "/".join([self.root.rstrip("/"), *parts])

    def checkpoint(self, query: str) -> str:
        return self.path("_checkpoints", query)

    # Plain tables.

    def write(self, df: DataFrame, *parts: str) -> None:
        df.write.mode("overwrite").parquet(self.path(*parts))

    def read(self, *parts: str) -> DataFrame:
        return self.spark.read.parquet(self.path(*parts))

    def exists(self, *parts: str) -> bool:
        try:
            self.spark.read.parquet(self.path(*parts)).schema
        except AnalysisException:
            return False
        return True

    # Partitioned tables written one partition at a time.

    def write_partition(self, df: DataFrame, table: str, **partition: object) -> None:
        """Replace exactly one partition of ``table`` (idempotent on retry).

        The partition's own folder is written, so an empty one has a schema too.
        """
        self.write(df, table, *[f"{name}={value}" for name, value in partition.items()])

    # Versioned tables.

    def versions(self, table: str) -> list[int]:
        """Versions present: from the file listing the first time (no data is
        read), then from this process's own writes."""
        with self._lock:
            if table not in self._known:
                try:
                    files = self.spark.read.parquet(self.path(table)).inputFiles()
                except AnalysisException:
                    files = []
                found = {int(m.group(1)) for f in files for m in [_VERSION.search(f)] if m}
                if found:
                    self._known[table] = found
            return sorted(self._known.get(table, set()))

    def latest_version(
        self, table: str, below: int | None = None, fresh: bool = False
    ) -> int | None:
        """The newest version; ``fresh`` also sees what other processes wrote."""
        if fresh:
            with self._lock:
                self._known.pop(table, None)
        vs = [v for v in self.versions(table) if below is None or v < below]
        return vs[-1] if vs else None

    def write_version(self, df: DataFrame, table: str, version: int) -> None:
        self.versions(table)
        self.write_partition(df, table, version=version)
        with self._lock:
            self._known.setdefault(table, set()).add(version)
            self._written.add(f"{table}/version={version}")

    def read_version(self, table: str, version: int | None = None) -> DataFrame:
        if version is None:
            version = self.latest_version(table)
            if version is None:
                raise FileNotFoundError(f"{self.path(table)} has no version")
        return self.spark.read.parquet(self.path(table, f"version={version}"))

    # Removal of what later versions have replaced.

    def replaced(self, folders: set[str]) -> None:
        """Note that version folders are out of use from now on."""
        for folder in folders & self._written:
            self._replaced.setdefault(folder, dt.datetime.now())

    def remove_replaced(self, after: dt.timedelta, used: set[str]) -> None:
        """Remove folders that this process wrote and replaced at least ``after`` ago."""
        for folder, since in list(self._replaced.items()):
            if folder in used:  # in use again, for example after a retried merge
                del self._replaced[folder]
            elif dt.datetime.now() - since >= after:
                path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path(folder))
                path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
                table, version = folder.rsplit("/version=", 1)
                with self._lock:
                    self._known.get(table, set()).discard(int(version))
                    self._written.discard(folder)
                del self._replaced[folder]
