"""The stored pipeline: first load, landing of increments, merges driven by
change streams, republishing, dimension versioning and findings.

Every step reads its inputs from tables written by earlier steps, so each
step starts from a short plan and a lost executor only repeats that step.
Merges run as Structured Streaming queries over the raw increment tables
with ``foreachBatch`` and ``availableNow``: micro-batch ``e`` of a feed's
merge reads the newest version of the clean table below ``e + 1`` and
writes version ``e + 1``: for orders and scans only what changed. A batch that
is retried after a failure rewrites the same version and the same quarantine
partition, and the checkpoint guarantees that no committed batch is delivered
again, so a restart applies each increment row once.

Readers see the tables of the last complete load, whatever a running or
interrupted refresh has written since.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType
from pyspark.sql import types as T

from dockflow import schemas
from dockflow.functions.columns import date_lit, id_text, ntz
from dockflow.operators import anomalies, cleansing, kpis, scd2, upserts
from dockflow.operators.lifecycle import ORDER_KEYS, order_lifecycle
from dockflow.operators.lookups import maybe_among
from dockflow.plans.loads import FIRST_RUN_DATE, REFRESH_RUN_DATE, midnight
from dockflow.sources.feeds import (
    FeedSchemaError,
    feed_path,
    file_problem,
    read_files,
    stream_feed,
)
from dockflow.sources.releases import (
    BASE,
    REPLACED,
    UPDATES,
    ChangingTable,
    Part,
    Release,
    Releases,
)
from dockflow.sources.warehouse import Warehouse, ensure_checkpoint_dir

LOAD_ID = "load_id"
LANDING = "landing"

# Tables a load reports, in report order.
RAW_TABLES = [f"{f}_raw" for f in schemas.FEED_ORDER]
CLEAN_TABLES = [f"{f}_clean" for f in schemas.FEED_ORDER]
PUBLISHED = {"fact_orders": "orders", "fact_events": "events", "dim_inventory": "inventory"}
DIMENSIONS = {
    "dim_customers": ("customers", "customer_id", "customer_sk", ["city", "segment"]),
    "dim_employees": ("employees", "employee_id", "employee_sk", ["role"]),
}
# Clean tables that merges change in place of rewriting them, and their keys.
CHANGING = {"orders": "order_id", "events": "event_id"}
# Tables derived from them order by order, and their keys.
DERIVED = {"order_lifecycle": "order_id", "order_findings": "id"}
# Replaced table versions stay this long for readers that began on them.
KEEP_REPLACED = dt.timedelta(days=1)

REPORTED = [
    *RAW_TABLES,
    *CLEAN_TABLES,
    *PUBLISHED,
    *DIMENSIONS,
    "anomalies",
    "quarantine",
    "order_lifecycle",
]


def run_together(steps: list[Callable[[], None]]) -> None:
    """Run independent steps as concurrent Spark jobs and wait for all.

    Each step is a short job over its own tables; submitting them together
    lets the scheduler fill idle cores instead of waiting on each job's
    latency. The first failure is raised after every step has finished.
    """
    if len(steps) == 1:
        steps[0]()
        return
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        futures = [pool.submit(step) for step in steps]
    for f in futures:
        f.result()


def _landed(feed: str) -> T.StructType:
    """Columns of a raw table: the feed's own, the source file, the landing batch."""
    extra = [T.StructField(LOAD_ID, T.StringType()), T.StructField(LANDING, T.StringType())]
    return T.StructType([*schemas.FEEDS[feed][0], *extra])


def released(release: Release, table: str) -> DataFrame:
    """A published table as one load left it; findings carry the time of that load."""
    if table != "anomalies":
        return release.table(table)
    found = release.table("order_findings").unionByName(release.table("other_findings"))
    return found.select("*", ntz(midnight(release.as_of)).alias("detected_at"))


class Pipeline:
    """Jobs over one warehouse root, fed from one folder of feed tables.

    Feeds arrive as Parquet or, with ``fmt="csv"``, as delimited text. Table
    versions out of use for ``keep_replaced`` are removed when a load is published.
    """

    def __init__(
        self,
        spark: SparkSession,
        feeds_folder: str,
        root: str,
        fmt: str = "parquet",
        keep_replaced: dt.timedelta = KEEP_REPLACED,
    ):
        self.spark = spark
        self.folder = feeds_folder
        self.fmt = fmt
        self.keep_replaced = keep_replaced
        self.wh = Warehouse(spark, root)
        self.changing = {f: ChangingTable(self.wh, f, key) for f, key in CHANGING.items()}
        self.derived = {
            t: ChangingTable(self.wh, t, key, layer="gold", change=REPLACED) for t, key in DERIVED.items()
        }
        keys = DERIVED | {t: CHANGING[f] for t, f in PUBLISHED.items() if f in CHANGING}
        self.releases = Releases(self.wh, keys)
        ensure_checkpoint_dir(spark)

    # Raw layer.

    def land(self, feed: str, load: str) -> None:
        """Land the files of ``<feed>_<load>`` unchanged; each file is loaded once.

        A record of every file is kept. One that lacks a column adds no row; the
        others are loaded all the same, and then the load fails, naming file and column.

        A landing batch that is retried replaces its own folder. Merges start
        only after the landing has ended, so they never see a replaced file.
        """
        name = f"{feed}_master" if load == "master" else f"{feed}_inc"
        problems: list[FeedSchemaError] = []

        def on_batch(batch: DataFrame, epoch: int) -> None:
            landing = {LANDING: f"{load}-{epoch}"}
            wrong: dict[str, FeedSchemaError] = {}
            self.wh.write_partition(batch, f"raw/{name}", **landing)
            stored = lambda: self.wh.read("raw", name, f"{LANDING}={load}-{epoch}")
            if self.fmt == "parquet":
                # Their names are read from what was written, which needs no other column.
                files = [r[0] for r in stored().select(LOAD_ID).distinct().collect()]  # a row per file
                found = {file: file_problem(self.spark, file, feed) for file in files}
                wrong = {file: problem for file, problem in found.items() if problem}
                sound = [file for file in files if file not in wrong]
                if wrong:
                    batch = read_files(self.spark, sound, feed) if sound else batch.limit(0)
                    self.wh.write_partition(batch, f"raw/{name}", **landing)
            record = stored().groupBy(LOAD_ID).agg(F.count(F.lit(1)).alias("rows")).select(
                LOAD_ID, "rows", *[F.lit(None).cast("string").alias(c) for c in ("problem", "missing_column")]
            )
            failed = [(file, 0, str(p), p.missing) for file, p in wrong.items()]
            if failed:
                record = record.unionByName(self.spark.createDataFrame(failed, record.schema))
            self.wh.write_partition(record, f"loads/{name}", **landing)
            problems.extend(wrong.values())

        source = stream_feed(
            self.spark, feed_path(self.folder, f"{feed}_{load}", self.fmt), feed, self.fmt, check=False
        )
        query = (
            source.writeStream.foreachBatch(on_batch)
            .option("checkpointLocation", self.wh.checkpoint(f"land_{feed}_{load}"))
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
        if problems:
            raise FeedSchemaError("; ".join(map(str, problems)), problems[0].missing)

    def loads(self, feed: str, load: str = "inc") -> DataFrame:
        """The record of landed files: ``load_id``, ``rows``, the ``problem`` and
        ``missing_column`` of those that failed, and the ``landing`` they came with."""
        return self.wh.read("loads", f"{feed}_master" if load == "master" else f"{feed}_inc")

    def land_master(self, feed: str) -> None:
        self.land(feed, "master")

    def land_increment(self, feed: str, load: str = "inc") -> None:
        self.land(feed, load)

    def raw_master(self, feed: str) -> DataFrame:
        table = self.wh.path("raw", f"{feed}_master")
        return self.spark.read.schema(_landed(feed)).parquet(table).drop(LOAD_ID, LANDING)

    def raw_increment(self, feed: str) -> DataFrame | None:
        if not self.wh.exists("raw", f"{feed}_inc"):
            return None
        table = self.wh.path("raw", f"{feed}_inc")
        return self.spark.read.schema(_landed(feed)).parquet(table).drop(LANDING)

    def raw(self, feed: str) -> DataFrame:
        """The whole raw table: master rows and every landed increment row."""
        master = self.raw_master(feed)
        inc = self.raw_increment(feed)
        return master if inc is None else master.unionByName(inc.drop(LOAD_ID))

    def changes(self, feed: str) -> DataFrame:
        """Change stream of a raw table: increment rows as they are landed."""
        table = self.wh.path("raw", f"{feed}_inc")
        return self.spark.readStream.schema(_landed(feed)).parquet(table).drop(LANDING)

    def pending_changes(self, feed: str, consumer: str) -> DataFrame:
        """Peek at the rows ``consumer`` has not committed yet, without consuming."""
        inc = self.raw_increment(feed)
        if inc is None:
            return self.spark.createDataFrame([], schemas.FEEDS[feed][0])
        if self.wh.exists("_consumed", consumer):
            done = self.wh.read("_consumed", consumer).select(LOAD_ID).distinct()
            inc = inc.join(done, LOAD_ID, "left_anti")
        return inc.select(*schemas.columns(feed))

    # Clean layer.

    def clean(self, feed: str, version: int | None = None) -> DataFrame:
        """A clean table, scans replayed onto that version included."""
        if feed in self.changing:
            return self.changing[feed].read(version)
        return self.wh.read_version(f"clean/{feed}", version)

    def quarantine(self, df: DataFrame, feed: str, stage: str, batch: int) -> None:
        """Write rejected rows of a feed as one (stage, batch) partition of quarantine."""
        self.wh.write_partition(df, f"quarantine/{feed}", stage=stage, batch=batch)

    def quarantined(self, feed: str, stage: str | None = None, batch: int | None = None) -> DataFrame:
        parts = ["quarantine", feed]
        if stage is not None:
            parts.append(f"stage={stage}")
            if batch is not None:
                parts.append(f"batch={batch}")
        if not self.wh.exists(*parts):  # nothing was rejected
            fields = [*schemas.FEEDS[feed][0], StructField("reason", StringType())]
            return self.spark.createDataFrame([], StructType(fields))
        rows = self.wh.read(*parts).drop("stage", "batch")
        if not self.wh.exists("replays", feed):
            return rows
        replayed = self.wh.read("replays", feed).select(
            *[F.col(c).alias(f"_replayed_{c}") for c in schemas.columns(feed)]
        )
        same = F.col("reason") == "order_unknown"
        for c in schemas.columns(feed):
            same = same & F.col(c).eqNullSafe(F.col(f"_replayed_{c}"))
        return rows.join(replayed, same, "left_anti")

    def replay_events(self, run_date: dt.date) -> DataFrame:
        """Take scans out of quarantine whose order has become known since.

        They join the clean scans, unless a scan with their id is loaded
        already, and a new release follows. Both the clean table and the
        quarantine are read through the one folder written here, so a stop
        never leaves a scan in both or in neither.
        """
        known = self.quarantined("events").where(F.col("reason") == "order_unknown")
        known = known.drop("reason").distinct()
        for column, parents in (("order_id", self.changing["orders"].rows()), ("employee_id", self.clean("employees"))):
            keys = parents.select(F.col(column).alias("_parent"))
            known = known.join(keys, F.col(column) == F.col("_parent"), "left_semi")
        loaded = self.changing["events"].rows().select(F.col("event_id").alias("_loaded"))
        known = known.join(loaded, F.col("event_id") == F.col("_loaded"), "left_anti")
        version = self.changing["events"].version()
        replay = ["replays", "events", f"onto={version}", f"run=r-{uuid.uuid4().hex}"]
        self.wh.write(known, *replay)
        self.detect(run_date)
        self.publish(run_date)
        return self.wh.read(*replay)

    def first_clean(self, feeds: list[str] | None = None) -> None:
        """Clean the landed master feeds into version 0, quarantining rejects.

        Orders are checked against the raw customers, scans against the raw orders
        and employees, so those must be landed too.
        """
        raw = self.raw_master
        rules = {
            "orders": lambda: cleansing.order_rules(raw("customers")),
            "customers": cleansing.customer_rules,
            "employees": cleansing.employee_rules,
            "inventory": cleansing.inventory_rules,
            "events": lambda: cleansing.event_rules(raw("orders"), raw("employees")),
        }

        def clean_one(feed: str) -> None:
            # One pass decides every row; both outputs are written from it.
            together = "order_id" if feed in CHANGING else None
            judged = cleansing.classify(raw(feed), rules[feed](), together).persist()
            try:
                ok = judged.where(F.col("reason").isNull()).drop("reason")
                self.wh.write_version(ok, f"clean/{feed}", 0)
                self.quarantine(judged.where(F.col("reason").isNotNull()), feed, "initial", 0)
            finally:
                judged.unpersist()

        run_together([lambda f=feed: clean_one(f) for feed in feeds or schemas.FEED_ORDER])

    # Published layer.

    def _parts(self, table: str) -> list[Part]:
        """The folders of the newest version of a table that is published."""
        feed = PUBLISHED.get(table)
        if feed in self.changing:
            return self.changing[feed].parts()
        if table in self.derived:
            return self.derived[table].parts() if self.derived[table].version() is not None else []
        stored = f"clean/{feed}" if feed else f"gold/{table}"
        version = self.wh.latest_version(stored)
        return [Part(BASE, f"{stored}/version={version}", version)] if version is not None else []

    def publish(self, run_date: dt.date | None = None) -> None:
        """Make the newest facts, stock list, dimensions, lifecycle and findings the ones
        that readers see, all at once and without copying them."""
        names = [*PUBLISHED, *DIMENSIONS, *DERIVED, "other_findings"]
        tables = {name: self._parts(name) for name in names}
        self.releases.publish({k: v for k, v in tables.items() if v}, self.keep_replaced, run_date)

    def release(self) -> Release:
        """The published tables as they are now; later loads don't change them."""
        found = self.releases.latest()
        if found is None:
            raise FileNotFoundError(f"{self.wh.root}: nothing is published")
        return found

    def published(self, table: str) -> DataFrame:
        return released(self.release(), table)

    def dimension(self, name: str, version: int | None = None) -> DataFrame:
        return self.wh.read_version(f"gold/{name}", version)

    def first_dimensions(self, run_date: dt.date) -> None:
        def first(name: str) -> None:
            feed, key, sk, _ = DIMENSIONS[name]
            dim = scd2.scd2_initial(self.clean(feed, 0), key, sk, run_date)
            self.wh.write_version(dim, f"gold/{name}", 0)

        run_together([lambda n=name: first(n) for name in DIMENSIONS])

    def version_dimensions(self, run_date: dt.date, names: list[str] | None = None) -> None:
        """Type-2 update of each dimension from the newest clean source.

        Dimension version n is derived from clean version n, so a rerun with
        no new source version leaves the dimension as it is.
        """
        def version(name: str) -> None:
            feed, key, sk, tracked = DIMENSIONS[name]
            source_version = self.wh.latest_version(f"clean/{feed}")
            if source_version in self.wh.versions(f"gold/{name}"):
                return
            previous = self.dimension(
                name, self.wh.latest_version(f"gold/{name}", below=source_version)
            )
            # Clean rows are distinct.
            source = self.clean(feed, source_version)
            nxt = scd2.scd2_apply(previous, source, key, tracked, sk, run_date)
            self.wh.write_version(nxt, f"gold/{name}", source_version)

        run_together([lambda n=name: version(n) for name in names or list(DIMENSIONS)])

    def detect(self, run_date: dt.date) -> None:
        """Bring the lifecycle and the findings up to date, for the next release.

        Only orders that were changed or scanned since the last release are judged
        anew. Employees are measured by the average of all, so they are always, from
        their numbers of scans. Of earlier findings only counts are kept.
        """
        last, at = self.releases.latest(), midnight(run_date)
        version = last.number + 1 if last else 0
        orders, events = self.clean("orders"), self.clean("events")
        touched = names = None
        if last and "order_lifecycle" in last.tables:
            self.wh.write_version(self._touched_orders(last), "gold/touched_orders", version)
            touched = self.wh.read_version("gold/touched_orders", version)
            mine = touched.withColumnRenamed("order_id", "_touched")
            same = F.col("order_id").eqNullSafe(F.col("_touched"))
            names = touched.select(id_text("order_id").alias("id"))

            def judged(feed: str, *columns: str | Column) -> DataFrame:
                """What the rules below read of touched orders; found once, as they read it several times."""
                near = lambda rows: maybe_among(rows.select(*columns), "order_id", touched)
                only = lambda rows: near(rows).join(mine, same, "left_semi")
                return self.changing[feed].read(only=only).checkpoint()

            orders = judged("orders", *ORDER_KEYS)
            events = judged("events", "event_id", "order_id", "event_type", "event_time", anomalies.failure())

        def derive(table: str, rows: DataFrame, replaced: DataFrame | None) -> None:
            if replaced is None:
                self.wh.write_version(rows, f"gold/{table}", version)
            else:
                self.derived[table].write_changes(replaced, rows, version)

        def judge_orders() -> None:
            derive("order_lifecycle", order_lifecycle(orders, events), touched)
            lifecycle = self.derived["order_lifecycle"].added(version)
            derive("order_findings", anomalies.order_findings(lifecycle, events, at).drop("detected_at"), names)

        others = anomalies.other_findings(self.changing["events"].rows(), self.clean("inventory"), at)
        run_together(
            [
                judge_orders,
                lambda: self.wh.write_version(others.drop("detected_at"), "gold/other_findings", version),
            ]
        )
        every = self.derived["order_findings"].read().unionByName(
            self.wh.read_version("gold/other_findings", version)
        )
        counts = every.groupBy("issue_type", "id").count()
        self.wh.write_partition(counts, "gold/finding_counts", run_date=run_date)

    def _touched_orders(self, last: Release) -> DataFrame:
        """order_id of every order that changed, or whose scans did, since a release."""
        touched = self.spark.createDataFrame([], "order_id long")
        for table, feed in (("fact_orders", "orders"), ("fact_events", "events")):
            for part in self.changing[feed].changed_since(last.tables[table]):
                rows = self.wh.read(part.folder)
                if part.role == UPDATES and feed == "events":  # these name scans only
                    ids = rows.select(F.col("event_id").alias("_changed"))
                    scans = maybe_among(self.changing["events"].rows(), "event_id", ids)
                    rows = scans.join(ids, F.col("event_id") == F.col("_changed"), "left_semi")
                touched = touched.unionByName(rows.select("order_id"))
        return touched.distinct()

    def finding_changes(self, earlier: dt.date, later: dt.date) -> DataFrame:
        """Findings that are new, still open or resolved between two run dates.

        The counts of every run are kept, so this outlives the findings table.
        """
        counts = [
            self.wh.read("gold", "finding_counts", f"run_date={day}") for day in (earlier, later)
        ]
        return anomalies.finding_changes(*counts).select(date_lit(later).alias("run_date"), "*")

    def store_kpis(self, run_date: dt.date) -> DataFrame:
        """The five KPIs of the tables now published, kept under the run date."""
        names = ["order_lifecycle", "fact_events", "dim_employees", "dim_inventory", "anomalies", "fact_orders"]
        release = self.release()
        found = kpis.all_kpis(*[released(release, name) for name in names])
        self.wh.write_partition(found, "gold/kpis", run_date=run_date)
        stored = self.wh.read("gold", "kpis", f"run_date={run_date}")
        return stored.select(date_lit(run_date).alias("run_date"), "*")

    # Whole loads.

    def initial_load(self, run_date: dt.date = FIRST_RUN_DATE) -> DataFrame:
        self.land_masters()
        self.first_clean()
        self.first_dimensions(run_date)
        self.detect(run_date)
        self.publish(run_date)
        return self.table_counts()

    def land_masters(self, feeds: list[str] | None = None) -> None:
        run_together([lambda f=feed: self.land_master(f) for feed in feeds or schemas.FEED_ORDER])

    def land_increments(self, feeds: list[str] | None = None, load: str = "inc") -> None:
        """Land increments; each feed is its own checkpointed stream, run together."""
        run_together(
            [lambda f=feed: self.land_increment(f, load) for feed in feeds or schemas.FEED_ORDER]
        )

    def _merge_stream(self, feed: str, step: Callable[[DataFrame, int], None]) -> None:
        consumer = f"merge_{feed}"

        def on_batch(batch: DataFrame, epoch: int) -> None:
            batch = batch.persist()
            try:
                step(batch.drop(LOAD_ID), epoch)
                self.wh.write_partition(
                    batch.select(LOAD_ID).distinct(), f"_consumed/{consumer}", batch=epoch
                )
            finally:
                batch.unpersist()

        query = (
            self.changes(feed)
            .writeStream.foreachBatch(on_batch)
            .option("checkpointLocation", self.wh.checkpoint(consumer))
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()

    def _versioned_merge(
        self,
        feed: str,
        merge: Callable[[DataFrame, DataFrame], tuple[DataFrame, DataFrame]],
    ) -> None:
        def step(changes: DataFrame, epoch: int) -> None:
            version = epoch + 1
            target = self.clean(feed, self.wh.latest_version(f"clean/{feed}", below=version))
            merged, rejected = merge(target, changes)
            self.wh.write_version(merged, f"clean/{feed}", version)
            self.quarantine(rejected, feed, "merge", epoch)

        self._merge_stream(feed, step)

    def merge_customers(self) -> None:
        self._versioned_merge("customers", upserts.merge_customers)

    def merge_employees(self) -> None:
        self._versioned_merge("employees", upserts.merge_employees)

    def merge_inventory(self) -> None:
        self._versioned_merge("inventory", upserts.merge_inventory)

    def _changing_merge(
        self,
        feed: str,
        merge: Callable[[DataFrame, DataFrame], tuple[DataFrame, DataFrame, DataFrame]],
    ) -> None:
        """As ``_versioned_merge``, but reads only the table's keys and writes only changes."""
        table = self.changing[feed]

        def step(changes: DataFrame, epoch: int) -> None:
            keys = table.rows(table.version(below=epoch + 1)).select(table.key)
            updates, inserts, rejected = merge(keys, changes.select(*schemas.columns(feed)))
            table.write_changes(updates, inserts, epoch + 1)
            self.quarantine(rejected, feed, "merge", epoch)

        self._merge_stream(feed, step)

    def merge_orders(self, customers_version: int | None = None) -> None:
        """Merge order changes; customers are the newest clean customers unless
        a version is pinned."""
        self._changing_merge(
            "orders",
            lambda k, c: upserts.order_changes(k, c, self.clean("customers", customers_version)),
        )

    def merge_events(self, employees_version: int | None = None) -> None:
        """Merge scan changes against the just merged orders and the employees."""
        self._changing_merge(
            "events",
            lambda k, c: upserts.event_changes(
                k, c, self.changing["orders"].rows(), self.clean("employees", employees_version)
            ),
        )

    def refresh(self, run_date: dt.date = REFRESH_RUN_DATE, load: str = "inc") -> DataFrame:
        """One scheduled refresh from the feeds' ``load`` tables, each step run to
        completion before the next. Readers see nothing of it before the last step."""
        self.merge_increments(load)
        self.version_dimensions(run_date)
        self.detect(run_date)
        self.publish(run_date)
        return self.table_counts()

    def merge_increments(self, load: str = "inc") -> None:
        """Land increments and merge them into the clean tables."""
        self.land_increments(load=load)
        # The three parent feeds are independent; orders need the merged
        # customers and scans the merged orders and employees.
        run_together([self.merge_customers, self.merge_employees, self.merge_inventory])
        self.merge_orders()
        self.merge_events()

    def bronze_to_silver(self) -> DataFrame:
        """Merge only the order and scan change streams, validating against the
        clean customers and employees of the first load."""
        self.land_increments(["orders", "events"])
        self.merge_orders(customers_version=0)
        self.merge_events(employees_version=0)
        return self.table_counts(["orders_clean", "events_clean"])

    # Reporting.

    def table(self, name: str) -> DataFrame:
        if name.endswith("_raw"):
            return self.raw(name[: -len("_raw")])
        if name.endswith("_clean"):
            return self.clean(name[: -len("_clean")])
        if name in DIMENSIONS:
            return self.dimension(name)
        if name == "quarantine":
            frames = [
                self.quarantined(f).select(F.lit(1).alias("_one")) for f in schemas.FEED_ORDER
            ]
            out = frames[0]
            for f in frames[1:]:
                out = out.unionByName(f)
            return out
        return self.published(name)

    def table_counts(self, names: list[str] | None = None) -> DataFrame:
        """(table_name, rows) of the stored tables; one job, one row per table.

        Resolving a stored table lists its files on the driver, so the
        tables are resolved concurrently before the single counting job.
        """

        def rows_of(n: str) -> DataFrame:
            # New values of known rows don't change how many there are.
            feed = n.removesuffix("_clean")
            if feed != n and feed in self.changing:
                return self.changing[feed].rows()
            return self.release().rows(n) if PUBLISHED.get(n) in self.changing else self.table(n)

        def count_of(n: str) -> DataFrame:
            return rows_of(n).agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(n).alias("table_name"), "rows"
            )

        names = names or REPORTED
        with ThreadPoolExecutor(max_workers=len(names)) as pool:
            frames = list(pool.map(count_of, names))
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out
