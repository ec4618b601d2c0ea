"""Monitors that keep results current as increment scans stream in.

Aggregating monitors use a stateless stream and ``foreachBatch``: each
micro-batch is reduced to partial aggregates (counts per hour, first ship
time per order), written as the partition ``batch=<id>``. A retried batch
rewrites its own partition, so a restart never counts a row twice, and the
partial results combine on read with the same aggregate. No state grows
with the stream except these small partial tables. Alerts go to a file
sink, whose commit log makes them exactly-once. De-duplication "however
far apart the copies arrive" needs every distinct row in state, so it uses
``dropDuplicates`` without a watermark; on a cluster, run it with the
RocksDB state store provider so the state can exceed executor memory.

A monitor that is given the ``root`` of an earlier run goes on where that one stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow import schemas
from dockflow.functions.columns import STAGES, day_start, hour_start, lower_contains
from dockflow.plans.loads import RefreshedLoad, refreshed_sql
from dockflow.sources.feeds import feed_path, stream_feed
from dockflow.sources.warehouse import Warehouse, ensure_checkpoint_dir, new_root


def scan_stream(spark: SparkSession, folder: str, table: str = "events_inc") -> DataFrame:
    """The increment scan feed as a stream, checked against its declared schema."""
    return stream_feed(spark, feed_path(folder, table), "events").drop("load_id")


def run_partials(stream: DataFrame, wh: Warehouse, name: str, reduce) -> None:
    """Run ``stream`` to the end of its input, storing ``reduce(batch)`` of each
    micro-batch as partition ``batch=<id>`` of ``partials/<name>``."""

    def on_batch(batch: DataFrame, epoch: int) -> None:
        wh.write_partition(reduce(batch), f"partials/{name}", batch=epoch)

    query = (
        stream.writeStream.foreachBatch(on_batch)
        .option("checkpointLocation", wh.checkpoint(name))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _partials(wh: Warehouse, name: str, empty: DataFrame) -> DataFrame:
    """Stored partial aggregates, or ``empty`` when no micro-batch has run yet."""
    if wh.exists("partials", name):
        return wh.read("partials", name)
    return empty


def _workspace(spark: SparkSession, name: str, root: str | None) -> Warehouse:
    """Where a monitor keeps its results and its place in the stream: ``root``, to go on
    from an earlier run, or a new folder."""
    ensure_checkpoint_dir(spark)
    return Warehouse(spark, root or new_root(spark, name))


def hourly_counts(batch: DataFrame) -> DataFrame:
    valid = batch.where(F.col("event_type").isin(*STAGES) & F.col("event_time").isNotNull())
    return valid.groupBy(hour_start("event_time").alias("hour")).agg(
        F.count(F.lit(1)).alias("events_per_hour")
    )


def stream_throughput(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Valid scans per clock hour; a late scan counts in its own hour."""
    wh = _workspace(spark, "stream_throughput", root)
    run_partials(scan_stream(spark, folder), wh, "throughput", hourly_counts)
    empty = hourly_counts(spark.createDataFrame([], schemas.EVENTS))
    return (
        _partials(wh, "throughput", empty)
        .groupBy("hour")
        .agg(F.sum("events_per_hour").cast("long").alias("events_per_hour"))
    )


def stream_mispick_alerts(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Failing qc scans as received, copies included, delivered once each."""
    wh = _workspace(spark, "stream_mispick_alerts", root)
    alerts = (
        scan_stream(spark, folder)
        .where((F.col("event_type") == "qc") & lower_contains("remarks", "fail"))
        .select("event_id", "order_id", "employee_id", "event_time", "remarks")
    )
    query = (
        alerts.writeStream.format("parquet")
        .option("checkpointLocation", wh.checkpoint("mispick_alerts"))
        .trigger(availableNow=True)
        .start(wh.path("alerts", "mispick"))
    )
    query.awaitTermination()
    return wh.read("alerts", "mispick")


def stream_event_dedup(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Each distinct increment scan emitted once, however far apart its copies."""
    wh = _workspace(spark, "stream_event_dedup", root)
    unique = scan_stream(spark, folder).dropDuplicates()
    query = (
        unique.writeStream.format("parquet")
        .option("checkpointLocation", wh.checkpoint("event_dedup"))
        .trigger(availableNow=True)
        .start(wh.path("streams", "unique_events"))
    )
    query.awaitTermination()
    return wh.read("streams", "unique_events")


def first_ship_times(batch: DataFrame) -> DataFrame:
    ships = batch.where((F.col("event_type") == "ship") & F.col("event_time").isNotNull())
    return ships.groupBy("order_id").agg(F.min("event_time").alias("first_ship_time"))


def stream_sla_breaches(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Orders of the merged order table whose first streamed ship scan is late."""
    wh = _workspace(spark, "stream_sla_breaches", root)
    wh.write(RefreshedLoad(spark, folder).orders, "clean", "orders")
    run_partials(scan_stream(spark, folder), wh, "first_ship", first_ship_times)
    empty = first_ship_times(spark.createDataFrame([], schemas.EVENTS))
    first = _partials(wh, "first_ship", empty).groupBy(F.col("order_id").alias("_oid")).agg(
        F.min("first_ship_time").alias("first_ship_time")
    )
    orders = wh.read("clean", "orders").select("order_id", "promised_ship_date").distinct()
    joined = orders.join(first, orders["order_id"] == first["_oid"])
    return joined.where(F.col("first_ship_time") > day_start("promised_ship_date")).select(
        "order_id", "promised_ship_date", "first_ship_time"
    )


# Reference SQL (DuckDB) of the monitors: what each stream has produced once
# the whole increment has arrived.

STREAM_THROUGHPUT_SQL = """
SELECT date_trunc('hour', event_time) AS hour, count(*) AS events_per_hour FROM events_inc
WHERE event_type IN ('pick', 'pack', 'qc', 'ship') AND event_time IS NOT NULL GROUP BY 1
"""

STREAM_MISPICK_ALERTS_SQL = """
SELECT event_id, order_id, employee_id, event_time, remarks FROM events_inc
WHERE event_type = 'qc' AND lower(remarks) LIKE '%fail%'
"""

STREAM_EVENT_DEDUP_SQL = "SELECT DISTINCT * FROM events_inc"

STREAM_SLA_BREACHES_SQL = refreshed_sql(
    """
SELECT o.order_id, o.promised_ship_date, f.first_ship_time
FROM (SELECT DISTINCT order_id, promised_ship_date FROM merged_orders) o
JOIN (SELECT order_id, min(event_time) AS first_ship_time FROM events_inc
      WHERE event_type = 'ship' AND event_time IS NOT NULL GROUP BY order_id) f
  ON o.order_id = f.order_id
WHERE f.first_ship_time > CAST(o.promised_ship_date AS TIMESTAMP)
"""
)
