"""Dense, stable surrogate keys without a single-partition sort.

A global ``row_number()`` pulls every row into one task, and
``monotonically_increasing_id()`` alone leaves gaps. Instead the rows are
range-partitioned on the ordering columns (every column breaks ties, so a
hot key can still span partitions), sorted within each partition, and
numbered locally. The numbered rows are checkpointed, which fixes the
range boundaries; the per-partition row counts (one small row per
partition) give each partition its offset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LOCAL_BITS = 33  # monotonically_increasing_id keeps the in-partition row number in the low bits


def assign_keys(
    rows: DataFrame,
    order_cols: list[str],
    sk_name: str,
    start: int = 0,
    partitions: int | None = None,
) -> DataFrame:
    """Number rows start+1 .. start+n, never decreasing along ``order_cols``.

    The result has ``sk_name`` first, then the input columns. Rows equal in
    ``order_cols`` receive consecutive numbers in no promised order.
    """
    spark = rows.sparkSession
    if partitions is None:
        partitions = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    cols = rows.columns
    ties = [c for c in cols if c not in order_cols]
    order = [F.col(c).asc_nulls_last() for c in order_cols + ties]
    numbered = (
        rows.repartitionByRange(partitions, *order)
        .sortWithinPartitions(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn(
            "_pos", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << LOCAL_BITS) - 1))
        )
        .checkpoint(eager=True)
    )
    sizes = numbered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    # One row per range partition, so this window's single partition is bounded
    # by the partition count, not by the data.
    offsets = sizes.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid")) - F.col("_n")).alias("_offset"),
    )
    return numbered.join(F.broadcast(offsets), "_pid").select(
        (F.lit(start) + F.col("_offset") + F.col("_pos") + 1).cast("long").alias(sk_name),
        *cols,
    )
