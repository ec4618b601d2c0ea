"""Moving spare stock to warehouses that have fallen below their reorder level."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def transfer_plan(inventory: DataFrame) -> DataFrame:
    """(sku_id, from_warehouse, to_warehouse, units) that cover as much need as possible.

    Per article and warehouse, stock on hand less reserved units and the reorder level is
    spare, or is needed if negative. Spare units and needed units of an article are laid out
    in a row each, by warehouse; where two stretches overlap, one supplies the other. Records
    without article, warehouse or reorder level are left out; NULL quantities count as 0.
    """
    known = inventory.dropna(subset=["sku_id", "warehouse_id", "reorder_level"])
    free = F.coalesce("on_hand_qty", F.lit(0)) - F.coalesce("reserved_qty", F.lit(0)) - F.col("reorder_level")
    spare = known.groupBy("sku_id", "warehouse_id").agg(F.sum(free).alias("spare")).where("spare != 0")
    so_far = Window.partitionBy("sku_id", F.col("spare") > 0).orderBy("warehouse_id")
    units = F.abs("spare")
    laid = spare.select("*", F.sum(units).over(so_far).alias("end")).withColumn("start", F.col("end") - units)
    give = laid.where("spare > 0").select("sku_id", F.col("warehouse_id").alias("from_warehouse"), "start", "end")
    take = laid.where("spare < 0").select(
        F.col("sku_id").alias("_sku"), F.col("warehouse_id").alias("to_warehouse"), F.col("start").alias("_start"), F.col("end").alias("_end")
    )
    met = give.join(take, (F.col("sku_id") == F.col("_sku")) & (F.col("start") < F.col("_end")) & (F.col("_start") < F.col("end")))
    moved = F.least("end", "_end") - F.greatest("start", "_start")
    return met.select("sku_id", "from_warehouse", "to_warehouse", moved.alias("units"))
