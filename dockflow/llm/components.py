"""Connected components of a link table by alternating large-star and small-star."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.llm.frames import Stored


def _stars(both: DataFrame, large: bool, stored: Stored) -> DataFrame:
    """Link neighbours of each node to the least node among them and itself.

    Large-star moves only neighbours above the node, small-star those below
    it and the node itself. The minimum is pre-aggregated before the shuffle and
    then stored, so that a hot node is only ever met in a join that Spark can split.
    """
    near = both if large else both.where("b < a")
    least = near.groupBy("a").agg(F.min("b").alias("m"))
    least = stored.write(least.select("a", F.least("a", "m").alias("m")))
    moved = near.join(least, "a")
    if large:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        moved = moved.select(F.col("b").alias("a"), F.col("m").alias("b")).unionAll(least.toDF("a", "b"))
    return stored.write(moved.where("a != b").distinct())


def _state(links: DataFrame) -> tuple:
    return tuple(
        links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    )


def components(links: DataFrame) -> DataFrame:
    """(a, b) links between long ids to (node, component), for nodes with a link to another.

    The component is its smallest node. Links may repeat and point either way.
    """
    stored = Stored(links.sparkSession)
    links = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = stored.write(links.distinct())
    state = _state(links)
    while True:
        before = stored.count
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        links = _stars(_stars(both, True, stored), False, stored)
        if state == (state := _state(links)):
            break
        stored.forget(before)
    nodes = links.toDF("node", "component")
    return nodes.unionAll(nodes.select("component", "component").distinct())
