"""Sharding documents into ranges of near-equal size that keep equal texts together.

Texts are ordered by a hash, so equal ones are neighbours. The smallest shard
capacity for which one pass fills no more shards than allowed is found by binary
search over the ordered sizes, and the ranges are cut there. Texts with more
copies than a fair share holds get shards of their own first.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.operators.keys import assign_keys

#: Ordered texts are summed in this many cells of neighbours; only these sums reach the driver.
CELL_BITS = 16


def cut_points(sizes: list[int], shards: int) -> list[int]:
    """Ends of ``shards`` runs of neighbours whose largest sum is as small as possible."""

    def cuts(capacity: int) -> list[int]:
        ends, filled = [], 0
        for k, size in enumerate(sizes):
            if filled + size > capacity and filled:
                ends.append(k)
                filled = 0
            filled += size
        return ends

    low, high = max(sizes, default=0), sum(sizes)
    while low < high:
        middle = (low + high) // 2
        if len(cuts(middle)) < shards:
            high = middle
        else:
            low = middle + 1
    ends = cuts(low)
    return ends + [len(sizes)] * (shards - len(ends))


def above_fair_share(sizes: list[int], shards: int) -> list[int]:
    """Places of the sizes above an equal share of what is left once these have shards of their own."""
    large: list[int] = []
    while True:
        rest = sum(sizes) - sum(sizes[k] for k in large)
        free = shards - len(large)
        new = [k for k, size in enumerate(sizes) if size * free > rest and k not in large]
        if not new:
            return large
        large += new


def assign_shards(
    docs: DataFrame, shards: int = 16, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Id, ``size``, ``text_crc32``, ``shard`` and ``slot`` of every document.

    The size is the text's bytes in UTF-8 plus one. Equal texts, null and empty
    ones alike, share a shard. A group of copies above the fair share has a shard
    as large as itself, and the others share the rest. Slots count up from 0 within a shard.
    """
    content = F.coalesce(F.col(text_col).cast("string"), F.lit("")).cast("binary")
    digest = F.sha2(content, 256)
    known = docs.select(
        F.col(id_col).alias("_id"),
        (F.octet_length(content) + 1).cast("long").alias("size"),
        F.crc32(content).alias("text_crc32"),
        F.conv(F.substring(digest, 1, 15), 16, 10).cast("long").alias("_place"),
    ).checkpoint()
    cell = F.shiftright("_place", 60 - CELL_BITS)
    rows = known.groupBy(cell.alias("cell")).agg(F.sum("size")).collect()  # bounded by the cells
    sums = dict(map(tuple, rows))
    sizes = [sums.get(k, 0) for k in range(1 << CELL_BITS)]
    large = above_fair_share(sizes, shards)
    for k in large:
        sizes[k] = 0
    ends = cut_points(sizes, shards - len(large))
    shard = F.lit(0)
    for end in ends[:-1]:
        shard = shard + (cell >= end).cast("int")
    for number, k in enumerate(large, shards - len(large)):
        shard = F.when(cell == k, number).otherwise(shard)
    numbered = assign_keys(
        known.withColumn("shard", shard.cast("int")), ["shard", "_place", "_id"], "_rank", start=-1
    )
    counts = dict(map(tuple, numbered.groupBy("shard").count().collect()))
    before = list(accumulate([0] + [counts.get(k, 0) for k in range(shards - 1)]))
    first = F.element_at(F.array(*[F.lit(n).cast("long") for n in before]), F.col("shard") + 1)
    return numbered.select(
        F.col("_id").alias(id_col), "size", "text_crc32", "shard", (F.col("_rank") - first).alias("slot")
    )
