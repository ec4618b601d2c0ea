"""Near-duplicate documents: MinHash bands find candidates, full sets decide.

Texts with equal shingle sets become one class first, so copies are never
compared. Classes that share a band of minima form candidate groups, found as
connected components. Each group meets once, with its full sets, and links
within it are confirmed exactly; a group too large for one task is met block by
block, so every pair of its members still shares a task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.llm import frames, text
from dockflow.llm.components import components

SHINGLE = 5
PERCENT = 80
#: At a similarity of 0.8, 40 bands of 6 minima miss about 5 pairs in a million.
BANDS = 40
BAND_ROWS = 6
#: Shingles that one task compares at once.
BLOCK_SHINGLES = 4_000_000
HOW = {"lower": True}

_draw = np.random.default_rng(20240701)
_FACTOR = _draw.integers(0, 1 << 31, (BANDS * BAND_ROWS, 1), np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFT = _draw.integers(0, 1 << 32, (BANDS * BAND_ROWS, 1), np.uint32)
_BAND = _draw.integers(0, 1 << 63, BANDS, np.uint64)


def shingle_sets(block: text.Block, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of each text; fewer words than ``size`` are one shingle."""
    hashes, at = text.shingles(block.hash, block.first, size)
    first = np.searchsorted(at, block.first)
    words = np.diff(block.first)
    for k in range(len(block)):
        if 0 < words[k] < size:
            own = block.hash[block.first[k] : block.first[k + 1]]
            yield text.shingles(own, np.array([0, len(own)]), len(own))[0]
        else:
            yield np.unique(hashes[first[k] : first[k + 1]])


def minima(shingles: np.ndarray) -> np.ndarray:
    """The least value of each hash function over a set."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(_FACTOR), np.iinfo(np.uint32).max, np.uint32)
    for k in range(0, len(short), 1024):
        np.minimum(least, (short[k : k + 1024] * _FACTOR + _SHIFT).min(1), out=least)
    return least


def _sketch(block: text.Block, size: int) -> dict[str, object]:
    count, key, bands = [], [], []
    for own in shingle_sets(block, size):
        count.append(len(own))
        key.append(hashlib.blake2b(own.tobytes(), digest_size=16).digest())
        rows = minima(own).astype(np.uint64).reshape(BANDS, BAND_ROWS)
        band = _BAND
        for k in range(BAND_ROWS):
            band = text.mix(band + rows[:, k])
        bands.append(band.view(np.int64) if len(own) else None)
    return {"n_shingles": count, "key": key, "bands": bands}


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
    """Members of each group, from rows sorted by group."""
    now, ids, sets = None, [], []
    for batch in batches:
        groups = zip(*(batch.column(k).to_pylist() for k in range(3)))
        for group, node, own in zip(groups, batch["node"].to_pylist(), batch["shingles"]):
            if group != now and ids:
                yield np.array(ids), sets
                ids, sets = [], []
            now = group
            ids.append(node)
            sets.append(np.frombuffer(own.as_buffer(), np.uint64).copy())
    if ids:
        yield np.array(ids), sets


def link(sets: list[np.ndarray], percent: int = PERCENT) -> np.ndarray:
    """Number the connected components of sets that share ``percent`` % of their union.

    Components grow one member at a time, and a member is compared only with
    sets that no component has yet. The set most like all others starts, so that
    most of a group of copies joins in the first step.
    """
    length = np.array([len(s) for s in sets])
    shingle, flat, often = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    bounds = np.r_[0, length.cumsum()]
    typical = np.add.reduceat(often[flat], bounds[:-1]) / length
    rest = np.argsort(-typical)
    values = np.concatenate([flat[bounds[k] : bounds[k + 1]] for k in rest])
    component, number, marks = np.full(len(sets), -1), 0, np.zeros(len(shingle), bool)
    waiting: list[int] = []
    while len(rest):
        new = np.zeros(len(rest), bool)
        if waiting:
            one = waiting.pop()
            own = flat[bounds[one] : bounds[one + 1]]
            marks[own] = True
            starts = np.r_[0, length[rest].cumsum()[:-1]]
            common = np.add.reduceat(marks[values], starts, dtype=np.int64)
            marks[own] = False
            new = 100 * common >= percent * (length[one] + length[rest] - common)
        else:
            number += 1
            new[0] = True
        if new.any():
            component[rest[new]] = number
            waiting += rest[new].tolist()
            values = values[np.repeat(~new, length[rest])]
            rest = rest[~new]
    return component


def _solve(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    for ids, sets in _groups(batches):
        found = link(sets, percent)
        order = np.lexsort((ids, found))
        ids, found = ids[order], found[order]
        begins = np.r_[True, found[1:] != found[:-1]]
        least = ids[begins][begins.cumsum() - 1]
        yield pa.RecordBatch.from_pydict({"a": ids[~begins], "b": least[~begins]})


def find_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle: int = SHINGLE,
    percent: int = PERCENT,
) -> DataFrame:
    """Every document with its number of distinct shingles and its ``component_id``.

    Ids must be long. Documents whose shingle sets share at least ``percent``
    percent of their union are linked; the component is the smallest id that
    links lead to. Null and empty texts have no shingles and stand alone.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sketch = frames.describe(
        docs,
        "id",
        "text",
        lambda block: _sketch(block, shingle),
        "n_shingles long, key binary, bands array<long>",
        **HOW,
    ).checkpoint()
    classes = (
        sketch.where("n_shingles > 0")
        .groupBy("key")
        .agg(F.min("id").alias("node"), F.max("n_shingles").alias("n"))
        .checkpoint()
    )
    bands = sketch.join(
        classes.select("key", F.col("node").alias("id")), ["key", "id"], "left_semi"
    ).select("id", F.explode("bands").alias("band"))
    shared = (
        bands.groupBy("band").agg(F.min("id").alias("b"), F.count("id").alias("n")).where("n > 1")
    )
    shared = shared.select("band", "b").checkpoint()
    groups = components(bands.join(shared, "band").select(F.col("id").alias("a"), "b"))

    # How many blocks a group's members are dealt to, and each pair of blocks with its own.
    members = groups.join(classes.select("node", "n"), "node").checkpoint()
    sizes = members.groupBy("component").agg(F.ceil(F.sum("n") / BLOCK_SHINGLES).cast("int").alias("k"))
    split = sizes.where("k > 1").limit(1).count() > 0
    if split:
        own = F.pmod(F.xxhash64("node"), F.col("k")).cast("int")
        pairs = F.transform(
            F.sequence(F.lit(0), F.col("k") - 1),
            lambda other: F.struct(F.least(own, other).alias("i"), F.greatest(own, other).alias("j")),
        )
        dealt = members.join(sizes, "component").select("node", "component", F.explode(pairs).alias("p"))
        dealt = dealt.select("node", "component", "p.i", "p.j")
    else:
        dealt = members.select("node", "component", F.lit(0).alias("i"), F.lit(0).alias("j"))
    nodes = members.select("node").distinct() if split else members.select("node")
    full = frames.describe(
        docs.join(frames.small(nodes), F.col("id") == F.col("node"), "left_semi"),
        "id",
        "text",
        lambda block: {"shingles": [s.tobytes() for s in shingle_sets(block, shingle)]},
        "shingles binary",
        **HOW,
    )
    met = (
        frames.small(dealt)
        .join(full.withColumnRenamed("id", "node"), "node")
        .select("component", "i", "j", "node", "shingles")
        .repartition("component", "i", "j")
        .sortWithinPartitions("component", "i", "j")
    )
    links = frames.map_batches(met, lambda batches: _solve(batches, percent), "a long, b long").checkpoint()
    found = components(links) if split else links.toDF("node", "component")
    known = classes.join(found, "node", "left").select(
        "key", F.coalesce("component", "node").alias("component_id")
    )
    return sketch.join(known, "key", "left").select(
        F.col("id").alias(id_col), "n_shingles", F.coalesce("component_id", "id").alias("component_id")
    )


def keep_one(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle: int = SHINGLE,
    percent: int = PERCENT,
) -> DataFrame:
    """The document with the smallest id of each group, with all its columns; null ids stay."""
    groups = find_groups(docs, id_col, text_col, shingle, percent)
    gone = groups.where(F.col(id_col) != F.col("component_id"))
    return frames.without(docs, id_col, gone.select(id_col))
