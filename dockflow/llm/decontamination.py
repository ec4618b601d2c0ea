"""Finding benchmark passages in documents by a prefix-filtered join.

An item is cut into windows of ``WINDOW`` words. A document can only hold a
window if it holds each of the window's shingles, so it is enough to look for
the one that is rarest in the whole corpus. Where it stands fixes where the
window would begin (the positional bound), that place must leave room for the
whole window within the text (the length bound), and then all words are compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.llm import frames, text

WINDOW = 13
SHINGLE = 5
#: Words that a benchmark's block may hold; each block is sent to all tasks, one block at a time.
BLOCK_WORDS = 1_000_000
_SLOTS = 1 << 20
HOW = {"separators": text.NOT_ALPHANUMERIC, "lower": True}


class Windows(NamedTuple):
    """The distinct windows of some items, and the items that hold each."""

    words: np.ndarray  # hashes of the items' words, one item after the other
    start: np.ndarray  # first word of each window
    length: np.ndarray
    items: list[list[str]]


class Prefixes(NamedTuple):
    """The shingle to look for per window, sorted by shingle; filter has a mark for each."""

    size: int
    shingle: np.ndarray
    window: np.ndarray
    offset: np.ndarray
    filter: np.ndarray


def _blocks_of(items: DataFrame, id_col: str, text_col: str) -> Iterator[Windows]:
    words, owners, n = [], [], 0
    rows = items.select(F.col(id_col).cast("string"), F.col(text_col).cast("string"))
    for name, content in rows.dropna().distinct().toLocalIterator():
        for block in text.blocks(pa.array([content]), **HOW):
            words.append(block.hash)
            owners.append(name)
            n += len(block.hash)
        if n >= BLOCK_WORDS:
            yield _windows(words, owners)
            words, owners, n = [], [], 0
    yield _windows(words, owners)


def _windows(words: list[np.ndarray], owners: list[str]) -> Windows:
    seen: dict[bytes, int] = {}
    start, length, items, at = [], [], [], 0
    for own, name in zip(words, owners):
        size = min(WINDOW, len(own))
        for k in range(len(own) - size + 1 if size else 0):
            place = seen.setdefault(own[k : k + size].tobytes(), len(start))
            if place == len(start):
                start.append(at + k)
                length.append(size)
                items.append([])
            if not items[place] or items[place][-1] != name:
                items[place].append(name)
        at += len(own)
    joined = np.concatenate(words) if words else np.empty(0, np.uint64)
    return Windows(joined, np.array(start, int), np.array(length, int), items)


def _shingles_of(found: Windows) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each shingle size: its windows, and the hashes of all shingles of each."""
    for length in np.unique(found.length):
        size = min(SHINGLE, int(length))
        which = np.flatnonzero(found.length == length)
        flat = found.words[found.start[which][:, None] + np.arange(length)].ravel()
        bounds = np.arange(len(which) + 1) * length
        hashes, _ = text.shingles(flat, bounds, size)
        yield size, which, hashes.reshape(len(which), -1)


def _marks(shingles: np.ndarray) -> np.ndarray:
    marks = np.zeros(_SLOTS, bool)
    marks[shingles % np.uint64(_SLOTS)] = True
    return marks


def _places(shingles: np.ndarray, known: np.ndarray, marks: np.ndarray) -> np.ndarray:
    """Positions of shingles that are among the sorted known ones."""
    at = np.flatnonzero(marks[shingles % np.uint64(_SLOTS)])
    near = np.searchsorted(known, shingles[at])
    return at[known[np.minimum(near, len(known) - 1)] == shingles[at]]


def _frequencies(docs: DataFrame, text_col: str, found: Windows) -> dict[int, int]:
    """How often each shingle of the windows stands in all documents."""
    known: dict[int, list[np.ndarray]] = {}
    for size, _, hashes in _shingles_of(found):
        known.setdefault(size, []).append(hashes.ravel())
    wanted = {k: (u := np.unique(np.concatenate(v)), _marks(u)) for k, v in known.items()}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = {size: np.zeros(len(u), np.int64) for size, (u, _) in wanted.items()}
        for batch in batches:
            for block in text.blocks(batch.column(0), **HOW):
                for size, (u, marks) in wanted.items():
                    hashes, _ = text.shingles(block.hash, block.first, size)
                    near = np.searchsorted(u, hashes[_places(hashes, u, marks)])
                    total[size] += np.bincount(near, minlength=len(u))
        for size, (u, _) in wanted.items():
            some = total[size] > 0
            yield pa.RecordBatch.from_pydict(
                {"shingle": u[some].view(np.int64), "n": total[size][some]}
            )

    texts = docs.select(F.col(text_col).cast("string"))
    rows = frames.map_batches(texts, count, "shingle long, n long")
    # One row per shingle of a bounded block of the benchmark.
    table = rows.groupBy("shingle").agg(F.sum("n").alias("n")).toPandas()
    return dict(zip(table["shingle"].to_numpy(np.int64).view(np.uint64).tolist(), table["n"].tolist()))


def _prefixes(found: Windows, frequency: dict[int, int]) -> list[Prefixes]:
    parts: dict[int, list[tuple[np.ndarray, np.ndarray, np.ndarray]]] = {}
    for size, which, hashes in _shingles_of(found):
        often = np.array([frequency.get(h, 0) for h in hashes.ravel().tolist()]).reshape(hashes.shape)
        rarest = often.argmin(1)
        parts.setdefault(size, []).append((hashes[np.arange(len(which)), rarest], which, rarest))
    out = []
    for size, some in parts.items():
        shingle, window, offset = (np.concatenate(x) for x in zip(*some))
        order = np.argsort(shingle)
        out.append(Prefixes(size, shingle[order], window[order], offset[order], _marks(shingle)))
    return out


def _match(block: text.Block, found: Windows, prefixes: list[Prefixes]) -> dict[str, object]:
    """Words of each text, those inside windows as [from, to) spans, and the windows' items."""
    n, owner = len(block.hash), block.owner(block.first)
    starts, windows = [np.empty(0, int)], [np.empty(0, int)]
    for p in prefixes:
        hashes, at = text.shingles(block.hash, block.first, p.size)
        here = _places(hashes, p.shingle, p.filter)
        low = np.searchsorted(p.shingle, hashes[here])
        many = np.searchsorted(p.shingle, hashes[here], "right") - low
        entry = np.repeat(low - np.r_[0, many.cumsum()[:-1]], many) + np.arange(many.sum())
        start = np.repeat(at[here], many) - p.offset[entry]
        window = p.window[entry]
        text_of = owner[np.repeat(at[here], many)]
        fits = (start >= block.first[text_of]) & (
            start + found.length[window] <= block.first[text_of + 1]
        )
        start, window = start[fits], window[fits]
        for k in range(WINDOW):
            inside = k < found.length[window]
            same = np.ones(len(start), bool)
            same[inside] = (
                block.hash[start[inside] + k] == found.words[found.start[window[inside]] + k]
            )
            start, window = start[same], window[same]
        starts.append(start)
        windows.append(window)
    start, window = np.concatenate(starts), np.concatenate(windows)
    change = np.bincount(start, minlength=n + 1) - np.bincount(
        start + found.length[window], minlength=n + 1
    )
    hit = change.cumsum()[:n] > 0
    spans: list[list[dict[str, int]]] = [[] for _ in range(len(block))]
    items: list[set[str]] = [set() for _ in range(len(block))]
    for doc, w in set(zip(owner[start].tolist(), window.tolist())):
        items[doc].update(found.items[w])
    for doc in {d for d, x in enumerate(items) if x}:
        own = np.flatnonzero(
            np.diff(np.r_[False, hit[block.first[doc] : block.first[doc + 1]], False])
        )
        spans[doc] = [{"from": int(a), "to": int(b)} for a, b in zip(own[::2], own[1::2])]
    return {"n_words": np.diff(block.first), "spans": spans, "items": [sorted(x) for x in items]}


def find_passages(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Words of every document and where it holds windows of which items.

    Returns the id, ``n_words``, ``spans`` (word positions [from, to) inside
    any window) and ``items`` (their ids as strings, sorted). Texts that are
    null or have no words hold nothing, and such items are held by nothing.
    Every row has its own result, also where ids or whole rows repeat. A benchmark of more than
    ``BLOCK_WORDS`` words is searched block by block, and only one block is held at a time.
    """
    kinds = "n_words long, spans array<struct<from: long, to: long>>, items array<string>"

    def search(found: Windows, digests: bool) -> DataFrame:
        prefixes = _prefixes(found, _frequencies(docs, text_col, found)) if found.items else []

        def match(block: text.Block) -> dict[str, object]:
            out = _match(block, found, prefixes)
            return out | {"digest": _digests(block)} if digests else out

        return frames.describe(
            docs, id_col, text_col, match, f"{kinds}, digest binary" if digests else kinds, **HOW
        )

    blocks = _blocks_of(items, item_id_col, item_text_col)
    found = next(blocks)
    following = next(blocks, None)
    if following is None:
        return search(found, False)
    stored = frames.Stored(docs.sparkSession)
    every = stored.write(search(found, True)).withColumn("rows", F.lit(1))
    while following is not None:
        part = stored.write(search(following, True).where(F.size("items") > 0))
        every = every.unionAll(part.withColumn("rows", F.lit(0)))
        following = next(blocks, None)
    # Rows that agree in id and text have the same result, once for each of them.
    merged = every.groupBy(id_col, "digest").agg(
        F.max("n_words").alias("n_words"),
        _merged(F.array_sort(F.array_distinct(F.flatten(F.collect_list("spans"))))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
        F.sum("rows").alias("rows"),
    )
    repeated = merged.select("*", F.explode(F.sequence(F.lit(1), "rows")))
    return repeated.select(id_col, "n_words", "spans", "items")


def _digests(block: text.Block) -> list[bytes]:
    data, bounds = block.data, block.bounds.tolist()
    return [hashlib.blake2b(data[a:b], digest_size=16).digest() for a, b in zip(bounds, bounds[1:])]


def _merged(spans):
    """Join sorted spans that touch or overlap."""
    return F.aggregate(
        spans,
        F.array().cast("array<struct<from: long, to: long>>"),
        lambda done, x: F.when(
            (F.size(done) > 0) & (F.element_at(done, -1)["to"] >= x["from"]),
            F.concat(
                F.slice(done, 1, F.size(done) - 1),
                F.array(
                    F.struct(
                        F.element_at(done, -1)["from"].alias("from"),
                        F.greatest(F.element_at(done, -1)["to"], x["to"]).alias("to"),
                    )
                ),
            ),
        ).otherwise(F.concat(done, F.array(x))),
    )


def summarise(passages: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Hit words per document; at a twentieth of its words or more it is contaminated."""
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["to"] - s["from"])
    return passages.select(id_col, "n_words", hit.alias("n_hit"), "items").withColumn(
        "contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))
    )


def remove_contaminated(
    docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The documents that aren't contaminated, with all their columns; null ids stay."""
    found = summarise(find_passages(docs, items, id_col, text_col), id_col)
    return frames.without(docs, id_col, found.where("contaminated").select(id_col))
