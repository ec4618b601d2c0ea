"""Token-id matrices: documents packed best-fit-decreasing into fixed windows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.llm import frames, text
from dockflow.llm.tokens import WordTokenizer

#: Ids that a task packs together; more give fuller windows and take more memory.
GROUP_IDS = 4_000_000


class Capacities:
    """Open windows by free space, in a segment tree that finds the tightest fit."""

    def __init__(self, window: int):
        self.leaves = 1 << window.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.open: list[list[int]] = [[] for _ in range(window + 1)]

    def add(self, space: int, which: int) -> None:
        self.open[space].append(which)
        at = space + self.leaves
        while at:
            self.count[at] += 1
            at >>= 1

    def take(self, least: int) -> tuple[int, int] | None:
        """Remove and return the window with the least free space of at least ``least``."""
        at = least + self.leaves
        if not self.count[at]:
            while at > 1 and (at & 1 or not self.count[at + 1]):
                at >>= 1
            if at <= 1:
                return None
            at += 1
            while at < self.leaves:
                at = 2 * at if self.count[2 * at] else 2 * at + 1
        space = at - self.leaves
        while at:
            self.count[at] -= 1
            at >>= 1
        return space, self.open[space].pop()


def best_fit_decreasing(lengths: np.ndarray, window: int) -> list[list[int]]:
    """Which pieces go to each window: longest first, each where least space is left."""
    free, windows = Capacities(window), []
    for piece in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[piece])
        found = free.take(length)
        if found is None:
            found = (window, len(windows))
            windows.append([])
        windows[found[1]].append(piece)
        if found[0] > length:
            free.add(found[0] - length, found[1])
    return windows


def _rows(ids: list, texts: list[np.ndarray], window: int, end_id: int) -> dict[str, list]:
    owner, start, pieces = [], [], []
    for name, own in zip(ids, texts):
        own = np.append(own, end_id).astype("<u4")
        for k in range(0, len(own), window):
            owner.append(name)
            start.append(k)
            pieces.append(own[k : k + window])
    rows: dict[str, list] = {"input_ids": [], "cu_seqlens": [], "position_resets": [], "documents": [], "starts": []}
    for chosen in best_fit_decreasing(np.array([len(p) for p in pieces], int), window):
        ends = np.cumsum([0] + [len(pieces[k]) for k in chosen])
        row = np.full(window, end_id, "<u4")
        row[: ends[-1]] = np.concatenate([pieces[k] for k in chosen])
        rows["input_ids"].append(row.tobytes())
        rows["cu_seqlens"].append(ends)
        rows["position_resets"].append(ends[:-1])
        rows["documents"].append([owner[k] for k in chosen])
        rows["starts"].append([start[k] for k in chosen])
    return rows


def pack_sequences(
    docs: DataFrame,
    tokenizer: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    window: int = 2048,
    end_id: int = 1,
) -> DataFrame:
    """One row per window of token ids.

    ``input_ids`` is the window as little-endian 32-bit numbers, filled up with
    ``end_id``. ``cu_seqlens`` are the cumulative lengths of its segments from 0,
    ``position_resets`` where positions begin anew, ``documents`` and ``starts``
    each segment's document and its first id there. Every document ends with
    ``end_id`` and is cut only at full windows; a null or empty text is that id
    alone. The tokenizer must make letters lower-case. Each task packs what it reads, so nothing is shuffled.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    schema = (
        "input_ids binary, cu_seqlens array<int>, position_resets array<int>, "
        "documents array<long>, starts array<long>"
    )
    types = [pa.binary(), pa.list_(pa.int32()), pa.list_(pa.int32()), pa.list_(pa.int64()), pa.list_(pa.int64())]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def packed() -> pa.RecordBatch:
            found = _rows(ids, texts, window, end_id)
            return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(found.values(), types)], list(found))

        ids, texts, held = [], [], 0
        for batch in batches:
            names = iter(batch["id"].to_pylist())
            for block in text.blocks(batch["text"], lower=True):
                flat, first = WordTokenizer.of(tokenizer).encode(block)
                for a, b in zip(first[:-1], first[1:]):
                    ids.append(next(names))
                    texts.append(flat[a:b])
                held += len(flat)
                if held >= GROUP_IDS:
                    yield packed()
                    ids, texts, held = [], [], 0
        if ids:
            yield packed()

    return frames.map_batches(rows, pack, schema)


def write_sequences(docs: DataFrame, path: str, tokenizer: str, **how) -> None:
    """Write the windows of ``pack_sequences`` as Parquet files to a new folder."""
    pack_sequences(docs, tokenizer, **how).write.parquet(path)
