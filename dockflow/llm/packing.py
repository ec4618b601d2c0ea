"""Packing pieces of text into fixed windows from their length histogram.

Only the histogram decides: non-negative least squares finds how often each
combination of up to three lengths that fill a window exactly should be used,
whole repeats are taken, and what they leave is packed greedily. The plan has a
few thousand entries however many pieces there are; each piece finds its place
in it by its rank among all pieces sorted by length.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.llm import frames, text
from dockflow.llm.tokens import WordTokenizer
from dockflow.operators.keys import assign_keys

WINDOW = 2048
END_ID = 1


class Plan(NamedTuple):
    """Runs of pieces in order of length: from ``rank`` on, one to each sequence from ``sequence`` on."""

    rank: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray


def combinations(window: int) -> np.ndarray:
    """All ways to fill a window with one to three lengths, longest first, zeros for none."""
    rows = [np.array([[window, 0, 0]])]
    for longest in range(-(-window // 3), window):
        rest = window - longest
        second = np.arange(-(-rest // 2), min(longest, rest) + 1)
        rows.append(np.column_stack([np.full(len(second), longest), second, rest - second]))
    return np.concatenate(rows)


def non_negative_weights(parts: np.ndarray, counts: np.ndarray, start: np.ndarray, steps: int) -> np.ndarray:
    """Repeats x >= 0 of each combination with the least squared error against the histogram."""
    size = len(counts)
    used = np.bincount(parts.ravel(), minlength=size).astype(float)
    used[0] = 0
    rate = 1 / max(1.0, 3 * used.max())
    x, ahead, momentum = start, start, 1.0
    for _ in range(steps):
        off = np.bincount(parts.ravel(), np.repeat(ahead, parts.shape[1]), size) - counts
        off[0] = 0
        new = np.maximum(ahead - rate * off[parts].sum(1), 0)
        following = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        ahead, x, momentum = new + (momentum - 1) / following * (new - x), new, following
    return x


def repeats(counts: np.ndarray, window: int, rounds: int = 20) -> tuple[np.ndarray, np.ndarray]:
    """Combinations and their repeats.

    There are far more combinations than lengths, and few are needed. So each
    round adds, for every longest part, the combination that the remaining error
    asks for most, and solves for all chosen so far.
    """
    every = combinations(window)
    groups = np.flatnonzero(np.r_[True, every[1:, 0] != every[:-1, 0]])
    chosen, x = np.empty(0, int), np.empty(0)
    for _ in range(rounds):
        left = counts - np.bincount(every[chosen].ravel(), np.repeat(x, 3), len(counts))
        left[0] = 0
        gain = np.where(every > 0, np.minimum(left, counts)[every], np.inf).min(1)
        best = np.maximum.reduceat(gain, groups)
        wanted = np.flatnonzero((gain == np.repeat(best, np.diff(np.r_[groups, len(gain)]))) & (gain > 0.5))
        _, first = np.unique(every[wanted, 0], return_index=True)
        new = np.setdiff1d(wanted[first], chosen)
        if not len(new):
            break
        chosen, x = np.r_[chosen, new], np.r_[x, np.zeros(len(new))]
        x = non_negative_weights(every[chosen], counts, x, 150)
        chosen, x = chosen[x > 0.01], x[x > 0.01]
    return every[chosen], x


def make_plan(counts: np.ndarray, window: int = WINDOW) -> Plan:
    """Place every piece; ``counts[n]`` is the number of pieces of length n, up to the window."""
    left = counts.astype(np.int64).copy()
    taken: list[tuple[list[int], int]] = []

    def take(parts: list[int], most: int) -> None:
        lengths, many = np.unique(parts, return_counts=True)
        times = min(most, int((left[lengths] // many).min()))
        if times > 0:
            left[lengths] -= many * times
            taken.append((parts, times))

    found, x = repeats(counts.astype(float), window)
    for k in np.argsort(-x):
        take([int(p) for p in found[k] if p], int(round(x[k])))
    while left.any():
        rest, space, parts = left.copy(), window, []
        while space and len(fitting := np.flatnonzero(rest[: space + 1])):
            best = int(fitting[-1])
            many = min(int(rest[best]), space // best)
            parts += [best] * many
            rest[best] -= many
            space -= many * best
        take(parts, int(left.sum()))

    before = np.r_[0, counts.cumsum()[:-1]]
    runs, sequence = [], 0
    for parts, times in taken:
        offset = 0
        for part in parts:
            runs.append((before[part], sequence, offset))
            before[part] += times
            offset += part
        sequence += times
    table = np.array(sorted(runs), np.int64).reshape(-1, 3)
    return Plan(table[:, 0], table[:, 1], table[:, 2])


def pack(pieces: DataFrame, length_col: str = "length", window: int = WINDOW) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces whose lengths are 1 to ``window``.

    ``pieces`` is read more than once, so it should be stored. Equal rows get
    places of their own.
    """
    histogram = pieces.groupBy(length_col).count().collect()  # at most a row per length
    counts = np.zeros(window + 1, np.int64)
    for length, n in histogram:
        counts[length] = n
    plan = make_plan(counts, window)
    ranked = assign_keys(pieces, [length_col], "_rank", start=-1)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rank = batch.column(0).to_numpy()
            run = np.searchsorted(plan.rank, rank, "right") - 1
            sequence = plan.sequence[run] + rank - plan.rank[run]
            columns = [*batch.columns[1:], pa.array(sequence), pa.array(plan.offset[run])]
            yield pa.RecordBatch.from_arrays(columns, names)

    schema = pieces.select("*", F.lit(0).cast("long").alias("sequence_id"), F.lit(0).cast("long").alias("offset")).schema
    names = schema.names
    return frames.map_batches(ranked, place, schema)


def token_pieces(
    docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW
) -> DataFrame:
    """The token ids of each document, closed by ``END_ID`` and cut at every full window.

    One row per piece: the id, ``start`` (ids before it), ``length``,
    ``doc_tokens`` and ``ids`` as little-endian 32-bit numbers. Null and empty
    texts are a piece of one id. ``tokenizer`` is a file that every executor has,
    of a tokenizer that makes letters lower-case.
    """

    def cut(block: text.Block) -> dict[str, object]:
        ids, first = WordTokenizer.of(tokenizer).encode(block)
        rows = []
        for a, b in zip(first[:-1], first[1:]):
            own = np.append(ids[a:b], np.uint32(END_ID)).astype("<u4")
            rows.append(
                [
                    {"start": k, "length": min(window, len(own) - k), "ids": own[k : k + window].tobytes()}
                    for k in range(0, len(own), window)
                ]
            )
        return {"doc_tokens": np.diff(first) + 1, "pieces": rows}

    schema = "doc_tokens long, pieces array<struct<start: long, length: long, ids: binary>>"
    found = frames.describe(docs, id_col, text_col, cut, schema, lower=True)
    return found.select(id_col, "doc_tokens", F.inline("pieces"))


def pack_documents(
    docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW
) -> DataFrame:
    """Where each piece of each document goes, with a checksum of its ids instead of the ids."""
    pieces = token_pieces(docs, tokenizer, id_col, text_col, window)
    slim = pieces.select(id_col, "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens")
    return pack(slim.checkpoint(), window=window)
