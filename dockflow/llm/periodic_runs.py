"""Stretches of words that repeat with a fixed period, and texts without the repeats.

For each word, the distances to its earlier occurrences are lags, and words that
match at one lag in a row are a diagonal. A diagonal that ends with enough
matches is a run. An occurrence counts only if the words before it agree too,
the more of them the longer the lag. Then one lag at most is left per word and
length class, even if a text is a single word a million times over.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.llm import frames

#: A run has at least so many words, and its period at least so many times.
MIN_WORDS = 6
MIN_TIMES = 4

_BASE = np.uint64(0x9E3779B97F4A7C15)
RUNS = "array<struct<start: long, length: long, period: long>>"


def _windows(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of ``size`` words in a row, put together from halves."""
    if size == 1:
        return words
    half = _windows(words, size // 2)
    both = half[: -(size // 2)] * _BASE ** np.uint64(size // 2) + half[size // 2 :]
    return both[:-1] * _BASE + words[size - 1 :] if size % 2 else both


def _occurrences(words: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Context size, places and lags of words whose context stands at that lag too.

    A lag from a third to half of the context's size is the period of all that the two
    contexts cover, and the last earlier occurrence has the smallest.
    """
    period = 1
    while MIN_TIMES * period <= len(words):
        size = 3 * period
        if size >= len(words):
            break
        context = _windows(words, size)
        order = np.argsort(context, kind="stable")
        same = np.flatnonzero(context[order[1:]] == context[order[:-1]])
        place, lag = order[same + 1], order[same + 1] - order[same]
        near = (lag >= period) & (2 * lag <= size)
        place, lag = place[near], lag[near]
        order = np.argsort(place)
        yield size, place[order] + size - 1, lag[order]
        period = size // 2 + 1


def find_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """(start, length, period) of each run, by start, then period.

    ``words`` are 64-bit hashes, one a word. The period is a run's smallest, and no
    neighbouring word continues it.
    """
    if len(words) < MIN_WORDS or len(np.unique(_windows(words, MIN_WORDS - 1))) == len(words) - MIN_WORDS + 2:
        return []  # every run holds a sequence of five words twice
    runs = []

    def end(lag: int, last: int, matches: int) -> None:
        length = matches + lag
        if length >= max(MIN_WORDS, MIN_TIMES * lag):
            runs.append((last + 1 - length, length, lag))

    for size, places, lags in _occurrences(words):
        active: dict[int, tuple[int, int]] = {}  # by lag: last matching word, matches in a row
        for place, lag in zip(places.tolist(), lags.tolist()):
            last, matches = active.get(lag, (-1, 0))
            if last == place - 1 and matches:
                active[lag] = place, matches + 1
            else:
                if matches:
                    end(lag, last, matches)
                active[lag] = place, size
        for lag, (last, matches) in active.items():
            end(lag, last, matches)
    return sorted(runs, key=lambda run: (run[0], run[2]))


def collapse(content: str) -> tuple[list[tuple[int, int, int]], str]:
    """Runs of a text, and its words without those that repeat a run's first period."""
    words = content.encode().split()
    runs = find_runs(np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64))
    if runs:
        kept = np.ones(len(words), bool)
        for start, length, period in runs:
            kept[start + period : start + length] = False
        words = [words[k] for k in np.flatnonzero(kept)]
    return runs, b" ".join(words).decode()


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each row's id, the ``runs`` of its text, and the ``text`` with every run cut to one period.

    Words are separated by ASCII white space, and by one space in the result. Runs
    give word numbers from 0. A null or empty text has no runs and becomes an
    empty one; repeated ids and rows stay.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    names = ["start", "length", "period"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, len(batch), 256):
                part = batch.slice(begin, 256)
                found = [collapse(content.as_py() or "") for content in part["text"]]
                bounds = np.cumsum([0, *(len(runs) for runs, _ in found)])
                flat = np.array([run for runs, _ in found for run in runs], np.int64).reshape(-1, 3)
                flat = pa.StructArray.from_arrays([pa.array(flat[:, k]) for k in range(3)], names)
                runs = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), flat)
                texts = pa.array([content for _, content in found], pa.string())
                yield pa.RecordBatch.from_pydict({"id": part["id"], "runs": runs, "text": texts})

    kind = rows.schema["id"].dataType.simpleString()
    out = frames.map_batches(rows, run, f"id {kind}, runs {RUNS}, text string")
    return out.withColumnRenamed("id", id_col)
