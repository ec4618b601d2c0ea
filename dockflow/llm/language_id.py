"""Language identification with one Bloom filter that answers for all languages.

Each slot of the filter holds one bit per language. The slots of a byte n-gram,
combined with AND, are the set of languages that use it. A text's language is the
one that has most of its n-grams, after taking off what the filter's known rate of
false positives would give by chance.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.llm import frames, text

UNKNOWN = "und"
#: A language uses an n-gram that makes up this share of its text; so it uses 50,000 at most.
LEAST_SHARE = 2e-5
SLOT_BITS = 20
SEEDS = np.array([0x8EBC6AF09C88C6E3, 0x589965CC75374CC3, 0x1D8E4E27C47D124F], np.uint64)

_LETTER = np.zeros(256, bool)
_LETTER[0x61:0x7B] = _LETTER[0x80:] = True
HOW = {"lower": True}


class Filter(NamedTuple):
    """``slots[plane]`` holds a bit for each of up to 64 languages; rate is for false positives."""

    languages: list[str]
    slots: np.ndarray
    rate: np.ndarray


def _ngrams(block: text.Block) -> tuple[np.ndarray, np.ndarray]:
    """Four bytes in a row with letters in the middle, other bytes as blanks, and their texts."""
    data = np.where(_LETTER[block.data], block.data, 0x20).astype(np.uint32)
    n = max(len(data) - 3, 0)
    grams = data[:n] << 24 | data[1 : n + 1] << 16 | data[2 : n + 2] << 8 | data[3 : n + 3]
    owner = np.repeat(np.arange(len(block)), np.diff(block.bounds))
    good = (data[1 : n + 1] != 0x20) & (data[2 : n + 2] != 0x20) & (owner[:n] == owner[3:])
    return grams[good], owner[:n][good]


def _slots(grams: np.ndarray) -> Iterator[np.ndarray]:
    for seed in SEEDS:
        yield (text.mix(grams.astype(np.uint64) ^ seed) >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names: dict[str, int] = {}
    keys, counts = np.empty(0, np.int64), np.empty(0, np.int64)

    def merge(more: list[np.ndarray], numbers: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        found, place = np.unique(np.concatenate(more), return_inverse=True)
        return found, np.bincount(place, np.concatenate(numbers)).astype(np.int64)

    for batch in batches:
        number = np.array([names.setdefault(x, len(names)) for x in batch["language"].to_pylist()])
        at, some, many = 0, [keys], [counts]
        for block in text.blocks(batch["text"], **HOW):
            grams, owner = _ngrams(block)
            found, n = np.unique(number[at + owner] << 32 | grams, return_counts=True)
            some.append(found)
            many.append(n)
            at += len(block)
        keys, counts = merge(some, many)
    languages = np.array([*names, ""], object)[keys >> 32]
    yield pa.RecordBatch.from_pydict(
        {"language": pa.array(languages, pa.string()), "gram": keys & 0xFFFFFFFF, "n": counts}
    )


def fit(docs: DataFrame, text_col: str = "text", language_col: str = "lang") -> Filter:
    """Learn from the whole text of every document whose language is given."""
    known = docs.select(
        F.col(language_col).cast("string").alias("language"), F.col(text_col).cast("string").alias("text")
    ).dropna()
    counts = frames.map_batches(known, _count, "language string, gram long, n long")
    counts = counts.groupBy("language", "gram").agg(F.sum("n").alias("n")).checkpoint()
    totals = dict(map(tuple, counts.groupBy("language").agg(F.sum("n")).collect()))
    languages = sorted(totals, key=lambda x: (-totals[x], x))
    slots = np.zeros((max(1, -(-len(languages) // 64)), 1 << SLOT_BITS), np.uint64)
    rate = np.zeros(len(languages))
    for k, name in enumerate(languages):
        least = max(1, int(LEAST_SHARE * totals[name]))
        used = counts.where((F.col("language") == name) & (F.col("n") >= least)).select("gram")
        bit = np.uint64(1 << (k % 64))
        for slot in _slots(used.toPandas()["gram"].to_numpy(np.int64)):
            slots[k // 64][slot] |= bit
        rate[k] = ((slots[k // 64] & bit) > 0).mean() ** len(SEEDS)
    return Filter(languages, slots, rate)


def _has_letter(block: text.Block) -> np.ndarray:
    plain = block.count((_LETTER & (np.arange(256) < 0x80))[block.data], block.bounds) > 0
    for k in np.flatnonzero(~plain & (np.diff(block.bounds) > 0)):
        content = block.data[block.bounds[k] : block.bounds[k + 1]].tobytes().decode()
        plain[k] = any(map(str.isalpha, content))
    return plain


def _identify(block: text.Block, known: Filter) -> dict[str, object]:
    grams, owner = _ngrams(block)
    first = np.searchsorted(owner, np.arange(len(block) + 1))
    total = np.maximum(np.diff(first), 1)
    places = list(_slots(grams))
    shares = np.zeros((len(block), max(1, len(known.languages))))
    for plane, slots in enumerate(known.slots):
        languages = slots[places[0]] & slots[places[1]] & slots[places[2]]
        for k in range(64 * plane, min(64 * plane + 64, len(known.languages))):
            n = block.count(languages & np.uint64(1 << (k % 64)) > 0, first)
            shares[:, k] = np.clip((n / total - known.rate[k]) / (1 - known.rate[k]), 0, 1)
    best = shares.argmax(1)
    score = shares.max(1) / np.maximum(shares.sum(1), 1e-9)
    named = _has_letter(block) & bool(known.languages)
    names = [known.languages[k] if ok else UNKNOWN for k, ok in zip(best, named)]
    return {"language": names, "score": np.where(named, score, 0.0)}


def identify(
    docs: DataFrame, known: Filter, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Id, ``language`` and ``score`` (0 to 1) of every document.

    Texts that are null or have no letter are of ``UNKNOWN`` language. Where no
    n-gram decides, the language with most text in training is taken.
    """
    return frames.describe(
        docs,
        id_col,
        text_col,
        lambda block: _identify(block, known),
        "language string, score double",
        **HOW,
    )
