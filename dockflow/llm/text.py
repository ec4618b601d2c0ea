"""Vectorised splitting and hashing of whole Arrow text columns.

Words, lines and any other span of a text get a 64-bit hash from one running
polynomial sum over the text's bytes, so nothing here loops over words in
Python. Texts are handled in blocks of a few megabytes, which bounds memory;
a longer text is a block of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 18
_MASK = (1 << 64) - 1
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)

#: Bytes that separate words: the six ASCII white space characters.
WHITE_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
#: Bytes that separate words made of digits, lower-case letters and non-ASCII characters only.
NOT_ALPHANUMERIC = np.arange(256) < 0x80
NOT_ALPHANUMERIC[0x30:0x3A] = False
NOT_ALPHANUMERIC[0x61:0x7B] = False

_AS_IS = np.arange(256, dtype=np.uint8)
_LOWER = _AS_IS.copy()
_LOWER[0x41:0x5B] += 0x20


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on all others."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _Powers:
    """Powers of the polynomial's base and of its inverse, kept as long as the longest block."""

    up = np.ones(1, np.uint64)
    down = np.ones(1, np.uint64)

    @classmethod
    def of(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = max(n, BLOCK_BYTES)
            for name, base in (("up", _BASE), ("down", _INVERSE)):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                setattr(cls, name, np.multiply.accumulate(steps))
        return cls.up, cls.down


class Block:
    """Some neighbouring texts of a column: their bytes, words and hashes.

    ``bounds[i]:bounds[i + 1]`` are the bytes of text i, ``first[i]:first[i + 1]``
    its words; ``start``, ``end`` and ``hash`` describe each word. ``original``
    are the bytes before letters were made lower-case.
    """

    original: np.ndarray

    def __init__(self, data: np.ndarray, bounds: np.ndarray, separators: np.ndarray):
        self.data, self.bounds = data, bounds
        n = len(data)
        inside = np.zeros(n + 2, bool)
        inside[1:-1] = ~separators[data]
        begins = inside[1:-1] & ~inside[:-2]
        ends = inside[1:-1] & ~inside[2:]
        edges = bounds[(bounds > 0) & (bounds < n)]
        begins[edges] = inside[edges + 1]
        ends[edges - 1] = inside[edges]
        self.start = np.flatnonzero(begins)
        self.end = np.flatnonzero(ends) + 1
        self.first = np.searchsorted(self.start, bounds)
        up, self._down = _Powers.of(n + 1)
        self._sums = np.zeros(n + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:n], out=self._sums[1:])
        self.hash = self.spans(self.start, self.end)

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def spans(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of byte ranges; equal bytes hash alike wherever they stand."""
        return mix((self._sums[end] - self._sums[start]) * self._down[start])

    def owner(self, per: np.ndarray) -> np.ndarray:
        """The text of each item, given the first item of each text."""
        return np.repeat(np.arange(len(self)), np.diff(per))

    def count(self, marks: np.ndarray, per: np.ndarray) -> np.ndarray:
        """How many items are marked in each text."""
        total = np.zeros(len(marks) + 1, np.int64)
        np.cumsum(marks, out=total[1:])
        return np.diff(total[per])

    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end of each line, without its line feed, and the first line of each text."""
        feeds = np.flatnonzero(self.data == 0x0A)
        filled = self.bounds[:-1][np.diff(self.bounds) > 0]
        start = np.union1d(filled, feeds + 1)
        start = start[start < len(self.data)]
        end = np.append(start[1:], len(self.data))[: len(start)]
        end = end - (self.data[end - 1] == 0x0A)
        return start, end, np.searchsorted(start, self.bounds)


def shingles(words: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``size`` words in a row, and where each starts; none crosses from text to text."""
    n = len(words) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    total = words[:n].copy()
    for k in range(1, size):
        total = total * np.uint64(_BASE) + words[k : k + n]
    last = np.repeat(first[1:], np.diff(first))[:n]
    at = np.flatnonzero(np.arange(n) + size <= last)
    return mix(total[at]), at


def blocks(
    texts: pa.Array | pa.ChunkedArray, separators: np.ndarray = WHITE_SPACE, lower: bool = False
) -> Iterator[Block]:
    """Split a text column into blocks, in order. A null text is an empty one."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, values = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(values, np.uint8) if values is not None else np.empty(0, np.uint8)
    lo = 0
    while lo < len(texts):
        hi = int(np.searchsorted(bounds, bounds[lo] + BLOCK_BYTES, "right")) - 1
        hi = min(max(hi, lo + 1), len(texts))
        part = data[bounds[lo] : bounds[hi]]
        block = Block((_LOWER if lower else _AS_IS)[part], bounds[lo : hi + 1] - bounds[lo], separators)
        block.original = part
        yield block
        lo = hi
