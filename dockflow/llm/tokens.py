"""Token ids of whole text columns, for tokenizers that never join across white space."""

from __future__ import annotations

import os
from itertools import chain

import numpy as np
from tokenizers import Tokenizer

from dockflow.llm import text

_BYTE = np.arange(256)
_LETTER = (_BYTE >= 0x61) & (_BYTE <= 0x7A)
_SIGN = (_BYTE > 0x20) & (_BYTE < 0x7F) & ~_LETTER & ~np.isin(_BYTE, list(b"'0123456789"))
_SIGN[0x41:0x5B] = False

#: Words kept with their ids by each worker; beyond that it starts anew.
MOST_WORDS = 400_000


class WordTokenizer:
    """Encodes each different word once and puts texts together from the results.

    This gives the ids that the tokenizer itself gives for the whole text, as
    long as white space and a change from letters to signs separate its units,
    and white space takes no id of its own. Texts that hold one of its special
    tokens are few, and it encodes them whole.
    """

    _loaded: dict[str, WordTokenizer] = {}

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self._clear()

    @classmethod
    def of(cls, path: str) -> WordTokenizer:
        """The worker's own tokenizer of a file, loaded once."""
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks share the cores
        if path not in cls._loaded:
            cls._loaded[path] = cls(path)
        return cls._loaded[path]

    def _clear(self) -> None:
        self.known = np.empty(0, np.uint64)  # the words' hashes in order
        self.row = np.empty(0, np.int64)  # where each of them has its ids
        self.ids = np.empty(1 << 16, np.uint32)
        self.start = np.zeros(1 << 16, np.int64)

    def _learn(self, words: list[str]) -> np.ndarray:
        """Keep the ids of new words; returns the rows that they get."""
        found = self.tokenizer.encode_batch_fast(words, add_special_tokens=False)
        new = [x.ids for x in found]
        flat = np.fromiter(chain.from_iterable(new), np.uint32)
        n, used = len(self.row), int(self.start[len(self.row)])
        while len(self.start) < n + len(new) + 1:
            self.start = np.concatenate([self.start, np.zeros_like(self.start)])
        while len(self.ids) < used + len(flat):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        self.ids[used : used + len(flat)] = flat
        self.start[n + 1 : n + len(new) + 1] = used + np.cumsum([len(x) for x in new])
        return np.arange(n, n + len(new))

    def encode(self, block: text.Block) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts of a block, one after the other, and the first id of each text."""
        if len(self.row) > MOST_WORDS:
            self._clear()
        starts, ends = np.zeros((2, len(block.data) + 1), bool)
        starts[1:-1] = _LETTER[block.data[:-1]] & _SIGN[block.data[1:]]
        ends[:] = starts
        starts[block.start] = ends[block.end] = True
        start, end = np.flatnonzero(starts), np.flatnonzero(ends)
        hashes = block.spans(start, end)
        words, first, place = np.unique(hashes, return_index=True, return_inverse=True)
        at = np.searchsorted(self.known, words)
        new = np.append(self.known, np.uint64(0))[at] != words
        new |= at == len(self.known)
        if new.any():
            data, one = block.data.tobytes(), first[new]
            spans = zip(start[one].tolist(), end[one].tolist())
            rows = self._learn([data[a:b].decode() for a, b in spans])
            self.known = np.insert(self.known, at[new], words[new])
            self.row = np.insert(self.row, at[new], rows)
            at = np.searchsorted(self.known, words)
        rows = self.row[at]
        row = rows[place]
        at, size = self.start[row], self.start[row + 1] - self.start[row]
        total = np.r_[0, size.cumsum()]
        ids = self.ids[np.repeat(at - total[:-1], size) + np.arange(total[-1])]
        first_id = total[np.searchsorted(start, block.bounds)]
        if special := self._with_special(block):
            parts = np.split(ids, first_id[1:-1])
            for k in special:
                content = block.original[block.bounds[k] : block.bounds[k + 1]].tobytes().decode()
                parts[k] = np.array(self.tokenizer.encode(content, add_special_tokens=False).ids, np.uint32)
            ids, first_id = np.concatenate(parts), np.r_[0, np.cumsum([len(p) for p in parts])]
        return ids, first_id

    def _with_special(self, block: text.Block) -> set[int]:
        """The texts of a block that hold a special token."""
        data, found = block.original.tobytes(), set()
        for token in self.special:
            at = data.find(token)
            while at >= 0:
                found.add(int(np.searchsorted(block.bounds, at, "right")) - 1)
                at = data.find(token, at + 1)
        return found
