"""Token ids of a SentencePiece model, from a table of each prefix's last token.

Merging has one result for every prefix of a word, so one token ends it. Of the
vocabulary's pieces that end at a place, that is the one which stays apart from
the last token of what stands before it. A word's table is filled from left to
right and read backwards.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from dockflow.llm import frames

SPACE = "▁"
#: Words kept with their ids by each worker; beyond that it starts anew. Longer words aren't kept.
MOST_WORDS = 500_000
LONGEST_KEPT = 40
#: Characters that one step encodes before it hands on its rows.
STEP = 1 << 20


class _Apart(dict):
    """Whether two neighbouring tokens stay apart when their characters are merged."""

    def __init__(self, pieces: list[str], rank: dict[str, float]):
        self.pieces, self.rank = pieces, rank

    def merged(self, characters: str) -> list[str]:
        """Always merge the best pair, of equal ones the leftmost, until none is a piece."""
        parts = list(characters)
        while len(parts) > 1:
            ranks = [self.rank.get(a + b, float("inf")) for a, b in zip(parts, parts[1:])]
            best = min(ranks)
            if best == float("inf"):
                break
            k = ranks.index(best)
            parts[k : k + 2] = [parts[k] + parts[k + 1]]
        return parts

    def __missing__(self, key: int) -> bool:
        pair = [self.pieces[k] for k in divmod(key, len(self.pieces))]
        self[key] = found = self.merged("".join(pair)) == [p for p in pair if p]
        return found


class PieceTokenizer:
    """Encodes as the library does with a merge-based model whose unknown characters become bytes."""

    _loaded: dict[str, PieceTokenizer] = {}

    def __init__(self, path: str):
        self.library = library = SentencePieceProcessor(model_file=path)
        size = library.get_piece_size()
        self.bytes = [library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        if not all(map(library.is_byte, self.bytes)):
            raise ValueError(f"{path}: the model has no pieces for single bytes")
        special = [library.is_control, library.is_unknown, library.is_byte, library.is_unused]
        pieces = [library.id_to_piece(k) for k in range(size)]
        usable = [k for k in range(size) if not any(test(k) for test in special)]
        if any(SPACE in pieces[k].lstrip(SPACE) for k in usable):
            raise ValueError(f"{path}: pieces go on after a space, so words can't be encoded apart")
        #: The last number stands for a word's begin and for characters without a piece.
        self.none, self.pieces = size, [*pieces, ""]
        self.apart = _Apart(self.pieces, {pieces[k]: -library.get_score(k) for k in usable})
        self.ends = ahocorasick.Automaton()
        for k in usable:
            self.ends.add_word(pieces[k], (len(pieces[k]), k))
        self.ends.make_automaton()
        known = "".join(pieces[k] for k in usable)
        alone = "".join(c for c in "\n\r\t" if c not in known)
        self.words = re.compile(f"{SPACE}*[^{SPACE}{alone}]+|{SPACE}+|[{alone or SPACE}]")
        self.kept: dict[str, bytes] = {}

    @classmethod
    def of(cls, path: str) -> PieceTokenizer:
        """The worker's own tokenizer of a file, loaded once."""
        if path not in cls._loaded:
            cls._loaded[path] = cls(path)
        return cls._loaded[path]

    def encode_word(self, word: str) -> bytes:
        """Ids, as unsigned 32-bit numbers, of spaces and what follows them up to the next space."""
        none, pieces, apart, size = self.none, self.pieces, self.apart, len(self.pieces)
        last = [none] * (len(word) + 1)
        for end, (length, token) in self.ends.iter(word):
            # Before the word's begin, the index is -1: the entry that stays empty.
            if last[end] == none and apart[last[end - length] * size + token]:
                last[end] = token
        ids, at = array("I"), len(word) - 1
        while at >= 0:
            if last[at] == none:
                ids.extend(self.bytes[b] for b in reversed(word[at].encode()))
                at -= 1
            else:
                ids.append(last[at])
                at -= len(pieces[last[at]])
        ids.reverse()
        return ids.tobytes()

    def encode(self, content: str) -> bytes:
        """Ids of a whole text, without begin and end."""
        kept, out = self.kept, []
        if len(kept) > MOST_WORDS:
            kept.clear()
        for word in self.words.findall(self.library.normalize(content)):
            ids = kept.get(word)
            if ids is None:
                ids = self.encode_word(word)
                if len(word) <= LONGEST_KEPT:
                    kept[word] = ids
            out.append(ids)
        return b"".join(out)


def _steps(batch: pa.RecordBatch, column: str, width: int) -> Iterator[tuple[pa.RecordBatch, list]]:
    """Neighbouring rows and their values, about ``STEP`` characters or ids at a time."""
    begin, size, values = 0, 0, []
    for k, value in enumerate(batch[column]):
        values.append(value.as_py())
        size += len(values[-1] or "") // width
        if size > STEP or k == len(batch) - 1:
            yield batch.slice(begin, k + 1 - begin), values
            begin, size, values = k + 1, 0, []


def encode_texts(
    docs: DataFrame, model: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Each row's id and the ``ids`` of its whole text, with those for begin and end.

    ``ids`` is binary: little-endian unsigned 32-bit numbers. A null text
    is an empty one; repeated ids and rows stay. ``model`` is a file that every machine has.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = PieceTokenizer.of(model)
        begin = array("I", [tokenizer.library.bos_id()]).tobytes()
        end = array("I", [tokenizer.library.eos_id()]).tobytes()
        for batch in batches:
            for part, texts in _steps(batch, "text", 1):
                ids = [begin + tokenizer.encode(content or "") + end for content in texts]
                yield pa.RecordBatch.from_pydict({"id": part["id"], "ids": pa.array(ids, pa.binary())})

    kind = rows.schema["id"].dataType.simpleString()
    return frames.map_batches(rows, run, f"id {kind}, ids binary").withColumnRenamed("id", id_col)


def decode_ids(rows: DataFrame, model: str, ids_col: str = "ids", text_col: str = "text") -> DataFrame:
    """The rows and, as a further column ``text_col``, the text that the library makes of their ids."""
    schema = f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in rows.schema)}, `{text_col}` string"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = PieceTokenizer.of(model).library
        for batch in batches:
            for part, packed in _steps(batch, ids_col, 4):
                texts = [library.decode(array("I", ids or b"").tolist()) for ids in packed]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(texts, pa.string())], [*part.schema.names, text_col]
                )

    return frames.map_batches(rows, run, schema)
