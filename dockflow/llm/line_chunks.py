"""Removing passages that several documents share.

A passage counts from ``MIN_WORDS`` words on, so two texts share one exactly
where they share a window of that many words. Of each window's shorter shingles
the least hash is its mark, which is the same wherever the window stands and
mostly that of its neighbours too. Only windows whose mark stands in several
documents are compared, each with the first document that has it. Before a passage
is cut, its bytes are compared with those of the first document's.

Copies of a whole text are left out of the search and get what was found for the
first of them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.llm import frames, near_duplicates, text

#: Shorter matches stay: they are phrases, headers and the like.
MIN_WORDS = 50
#: Words in the shingles that marks are chosen from.
MARK_WORDS = MIN_WORDS // 2
#: Shared marks are sent to all executors as a set of so many (2 to this power) bits; a full set costs time only.
SET_BITS = 26
#: Runs of words, of a few numbers each, that are sent to all executors; more are shuffled.
MOST_SENT = 2_000_000

_BASE = 0xD6E8FEB86659FD93


def _rolled(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of ``size`` words in a row from each word on, put together from halves."""
    if size == 1:
        return words
    half = size // 2
    part = _rolled(words, half)
    both = part[:-half] * np.uint64(pow(_BASE, half, 1 << 64)) + part[half:]
    return both[:-1] * np.uint64(_BASE) + words[size - 1 :] if size % 2 else both


def windows(block: text.Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, first word within the block and mark of every window of MIN_WORDS words."""
    n = len(block.hash) - MIN_WORDS + 1
    if n <= 0:
        none = np.empty(0, np.int64)
        return none, none, none
    shingles = text.mix(_rolled(block.hash, MARK_WORDS))
    least, width, span = shingles, MIN_WORDS - MARK_WORDS + 1, 1
    while 2 * span <= width:
        least, span = np.minimum(least[:-span], least[span:]), 2 * span
    least = np.minimum(least[:n], least[width - span :][:n])
    owner = block.owner(block.first)[:n]
    at = np.flatnonzero(np.arange(n) + MIN_WORDS <= block.first[owner + 1])
    return owner[at], at, text.mix(least[at]).view(np.int64)


def _marks(block: text.Block) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Each mark once for neighbouring windows."""
    owner, _, mark = windows(block)
    new = np.ones(len(mark), bool)
    new[1:] = (mark[1:] != mark[:-1]) | (owner[1:] != owner[:-1])
    return owner[new], {"mark": mark[new]}


def _shared_marks(docs: DataFrame, id_col: str, text_col: str) -> np.ndarray:
    """The marks that stand in several documents, as a set of bits that may hold some others too."""
    marks = frames.spread(docs, id_col, text_col, _marks, "mark long").groupBy("mark")
    marks = marks.agg(F.min(id_col).alias("first"), F.max(id_col).alias("last")).where("first < last")
    place = F.col("mark").bitwiseAND(F.lit((1 << SET_BITS) - 1))
    bit = F.expr("shiftleft(1L, cast(place & 63 as int))")
    words = marks.select(place.alias("place")).groupBy(F.shiftright("place", 6).alias("word"))
    found = words.agg(F.bit_or(bit).alias("bits")).toArrow()  # bounded by the set's size
    out = np.zeros(1 << SET_BITS - 6, np.int64)
    out[found["word"].to_numpy()] = found["bits"].to_numpy()
    return out


def _together(block: text.Block, shared: np.ndarray) -> tuple[np.ndarray, dict[str, object]]:
    """Neighbouring windows with one shared mark as one row: the mark, the first one's place, and all hashes."""
    owner, at, mark = windows(block)
    place = mark & ((1 << SET_BITS) - 1)
    hit = np.flatnonzero((shared[place >> 6] >> (place & 63)) & 1 == 1)
    owner, at, mark = owner[hit], at[hit], mark[hit]
    whole = text.mix(_rolled(block.hash, MIN_WORDS)[at]).view(np.int64) if len(at) else at
    new = np.ones(len(hit), bool)
    new[1:] = (mark[1:] != mark[:-1]) | (at[1:] != at[:-1] + 1) | (owner[1:] != owner[:-1])
    begin = np.flatnonzero(new)
    hashes = pa.ListArray.from_arrays(pa.array(np.r_[begin, len(hit)].astype(np.int32)), pa.array(whole))
    first = at[begin] - block.first[owner[begin]]
    return owner[begin], {"mark": mark[begin], "at": first.astype(np.int32), "hashes": hashes}


def _sources(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Windows [low, high] that stand in an earlier document too, from rows sorted by mark, document and place.

    Only the first place of each of a mark's windows is kept in memory, however many documents have it.
    """
    now, first = None, {}
    for batch in batches:
        out = []
        rows = zip(*(batch[name].to_pylist() for name in ("mark", "_id", "at")))
        for (mark, own, at), hashes in zip(rows, batch["hashes"]):
            if mark != now:
                now, first = mark, {}
            last = None
            for place, window in enumerate(hashes.values.to_numpy().tolist(), at):
                source, there = first.setdefault(window, (own, place))
                if source == own:
                    if place < there:  # rows may share an id
                        first[window] = own, place
                    last = None
                elif last and last[1] == source and last[2] == there - place:
                    last[4] = place
                else:
                    last = [own, source, there - place, place, place]
                    out.append(last)
        if out:
            names = ("_id", "source", "ahead", "low", "high")
            kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names)


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Overlapping windows that a document and its source share as runs of words [from, to)."""
    for batch in batches:
        parts = batch["parts"]
        low, high = (x.to_numpy().astype(np.int64) for x in parts.flatten().flatten())
        row = np.repeat(np.arange(len(batch)), parts.value_lengths().to_numpy())
        order = np.lexsort((low, row))
        low, high, row = low[order], high[order], row[order]
        base = row << 32  # places of later rows are beyond all earlier ones
        reach = np.maximum.accumulate(base + high)
        new = np.ones(len(row) + 1, bool)
        new[1:-1] = base[1:] + low[1:] > reach[:-1] + MIN_WORDS
        begin, end = np.flatnonzero(new[:-1]), np.flatnonzero(new[1:])
        owner = pa.array(row[begin])
        yield pa.RecordBatch.from_pydict(
            {
                "_id": batch["_id"].take(owner),
                "source": batch["source"].take(owner),
                "from": low[begin],
                "to": (reach - base)[end] + MIN_WORDS,
                "ahead": batch["ahead"].take(owner),
            }
        )


def find_shared(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Runs of words [from, to) of each document ``_id`` that an earlier document, ``source``, has too.

    The source of each window is the document with the smallest id that has it, where
    the run stands ``ahead`` words further on.
    """
    docs = docs.where(F.col(id_col).isNotNull())
    shared = docs.sparkSession.sparkContext.broadcast(_shared_marks(docs, id_col, text_col))

    places = frames.spread(
        docs, id_col, text_col, lambda block: _together(block, shared.value), "mark long, at int, hashes array<long>"
    )
    places = places.withColumnRenamed(id_col, "_id").repartition("mark").sortWithinPartitions("mark", "_id", "at")
    found = frames.map_batches(places, _sources, "_id long, source long, ahead int, low int, high int")
    found = found.groupBy("_id", "source", "ahead").agg(F.collect_list(F.struct("low", "high")).alias("parts"))
    kinds = "_id long, source long, from long, to long, ahead int"
    runs = frames.map_batches(found, _runs, kinds).checkpoint()
    shared.destroy()
    return runs


def _words(texts: pa.Array) -> Iterator[tuple[bytes, np.ndarray, np.ndarray]]:
    """The bytes of each text, and where its words start and end; many texts are split at once."""
    for block in text.blocks(texts):
        for k in range(len(block)):
            begin, words = block.bounds[k], slice(block.first[k], block.first[k + 1])
            content = block.original[begin : block.bounds[k + 1]].tobytes()
            yield content, block.start[words] - begin, block.end[words] - begin


def _digest(content: bytes, start: np.ndarray, end: np.ndarray, a: int, b: int) -> bytes:
    """Digest of the bytes of words [a, b); what white space separates them doesn't count."""
    words = b" ".join(content[x:y] for x, y in zip(start[a:b].tolist(), end[a:b].tolist()))
    return hashlib.blake2b(words, digest_size=16).digest()


def _with_digests(docs: DataFrame, runs: DataFrame) -> DataFrame:
    """The runs, each with the ``digest`` of its words in the source."""
    spans = runs.select("source", (F.col("from") + F.col("ahead")).alias("a"), (F.col("to") + F.col("ahead")).alias("b"))
    wanted = spans.distinct().groupBy("source").agg(F.collect_list(F.struct("a", "b")).alias("spans"))
    rows = docs.join(frames.small(wanted), F.col("_id") == F.col("source")).select("source", "_text", "spans")

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            rows = zip(batch["source"].to_pylist(), batch["spans"].to_pylist(), _words(batch["_text"]))
            for source, spans, (content, start, end) in rows:
                out += [(source, x["a"], x["b"], _digest(content, start, end, x["a"], x["b"])) for x in spans]
            if out:
                yield pa.RecordBatch.from_pydict(dict(zip(("source", "a", "b", "digest"), map(list, zip(*out)))))

    found = frames.map_batches(rows, digests, "source long, a long, b long, digest binary").checkpoint()
    same = (F.col("a") == F.col("from") + F.col("ahead")) & (F.col("b") == F.col("to") + F.col("ahead"))
    joined = runs.withColumnRenamed("source", "_source").join(
        frames.small(found), (F.col("_source") == F.col("source")) & same
    )
    return joined.select("_id", "from", "to", "digest")


def _without(content: bytes, start: np.ndarray, end: np.ndarray, runs: list[dict]) -> bytes:
    """The text without runs of words whose bytes have the given digests."""
    kept, at = [], 0
    for run in sorted(runs, key=lambda r: r["from"]):
        a, b = run["from"], run["to"]
        if b > len(start) or _digest(content, start, end, a, b) != run["digest"]:
            continue
        if end[b - 1] > at:
            kept.append(content[at : max(at, start[a])].rstrip(b" "))
            at = int(end[b - 1])
    return b"".join([*kept, content[at:]])


def _cut(docs: DataFrame, runs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """All rows and columns, without the runs of words."""
    key, value = frames.unused(docs, "matched_id"), frames.unused(docs, "matched_runs")
    found = runs.groupBy(F.col("_id").alias(key)).agg(
        F.collect_list(F.struct("from", "to", "digest")).alias(value)
    )
    if runs.limit(MOST_SENT + 1).count() <= MOST_SENT:
        found = F.broadcast(found)
    joined = docs.join(found, docs[id_col] == F.col(key), "left").drop(key)
    place, names = docs.columns.index(text_col), docs.columns

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns, marked = batch.columns[:-1], batch.columns[-1]
            if marked.null_count < len(batch):
                new = columns[place].cast(pa.binary()).to_pylist()
                rows = np.flatnonzero(marked.is_valid().to_numpy(zero_copy_only=False))
                found = zip(rows, marked.take(pa.array(rows)).to_pylist(), _words(columns[place].take(pa.array(rows))))
                for row, runs, words in found:
                    if new[row]:
                        new[row] = _without(*words, runs)
                columns[place] = pa.array(new, pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays(columns, names)

    return frames.map_batches(joined, clean, docs.schema)


def _copies(texts: DataFrame) -> DataFrame:
    """(copy, first) for every text that an earlier document has as a whole."""
    keys = texts.where("_id is not null and _text is not null").select("_id", F.md5("_text").alias("key"))
    keys = keys.checkpoint()
    first = keys.groupBy("key").agg(F.min("_id").alias("first"), F.max("_id").alias("last"))
    first = first.where("first < last").select("key", "first").checkpoint()
    found = keys.join(frames.small(first), "key").where("_id != first")
    return found.select(F.col("_id").alias("copy"), "first").checkpoint()


def _foreign(docs: DataFrame, runs: DataFrame) -> DataFrame:
    """The runs whose source isn't in the document's group of near copies."""
    ids = runs.select("_id").unionAll(runs.select("source")).distinct().checkpoint()
    involved = docs.join(frames.small(ids.toDF("_involved")), F.col("_id") == F.col("_involved"), "left_semi")
    groups = near_duplicates.find_groups(involved, "_id", "_text")
    own = groups.select("_id", F.col("component_id").alias("own")).checkpoint()
    pairs = runs.join(frames.small(own), "_id").join(frames.small(own.toDF("source", "other")), "source")
    return pairs.where("own != other").select(*runs.columns).checkpoint()


def remove_shared_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All rows and columns, with shared passages of ``MIN_WORDS`` words or more taken out.

    The document with the smallest id keeps a passage. Near copies of one text
    keep what they have from each other, for document-level removal, and lose
    what other documents have. Ids must be long; null texts and rows
    without an id stay as they are. Rows that share an id share what is
    searched for, so ids should be unique; a text only loses words that it has.
    """
    texts = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
    copies = _copies(texts)
    originals = texts.join(frames.small(copies), F.col("_id") == F.col("copy"), "left_anti")
    runs = _with_digests(originals, _foreign(originals, find_shared(originals, "_id", "_text"))).checkpoint()
    for_copies = copies.join(runs, F.col("first") == F.col("_id")).select("copy", "from", "to", "digest")
    return _cut(docs, runs.unionAll(for_copies), id_col, text_col)
