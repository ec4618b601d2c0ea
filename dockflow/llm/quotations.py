"""Rebuilding conversations from messages that quote what they answer.

Lines that begin with ``>`` are quoted, one level per sign. Quoted passages and
their lines are normalised and hashed, and each meets the last earlier message
that wrote it itself. The message behind most of the nearest quotes is the one
being answered, and messages joined by answers are one conversation.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockflow.llm import frames
from dockflow.llm.components import components
from dockflow.operators.keys import assign_keys

QUOTED = r"^\s*(>\s*)+"
_QUOTED, _SPACE = re.compile(QUOTED, re.ASCII), re.compile(r"\s+", re.ASCII)


def passages(content: str) -> Iterator[tuple[int, str]]:
    """Quote level and text, without white space, of each passage and of each of its lines.

    A passage is neighbouring lines of one level up to a blank one, so it is the
    same however it is wrapped. Its lines count too, for quotes that were shortened.
    """
    lines = []
    for line in content.split("\n"):
        signs = _QUOTED.match(line)
        own = _SPACE.sub("", line[signs.end() :] if signs else line)
        lines.append((signs[0].count(">") if signs else 0, own))
    for (level, filled), run in groupby(lines, lambda x: (x[0], x[1] != "")):
        if filled:
            parts = [own for _, own in run]
            yield level, "".join(parts)
            if len(parts) > 1:
                yield from ((level, own) for own in parts)


def _split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [
            (name, level, own)
            for name, content in zip(batch["id"].to_pylist(), batch["text"].to_pylist())
            for level, own in passages(content or "")
        ]
        if rows:
            yield pa.RecordBatch.from_pydict(dict(zip(("id", "level", "passage"), map(list, zip(*rows)))))


def _last_writers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each quote with the last writer before it, and at the end the partition's last writer, at level 0.

    Rows come in the order of hash and id, quotes first where both are equal.
    """
    names = ["part", "id", "level", "size", "hash", "source"]
    part = last = writer = None
    for batch in batches:
        rows = []
        for part, name, level, size, key in zip(*(batch[k].to_pylist() for k in names[:5])):
            if level:
                rows.append((part, name, level, size, key, writer if key == last else None))
            else:
                last, writer = key, name
        if rows:
            yield _batch(names, rows)
    if writer is not None:
        yield _batch(names, [(part, writer, 0, 0, last, writer)])


def _batch(names: list[str], rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int32(), pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int64()]
    return pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(zip(*rows), kinds)], names)


def _sources(messages: DataFrame) -> DataFrame:
    """Quotes (id, level, size) with their ``source``, the last earlier message that wrote the same.

    One sort brings quotes and writers together, so a passage in many messages needs no pairs.
    """
    spark = messages.sparkSession
    found = frames.map_batches(messages.select("id", "text"), _split, "id long, level long, passage string")
    found = found.withColumn("passage", F.lower("passage"))
    found = found.select("id", "level", F.length("passage").alias("size"), F.xxhash64("passage").alias("hash"))
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    met = (
        found.repartitionByRange(partitions, "hash", "id")
        .sortWithinPartitions("hash", "id", F.desc("level"))
        .select(F.spark_partition_id().alias("part"), "id", "level", "size", "hash")
        .mapInArrow(_last_writers, "part int, id long, level int, size int, hash long, source long")
        .checkpoint()
    )
    # What the partitions before each one wrote last; one row per partition.
    ends = {r.part: (r.hash, r.source) for r in met.where("level = 0").collect()}
    carried, now = [], None
    for part in range(partitions):
        if now:
            carried.append((part, *now))
        now = ends.get(part, now)
    before = spark.createDataFrame(carried, "part int, hash long, carried long")
    quotes = met.where("level > 0").join(F.broadcast(before), ["part", "hash"], "left")
    quotes = quotes.withColumn("source", F.coalesce("source", "carried"))
    return quotes.where("source < id").select("id", "level", "size", "source")


def own_text(text: Column) -> Column:
    """A message without quoted lines and the blank space they leave."""
    kept = F.filter(F.split(text, "\n"), lambda line: ~line.rlike(QUOTED))
    return F.trim(F.regexp_replace(F.array_join(kept, "\n"), r"\n{3,}|^\n+|\n+$", "\n"), F.lit("\n "))


def find_answered(messages: DataFrame) -> DataFrame:
    """(id, parent_id) for messages (id, text) that quote an earlier one.

    The nearest quote level with a known source decides, there the source of
    most characters, and of equals the latest. A passage that several messages
    wrote counts for the last of them before the quote.
    """
    quoted = _sources(messages)
    votes = quoted.groupBy("id", "level", "source").agg(F.sum("size").alias("size"))
    best = F.max(F.struct(-F.col("level"), "size", "source")).alias("best")
    return votes.groupBy("id").agg(best).select("id", F.col("best.source").alias("parent_id"))


def link_conversations(
    messages: DataFrame, id_col: str = "message_id", text_col: str = "text"
) -> DataFrame:
    """Conversation, parent, position and own text of every message.

    Ids are long, unique and rise with time. ``conversation_id`` is the id of a
    conversation's first message; ``position`` counts from 0 and puts every
    answer after what it answers. Messages without a known source, null and
    empty texts begin conversations of their own. Rows without an id are left out.
    """
    messages = messages.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    messages = messages.where("id is not null")
    answered = find_answered(messages).checkpoint()
    groups = components(answered.select(F.col("id").alias("a"), F.col("parent_id").alias("b")))
    placed = (
        messages.join(answered, "id", "left")
        .join(groups.withColumnRenamed("node", "id"), "id", "left")
        .select(
            F.coalesce("component", "id").alias("conversation_id"),
            F.col("id").alias(id_col),
            "parent_id",
            own_text(F.col("text")).alias("text"),
        )
        .checkpoint()
    )
    order = assign_keys(placed.select("conversation_id", id_col), ["conversation_id", id_col], "rank")
    first = order.groupBy("conversation_id").agg(F.min("rank").alias("first")).checkpoint()
    order = order.join(first, "conversation_id")
    order = order.select(id_col, (F.col("rank") - F.col("first")).alias("position"))
    return placed.join(order, id_col).select(
        id_col, "conversation_id", "parent_id", "position", "text"
    )
