"""Applying a function of text blocks to a DataFrame, batch by batch."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from dockflow.llm import text
from dockflow.sources.warehouse import shared_folder

#: Bytes that a task passes to Python at once; a longer row goes alone.
BATCH_BYTES = 1 << 22
_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


class Stored:
    """Tables in a new folder of the cluster's shared checkpoint folder.

    A checkpointed DataFrame keeps the size that Spark estimated for the plan behind it, and
    every join multiplies its sides' estimates, so in a loop they grow beyond all bounds.
    A table that is written and read again has the size of its files.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.folder = f"{shared_folder(spark)}/tables-{uuid.uuid4().hex}"
        self.count = self.removed = 0

    def write(self, rows: DataFrame) -> DataFrame:
        """The rows, read back from a table of their own."""
        self.count += 1
        path = f"{self.folder}/{self.count}"
        rows.write.parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def forget(self, upto: int) -> None:
        """Remove the tables written first, up to number ``upto``."""
        while self.removed < upto:
            self.removed += 1
            path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{self.removed}")
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)


def map_batches(
    rows: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema
) -> DataFrame:
    """``mapInArrow`` with batches of at most ``BATCH_BYTES``, unless the session has its own limit.

    By default Spark limits only a batch's rows, and holds it several times outside the heap
    while it is passed on. The memory of a task would then grow with the length of the texts.
    """
    conf = rows.sparkSession.conf
    conf.set(_BATCH_BYTES, conf.get(_BATCH_BYTES, str(BATCH_BYTES)))
    return rows.mapInArrow(function, schema)


def describe(
    docs: DataFrame,
    id_col: str,
    text_col: str,
    function: Callable[[text.Block], dict[str, object]],
    schema: str,
    **how,
) -> DataFrame:
    """One row per document: its id and what ``function`` returns for its text.

    ``schema`` lists the columns after the id, in the order of the returned
    values. Other columns of ``docs`` are not read, so their names can't clash.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    types = {f.name: to_arrow_type(f.dataType) for f in DataType.fromDDL(schema)}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for block in text.blocks(batch["text"], **how):
                found = {k: pa.array(v, types[k]) for k, v in function(block).items()}
                yield pa.RecordBatch.from_pydict({"id": batch["id"].slice(at, len(block)), **found})
                at += len(block)

    return map_batches(rows, run, f"id {kind}, {schema}").withColumnRenamed("id", id_col)


def keep_rows(
    docs: DataFrame, text_col: str, function: Callable[[text.Block], np.ndarray], **how
) -> DataFrame:
    """The rows, with all their columns, for whose text ``function`` is true."""
    place = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = [function(block) for block in text.blocks(batch.column(place), **how)]
            if marks:
                yield batch.filter(pa.array(np.concatenate(marks)))

    return map_batches(docs, run, docs.schema)


def unused(docs: DataFrame, name: str) -> str:
    """A column name like ``name`` that ``docs`` doesn't have."""
    while name.lower() in map(str.lower, docs.columns):
        name = f"_{name}"
    return name


def without(docs: DataFrame, id_col: str, ids: DataFrame) -> DataFrame:
    """The rows whose id isn't among ``ids``, a table of one column; null ids stay."""
    name = unused(docs, "removed")
    ids = ids.toDF(name).distinct().checkpoint()
    return docs.join(small(ids), docs[id_col] == F.col(name), "left_anti")


def small(rows: DataFrame, most: int = 1_000_000) -> DataFrame:
    """Mark a table of a few short columns for broadcast if it has at most ``most`` rows.

    Larger ones stay as they are, and Spark shuffles both sides of the join.
    """
    return F.broadcast(rows) if rows.limit(most + 1).count() <= most else rows


def spread(
    docs: DataFrame,
    id_col: str,
    text_col: str,
    function: Callable[[text.Block], tuple[np.ndarray, dict[str, object]]],
    schema: str,
    **how,
) -> DataFrame:
    """Any number of rows per document: ``function`` returns each row's text and its values."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    types = {f.name: to_arrow_type(f.dataType) for f in DataType.fromDDL(schema)}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for block in text.blocks(batch["text"], **how):
                owner, values = function(block)
                found = {k: pa.array(v, types[k]) for k, v in values.items()}
                yield pa.RecordBatch.from_pydict({"id": batch["id"].take(pa.array(at + owner)), **found})
                at += len(block)

    return map_batches(rows, run, f"id {kind}, {schema}").withColumnRenamed("id", id_col)
