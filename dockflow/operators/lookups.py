"""Finding the few rows of a large table whose key is among some keys, without shuffling the table.

Each key sets one of 2^27 bits by its hash. The bits go to every executor, 64 to a row and
at most 2 million rows however many keys there are, so most other rows are told apart
where they are read. Some remain by chance: an exact join must follow, or a step that leaves
them as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 1 << 27


def split_among(rows: DataFrame, column: str, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows whose ``column`` is among the keys, with a few others, and the rest of the rows.

    ``keys`` has one column; NULL is a key like others. Using both parts reads the rows
    twice, so they should be stored.
    """
    key = F.col(keys.columns[0]).cast(rows.schema[column].dataType)
    bits = keys.select(_bit(key).alias("_bit"))
    one = F.call_function("shiftleft", F.lit(1).cast("long"), _in_word(F.col("_bit")))
    words = bits.groupBy(F.shiftright("_bit", 6).alias("_word")).agg(F.bit_or(one).alias("_bits"))
    bit = _bit(F.col(column))
    beside = rows.join(F.broadcast(words), F.shiftright(bit, 6) == F.col("_word"), "left")
    marked = F.coalesce(F.getbit("_bits", _in_word(bit)) == 1, F.lit(False))
    return beside.where(marked).select(*rows.columns), beside.where(~marked).select(*rows.columns)


def maybe_among(rows: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """The first part of ``split_among``."""
    return split_among(rows, column, keys)[0]


def _bit(key: Column) -> Column:
    return F.xxhash64(key).bitwiseAND(F.lit(BITS - 1))


def _in_word(bit: Column) -> Column:
    return bit.bitwiseAND(F.lit(63)).cast("int")
