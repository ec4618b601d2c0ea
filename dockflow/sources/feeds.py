"""Reading raw feeds with their declared schemas.

A feed arrives either as Parquet or as delimited text. Either way it is
bound to the declared schema of its entity, and a value that does not fit
its column fails the load instead of turning into NULL.
"""

from __future__ import annotations

from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dockflow import schemas

# In delimited text a backslash keeps the next character from ending a value.
_FIELD = r"(?s),([^,\\]*+(?:\\.[^,\\]*+)*+)"


class FeedSchemaError(ValueError):
    """A feed's stored columns do not fit the declared schema; ``missing`` names one it lacks."""

    def __init__(self, message: str, missing: str | None = None):
        super().__init__(message)
        self.missing = missing


def feed_path(folder: str, table: str, fmt: str = "parquet") -> str:
    """Location of a feed table inside a folder of tables."""
    return f"{folder.rstrip('/')}/{table}.{fmt}"


def stream_path(path: str) -> str:
    """A path the file stream source accepts for one table.

    The stream source lists a directory or a glob pattern, not a single
    file, so the last character of the name is wrapped in a one-character
    class: the pattern matches exactly the given file or directory.
    """
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def _check_parquet_columns(stored: T.StructType, declared: T.StructType, path: str) -> None:
    have = {f.name: f.dataType for f in stored.fields}
    for field in declared.fields:
        if field.name not in have:
            raise FeedSchemaError(f"{path}: column {field.name} is missing", field.name)
        got = have[field.name]
        if got != field.dataType and not _widens(got, field.dataType):
            raise FeedSchemaError(
                f"{path}: column {field.name} is {got.simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )


def _widens(got: T.DataType, want: T.DataType) -> bool:
    """Lossless reads the Parquet reader performs itself."""
    ints = (T.ByteType, T.ShortType, T.IntegerType)
    return isinstance(want, T.LongType) and isinstance(got, ints)


def _unescaped(field: Column) -> Column:
    # Split at escaped backslashes first, so that what follows one is taken literally.
    parts = F.transform(
        F.split(field, r"\\\\"),
        lambda part: F.replace(
            F.replace(
                F.replace(part, F.lit("\\,"), F.lit(",")), F.lit("\\n"), F.lit("\n")
            ),
            F.lit("\\r"),
            F.lit("\r"),
        ),
    )
    return F.array_join(parts, "\\")


def parse_delimited(lines: DataFrame, feed: str) -> DataFrame:
    """Rows of a delimited feed from its lines (column ``value``).

    Columns bind by position. An empty field and ``\\N`` are NULL, quote marks
    are ordinary characters, and ``\\,``, ``\\n``, ``\\r`` and ``\\\\`` stand for a
    comma, line breaks and a backslash. A line with another number of fields
    and a value that doesn't fit its type fail the load. Header lines are
    recognised by their text, so files can be split at any line; empty lines are
    skipped.
    """
    declared = schemas.FEEDS[feed][0]
    rows = lines.where(~F.col("value").isin("", ",".join(declared.fieldNames())))
    fields = F.regexp_extract_all(F.concat(F.lit(","), F.col("value")), F.lit(_FIELD), F.lit(1))
    wrong = F.raise_error(F.concat(F.lit(f"{feed}: wrong number of fields: "), F.col("value")))
    rows = rows.withColumn(
        "_fields", F.when(F.size(fields) == len(declared), fields).otherwise(wrong)
    )

    def bound(i: int, field: T.StructField) -> Column:
        raw = F.col("_fields")[i]
        text = F.when((raw != "") & (raw != "\\N"), _unescaped(raw))
        bad = F.raise_error(F.concat(F.lit(f"{feed}: bad value for {field.name}: "), text))
        return F.coalesce(text.try_cast(field.dataType), F.when(text.isNotNull(), bad))

    others = [c for c in lines.columns if c != "value"]
    return rows.select(*[bound(i, f).alias(f.name) for i, f in enumerate(declared)], *others)


def read_feed(spark: SparkSession, path: str, feed: str, fmt: str = "parquet") -> DataFrame:
    """Read one feed bound to the declared schema of its entity.

    Parquet columns are matched by name and checked against the declared
    types up front; delimited text (``csv``) is checked as it is read.
    """
    declared = schemas.FEEDS[feed][0]
    if fmt == "parquet":
        _check_parquet_columns(spark.read.parquet(path).schema, declared, path)
        return spark.read.schema(declared).parquet(path)
    if fmt == "csv":
        return parse_delimited(spark.read.text(path, lineSep="\n"), feed)
    raise ValueError(f"unsupported feed format {fmt!r}")


def file_problem(spark: SparkSession, file: str, feed: str) -> FeedSchemaError | None:
    """What keeps a Parquet file, named as in ``load_id``, from being read as the feed."""
    path = unquote(file)
    try:
        _check_parquet_columns(spark.read.parquet(path).schema, schemas.FEEDS[feed][0], path)
    except FeedSchemaError as problem:
        return problem
    return None


def read_files(spark: SparkSession, files: list[str], feed: str) -> DataFrame:
    """The rows of some Parquet files, as ``stream_feed`` gives them."""
    rows = spark.read.schema(schemas.FEEDS[feed][0]).parquet(*map(unquote, files))
    return rows.select("*", F.col("_metadata.file_path").alias("load_id"))


def stream_feed(
    spark: SparkSession, path: str, feed: str, fmt: str = "parquet", check: bool = True
) -> DataFrame:
    """Read one feed as a stream, with the file each row came from as ``load_id``.

    It is checked like ``read_feed``, unless the caller checks every file by itself.
    """
    declared = schemas.FEEDS[feed][0]
    source = F.col("_metadata.file_path").alias("load_id")
    if fmt == "parquet" and check:
        _check_parquet_columns(spark.read.parquet(path).schema, declared, path)
    if fmt == "parquet":
        return spark.readStream.schema(declared).parquet(stream_path(path)).select("*", source)
    if fmt == "csv":
        lines = spark.readStream.text(stream_path(path), lineSep="\n").select("value", source)
        return parse_delimited(lines, feed)
    raise ValueError(f"unsupported feed format {fmt!r}")


@dataclass(frozen=True)
class FeedSet:
    """The five feeds of one load, as DataFrames bound to their schemas."""

    orders: DataFrame
    customers: DataFrame
    employees: DataFrame
    inventory: DataFrame
    events: DataFrame

    def get(self, feed: str) -> DataFrame:
        return getattr(self, feed)


def read_feeds(spark: SparkSession, folder: str, load: str = "master") -> FeedSet:
    """Read the five ``<feed>_<load>`` tables of a folder."""
    frames = {
        feed: read_feed(spark, feed_path(folder, f"{feed}_{load}"), feed)
        for feed in schemas.FEED_ORDER
    }
    return FeedSet(**frames)
