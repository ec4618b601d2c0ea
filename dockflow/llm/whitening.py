"""Whitening of vectors with block matrices.

Rows get numbers, their centred vectors become a distributed block matrix, and its
transpose times itself is the scatter matrix. That one is as small as the vectors are
short, so its eigenvectors are found locally. A second product projects all rows.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockflow.operators.keys import assign_keys

#: Rows and columns in a block, and row blocks that one task multiplies.
BLOCK = 1024
BLOCKS_PER_TASK = 16
#: Components with a smaller share of the greatest variance are rounding errors.
LEAST_VARIANCE = 1e-12

SCHEMA = (
    "component int, n long, deviation long, whitened double, explained double, identity_error double"
)


def _blocks(rows: DataFrame, vector: Column) -> BlockMatrix:
    """The vectors as a matrix with a row for each ``index``; rows that are missing are zero."""
    rows = rows.select("index", array_to_vector(vector).alias("vector"))
    return IndexedRowMatrix(MLUtils.convertVectorColumnsFromML(rows, "vector")).toBlockMatrix(BLOCK, BLOCK)


def _scatter(matrix: BlockMatrix) -> np.ndarray:
    """The matrix's transpose times itself.

    Python's ``multiply`` lacks the number of splits, without which all rows meet in one
    task, so this calls the method behind it.
    """
    splits = max(1, -(-matrix.numRows() // (BLOCK * BLOCKS_PER_TASK)))
    model = matrix._java_matrix_wrapper._java_model
    product = matrix.transpose()._java_matrix_wrapper.call("multiply", model, splits)
    return BlockMatrix(product, BLOCK, BLOCK).toLocalMatrix().toArray()


def _project(matrix: BlockMatrix, by: np.ndarray) -> BlockMatrix:
    context = matrix.blocks.context
    rows, columns = by.shape
    parts = [
        ((k // BLOCK, 0), Matrices.dense(len(part), columns, part.T.ravel().tolist()))
        for k in range(0, rows, BLOCK)
        for part in [by[k : k + BLOCK]]
    ]
    return matrix.multiply(BlockMatrix(context.parallelize(parts, 1), BLOCK, BLOCK, rows, columns))


def _sums(rows: DataFrame) -> tuple[int, list[int]]:
    """Number of rows and the sum of each dimension."""
    sums = rows.select(F.posexplode("vector")).groupBy("pos").agg(F.sum("col"), F.count("col"))
    found = sorted(tuple(r) for r in sums.collect())  # one row per dimension
    return (found[0][2] if found else 0), [r[1] for r in found]


def _array(values: Sequence[int]) -> Column:
    return F.array(*[F.lit(int(v)) for v in values])


def whiten(
    rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = 16
) -> DataFrame:
    """Coordinates of every row in which the different vectors have unit covariance.

    Vectors are arrays of whole numbers (fixed point), so that equal ones count once and
    sums are exact. Rows with a null vector or a null entry are left out, and so are
    those of another length than most (of equally frequent lengths, the longest counts). Repeated ids and rows
    stay. There is a row per ``component``, numbered from 1 by falling variance; components
    without variance are left out, so equal or no vectors give no rows.

    ``n`` is the number of different vectors, ``deviation`` the squared distance from their
    mean times ``n`` squared, ``whitened`` the coordinate, ``explained`` the component's share
    of the variance, and ``identity_error`` the largest difference between the covariance of
    the coordinates and the identity matrix.
    """
    rows = rows.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<long>").alias("vector"))
    rows = rows.where(F.col("vector").isNotNull() & ~F.exists("vector", F.isnull) & (F.size("vector") > 0))
    sizes = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size"))
    size = sizes.first()
    kind = rows.schema["id"].dataType.simpleString()
    nothing = rows.sparkSession.createDataFrame([], f"id {kind}, {SCHEMA}").withColumnRenamed("id", id_col)
    if size is None:
        return nothing
    rows = rows.where(F.size("vector") == size["size"])

    numbered = assign_keys(rows, ["vector", "id"], "index", start=-1).checkpoint()
    # Each different vector once, at its first number; numbers without a row are rows of zeros.
    fit = numbered.groupBy("vector").agg(F.min("index").alias("index")).checkpoint()
    n, sums = _sums(fit)
    # The exact numerator of the difference from the mean.
    off = F.zip_with("vector", _array(sums), lambda x, s: x * n - s)
    centred = F.transform(off, lambda d: d / F.lit(float(n)))

    different = _blocks(fit, centred)
    variance, directions = np.linalg.eigh(_scatter(different) / n)
    total = variance.sum()
    used = [k for k in np.argsort(-variance)[:components] if variance[k] > LEAST_VARIANCE * variance.max()]
    if total <= 0 or not used:
        return nothing
    by = directions[:, used] / np.sqrt(variance[used])
    error = float(np.abs(_scatter(_project(different, by)) / n - np.eye(len(used))).max())

    projected = _project(_blocks(numbered, centred), by).toIndexedRowMatrix().rows
    projected = projected.map(lambda row: (row.index, row.vector.toArray().tolist()))
    projected = projected.toDF("number long, whitened array<double>")
    squares = F.aggregate(off, F.lit(0).cast("long"), lambda total, d: total + d * d)
    shares = F.array(*[F.lit(float(variance[k] / total)) for k in used])
    found = numbered.select("id", "index", squares.alias("deviation")).join(
        projected, F.col("index") == F.col("number")
    )
    found = found.select("id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return found.select(
        F.col("id").alias(id_col),
        (F.col("at") + 1).alias("component"),
        F.lit(n).cast("long").alias("n"),
        "deviation",
        "whitened",
        shares[F.col("at")].alias("explained"),
        F.lit(error).alias("identity_error"),
    )
