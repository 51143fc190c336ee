"""Whitening of embedding vectors with distributed block matrices.

Entries are put on a grid of whole numbers, so that sums over all rows are exact.
The distinct vectors, centred, form a block matrix.  Its transpose times itself is the
scatter matrix, as wide as a vector is long, whose eigenvectors are found on the
driver.  A second product projects the rows.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.operators.rowid import with_position
from lakeloom.session import ensure_checkpoint_dir

SHIFT = 1_000_000
_LIMIT = float(1 << 50)  # grid values beyond this are set to it
_BLOCK_ENTRIES = 1 << 19  # numbers in a block, 4 MB
_NO_VARIANCE = 1e-12  # share of the variance from which on a component counts
_SCHEMA = "{} {}, component int, n long, deviation long, whitened double, explained double, identity_error double"


def grid_vectors(vectors: DataFrame, id_col: str, vector_col: str, scale: int) -> DataFrame:
    """Rows (id, x) with whole numbers for entries, without vectors that are NULL or hold NULL or non-finite entries.

    Of vectors of several lengths, those of the commonest length stay (the longest of equally common ones).
    """
    entries = F.col(vector_col).cast("array<double>")
    usable = F.forall(entries, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf")))
    whole = F.transform(entries, lambda c: F.floor(F.greatest(F.lit(-_LIMIT), F.least(F.lit(_LIMIT), c * scale))).cast("long") + SHIFT)
    rows = vectors.filter(F.col(vector_col).isNotNull() & (F.size(vector_col) > 0)).filter(usable)
    rows = rows.select(F.col(id_col).alias("id"), whole.alias("x"))
    lengths = rows.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length"))
    common = lengths.first()
    return rows.filter(F.size("x") == (common["length"] if common else 0))


def _block_matrix(rows: DataFrame, width: int) -> BlockMatrix:
    """The matrix of the rows (place from 1, deviations) in blocks of a few megabytes."""
    indexed = rows.select((F.col("place") - 1).alias("index"), array_to_vector("centred").alias("vector"))
    indexed = MLUtils.convertVectorColumnsFromML(indexed, "vector")
    return IndexedRowMatrix(indexed).toBlockMatrix(max(1, _BLOCK_ENTRIES // width), width)


def _scatter(matrix: BlockMatrix, splits: int) -> np.ndarray:
    """The transpose times the matrix, a small square.

    The rows are summed in ``splits`` tasks: the plain product would send all of
    them to the task that owns the one block of the result.
    """
    model = matrix.transpose()._java_matrix_wrapper.call("multiply", matrix._java_matrix_wrapper._java_model, splits)
    return BlockMatrix(model, matrix.colsPerBlock, matrix.colsPerBlock).toLocalMatrix().toArray()


def _projected(spark: SparkSession, matrix: BlockMatrix, whitening: np.ndarray) -> BlockMatrix:
    width, components = whitening.shape
    block = DenseMatrix(width, components, whitening.ravel(order="F").tolist())
    return matrix.multiply(BlockMatrix(spark.sparkContext.parallelize([((0, 0), block)], 1), width, components))


def _rows_of(matrix: BlockMatrix) -> DataFrame:
    """Rows (place from 1, values) of a block matrix."""
    rows = callMLlibFunc("getIndexedRows", matrix.toIndexedRowMatrix()._java_matrix_wrapper._java_model)
    return rows.select((F.col("index") + 1).alias("place"), vector_to_array("vector").alias("values"))


def whiten(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = 16, scale: int = 64) -> DataFrame:
    """One row per usable vector and component.

    An entry c becomes floor(scale * c) + 1000000.  Mean and covariance are those of the
    distinct vectors, so that copies carry no weight.  Components are numbered from 1 by
    falling variance; those without variance are left out, so that equal vectors alone
    give no rows, nor does an empty table.

    Columns: the id, ``component``, ``n`` (distinct vectors), ``deviation`` (squared distance
    from the mean times n squared, exact; NULL where 64 bits can't hold it), ``whitened``,
    ``explained`` (share of the variance) and ``identity_error`` (how far the covariance
    of the whitened distinct vectors is from the identity).  Repeated rows and rows
    without an id are kept; unusable vectors are dropped (see ``grid_vectors``).
    """
    spark = vectors.sparkSession
    ensure_checkpoint_dir(spark)
    schema = _SCHEMA.format(f"`{id_col}`", vectors.schema[id_col].dataType.simpleString())
    rows = with_position(grid_vectors(vectors, id_col, vector_col, scale), [F.xxhash64("x", "id"), "id"], "place")
    distinct = with_position(rows.select("x").distinct(), [F.xxhash64("x"), "x"], "place")
    sums = distinct.select(F.posexplode("x").alias("at", "c")).groupBy("at").agg(F.sum("c").alias("sum"), F.count("*").alias("n"))
    sums = sorted(sums.collect())  # one row per dimension
    if not sums:
        return spark.createDataFrame([], schema)
    width, n = len(sums), sums[0]["n"]
    totals = F.lit([row["sum"] for row in sums]).cast("array<bigint>")
    apart = F.zip_with("x", totals, lambda c, total: c * F.lit(n).cast("long") - total)

    def centred(table: DataFrame, *kept: str) -> DataFrame:
        return table.select("place", *kept, F.transform(apart, lambda d: d / F.lit(float(n))).alias("centred"))

    splits = int(spark.conf.get("spark.sql.shuffle.partitions"))
    fitted = _block_matrix(centred(distinct), width)
    covariance = _scatter(fitted, splits) / n
    values, directions = np.linalg.eigh(covariance)
    values, directions = values[::-1], directions[:, ::-1]
    kept = min(components, int(np.sum(values > _NO_VARIANCE * max(values.sum(), 1e-300))))
    if not kept:
        return spark.createDataFrame([], schema)
    whitening = directions[:, :kept] / np.sqrt(values[:kept])
    error = float(np.abs(_scatter(_projected(spark, fitted, whitening), splits) / n - np.eye(kept)).max())
    explained = F.lit((values[:kept] / values.sum()).tolist())
    whitened = _rows_of(_projected(spark, _block_matrix(centred(rows), width), whitening))
    described = rows.select("place", "id", _squares(apart).alias("deviation"))
    return described.join(whitened, "place").select(
        "id", "deviation", F.posexplode("values").alias("at", "whitened")
    ).select(
        F.col("id").alias(id_col),
        (F.col("at") + 1).cast("int").alias("component"),
        F.lit(n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("at")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )


def _squares(apart: Column) -> Column:
    """The exact sum of squares, NULL where it may not fit into 64 bits."""
    about = F.aggregate(apart, F.lit(0.0), lambda total, d: total + d.cast("double") * d.cast("double"))
    exact = F.aggregate(apart, F.lit(0).cast("long"), lambda total, d: total + d * d)
    return F.when(about < 9.2e18, exact)
