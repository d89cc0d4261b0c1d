"""PCA whitening of embeddings with distributed block matrices.

Vectors are centred, numbered and cut into blocks of rows.  The blocks' products
with themselves add up to the scatter matrix, whose eigenvectors are found on
the driver: it is as wide as a vector, however many vectors there are.  Another
block product projects all rows.

Entries are taken as whole steps of 1 / 1024, so sums over any number of vectors
are exact and do not depend on the order in which they are added.
"""

from __future__ import annotations

import operator

import numpy as np
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logreel.llm.numbering import number_rows

STEPS = 1024
SHIFT = 100_000
#: Entries are held within this many units, which keeps their steps exact as doubles.
LARGEST = float(1 << 40)
BLOCK_ROWS = 512
#: Components whose variance is a smaller part of the largest one's than this are rounding noise.
LEAST_VARIANCE = 1e-12


def in_steps(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """``_key`` and ``x``, the entries as whole steps, for vectors that can be used.

    Null vectors and those with a null or non-finite entry are left out, and so
    are vectors that are not as long as most (of equally common lengths, the
    longer one counts).
    """
    usable = F.forall(vector, lambda c: F.coalesce(~F.isnan(c) & (F.abs(c) < float("inf")), F.lit(False)))
    step = lambda c: (F.floor(F.greatest(F.least(c.cast("double"), F.lit(LARGEST)), F.lit(-LARGEST)) * STEPS) + SHIFT).cast("bigint")
    rows = vectors.where(F.col(vector).isNotNull() & usable).select(F.col(key).alias("_key"), F.transform(vector, step).alias("x"))
    usual = rows.groupBy(F.size("x").alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    return rows.where(F.size("x") == (usual["n"] if usual else 0))


def _blocks(rows: DataFrame, width: int) -> BlockMatrix:
    """Rows (``at``, ``v``) as a matrix in blocks of BLOCK_ROWS rows."""
    as_vectors = MLUtils.convertVectorColumnsFromML(rows.select("at", array_to_vector("v").alias("v")), "v")
    return IndexedRowMatrix(as_vectors).toBlockMatrix(BLOCK_ROWS, width)


def scatter(matrix: BlockMatrix, tasks: int) -> np.ndarray:
    """The matrix's transpose times itself.

    A product's block is made by one task.  The transposed blocks are therefore
    laid out as ``tasks`` rows of blocks, which gives as many partial products,
    and these are added up.
    """
    spread = matrix.transpose().blocks.map(lambda b: ((b[0][1] % tasks, b[0][1]), b[1]))
    across = BlockMatrix(spread, matrix.colsPerBlock, matrix.rowsPerBlock)
    return across.multiply(matrix).blocks.map(lambda b: b[1].toArray()).treeReduce(operator.add)


def whiten(vectors: DataFrame, components: int = 8, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Project every vector on the strongest components, scaled to variance 1.

    One row per vector and component (from 1, by falling variance): ``key``,
    ``component``, ``n`` (vectors), ``deviation`` (squared distance from the mean
    times n, over all dimensions, in steps; null where it exceeds a long),
    ``whitened``, ``explained`` (the component's share of all variance) and
    ``identity_error``: how far the result's covariance is from the identity.

    For vectors that are left out see :func:`in_steps`.  Repeated vectors count
    each time.  Components without variance have no rows, so equal vectors, a
    single one or none give an empty result.  Other columns are ignored.
    """
    spark = vectors.sparkSession
    rows = number_rows(in_steps(vectors, key, vector))
    sums = [r["s"] for r in rows.select(F.posexplode("x").alias("i", "c")).groupBy("i").agg(F.sum(F.col("c").cast("decimal(38,0)")).cast("bigint").alias("s")).orderBy("i").collect()]
    n, width = rows.count(), len(sums)
    result = f"{key} {dict(vectors.dtypes)[key]}, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
    if not width:
        return spark.createDataFrame([], result)
    tasks = spark.sparkContext.defaultParallelism
    total = F.array(*[F.lit(s) for s in sums])
    centred = F.zip_with("x", total, lambda c, s: c - s / F.lit(float(n)))
    matrix = _blocks(rows.select("at", centred.alias("v")), width)
    covariance = scatter(matrix, tasks) / n
    variance, directions = np.linalg.eigh((covariance + covariance.T) / 2)
    order = np.argsort(variance)[::-1][:components]
    order = order[variance[order] > LEAST_VARIANCE * max(variance.max(), 0)]
    if not len(order):
        return spark.createDataFrame([], result)
    scaled = directions[:, order] / np.sqrt(variance[order])
    k = len(order)
    projection = BlockMatrix(spark.sparkContext.parallelize([((0, 0), Matrices.dense(width, k, scaled.ravel("F").tolist()))]), width, k)
    white = matrix.multiply(projection)
    error = float(np.abs(scatter(white, tasks) / n - np.eye(k)).max())
    projected = white.toIndexedRowMatrix().rows.map(lambda r: (r.index, r.vector.toArray().tolist())).toDF("at bigint, white array<double>")
    apart = F.zip_with("x", total, lambda c, s: F.try_subtract(F.try_multiply(F.lit(n).cast("bigint"), c), s))
    deviation = F.aggregate(apart, F.lit(0).cast("bigint"), lambda a, d: F.try_add(a, F.try_multiply(d, d)))
    share = F.array(*[F.lit(float(e)) for e in variance[order] / variance.sum()])
    joined = rows.select("_key", "at", deviation.alias("deviation")).join(projected, "at")
    return joined.select(F.col("_key").alias(key), "deviation", F.posexplode("white").alias("i", "whitened")).select(
        key, (F.col("i") + 1).alias("component"), F.lit(n).cast("bigint").alias("n"), "deviation", "whitened", share[F.col("i")].alias("explained"), F.lit(error).alias("identity_error")
    )
