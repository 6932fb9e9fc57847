"""Whitening of vectors: uncorrelated components of variance one, computed on distributed matrix blocks."""

from __future__ import annotations

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierline.session import materialize

BLOCK_ROWS = 4096
BLOCKS_A_TASK = 8
ROWS_A_PARTITION = 33  # bits of a monotonically increasing id that count rows
MIN_SHARE = 1e-12  # a component with less of the variance than this is rounding noise
OUTPUT = "component int, n bigint, deviation decimal(38,0), whitened double, explained double, identity_error double"


def grid_points(vector: str, scale: int, offset: int) -> Column:
    """A vector's parts as whole numbers, so that sums over any number of rows are exact in any order."""
    return F.transform(vector, lambda c: (F.floor(F.lit(float(scale)) * c.cast("double")) + offset).cast("bigint"))


def numbered(rows: DataFrame) -> DataFrame:
    """Add ``row``, a number from 0 without gaps between partitions; ``rows`` must have been written."""
    part = F.shiftright("at", ROWS_A_PARTITION)
    firsts = rows.groupBy(part.alias("part")).agg(F.count("*").alias("size"))
    firsts = firsts.withColumn("first", F.sum("size").over(Window.orderBy("part")) - F.col("size"))  # one row a partition
    return rows.join(firsts.select("part", "first"), part == F.col("part")).withColumn(
        "row", F.col("first") + F.col("at").bitwiseAND((1 << ROWS_A_PARTITION) - 1)).drop("part", "first", "at")


def scatter(blocks: BlockMatrix) -> np.ndarray:
    """The product of a tall matrix's transpose and the matrix itself.

    All its row blocks meet in the one block of the result. The product is therefore summed up over
    slices of a few row blocks each, a setting that only the method below the Python one takes.
    """
    slices = max(1, -(-blocks.numRowBlocks // BLOCKS_A_TASK))
    product = blocks.transpose()._java_matrix_wrapper.call("multiply", blocks._java_matrix_wrapper._java_model, slices)
    return BlockMatrix(product, blocks.colsPerBlock, blocks.colsPerBlock).toLocalMatrix().toArray()


def whitening_matrix(covariance: np.ndarray, components: int) -> tuple[np.ndarray, np.ndarray]:
    """Columns that project centred rows on components of variance one, and each component's share of the variance.

    Components come by falling variance; the largest entry of each is positive.
    """
    values, vectors = np.linalg.eigh(covariance)
    values, vectors = values[::-1][:components], vectors[:, ::-1][:, :components]
    total = np.trace(covariance)
    kept = values > MIN_SHARE * total
    values, vectors = values[kept], vectors[:, kept]
    signs = np.sign(vectors[np.abs(vectors).argmax(axis=0), np.arange(len(values))])
    return vectors * signs / np.sqrt(values), values / total if total else values


def whiten(df: DataFrame, components: int = 8, scale: int = 1024, offset: int = 100_000, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """One row per vector and component: the vector's coordinate (``whitened``) and what describes the fit.

    Parts c of a vector become whole numbers floor(scale * c) + offset first. ``deviation`` is the sum of
    (n * x - S)^2 over a vector's parts x, where S is their sum over all n vectors; ``explained`` is the component's share of
    the variance, and ``identity_error`` the largest difference between the covariance of the result and the
    identity.

    All usable vectors count in the fit, repeated ones as often as they occur. Null or empty
    vectors, those with null or non-finite parts and those of another length than most are left out. Components
    without variance are left out too, so equal vectors, a single one or none at all give no rows. Other columns play no part.
    """
    spark = df.sparkSession
    usable = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))) & (F.size(vector) > 0)
    rows = materialize(df.filter(usable).select(F.col(vec_id), grid_points(vector, scale, offset).alias("x"), F.monotonically_increasing_id().alias("at")), "grid-vectors")
    empty = spark.createDataFrame([], f"`{vec_id}` {df.schema[vec_id].dataType.simpleString()}, {OUTPUT}")
    length = rows.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    if length is None:
        return empty
    width, n = length
    rows = numbered(rows).filter(F.size("x") == width)
    sums = list(rows.agg(*[F.sum(F.get("x", F.lit(i))) for i in range(width)]).first())

    means = F.array(*[F.lit(s / n) for s in sums])
    centred = rows.select("row", array_to_vector(F.zip_with("x", means, lambda x, m: x - m)).alias("vector"))
    blocks = IndexedRowMatrix(MLUtils.convertVectorColumnsFromML(centred, "vector")).toBlockMatrix(BLOCK_ROWS, width)
    projection, shares = whitening_matrix(scatter(blocks) / n, components)
    if not len(shares):
        return empty
    weights = spark.sparkContext.parallelize([((0, 0), Matrices.dense(*projection.shape, projection.ravel(order="F")))], 1)
    projected = blocks.multiply(BlockMatrix(weights, width, len(shares)))
    error = float(np.abs(scatter(projected) / n - np.eye(len(shares))).max())

    coordinates = callMLlibFunc("getIndexedRows", projected.toIndexedRowMatrix()._java_matrix_wrapper._java_model)
    coordinates = coordinates.select(F.col("index").alias("row"), vector_to_array("vector").alias("coordinates"))
    parts = F.zip_with("x", F.array(*[F.lit(s).cast("bigint") for s in sums]), lambda x, s: (n * x - s).cast("decimal(19,0)"))
    deviation = F.aggregate(parts, F.lit(0).cast("decimal(38,0)"), lambda total, d: (total + d * d).cast("decimal(38,0)"))
    described = rows.select("row", vec_id, deviation.alias("deviation")).join(coordinates, "row")
    return described.select(vec_id, "deviation", F.posexplode("coordinates").alias("place", "whitened")).select(
        vec_id, (F.col("place") + 1).alias("component"), F.lit(n).cast("bigint").alias("n"), "deviation", "whitened",
        F.get(F.array(*[F.lit(float(s)) for s in shares]), F.col("place")).alias("explained"), F.lit(error).alias("identity_error"))


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All embeddings in eight whitened components."""
    return whiten(spark.read.parquet(f"{sf_dir}/embeddings.parquet")).withColumn("deviation", F.col("deviation").cast("bigint"))
