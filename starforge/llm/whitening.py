"""Whitening of vectors with distributed block matrices.

Centred rows are gathered into blocks of a tall matrix.  Its transpose times itself gives the scatter
matrix, whose eigenvectors are found on the driver (it has one row and column for each dimension).
Multiplying the blocks by the scaled eigenvectors projects every row, so that the new components are
uncorrelated and have variance one.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import Matrices, MatrixUDT
from pyspark.mllib.linalg.distributed import BlockMatrix
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starforge.llm.vectors import of_usual_length
from starforge.session import new_workspace

BLOCK_VALUES = 1 << 17   # numbers in a block: one megabyte
BLOCKS_A_TASK = 32       # blocks that meet in one task of the scatter product
FLAT = 1e-12             # a component with this share of the largest variance has none

WHITENED = ("vec_id long, component int, n long, deviation long, whitened double, explained double, "
            "identity_error double")


def read_as(spark: SparkSession, path: str, schema: T.StructType, matrix: T.DataType) -> DataFrame:
    """A stored table with its column ``matrix`` read under another type."""
    return spark.read.schema(T.StructType([
        T.StructField(f.name, matrix if f.name == "matrix" else f.dataType) for f in schema])
    ).parquet(path)


def block_matrix(blocks: DataFrame, row: Column, column: Column, shape: tuple[int, int],
                 block_shape: tuple[int, int]) -> BlockMatrix:
    """The column ``matrix`` of ``blocks`` as parts of one matrix, each at its block row and column.

    Blocks with fewer rows than ``block_shape`` says are fine as long as products pair them up.
    """
    placed = blocks.select(F.struct(row.cast("long").alias("i"), column.cast("long").alias("j")),
                           "matrix")
    return BlockMatrix(callMLlibFunc("createBlockMatrix", placed, *block_shape, *shape),
                       *block_shape, *shape)


def scatter(tall: BlockMatrix, count: int) -> np.ndarray:
    """The transposed matrix times itself, for a matrix of ``count`` blocks below each other.

    The long inner dimension is split, so that no task meets more than BLOCKS_A_TASK blocks.
    """
    product = tall.transpose()._java_matrix_wrapper.call(
        "multiply", tall._java_matrix_wrapper._java_model, math.ceil(count / BLOCKS_A_TASK))
    return BlockMatrix(product, tall.colsPerBlock, tall.colsPerBlock).toLocalMatrix().toArray()


def project(blocks: DataFrame, count: int, rows: int, directions: np.ndarray) -> DataFrame:
    """(block, matrix): every block times ``directions``, transposed, so a row's numbers lie together.

    Spark deals a product to a square grid of tasks, which would leave a tall matrix with few.  So
    the blocks are laid out as a square here, and the directions repeated along a diagonal.
    """
    width, found = directions.shape
    side = math.ceil(math.sqrt(count))
    square = block_matrix(blocks, F.floor(F.col("block") / side), F.col("block") % side,
                          (side * rows, side * width), (rows, width))
    one = Matrices.dense(found, width, directions.ravel())
    places = blocks.sparkSession.sparkContext.parallelize(range(side))
    diagonal = BlockMatrix(places.map(lambda k: ((k, k), one)), found, width,
                           side * found, side * width)
    product = diagonal.multiply(square.transpose())._java_matrix_wrapper._java_model
    return callMLlibFunc("getMatrixBlocks", product).toDF("place", "matrix").select(
        (F.col("place._2") * side + F.col("place._1")).alias("block"), "matrix")


def whiten(table: DataFrame, most: int = 32) -> DataFrame:
    """One row for each vector and each of the first ``most`` components, the widest first.

    ``table`` has vec_id and ``vector``, an array of longs; whole numbers keep means and deviations
    exact at any offset.  Null vectors, vectors with a null entry and those of another length than
    most take no part.  Repeated rows count and are returned as often as they occur.  ``deviation``
    is the squared distance from the mean times the squared number of vectors (null where no long can
    hold it), ``explained`` the
    component's share of the total variance.  ``identity_error`` is the largest difference between
    the covariance of all whitened rows and the identity.  Components without variance are left out,
    so equal vectors alone, like no vectors at all, give no rows.
    """
    spark = table.sparkSession
    rows, width = of_usual_length(
        table.select("vec_id", "vector")
        .filter(F.coalesce(F.forall("vector", lambda x: x.isNotNull()), F.lit(False))), "vector")
    if not width:
        return spark.createDataFrame([], WHITENED)
    n, *sums = rows.agg(F.count(F.lit(1)),
                        *[F.sum(F.get("vector", F.lit(i))) for i in range(width)]).first()

    total = F.array(*[F.lit(s).cast("long") for s in sums])
    spread = F.zip_with("vector", total, lambda x, s: x * n - s)
    height = max(1, BLOCK_VALUES // width)
    count = math.ceil(n / height)
    # Repeated ids are told apart by their place in the table, so no block grows beyond its share.
    block = F.pmod(F.xxhash64("vec_id", F.monotonically_increasing_id()), F.lit(count))
    centred = rows.select("vec_id", block.alias("block"), spread.alias("spread")).select(
        "vec_id", "block", F.aggregate("spread", F.lit(0).cast("long"), lambda a, v:
                                       F.try_add(a, F.try_multiply(v, v))).alias("deviation"), F.transform("spread", lambda v: v / F.lit(n).cast("double")).alias("x"))
    gathered = centred.groupBy("block").agg(F.collect_list(F.struct("vec_id", "deviation", "x"))
                                            .alias("rows"))
    dense = F.struct(
        F.lit(1).cast("byte").alias("type"), F.size("rows").alias("numRows"),
        F.lit(width).alias("numCols"), F.lit(None).cast("array<int>").alias("colPtrs"),
        F.lit(None).cast("array<int>").alias("rowIndices"), F.flatten("rows.x").alias("values"),
        F.lit(True).alias("isTransposed"))
    gathered = gathered.select("block", F.transform("rows", lambda r: F.struct(
        r["vec_id"].alias("vec_id"), r["deviation"].alias("deviation"))).alias("heads"),
        dense.alias("matrix"))
    path = new_workspace(spark, "centred")
    gathered.write.parquet(path)
    blocks = read_as(spark, path, gathered.schema, MatrixUDT())

    # Blocks can be a little taller than planned; products only pair them up.
    tall = block_matrix(blocks, F.col("block"), F.lit(0), (count * height, width), (height, width))
    variances, vectors = np.linalg.eigh(scatter(tall, count) / n)
    order = np.argsort(-variances)[:most]
    order = order[variances[order] > max(variances.max() * FLAT, 0)]
    kept = len(order)
    if not kept:
        return spark.createDataFrame([], WHITENED)
    explained = variances[order] / variances.sum()

    path_out = new_workspace(spark, "whitened")
    project(blocks, count, height, vectors[:, order] / np.sqrt(variances[order])
            ).write.parquet(path_out)
    found = T.StructType([T.StructField("block", T.LongType()), T.StructField("matrix", MatrixUDT())])
    whitened = block_matrix(spark.read.schema(found).parquet(path_out), F.lit(0), F.col("block"),
                            (kept, count * height), (kept, height)).transpose()
    error = float(np.abs(scatter(whitened, count) / n - np.eye(kept)).max())

    heads = spark.read.schema(gathered.schema).parquet(path).select("block", "heads")
    values = read_as(spark, path_out, found, MatrixUDT.sqlType()).join(heads, "block")
    per_row = F.transform("heads", lambda head, i: F.struct(
        head["vec_id"].alias("vec_id"), head["deviation"].alias("deviation"),
        F.slice("matrix.values", i * kept + 1, F.lit(kept)).alias("all")))
    share = F.array(*[F.lit(float(e)) for e in explained])
    return (values.select(F.inline(per_row))
            .select("vec_id", "deviation", F.posexplode("all").alias("place", "whitened"))
            .select("vec_id", (F.col("place") + 1).alias("component"),
                    F.lit(n).cast("long").alias("n"), "deviation", "whitened",
                    F.get(share, F.col("place")).alias("explained"),
                    F.lit(error).alias("identity_error")))
