"""Slicing, broadcasting, reducing, transposing and multiplying tall matrices."""

import operator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, transform, when

from modelyard.functions.arrays import (
    broadcast_like,
    elementwise,
    matrix_slice,
    vector_literal,
    vector_sum,
)
from modelyard.operators.matrices import (
    RightMatrix,
    axis_reductions,
    column_means,
    mean_vectors,
    transpose,
)
from modelyard.sources.datasets import BIOPSIES, EMBEDDINGS, GARMENTS


def image_slice_reshape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the centre crop, last row, middle column and a half-size thumbnail of each garment image."""
    shape = GARMENTS.image_shape
    centre_slice = slice(10, 18)
    stride_two = slice(None, None, 2)
    return GARMENTS.complete(spark, data_dir).select(
        "image_id",
        matrix_slice("pixels", shape, centre_slice, centre_slice).alias("centre"),
        matrix_slice("pixels", shape, rows=-1).alias("last_row"),
        matrix_slice("pixels", shape, columns=-14).alias("middle_column"),
        matrix_slice("pixels", shape, stride_two, stride_two, flatten=True).alias(
            "thumbnail"
        ),
    )


def matrix_broadcast_arithmetic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the biopsy matrix element-wise with a scalar, its column means, its row sums and its centred values."""
    matrix = BIOPSIES.complete(spark, data_dir)
    centred = elementwise(
        "features", vector_literal(column_means(matrix, "features")), operator.sub
    )
    row_normalised = elementwise(
        "features", broadcast_like("row_sum", "features"), operator.truediv
    )
    return matrix.withColumns(
        {"centred": centred, "row_sum": vector_sum("features")}
    ).select(
        "sample_id",
        transform("features", lambda x: 2 * x + 10).alias("scaled"),
        "centred",
        when(col("row_sum") != 0, row_normalised).alias("row_share"),
        elementwise("features", "centred", operator.mul).alias("product"),
    )


def matrix_axis_reductions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sum, mean and maximum of the biopsy matrix per column, per row and overall."""
    return axis_reductions(BIOPSIES.complete(spark, data_dir), "sample_id", "features")


def matrix_transpose(
    spark: SparkSession, data_dir: str, block_rows: int = 256
) -> DataFrame:
    """Transpose the embedding matrix to one row per dimension, split into blocks of consecutive vector ids."""
    blocks = transpose(
        EMBEDDINGS.complete(spark, data_dir), "vec_id", "embedding", block_rows
    )
    return blocks.withColumnRenamed("keys", "vec_ids")


def matrix_multiply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each embedding's dot products with the label centroids, and the centroids' sum weighted by them."""
    vectors = EMBEDDINGS.complete(spark, data_dir)
    centroids = RightMatrix(
        mean_vectors(vectors, "label", "embedding"),
        "label",
        "embedding",
        EMBEDDINGS.width,
    )
    scores = centroids.multiply(
        vectors.select("vec_id", "embedding"),
        "vec_id",
        "embedding",
        "scores",
        transposed=True,
    )
    return centroids.multiply(scores.drop("embedding"), "vec_id", "scores", "mixed")
