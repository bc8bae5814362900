"""Validate embedding columns and convert them to NumPy matrices."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Spark orders NaN above infinity, so the array_max check also detects NaN.
_IS_FINITE_NONZERO = """
    array_contains(embedding, double('nan')) <=> false
    AND array_max(embedding) < double('inf') AND array_min(embedding) > double('-inf')
    AND (array_max(embedding) > 0 OR array_min(embedding) < 0)
"""


def filter_valid_vectors(
    embeddings_df: DataFrame, dimension: int | None = None
) -> DataFrame:
    """Return ``vec_id, embedding`` for rows with an id and a finite, non-zero vector without null components."""
    vectors_df = embeddings_df.select(F.col("vec_id").cast("long"), "embedding")
    vectors_df = vectors_df.filter(f"vec_id IS NOT NULL AND {_IS_FINITE_NONZERO}")
    return (
        vectors_df
        if dimension is None
        else vectors_df.filter(F.size("embedding") == dimension)
    )


def infer_dimension(embeddings_df: DataFrame) -> tuple[int, int]:
    """Return the most common dimension among the valid vectors and the number of vectors that have it."""
    dimension_counts_df = (
        filter_valid_vectors(embeddings_df)
        .groupBy(F.size("embedding").alias("dimension"))
        .count()
    )
    return tuple(
        dimension_counts_df.orderBy(F.desc("count"), "dimension").first() or (1, 0)
    )


def deduplicate_by_id(vectors_df: DataFrame) -> DataFrame:
    """Deduplicate by ``vec_id``, keeping the lexicographically largest embedding."""
    return vectors_df.groupBy("vec_id").agg(F.max("embedding").alias("embedding"))


def l2_normalize(vectors: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    """Scale valid vectors to unit length in double precision, avoiding overflow and underflow."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    matrix = (
        vectors.flatten()
        .to_numpy(zero_copy_only=False)
        .astype(np.float64)
        .reshape(-1, dimension)
    )
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
