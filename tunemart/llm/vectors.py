"""Embeddings as vectors of integers, on which sums are exact and so the same in any order."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, forall, isnotnull, transform


def quantize(embeddings: DataFrame, scale: int) -> DataFrame:
    """Return ``vec_id`` and ``vector``, in which each ``x`` of ``embedding`` is floor(scale * x).

    Rows are left out whose id or embedding is null, or has a null or non-finite component.
    """
    # NaN is greater than every number, so it fails this test too.
    is_finite = forall("embedding", lambda x: F.abs(x) < float("inf"))
    vector = transform("embedding", lambda x: floor(x.cast("double") * scale))
    sound = embeddings.where(isnotnull("vec_id") & is_finite)
    return sound.select(col("vec_id").cast("bigint"), vector.alias("vector"))


def as_matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Stack vectors, filling short ones up with zeros.

    Raises ``OverflowError`` for components so large that a squared distance might exceed 64 bits.
    """
    matrix = np.zeros((len(vectors), width), np.int64)
    is_given = np.arange(width) < vectors.value_lengths().to_numpy()[:, None]
    matrix[is_given] = vectors.flatten().to_numpy()
    largest = max(int(matrix.max(initial=0)), -int(matrix.min(initial=0)))
    if width * (2 * largest) ** 2 >= 2**63:
        raise OverflowError(
            f"A component of {largest} is too large; use a smaller scale."
        )
    return matrix
