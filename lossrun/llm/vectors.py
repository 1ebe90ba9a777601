"""Shared helpers for embedding operators: vector validation and conversion to NumPy."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_valid_vector(vector: Column) -> Column:
    """Return whether the vector is non-null and all of its components are finite numbers."""
    # Spark sorts NaN above infinity, so one comparison rules out both.
    return F.coalesce(F.forall(vector, lambda x: F.abs(x) < float("inf")), F.lit(False))


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert one or more equal-length vectors to a matrix with one row per vector."""
    flat = pa.chunked_array(vectors).combine_chunks().flatten().to_numpy()
    return flat.reshape(len(vectors), len(flat) // len(vectors))
