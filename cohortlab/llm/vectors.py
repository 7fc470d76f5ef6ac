"""Helpers for embedding columns: validation, quantization and conversion to NumPy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, forall, transform, when


def finite_or_null(vector: Column) -> Column:
    """Cast the vector to doubles. Return null if it is null or has a null or non-finite element."""
    doubles = vector.cast("array<double>")
    return when(forall(doubles, lambda x: F.abs(x) < float("inf")), doubles)


def quantize(vector: Column, scale: float) -> Column:
    """Apply ``floor(scale * x)`` elementwise. Return null if the vector is null or has a null or non-finite element."""
    return transform(finite_or_null(vector), lambda x: floor(x * scale))


def to_padded_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Stack vectors of at most ``dim`` elements as matrix rows, zero-padding short and null vectors."""
    values = pc.list_flatten(vectors).to_numpy()
    lengths = pc.list_value_length(vectors).fill_null(0).to_numpy()
    matrix = np.zeros((len(vectors), dim), values.dtype)
    matrix[np.arange(dim) < lengths[:, None]] = values
    return matrix
