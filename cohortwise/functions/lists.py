"""Conversions between NumPy arrays and Arrow list arrays."""

import numpy as np
import pyarrow as pa


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.cumulative_sum(lengths, include_initial=True), values
    )


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a list array with one list per row."""
    return to_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def list_array_to_matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Convert equal-length lists to a matrix. This is the inverse of ``matrix_to_list_array``."""
    return vectors.flatten().to_numpy().reshape(len(vectors), width)
