"""Executor-side matrix helpers and conversion of vector columns between Arrow and NumPy."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Number of scores a task holds at a time; small enough to fit in the CPU cache.
SCORES_PER_SLICE = 2**17


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow array of equal-length lists to a float64 matrix with one row per list."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    lengths = np.unique(vectors.value_lengths().fill_null(-1))
    if len(lengths) > 1 or vectors.null_count:
        raise ValueError(
            f"vectors must be present and equally long, found lengths {lengths.tolist()}"
        )
    values = np.asarray(vectors.flatten(), dtype=np.float64)
    return values.reshape(len(vectors), lengths.max(initial=0))


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a NumPy array to an Arrow list array with one flattened list per row."""
    width = int(np.prod(matrix.shape[1:]))
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * width, matrix.ravel()
    )


def squared_norms(matrix: np.ndarray) -> np.ndarray:
    """Return the squared L2 norm of each row."""
    return np.einsum("ij,ij->i", matrix, matrix)


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm, leaving all-zero rows unchanged."""
    norms = np.sqrt(squared_norms(matrix))
    return matrix / np.where(norms > 0, norms, 1.0)[:, None]


def row_slices(n_rows: int, n_columns: int) -> Iterator[slice]:
    """Split the rows of a score matrix into slices of about ``SCORES_PER_SLICE`` scores to limit memory use."""
    step = max(1, SCORES_PER_SLICE // max(1, n_columns))
    return (slice(start, min(start + step, n_rows)) for start in range(0, n_rows, step))
