"""Executor-side helpers for vector normalization, random hyperplane LSH and angular distance."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

VALUES_PER_BATCH = 2**17


def normalize_rows(values: np.ndarray, num_rows: int) -> np.ndarray:
    """Reshape flattened, equal-length vectors into L2-normalized rows, scaling first so squares cannot overflow."""
    matrix = values.reshape(num_rows, -1).astype(np.float64)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.sqrt(np.einsum("ij,ij->i", matrix, matrix))[:, None]


def iter_matrices_by_key(
    vectors: pa.ListArray, keys: np.ndarray
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each distinct key with its row indices and their unit vectors."""
    for key in np.unique(keys):
        rows = np.flatnonzero(keys == key)
        yield int(key), rows, normalize_rows(
            vectors.take(rows).flatten().to_numpy(), len(rows)
        )


def compute_hyperplane_hashes(
    vectors: pa.ListArray, num_tables: int, num_bits: int, seed: int
) -> np.ndarray:
    """Compute one LSH hash per vector and table. Each bit records the vector's side of a random hyperplane."""
    hashes = np.zeros((len(vectors), num_tables), np.int64)
    for dim, rows, matrix in iter_matrices_by_key(
        vectors, vectors.value_lengths().to_numpy()
    ):
        planes = np.random.default_rng(seed).standard_normal(
            (dim, num_tables * num_bits)
        )
        hashes[rows] = (matrix @ planes > 0).reshape(
            len(rows), num_tables, num_bits
        ) @ (1 << np.arange(num_bits))
    return hashes


def compute_angular_gaps(
    left: np.ndarray, left_radii: np.ndarray, right: np.ndarray, right_radii: np.ndarray
) -> np.ndarray:
    """Compute pairwise angular gaps between left and right balls from unit centroids. Negative gaps mean overlap."""
    return np.arccos((left @ right.T).clip(-1, 1)) - (left_radii[:, None] + right_radii)
