"""Executor-side array helpers: Arrow/numpy conversions, ranges and hashing."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_MAX_DISTANCES_PER_CHUNK = 2_000_000


def to_matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Convert a column of equal-length lists or binary values (read as uint8) to a matrix with one row per value."""
    if column.type in (pa.binary(), pa.large_binary()):
        blobs = column.combine_chunks()
        values = np.frombuffer(blobs.buffers()[2], np.uint8, blobs.total_values_length)
    else:
        values = column.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), len(values) // max(len(column), 1))


def to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def to_blobs(values: np.ndarray, bounds: np.ndarray) -> pa.BinaryArray:
    """Encode each slice of ``values`` between consecutive ``bounds`` as one binary value."""
    offsets = (bounds * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def from_blobs(blobs: pa.Array | pa.ChunkedArray, dtype: type | np.dtype) -> np.ndarray:
    """Concatenate binary values and decode them as a single array of ``dtype``."""
    return np.frombuffer(b"".join(blobs.to_pylist()), dtype)


def take_unchecked(
    values: np.ndarray, indices: np.ndarray, axis: int | None = None
) -> np.ndarray:
    """Run ``take`` without the bounds check that dominates its runtime. The indices must be in range."""
    return values.take(indices, axis, mode="wrap")


def iter_squared_distances(
    points: np.ndarray,
    others: np.ndarray,
    max_distances: int = _MAX_DISTANCES_PER_CHUNK,
) -> Iterator[np.ndarray]:
    """Yield squared Euclidean distances in bounded chunks of ``points``, each of shape (chunk size, len(others)).

    Distances are computed with a matrix product and rounded so that identical vectors tie exactly.
    """
    squared_norms = (others**2).sum(axis=1)
    chunk_size = max(1, max_distances // len(others))
    for start in range(0, len(points), chunk_size):
        chunk = points[start : start + chunk_size]
        yield np.maximum(
            (chunk**2).sum(axis=1)[:, None] + squared_norms - 2 * (chunk @ others.T), 0
        ).round(11)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    ends = np.cumsum(lengths)
    return np.arange(lengths.sum()) + np.repeat(starts + lengths - ends, lengths)


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def splitmix64(keys: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the SplitMix64 finaliser, which is bijective."""
    keys = keys.astype(np.uint64)
    keys ^= keys >> np.uint64(30)
    keys *= np.uint64(0xBF58476D1CE4E5B9)
    keys ^= keys >> np.uint64(27)
    keys *= np.uint64(0x94D049BB133111EB)
    keys ^= keys >> np.uint64(31)
    return keys
