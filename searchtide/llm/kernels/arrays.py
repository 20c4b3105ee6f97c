"""NumPy helpers for ragged arrays: variable-length rows concatenated into one flat array."""

import numpy as np
import pyarrow as pa

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(counts, dtype="int64")])


def counts_to_row_indices(counts: np.ndarray) -> np.ndarray:
    """Return the row index of each element, given the row lengths."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + count)`` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask of the first element in each run of equal values."""
    is_first = np.ones(len(values), dtype=bool)
    np.not_equal(values[1:], values[:-1], out=is_first[1:])
    return is_first


def runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and stop indices of the maximal runs of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2].copy(), edges[1::2].copy()


def count_row_values(
    row_indices: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct (row, value) pairs and their counts. Values must be below 2**32."""
    pairs = np.sort(row_indices.astype("int64") << 32 | values.astype("int64"))
    run_starts = np.flatnonzero(is_run_start(pairs))
    return (
        pairs[run_starts] >> 32,
        pairs[run_starts] & 0xFFFFFFFF,
        np.diff(run_starts, append=len(pairs)),
    )


def find_sorted_indices(keys: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Return the index of each query value in the sorted ``keys``, or -1 if it is missing."""
    if not len(keys):
        return np.full(queries.shape, -1)
    indices = np.minimum(keys.searchsorted(queries), len(keys) - 1)
    return np.where(keys[indices] == queries, indices, -1)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read a zero-padded little-endian uint64 at every offset of ``data``, including its end."""
    padded = np.concatenate([data, np.zeros(8, dtype="uint8")])
    return np.ndarray(len(data) + 1, dtype="<u8", buffer=padded, strides=(1,))


def to_list_array(
    values: np.ndarray | pa.Array, row_indices: np.ndarray, n_rows: int
) -> pa.ListArray:
    """Group values by row into an Arrow list array. ``row_indices`` must be sorted ascending."""
    return pa.ListArray.from_arrays(
        row_indices.searchsorted(np.arange(n_rows + 1)), values
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array of the slices between ``offsets``, without copying ``data``."""
    buffers = [None, pa.py_buffer(offsets.astype("int64")), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
