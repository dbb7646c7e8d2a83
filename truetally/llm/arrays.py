"""NumPy utilities for ragged arrays: many short segments stored contiguously in one flat array.

Segment `i` is the slice from `offsets[i]` to `offsets[i + 1]`.
"""

import numpy as np
import pyarrow as pa

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit values with the bijective SplitMix64 finalizer."""
    values = values ^ (values >> 30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each segment, or 0 for an empty segment."""
    nonempty = np.flatnonzero(np.diff(offsets))
    nonempty_sums = np.add.reduceat(values, offsets[nonempty], axis=0)
    totals = np.zeros((len(offsets) - 1, *values.shape[1:]), nonempty_sums.dtype)
    totals[nonempty] = nonempty_sums
    return totals


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of one occurrence of each distinct value, and the inverse indices."""
    encoded = pa.array(values).dictionary_encode()
    inverse = encoded.indices.to_numpy()
    unique_indices = np.empty(len(encoded.dictionary), np.int64)
    unique_indices[inverse] = np.arange(len(values))
    return unique_indices, inverse


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in every column."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for values in columns:
        is_boundary[1:-1] |= values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def group_indices(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of 64-bit values grouped by value, and the offsets of the groups.

    Each index is packed into the low bits of its value's hash. Sorting plain integers is several
    times faster than `argsort`, or than a hash table that does not fit in the CPU cache.
    """
    hashes = values.view(np.uint64) * GOLDEN_GAMMA
    index_mask = np.uint64(2 ** len(values).bit_length() - 1)
    packed = hashes & ~index_mask
    packed |= np.arange(len(values), dtype=np.uint64)
    packed.sort()
    packed &= index_mask
    order = packed.view(np.int64)
    hashes = hashes.take(order)
    if (hashes[1:] < hashes[:-1]).any():
        # Some hashes differ only in the bits overwritten by the indices, so sort on the full hash.
        exact_order = np.argsort(hashes, kind="stable")
        order = order[exact_order]
        hashes = hashes[exact_order]
    return order, run_offsets(hashes)


def find_sorted(keys: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Return the index of each query in the sorted `keys`, or -1 if it is not found."""
    indices = np.full(len(queries), -1)
    if len(keys):
        # Search in sorted order for better CPU cache locality on large key arrays.
        order = np.argsort(queries)
        positions = np.minimum(np.searchsorted(keys, queries[order]), len(keys) - 1)
        indices[order] = np.where(keys[positions] == queries[order], positions, -1)
    return indices


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Convert segments to an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(
    values: np.ndarray, offsets: np.ndarray | None = None
) -> pa.BinaryArray:
    """Convert segments, or matrix rows if `offsets` is omitted, to an Arrow binary array."""
    if offsets is None:
        offsets = np.arange(len(values) + 1) * values.shape[1]
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    buffers = [None, byte_offsets, pa.py_buffer(values.tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_matrix(column: pa.Array | pa.ChunkedArray, dtype: str) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length binary values to a matrix."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype).reshape(len(column), -1)
