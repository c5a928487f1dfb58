"""NumPy helpers for ragged arrays, stored as a flat array of values and an array of segment offsets."""

import numpy as np
import pyarrow as pa

# 2**64 divided by the golden ratio, and the two multipliers of the SplitMix64 finaliser.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last."""
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment id of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + count)`` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def reduce_segments(
    ufunc: np.ufunc, values: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Reduce each segment to one value, or 0 if it is empty. Booleans are treated as integers."""
    non_empty = offsets[1:] > offsets[:-1]
    result = np.zeros(
        (len(non_empty), *values.shape[1:]),
        np.int64 if values.dtype == bool else values.dtype,
    )
    result[non_empty] = ufunc.reduceat(
        values, offsets[:-1][non_empty], axis=0, dtype=result.dtype
    )
    return result


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first row and wherever any column differs from the previous row."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive equal rows."""
    return np.append(np.flatnonzero(run_start_mask(*columns)), len(columns[0]))


def interval_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of length ``size`` marking the positions covered by any of the half-open intervals."""
    max_ends = np.zeros(size, np.int64)
    np.maximum.at(max_ends, starts, ends.astype(np.int64, copy=False))
    return np.maximum.accumulate(max_ends) > np.arange(size)


def to_lists(
    values: np.ndarray | pa.Array, segment_ids: np.ndarray, num_lists: int
) -> pa.ListArray:
    """Group values into ``num_lists`` Arrow lists by ``segment_ids``, which must be sorted in ascending order."""
    return pa.ListArray.from_arrays(
        np.searchsorted(segment_ids, np.arange(num_lists + 1)).astype(np.int32), values
    )


def from_lists(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Flatten Arrow lists into values and their segment ids. Null lists are treated as empty."""
    return lists.flatten(), np.repeat(
        np.arange(len(lists)), lists.value_lengths().fill_null(0).to_numpy()
    )


def to_blobs(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each segment into one binary value, which Spark transfers as opaque bytes."""
    buffers = [
        None,
        pa.py_buffer(offsets * values.itemsize),
        pa.py_buffer(values.tobytes()),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def from_blobs(
    blobs: pa.Array | pa.ChunkedArray, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary or string array into flat values and segment offsets."""
    blobs = blobs.cast(pa.large_binary())
    if isinstance(blobs, pa.ChunkedArray):
        blobs = blobs.combine_chunks()
    _, offsets, data = blobs.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        blobs.offset : blobs.offset + len(blobs) + 1
    ]
    values = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


class HashSet:
    """Sorted 64-bit hashes with a bitmap prefilter that rejects most non-members in one lookup."""

    def __init__(self, hashes: np.ndarray):
        self.hashes = hashes
        prefix_bits = max(16, len(hashes).bit_length() + 3)
        self._shift = 64 - prefix_bits
        self._seen = np.zeros(1 << prefix_bits, bool)
        self._seen[hashes >> self._shift] = True

    def find(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index in ``queries`` and the index in the set for every match."""
        candidates = np.flatnonzero(self._seen[(queries >> self._shift).view(np.int64)])
        starts = np.searchsorted(self.hashes, queries[candidates], "left")
        counts = np.searchsorted(self.hashes, queries[candidates], "right") - starts
        return np.repeat(candidates, counts), concat_ranges(starts, counts)
