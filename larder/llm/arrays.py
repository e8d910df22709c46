"""NumPy utilities for hashing and for ragged arrays, represented as values and offsets."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

# SplitMix64 generator constants.
GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)

LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * MIX_MULTIPLIER_1
    values = (values ^ (values >> 27)) * MIX_MULTIPLIER_2
    return values ^ (values >> 31)


def generate_salts(count: int, seed: int = 0) -> np.ndarray:
    """Generate pseudorandom 64-bit salts that are reproducible across machines."""
    return mix64(np.arange(1, count + 1, dtype=np.uint64) * GAMMA + np.uint64(seed))


def eight_byte_view(data: np.ndarray, dtype: str = "<u8") -> np.ndarray:
    """Return a zero-copy view of each sliding 8-byte window of `data` as a single number."""
    return np.ndarray(max(len(data) - 7, 0), dtype, data, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span."""
    chunks = eight_byte_view(np.concatenate([data, np.zeros(8, np.uint8)]))
    hashes = (chunks[starts] & LOW_BYTE_MASKS[np.minimum(sizes, 8)]) + sizes.astype(
        np.uint64
    ) * GAMMA
    long_spans = np.flatnonzero(sizes > 8)
    tail_counts = (sizes[long_spans] - 1) // 8
    span_indices = np.repeat(long_spans, tail_counts)
    byte_offsets = 8 * concat_ranges(np.ones_like(tail_counts), tail_counts)
    tail_chunks = (
        chunks[starts[span_indices] + byte_offsets]
        & LOW_BYTE_MASKS[np.minimum(sizes[span_indices] - byte_offsets, 8)]
    )
    hashes[long_spans] += sum_per_row(
        mix64(tail_chunks + byte_offsets.astype(np.uint64) * GAMMA),
        sizes_to_offsets(tail_counts),
    )
    return mix64(hashes)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert row sizes to start offsets, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def row_indices_to_offsets(row_indices: np.ndarray, row_count: int) -> np.ndarray:
    """Convert ascending per-value row indices to row offsets."""
    return np.searchsorted(row_indices, np.arange(row_count + 1))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate range(start, start + size) for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def sum_per_row(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integers or booleans in each row. Empty rows sum to 0."""
    return np.diff(np.cumulative_sum(values, include_initial=True)[offsets])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of run starts: the first position and each one where any column changes."""
    mask = np.zeros(len(columns[0]), bool)
    mask[:1] = True
    for column in columns:
        mask[1:] |= column[1:] != column[:-1]
    return mask


def sort_per_row(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a copy of `values` with each row sorted in ascending order."""
    values = values.copy()
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()
    return values


def distinct_per_row(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate each row, returning the new values and offsets."""
    values = sort_per_row(values, offsets)
    is_first = run_start_mask(values, offsets_to_row_indices(offsets))
    return values[is_first], sizes_to_offsets(is_first)[offsets]


def find(sorted_values: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Return the index of each query in the ascending `sorted_values`, or -1 if absent."""
    if not len(sorted_values):
        return np.full(len(queries), -1)
    indices = np.minimum(
        np.searchsorted(sorted_values, queries), len(sorted_values) - 1
    )
    return np.where(sorted_values[indices] == queries, indices, -1)


def merge_spans(
    row_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans in each row. Positions are global, not row-relative."""
    order = np.argsort(starts, kind="stable")
    row_indices = row_indices[order]
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_new_span = run_start_mask(row_indices)
    is_new_span[1:] |= starts[1:] > max_ends[:-1]
    return (
        row_indices[is_new_span],
        starts[is_new_span],
        max_ends[np.roll(is_new_span, -1)],
    )


def iter_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive row slices of total size at most `limit`, or a single oversized row."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
            start + 1,
        )
        yield slice(start, end)
        start = end


class HashIndex:
    """A lookup index for 64-bit hashes, optimized for workloads where most lookups miss."""

    SLOTS_PER_HASH = 16

    def __init__(self, hashes: np.ndarray):
        self.hashes = np.unique(hashes)
        self._taken = np.zeros(
            2 ** (len(self.hashes) * self.SLOTS_PER_HASH).bit_length(), bool
        )
        self._taken[self._slots(self.hashes)] = True

    def find(self, queries: np.ndarray) -> np.ndarray:
        """Return the index of each query hash in `hashes`, or -1 if absent."""
        indices = np.full(len(queries), -1)
        candidates = np.flatnonzero(self._taken[self._slots(queries)])
        indices[candidates] = find(self.hashes, queries[candidates])
        return indices

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return hashes.view(np.int64) & (len(self._taken) - 1)
