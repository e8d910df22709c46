"""Select the anchor suffixes (minimizers) of a text, and sort suffixes within a task."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np

from larder.llm import arrays

TOKEN_BYTES = 8
BLOCK_BYTES = 2**17
ROLLING_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


class AnchoredRuns(NamedTuple):
    """Runs of consecutive windows that share an anchor, as offsets into a batch's byte buffer."""

    row: np.ndarray
    first: np.ndarray
    last: np.ndarray
    anchor: np.ndarray


def iter_anchored_runs(
    data: np.ndarray, offsets: np.ndarray, window: int, prefix_len: int
) -> Iterator[AnchoredRuns]:
    """Assign every window that lies within a row to its anchor.

    The anchor is the first position in the window whose `prefix_len` bytes have the lowest hash. It
    depends only on the window's content, so equal windows have their anchors at the same offset.
    """
    row_bounds = np.union1d(offsets, offsets - window + 1)
    for block_start in range(0, len(data) - window + 1, BLOCK_BYTES):
        block = data[block_start : block_start + BLOCK_BYTES + window - 1]
        hashes = (
            _sliding_reduce(block.astype(np.uint32), prefix_len, _combine_hashes)
            * ROLLING_HASH_MULTIPLIER
        )
        indexed_hashes = hashes.astype(np.int64) << 32 | np.arange(len(hashes))
        minimizers = _sliding_reduce(
            indexed_hashes, window - prefix_len + 1, np.minimum
        )

        is_run_start = arrays.run_start_mask(minimizers)
        is_run_start[
            row_bounds[
                (row_bounds >= block_start)
                & (row_bounds < block_start + len(is_run_start))
            ]
            - block_start
        ] = True
        first = np.flatnonzero(is_run_start)
        last = np.append(first[1:], len(is_run_start)) - 1
        row = np.searchsorted(offsets, first + block_start, "right") - 1
        within_row = first + block_start + window <= offsets[row + 1]
        anchor = minimizers[first] & 0xFFFFFFFF
        yield AnchoredRuns(
            row[within_row],
            *(pos[within_row] + block_start for pos in (first, last, anchor))
        )


def multikey_quicksort(
    data: np.ndarray, starts: np.ndarray, depth: int, ranks: np.ndarray | None = None
) -> np.ndarray:
    """Rank each suffix data[start:] by how many suffixes are smaller in their first `depth` bytes.

    Each group is partitioned three ways around a random pivot token, and only the equal partition
    advances to the next token. All groups are partitioned at once. `ranks` from an earlier sort
    act as the primary sort key.
    """
    tokens = arrays.eight_byte_view(data, ">u8")
    ranks = np.zeros(len(starts), np.int64) if ranks is None else ranks.copy()
    indices = np.argsort(ranks, kind="stable")
    group_starts = np.flatnonzero(arrays.run_start_mask(ranks[indices]))
    sizes = np.diff(group_starts, append=len(indices))
    base_ranks = ranks[indices[group_starts]]
    matched_bytes = np.zeros_like(sizes)
    rng = np.random.default_rng(0)
    while True:
        tied = (sizes > 1) & (matched_bytes < depth)
        is_active = np.repeat(tied, sizes)
        ranks[indices[~is_active]] = np.repeat(base_ranks[~tied], sizes[~tied])
        indices, sizes, base_ranks, matched_bytes = (
            indices[is_active],
            sizes[tied],
            base_ranks[tied],
            matched_bytes[tied],
        )
        if not len(indices):
            return ranks
        group_starts = np.cumsum(sizes) - sizes
        token_offsets = np.repeat(np.minimum(matched_bytes, depth - TOKEN_BYTES), sizes)
        token = tokens[starts[indices] + token_offsets].astype(np.uint64)
        pivot = np.repeat(token[group_starts + rng.integers(2**31) % sizes], sizes)
        masks = (token < pivot, token == pivot, token > pivot)
        n_less, n_equal, n_greater = (
            np.add.reduceat(mask, group_starts, dtype=np.int64) for mask in masks
        )
        indices = np.concatenate([indices[mask] for mask in masks])
        sizes = np.concatenate([n_less, n_equal, n_greater])
        base_ranks = np.concatenate(
            [base_ranks, base_ranks + n_less, base_ranks + n_less + n_equal]
        )
        matched_bytes = np.concatenate(
            [matched_bytes, matched_bytes + TOKEN_BYTES, matched_bytes]
        )


def _sliding_reduce(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """Reduce each sliding window of `width` values by repeatedly doubling the covered width."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered += step
    return values


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left ^ (left >> 15)) * ROLLING_HASH_MULTIPLIER + right
