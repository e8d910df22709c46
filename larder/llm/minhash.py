"""Word shingling and b-bit MinHash signatures (Li and König, 2010)."""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from larder.llm import arrays
from larder.llm.texts import WHITESPACE_TRANSLATION, split_words

# Prune a pair only if its estimated similarity is this many standard errors below the threshold.
MARGIN_STD_ERRORS = 5


class MinHash(NamedTuple):
    """Similarity threshold and MinHash LSH parameters for near-duplicate detection.

    Two texts with Jaccard similarity s share no band with probability (1 - s^band_size)^bands. With
    the defaults, that is 3e-6 at the threshold and 2e-9 at 0.85. `hashes` must be a multiple of 64.
    """

    shingle_words: int = 5
    min_percent: int = 80
    hashes: int = 256
    band_size: int = 6
    bits: int = 2
    seed: int = 0

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted hashes of each text's distinct shingles, and the per-text offsets.

        A text with fewer than `shingle_words` words yields one shingle, or none if it has no words.
        """
        words = split_words(texts, WHITESPACE_TRANSLATION)
        word_counts = np.diff(words.offsets)
        starts = words.offsets + np.arange(len(words.offsets)) * self.shingle_words
        padded_hashes = np.zeros(starts[-1], np.uint64)
        padded_hashes[arrays.concat_ranges(starts[:-1], word_counts)] = words.hashes()
        rolling_hashes = padded_hashes
        for position in range(1, self.shingle_words):
            rolling_hashes = (
                rolling_hashes[:-1] * arrays.GAMMA + padded_hashes[position:]
            )
        shingle_counts = np.maximum(
            word_counts - self.shingle_words + 1, word_counts > 0
        )
        shingles = arrays.mix64(
            rolling_hashes[arrays.concat_ranges(starts[:-1], shingle_counts)]
        )
        return arrays.distinct_per_row(
            shingles, arrays.sizes_to_offsets(shingle_counts)
        )

    def minima(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the minimum per set and hash function, rehashed so that every bit is unbiased."""
        salts = arrays.generate_salts(self.hashes, self.seed)
        values = shingles.astype(np.uint32)
        permuted = np.empty_like(values)
        non_empty_rows = np.flatnonzero(np.diff(offsets))
        min_hashes = np.zeros((len(offsets) - 1, self.hashes), np.uint64)
        for hash_index, multiplier in enumerate(salts.astype(np.uint32) | 1):
            np.multiply(values, multiplier, out=permuted)
            min_hashes[non_empty_rows, hash_index] = np.minimum.reduceat(
                permuted, offsets[non_empty_rows]
            )
        return arrays.mix64(min_hashes + salts)

    def band_hashes(self, min_hashes: np.ndarray) -> np.ndarray:
        """Return one hash per set and LSH band, computed from the full-width MinHash values."""
        bounds = range(0, self.hashes + 1, self.band_size)
        return np.stack(
            [min_hashes[:, start:end].sum(axis=1) for start, end in pairwise(bounds)],
            axis=1,
        )

    def signatures(self, min_hashes: np.ndarray) -> np.ndarray:
        """Pack the low bits of the MinHash values into 64-bit words, one bit plane at a time."""
        bit_planes = [
            (min_hashes >> np.uint64(bit)).astype(np.uint8) & 1
            for bit in range(self.bits)
        ]
        return np.packbits(np.hstack(bit_planes), axis=1).view(np.uint64)

    def estimate(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Estimate Jaccard similarity from signatures, correcting for random b-bit collisions."""
        diff_bits = left ^ right
        bit_planes = diff_bits.reshape(
            *diff_bits.shape[:-1], self.bits, self.hashes // 64
        )
        mismatches = np.bitwise_count(np.bitwise_or.reduce(bit_planes, axis=-2)).sum(
            axis=-1
        )
        return 1 - mismatches / self.hashes / (1 - 2.0**-self.bits)

    def min_estimate(self) -> float:
        """Return the lowest plausible similarity estimate for a pair at the threshold."""
        no_collision_prob = 1 - 2.0**-self.bits
        mismatch_prob = (1 - self.min_percent / 100) * no_collision_prob
        std_error = (
            mismatch_prob * (1 - mismatch_prob) / self.hashes
        ) ** 0.5 / no_collision_prob
        return self.min_percent / 100 - MARGIN_STD_ERRORS * std_error

    def is_similar(self, intersection_size, left_size, right_size):
        """Check exact Jaccard similarity against the threshold, for scalars, arrays or columns."""
        return (
            intersection_size * 100
            >= (left_size + right_size - intersection_size) * self.min_percent
        )
