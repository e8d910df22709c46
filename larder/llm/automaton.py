"""A word-level Aho-Corasick automaton stored in flat arrays.

With words as symbols, a ten-word window needs ten states rather than one per character, and the
arrays can be broadcast directly. This lets a task hold far larger benchmarks than an object-based
trie would.
"""

import numpy as np

from larder.llm import arrays

ROOT_STATE = 0

# Scans are vectorized by splitting the input into lanes of this size that advance in lockstep.
SYMBOLS_PER_LANE = 64


class Automaton:
    """Matches the patterns symbols[start:start + size] in one pass. Symbols must be non-negative.

    States are numbered breadth first, so the edge keys (parent * alphabet + symbol) are sorted and
    the edge at index i leads to state i + 1. `final` holds the final state of each pattern.
    """

    def __init__(self, symbols: np.ndarray, starts: np.ndarray, sizes: np.ndarray):
        self._alphabet = int(symbols.max(initial=0)) + 1
        self._longest = int(sizes.max(initial=1))
        self._shortest = int(sizes.min(initial=self._longest))
        self.final = np.full(len(starts), ROOT_STATE)
        levels, state_count = [], 1
        for depth in range(self._longest):
            active_patterns = np.flatnonzero(sizes > depth)
            edge_keys = (
                self.final[active_patterns] * self._alphabet
                + symbols[starts[active_patterns] + depth]
            )
            edges, edge_indices = np.unique(edge_keys, return_inverse=True)
            self.final[active_patterns] = state_count + edge_indices
            levels.append(edges)
            state_count += len(edges)

        self._edges = np.concatenate(levels)
        self.depth = np.repeat(
            np.arange(len(levels) + 1, dtype=np.int16), [1, *map(len, levels)]
        )
        self._fallback = np.full(state_count, ROOT_STATE, np.int32)
        self._longest_match = np.full(state_count, ROOT_STATE, np.int32)
        self._longest_match[self.final] = self.final
        for depth in range(2, self._longest + 1):
            self._link(np.flatnonzero(self.depth == depth))

    def scan(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the end position and final state of every pattern match within a row.

        -1 denotes a symbol that appears in no pattern. Each lane starts early enough to cover the
        longest pattern, so it reports from the same state that a sequential scan would reach.
        """
        positions, report_starts, lane_ends = self._lanes(symbols, offsets)
        lane_states = np.full(len(positions), ROOT_STATE)
        matches = np.full(len(symbols), ROOT_STATE)
        while len(positions):
            lane_states = self._advance(lane_states, symbols[positions])
            should_report = positions >= report_starts
            matches[positions[should_report]] = self._longest_match[
                lane_states[should_report]
            ]
            is_active = positions + 1 < lane_ends
            positions, report_starts, lane_ends, lane_states = (
                x[is_active]
                for x in (positions + 1, report_starts, lane_ends, lane_states)
            )

        ends = [np.flatnonzero(matches) + 1]
        states = [matches[matches != ROOT_STATE]]
        while len(states[-1]):
            suffix_matches = self._longest_match[self._fallback[states[-1]]]
            ends.append(ends[-1][suffix_matches != ROOT_STATE])
            states.append(suffix_matches[suffix_matches != ROOT_STATE])
        return np.concatenate(ends), np.concatenate(states)

    def _link(self, states: np.ndarray) -> None:
        """Compute the failure links and longest suffix matches for the states at one depth."""
        parents, symbols = np.divmod(self._edges[states - 1], self._alphabet)
        self._fallback[states] = self._advance(self._fallback[parents], symbols)
        non_final = states[self._longest_match[states] == ROOT_STATE]
        self._longest_match[non_final] = self._longest_match[self._fallback[non_final]]

    def _advance(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        next_states = np.full(len(states), ROOT_STATE)
        pending = np.arange(len(states))
        while len(pending):
            edge_keys = states.astype(np.int64) * self._alphabet + symbols[pending]
            next_states[pending] = arrays.find(self._edges, edge_keys) + 1
            needs_fallback = (next_states[pending] == ROOT_STATE) & (
                states != ROOT_STATE
            )
            pending = pending[needs_fallback]
            states = self._fallback[states[needs_fallback]]
        return next_states

    def _lanes(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Split runs of known symbols into lanes, skipping runs too short to match a pattern."""
        starts = np.flatnonzero(
            arrays.run_start_mask(symbols >= 0, arrays.offsets_to_row_indices(offsets))
        )
        sizes = np.diff(starts, append=len(symbols))
        can_match = (symbols[starts] >= 0) & (sizes >= self._shortest)
        lane_counts = -(-sizes * can_match // SYMBOLS_PER_LANE)
        run_starts = np.repeat(starts, lane_counts)
        run_ends = np.repeat(starts + sizes, lane_counts)
        report_starts = run_starts + SYMBOLS_PER_LANE * arrays.concat_ranges(
            np.zeros_like(lane_counts), lane_counts
        )
        scan_starts = np.maximum(report_starts - self._longest + 1, run_starts)
        return (
            scan_starts,
            report_starts,
            np.minimum(report_starts + SYMBOLS_PER_LANE, run_ends),
        )
