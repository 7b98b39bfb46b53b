"""Run-length Burrows-Wheeler transform (BWT) index and matching statistics for a block of byte strings.

The index stores one entry per BWT run: its symbol, its first row, and the suffix array samples at both ends of the
run (Gagie, Navarro and Prezza, 2020). Matching statistics are computed by streaming backwards through the index
(Boucher et al., 2021). Within a run, a match extends by one symbol. At a run boundary, it restarts against the
boundary sample of the nearest run with the same symbol.
"""

from collections.abc import Sequence

import numpy as np

from shoptally.llm.tasks import run_starts

_WORD_BYTES = 8
_END_OF_STRING = -1


class RunIndex:
    """Run-length BWT index. Positions are offsets into the concatenated strings, each ending in a unique sentinel."""

    def __init__(self, strings: Sequence[bytes]):
        self._lengths = np.fromiter(map(len, strings), dtype=np.int64)
        self._ends = np.cumsum(self._lengths + 1) - 1
        self.starts = self._ends - self._lengths
        self._size = int(self._ends[-1]) + 1
        text = b"\0".join([*strings, bytes(_WORD_BYTES)])

        symbols = np.frombuffer(text, dtype=np.uint8, count=self._size).astype(np.int16)
        symbols[self._ends] = _END_OF_STRING
        suffix_array = _build_suffix_array(symbols, self._ends)
        bwt = symbols[suffix_array - 1]

        self._first_rows = run_starts(bwt)
        self._last_rows = np.append(self._first_rows[1:], self._size) - 1
        self._link_runs(
            text,
            bwt[self._first_rows],
            suffix_array[self._first_rows],
            suffix_array[self._last_rows],
        )

    @property
    def runs(self) -> int:
        return len(self._first_rows)

    def _link_runs(
        self,
        text: bytes,
        run_heads: np.ndarray,
        first_samples: np.ndarray,
        last_samples: np.ndarray,
    ) -> None:
        """Compute each run's LF-mapping offset and the longest common prefix (LCP) lengths at its mapped boundaries."""
        runs_by_symbol = np.argsort(run_heads, kind="stable")
        run_lengths = (self._last_rows - self._first_rows + 1)[runs_by_symbol]
        self._shift = np.empty(self.runs, dtype=np.int64)
        self._shift[runs_by_symbol] = (
            np.cumsum(run_lengths) - run_lengths - self._first_rows[runs_by_symbol]
        )

        prev_runs = runs_by_symbol[:-1]
        next_runs = runs_by_symbol[1:]
        same_symbol = (run_heads[prev_runs] == run_heads[next_runs]) & (
            run_heads[prev_runs] != _END_OF_STRING
        )
        prev_runs = prev_runs[same_symbol]
        next_runs = next_runs[same_symbol]
        self._match_above, self._match_below = np.zeros((2, self.runs), dtype=np.int32)
        lcp = self._common_prefix(
            text, last_samples[prev_runs] - 1, first_samples[next_runs] - 1
        )
        self._match_below[prev_runs] = self._match_above[next_runs] = lcp

    def _common_prefix(
        self, text: bytes, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        words = np.ndarray(self._size, dtype="<u8", buffer=text, strides=(1,)).copy()
        suffix_lengths = np.repeat(self._ends, self._lengths + 1) - np.arange(
            self._size
        )
        max_lcp = np.minimum(suffix_lengths[left], suffix_lengths[right])
        lcp = np.zeros(len(left), dtype=np.int64)
        active_pairs, offset = np.arange(len(left)), 0
        while len(active_pairs):
            diff_bits = (
                words[left[active_pairs] + offset] ^ words[right[active_pairs] + offset]
            )
            equal_bytes = (
                np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1))).astype(
                    np.int64
                )
                // 8
            )
            lcp[active_pairs] = offset + equal_bytes
            offset += _WORD_BYTES
            active_pairs = active_pairs[
                (diff_bits == 0) & (max_lcp[active_pairs] > offset)
            ]
        return np.minimum(lcp, max_lcp)

    def matching_statistics(self) -> np.ndarray:
        """Return, for each position, the length of the longest substring starting there that also occurs elsewhere."""
        match_lengths = np.zeros(self._size, dtype=np.int32)
        # Sentinels sort first and in input order, so a string's index is the BWT row where its traversal starts.
        rows = np.argsort(-self._lengths)
        ends = self._ends[rows]
        lengths = self._lengths[rows]
        lcp_above = lcp_below = np.zeros(len(rows), dtype=np.int32)
        for step in range(1, int(lengths[0]) + 1):
            n_active = np.count_nonzero(lengths >= step)
            rows = rows[:n_active]
            run = self._first_rows.searchsorted(rows, side="right") - 1
            lcp_above = np.where(
                rows == self._first_rows[run],
                self._match_above[run],
                lcp_above[:n_active] + 1,
            )
            lcp_below = np.where(
                rows == self._last_rows[run],
                self._match_below[run],
                lcp_below[:n_active] + 1,
            )
            rows = rows + self._shift[run]
            match_lengths[ends[:n_active] - step] = np.maximum(lcp_above, lcp_below)
        return match_lengths


def _build_suffix_array(symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sort suffixes by increasingly long prefixes, packing as many ranks from the previous pass as fit into one key."""
    ranks = symbols.astype(np.int64) + len(ends)
    ranks[ends] = np.arange(len(ends))
    prefix_length = 1
    while True:
        bits_per_rank = max(int(ranks.max()).bit_length(), 1)
        keys = ranks.copy()
        for slot in range(1, 63 // bits_per_rank):
            shifted_ranks = ranks[slot * prefix_length :]
            keys <<= bits_per_rank
            keys[: len(shifted_ranks)] |= shifted_ranks
        prefix_length *= 63 // bits_per_rank
        order = np.argsort(keys)
        keys = keys[order]
        ranks[order[0]] = 0
        ranks[order[1:]] = np.cumsum(keys[1:] != keys[:-1])
        if ranks[order[-1]] == len(ranks) - 1:
            return order
