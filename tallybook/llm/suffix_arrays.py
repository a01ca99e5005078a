"""A word-level suffix array over one shard, with vectorized multi-pattern search."""

from dataclasses import dataclass

import numpy as np

from tallybook.llm import arrays

# Marks the end of each document and replaces any word that occurs in no pattern.
SENTINEL = 0


@dataclass(frozen=True)
class SuffixArray:
    """`suffixes` holds positions in `symbols`, sorted by their suffix up to the next sentinel."""

    symbols: np.ndarray
    suffixes: np.ndarray

    @classmethod
    def build(cls, symbols: np.ndarray) -> "SuffixArray":
        """Build the array by prefix doubling. Each pass sorts only the suffixes still tied.

        `symbols` must end with `SENTINEL`. Sentinels have distinct ranks below all words, so no
        comparison runs past one.
        """
        size = len(symbols)
        suffixes = np.flatnonzero(symbols != SENTINEL)
        ranks = np.arange(size)
        tied = np.arange(len(suffixes))
        keys = symbols[suffixes]
        depth = 1
        while len(tied):
            order = np.argsort(keys)
            positions = suffixes[tied] = suffixes[tied][order]
            run_offsets = arrays.run_offsets(keys[order])
            run_lengths = np.diff(run_offsets)
            ranks[positions] = size + np.repeat(tied[run_offsets[:-1]], run_lengths)
            still_tied = np.repeat(run_lengths > 1, run_lengths)
            tied = tied[still_tied]
            positions = positions[still_tied]
            keys = ranks[positions] * (2 * size) + ranks[positions + depth]
            depth *= 2
        return cls(symbols, suffixes)

    def find(
        self, patterns: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the range of `suffixes` that begin with each `patterns[start:start + length]`."""
        low = np.zeros(len(starts), np.int64)
        high = np.full(len(starts), len(self.suffixes))
        for depth in range(lengths.max(initial=0)):
            active = np.flatnonzero((low < high) & (depth < lengths))
            targets = patterns[starts[active] + depth]
            low[active] = self._first_at_least(
                targets, depth, low[active], high[active]
            )
            high[active] = self._first_at_least(
                targets + 1, depth, low[active], high[active]
            )
        return low, high

    def _first_at_least(
        self, targets: np.ndarray, depth: int, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        """Binary search for lower bounds in ranges whose suffixes share a `depth`-symbol prefix."""
        active = np.flatnonzero(low < high)
        while len(active):
            mid = (low[active] + high[active]) // 2
            is_less = self.symbols[self.suffixes[mid] + depth] < targets[active]
            low[active[is_less]] = mid[is_less] + 1
            high[active[~is_less]] = mid[~is_less]
            active = active[low[active] < high[active]]
        return low
