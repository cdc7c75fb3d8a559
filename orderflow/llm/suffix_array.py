"""A word-level suffix array over one shard of documents, with vectorized multi-pattern search."""

import math
from collections.abc import Iterator

import numpy as np

from orderflow.llm.blocks import concat_ranges

# Word IDs start at 1. The sentinel terminates each document so that matches cannot cross document boundaries.
END_SENTINEL = 0


class SuffixArray:
    """Suffix array of ``symbols``. ``order`` holds the positions sorted by suffix, up to the next ``END_SENTINEL``."""

    def __init__(self, symbols: np.ndarray):
        self.symbols = symbols
        self.order = _sort_suffixes(symbols)

    def search(
        self, patterns: np.ndarray, starts: np.ndarray, follow_all_to: float = math.inf
    ) -> Iterator[tuple]:
        """Binary-search for the suffixes of ``patterns`` that begin at ``starts``, extending one word at a time.

        Yields each match length with the starts that still match and, for each, the range ``low, high`` of
        ``order`` that holds its occurrences. Every pattern must end with a negative symbol, which never matches.

        Beyond ``follow_all_to`` words, a suffix is pruned once all of its matches are contained in those of the
        previous suffix. No maximal match is lost, and a long match is extended once instead of once per word.
        """
        low = np.zeros(len(starts), np.int64)
        high = np.full(len(starts), len(self.order))
        length = 0
        while len(starts):
            targets = patterns[starts + length]
            previous_counts = high - low
            low = self._first_at_least(targets, length, low, high)
            high = self._first_at_least(targets + 1, length, low, high)
            is_active, length = low < high, length + 1
            if length > follow_all_to:
                # Each occurrence of the previous suffix contains one of this suffix, so equal counts rule out others.
                is_active[1:] &= (np.diff(starts) != 1) | (
                    (high - low)[:-1] != previous_counts[1:]
                )
            starts = starts[is_active]
            low = low[is_active]
            high = high[is_active]
            yield length, starts, low, high

    def locations(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Return the positions in the ranges found for one match length. Such ranges are identical or disjoint."""
        low, unique_indices = np.unique(low, return_index=True)
        return self.order[concat_ranges(low, high[unique_indices] - low)]

    def _first_at_least(
        self, targets: np.ndarray, depth: int, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        low, high = low.copy(), high.copy()
        active = np.flatnonzero(low < high)
        while len(active):
            middle = (low[active] + high[active]) // 2
            is_below_target = self.symbols[self.order[middle] + depth] < targets[active]
            low[active[is_below_target]] = middle[is_below_target] + 1
            high[active[~is_below_target]] = middle[~is_below_target]
            active = active[low[active] < high[active]]
        return low


def _sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Sort suffixes by prefix doubling, re-sorting only those that are still tied (Larsson and Sadakane, 2007)."""
    is_end = symbols == END_SENTINEL
    # Give each END_SENTINEL a unique rank so that ties never extend past a document boundary.
    rank = np.where(is_end, np.cumsum(is_end) - 1, symbols + np.count_nonzero(is_end))
    base = max(len(symbols), int(rank.max(initial=0)) + 1)
    order = np.arange(len(symbols))
    tied = np.arange(len(symbols))
    prefix_length = 1
    while len(tied):
        suffixes = order[tied]
        keys = rank[suffixes] * base + rank.take(suffixes + prefix_length, mode="clip")
        key_order = np.argsort(keys)
        suffixes = suffixes[key_order]
        keys = keys[key_order]
        is_group_start = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        order[tied] = suffixes
        rank[suffixes] = np.maximum.accumulate(np.where(is_group_start[:-1], tied, 0))
        tied = tied[~(is_group_start[:-1] & is_group_start[1:])]
        prefix_length = 2 * prefix_length
    return order
