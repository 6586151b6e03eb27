"""A suffix array over word IDs, with vectorized construction and search."""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from pulseloom.llm.texts import is_run_start

# Terminates a text and replaces any word that must never match. Real word IDs start at 1.
SENTINEL = 0


class SuffixMatches(NamedTuple):
    """The first `length` words of the query suffixes at `starts` occur at `positions[low:high]`."""

    length: int
    starts: np.ndarray
    low: np.ndarray
    high: np.ndarray


class SuffixArray:
    """Start `positions` of all suffixes of `words`, sorted by content up to the next `SENTINEL`."""

    def __init__(self, words: np.ndarray):
        """Sort by prefix doubling (Manber and Myers, 1993). `words` must end with `SENTINEL`.

        Each pass sorts only the suffixes that are still tied, so text without long repeats needs
        little more than one pass.
        """
        self.words, size = words, len(words)
        self.positions = np.argsort(words)
        first_words = words[self.positions]
        # Each sentinel gets a unique rank, so no comparison reads past one.
        is_group_start = is_run_start(first_words) | (first_words == SENTINEL)
        ranks = np.empty(size, dtype=np.int64)
        tied = np.arange(size)
        prefix_length = 1
        while True:
            ranks[self.positions[tied]] = np.maximum.accumulate(tied * is_group_start)
            tied = tied[~(is_group_start & np.roll(is_group_start, -1))]
            if not len(tied):
                break
            suffixes = self.positions[tied]
            keys = ranks[suffixes] * size + ranks[suffixes + prefix_length]
            order = np.argsort(keys)
            self.positions[tied], is_group_start = suffixes[order], is_run_start(
                keys[order]
            )
            prefix_length *= 2

    def search(
        self, query: np.ndarray, complete_up_to: float = math.inf
    ) -> Iterator[SuffixMatches]:
        """Yield match ranges for every suffix of `query`, extending matches by one word per step.

        Beyond `complete_up_to` words, a suffix is pruned if all its occurrences continue a match
        of the preceding suffix. A long match is thus tracked once, not from each of its words.
        `query` must end with `SENTINEL`.
        """
        starts = np.flatnonzero(query != SENTINEL)
        first_words = self.words[self.positions]
        low, high = (
            first_words.searchsorted(query[starts], side) for side in ("left", "right")
        )
        length = 1
        while (has_match := low < high).any():
            starts, low, high = starts[has_match], low[has_match], high[has_match]
            yield SuffixMatches(length, starts, low, high)
            can_extend = query[starts + length] != SENTINEL
            starts, low, high = starts[can_extend], low[can_extend], high[can_extend]
            match_counts = high - low
            low = self._first_from(query[starts + length], length, low, high)
            high = self._first_from(query[starts + length] + 1, length, low, high)
            if length >= complete_up_to:
                is_redundant = (np.roll(starts, 1) + 1 == starts) & (
                    np.roll(high - low, 1) == match_counts
                )
                high[is_redundant] = low[is_redundant]
            length += 1

    def _first_from(
        self, targets: np.ndarray, depth: int, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        """Binary search each range for the first suffix whose word at `depth` is >= its target."""
        low, high, active = low.copy(), high.copy(), np.arange(len(low))
        while len(active := active[low[active] < high[active]]):
            middle = (low[active] + high[active]) // 2
            is_below_target = (
                self.words[self.positions[middle] + depth] < targets[active]
            )
            low[active[is_below_target]] = middle[is_below_target] + 1
            high[active[~is_below_target]] = middle[~is_below_target]
        return low
