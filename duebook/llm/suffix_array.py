"""A word-level suffix array over one shard, with vectorised batch search."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from duebook.llm.support.arrays import (
    mark_duplicates,
    lengths_to_bounds,
    mark_run_starts,
)


class Matches(NamedTuple):
    """Queries whose first ``length`` tokens are a prefix of the suffixes in ``[low, high)``."""

    length: int
    queries: np.ndarray
    low: np.ndarray
    high: np.ndarray


class SuffixArray:
    """The suffixes of a token sequence, sorted by their first ``depth`` tokens.

    Tokens are positive, and 0 terminates every text, including the last. Built by prefix doubling
    (Manber and Myers, 1993), re-sorting only the suffixes that are still tied in each round.
    """

    def __init__(self, tokens: np.ndarray, depth: int):
        self.tokens = tokens
        self.depth = depth
        size = len(tokens)
        bits_per_token = max(1, int(tokens.max()).bit_length())
        prefix_length = 63 // bits_per_token
        padded = np.append(tokens, np.zeros(prefix_length, np.int64))
        keys = np.zeros(size, np.int64)
        for offset in range(prefix_length):
            keys = keys << bits_per_token | padded[offset : offset + size]
        self.order = order = np.argsort(keys)

        indices = np.arange(size)
        is_run_start = mark_run_starts(keys[order])
        ranks = np.zeros(size + 1, np.int64)
        while prefix_length < depth and not is_run_start.all():
            ranks[order[indices]] = np.maximum.accumulate(
                np.where(is_run_start, indices + 1, 0)
            )
            indices = indices[mark_duplicates(is_run_start)]
            tied = order[indices]
            keys = (
                ranks[tied] * (size + 1) + ranks[np.minimum(tied + prefix_length, size)]
            )
            key_order = np.argsort(keys)
            order[indices], is_run_start, prefix_length = (
                tied[key_order],
                mark_run_starts(keys[key_order]),
                2 * prefix_length,
            )

    def search(self, tokens: np.ndarray, queries: np.ndarray) -> Iterator[Matches]:
        """Yield matches of increasing length for the ``tokens`` suffixes starting at ``queries``.

        Each step uses binary search to narrow every query's range by one more token and drops
        queries whose range is empty. Match length is capped at ``depth``. Negative tokens represent
        words missing from the shard and also terminate each text.
        """
        # Derive the single-token ranges from cumulative token counts.
        starts = lengths_to_bounds(np.bincount(self.tokens))
        queries = queries[tokens[queries] > 0]
        length = 1
        low = starts[tokens[queries]]
        high = starts[tokens[queries] + 1]
        while len(queries):
            yield Matches(length, queries, low, high)
            if length == self.depth:
                return
            targets = tokens[queries + length]
            low = self._first_reaching(targets, length, low, high)
            matched = np.flatnonzero(low < high)
            matched = matched[
                self.tokens[self.order[low[matched]] + length] == targets[matched]
            ]
            queries, low = queries[matched], low[matched]
            high = self._first_reaching(
                targets[matched] + 1, length, low, high[matched]
            )
            length += 1

    def _first_reaching(
        self, targets: np.ndarray, offset: int, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        """Find each range's lower bound: the first suffix whose token at ``offset`` is >= target.

        All ranges must be non-empty.
        """
        lower_bounds = low.copy()
        active = np.arange(len(low))
        while len(active):
            mid = (low + high) >> 1
            is_below = self.tokens[self.order[mid] + offset] < targets
            low = np.where(is_below, mid + 1, low)
            high = np.where(is_below, high, mid)
            lower_bounds[active] = low
            unresolved = np.flatnonzero(low < high)
            active = active[unresolved]
            targets = targets[unresolved]
            low = low[unresolved]
            high = high[unresolved]
        return lower_bounds
