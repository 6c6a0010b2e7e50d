"""Suffix array over one shard of texts, with vectorized search for batches of queries."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np


class MatchRanges(NamedTuple):
    """Suffix array ranges whose longest common prefix with a query suffix is `length` symbols."""

    length: int
    query_starts: np.ndarray
    lows: np.ndarray
    highs: np.ndarray


class SuffixArray:
    """The suffixes of `symbols`, sorted by at least their first `depth` symbols.

    Symbols must be in [0, len(symbols)), and each text must end with a unique sentinel symbol.
    """

    def __init__(self, symbols: np.ndarray, depth: int):
        self.symbols = symbols
        self.order = _sort_by_prefix_doubling(symbols, depth)

    def search(self, query: np.ndarray) -> Iterator[MatchRanges]:
        """Binary-search every suffix of `query`, extending each match as far as possible.

        -1 marks a symbol that is not in the index, and must terminate each text in the query.
        """
        starts = np.flatnonzero(query >= 0)
        # Many suffixes share a first symbol, so look up each symbol's range only once.
        bounds = np.searchsorted(
            self.symbols[self.order], np.arange(query.max(initial=0) + 2)
        )
        lows = bounds[query[starts]]
        highs = bounds[query[starts] + 1]
        length = 1
        while len(starts):
            targets = query[starts + length]
            next_lows = self._lower_bounds(targets, lows, highs, length)
            next_highs = self._lower_bounds(targets + 1, next_lows, highs, length)
            yield MatchRanges(length, starts, lows, next_lows)
            yield MatchRanges(length, starts, next_highs, highs)
            has_match = next_lows < next_highs
            starts = starts[has_match]
            lows = next_lows[has_match]
            highs = next_highs[has_match]
            length += 1

    def _lower_bounds(
        self, targets: np.ndarray, lows: np.ndarray, highs: np.ndarray, offset: int
    ) -> np.ndarray:
        """Find the first suffix in each range whose symbol at `offset` is at least the target."""
        lows, highs = lows.copy(), highs.copy()
        while len(active := np.flatnonzero(lows < highs)):
            mids = (lows[active] + highs[active]) // 2
            below_target = self.symbols[self.order[mids] + offset] < targets[active]
            lows[active[below_target]] = mids[below_target] + 1
            highs[active[~below_target]] = mids[~below_target]
        return lows


def _sort_by_prefix_doubling(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Return sorted suffix offsets. Each pass doubles the prefix length and re-sorts only ties."""
    size = len(symbols)
    order = np.arange(size)
    tied = np.arange(size)
    ranks = symbols.astype(np.int64)
    prefix_length = 1
    while len(tied) and (prefix_length == 1 or prefix_length < depth):
        starts = order[tied]
        keys = (
            ranks[starts] * size + ranks[np.minimum(starts + prefix_length, size - 1)]
        )
        sort_indices = np.argsort(keys)
        order[tied] = starts = starts[sort_indices]
        is_group_start = np.diff(keys[sort_indices], prepend=-1) != 0
        ranks[starts] = np.maximum.accumulate(np.where(is_group_start, tied, 0))
        tied = tied[~(is_group_start & np.append(is_group_start[1:], True))]
        prefix_length *= 2
    return order
