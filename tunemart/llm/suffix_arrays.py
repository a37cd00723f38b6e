"""Suffix array construction and binary search for a single shard.

A shard is an array of positive symbols in which every string is terminated by ``END_SYMBOL``.
Terminators never compare equal to each other, so no common prefix extends past one.
"""

import numpy as np

from tunemart.llm.arrays import mark_run_starts, stable_sort, mark_singleton_runs

END_SYMBOL = 0


def build_suffix_array(symbols: np.ndarray, step: int = 1) -> np.ndarray:
    """Sort all suffixes by prefix doubling. ``step`` is the stride between a string's symbols."""
    sorted_symbols, suffix_array = stable_sort(symbols)
    group_starts = mark_run_starts(sorted_symbols) | (sorted_symbols == END_SYMBOL)
    ranks = np.empty_like(suffix_array)
    tied = np.arange(len(suffix_array))
    suffixes = suffix_array
    offset = step
    while True:
        ranks[suffixes] = np.maximum.accumulate(tied * group_starts)
        tied = tied[~mark_singleton_runs(group_starts)]
        if not len(tied):
            return suffix_array
        suffixes = suffix_array[tied]
        keys = ranks[suffixes] * len(suffix_array) + ranks[suffixes + offset]
        sort_order = np.argsort(keys)
        suffix_array[tied] = suffixes = suffixes[sort_order]
        group_starts = mark_run_starts(keys[sort_order])
        offset *= 2


def search(
    symbols: np.ndarray,
    suffix_array: np.ndarray,
    patterns: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``suffix_array`` range prefixed by each ``patterns[start : start + length]``.

    All ranges are narrowed together, one symbol at a time.
    """
    low = np.zeros(len(starts), np.int64)
    high = np.full(len(starts), len(suffix_array))
    active, depth = np.arange(len(starts)), 0
    while len(active):
        targets = patterns[starts[active] + depth]
        shifted = symbols[depth:]
        low[active] = _find_lower_bounds(
            shifted, suffix_array, low[active], high[active], targets
        )
        high[active] = _find_lower_bounds(
            shifted, suffix_array, low[active], high[active], targets + 1
        )
        depth += 1
        active = active[(low[active] < high[active]) & (lengths[active] > depth)]
    return low, high


def _find_lower_bounds(
    symbols: np.ndarray,
    suffix_array: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
    targets: np.ndarray,
) -> np.ndarray:
    """Binary search each range for the first suffix whose symbol is at least the target."""
    active = np.flatnonzero(low < high)
    while len(active):
        middle = (low[active] + high[active]) // 2
        is_below = symbols[suffix_array[middle]] < targets[active]
        low[active[is_below]] = middle[is_below] + 1
        high[active[~is_below]] = middle[~is_below]
        active = active[low[active] < high[active]]
    return low
