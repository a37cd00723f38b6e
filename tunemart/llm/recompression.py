"""Recompression: replace runs and pairs of symbols with new symbols, level by level.

Each level first replaces every run of a repeated symbol with a single run symbol. It then
partitions the symbols into a left and a right set, and replaces every left symbol followed by a
right symbol with a pair symbol. Identical passages therefore get identical symbols, except near
their boundaries. See Jeż,
"Recompression: a simple and powerful technique for word equations" (2016).

A symbol's ID (``name``) is a hash of its parts, and its set is chosen by hashing the ID and the
level. IDs are thus consistent across all tasks and jobs, with no dictionary to shuffle.
"""

from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np

from tunemart.llm.arrays import hash_pairs, mark_run_starts, mix64
from tunemart.llm.stretches import Anchors

_RANK_BITS = 6


class Symbols(NamedTuple):
    """Symbols in text order, with their lengths in tokens.

    A symbol depends only on the tokens in ``[context_start, context_end)``, so the same symbol is
    produced wherever those tokens recur.
    """

    name: np.ndarray
    length: np.ndarray
    context_start: np.ndarray
    context_end: np.ndarray

    def take(self, indices: np.ndarray) -> "Symbols":
        return Symbols(*(field[indices] for field in self))


def iter_new_symbols(tokens: np.ndarray, max_context: int) -> Iterator[Symbols]:
    """Yield the symbols created at each step whose context is at most ``max_context`` tokens."""
    positions = np.arange(len(tokens), dtype=np.int32)
    symbols = Symbols(tokens, np.ones_like(positions), positions, positions + 1)
    for step in count():
        level, is_pair_step = divmod(step, 2)
        symbols, is_new = (
            _compress_pairs(symbols, level) if is_pair_step else _compress_runs(symbols)
        )
        is_local = symbols.context_end - symbols.context_start <= max_context
        if not is_local.any():
            return
        yield symbols.take(np.flatnonzero(is_new & is_local))


def find_interior_anchors(tokens: np.ndarray, width: int) -> Anchors:
    """Anchor each window of ``width`` tokens at a high-level symbol whose context lies within it.

    Longer symbols rank higher because they rarely recur by chance. The benefit levels off beyond
    an eighth of the window, so length is capped there and ties go to the narrower context, which
    fits in more windows. A window with no new symbol, such as one inside a long run, falls back to
    its first token.
    """
    n_windows = max(len(tokens) - width + 1, 0)
    max_rank = 2**_RANK_BITS - 1
    length_cap = min(max(width // 8, 2), max_rank)
    # Sparse table for range-max updates: entry (j, i) applies to the 2**j windows starting at i.
    sparse_table = np.zeros((width.bit_length(), n_windows), np.uint64)
    sparse_table[0] = tokens[:n_windows] >> 2 * _RANK_BITS
    for symbols in iter_new_symbols(tokens, max_context=width * 2 // 3):
        scaled_context = (
            (symbols.context_end - symbols.context_start) * max_rank // width
        )
        rank = (
            np.minimum(symbols.length, length_cap) << _RANK_BITS
            | max_rank - scaled_context
        )
        priority = (
            rank.astype(np.uint64) << 64 - 2 * _RANK_BITS
            | symbols.name >> 2 * _RANK_BITS
        )
        first = np.maximum(symbols.context_end - width, 0)
        stop = np.minimum(symbols.context_start + 1, n_windows)
        valid_indices = np.flatnonzero(first < stop)
        first = first[valid_indices]
        stop = stop[valid_indices]
        priority = priority[valid_indices]
        row = np.frexp(stop - first)[1].astype(np.int64) - 1
        for start in (first, stop - (1 << row)):
            np.maximum.at(sparse_table.reshape(-1), row * n_windows + start, priority)
    for row in range(len(sparse_table) - 1, 0, -1):
        half = 2 ** (row - 1)
        lower_row = sparse_table[row - 1]
        np.maximum(lower_row, sparse_table[row], out=lower_row)
        np.maximum(lower_row[half:], sparse_table[row, :-half], out=lower_row[half:])
    run_starts = np.flatnonzero(mark_run_starts(sparse_table[0]))
    return Anchors(run_starts, sparse_table[0, run_starts])


def _compress_runs(symbols: Symbols) -> tuple[Symbols, np.ndarray]:
    starts = np.flatnonzero(mark_run_starts(symbols.name))
    stops = np.append(starts, len(symbols.name))[1:]
    run_lengths = (stops - starts).astype(np.int32)
    ids = symbols.name[starts]
    is_run = run_lengths > 1
    ids[is_run] = hash_pairs(run_lengths[is_run].astype(np.uint64), ids[is_run])
    # Include both neighbors in the context, since they determine that the run is maximal.
    context = _merge_contexts(symbols, starts - 1, stops)
    return Symbols(ids, symbols.length[starts] * run_lengths, *context), is_run


def _compress_pairs(symbols: Symbols, level: int) -> tuple[Symbols, np.ndarray]:
    is_left = mix64(mix64(symbols.name + np.uint64(level))).view(np.int64) < 0
    is_start = np.ones(len(is_left), bool)
    is_start[1:] = is_left[1:] | ~is_left[:-1]
    first_idx = np.flatnonzero(is_start)
    last_idx = np.append(first_idx, len(is_left))[1:] - 1
    is_pair = last_idx > first_idx
    ids = symbols.name[first_idx]
    ids = np.where(is_pair, hash_pairs(ids, symbols.name[last_idx]), ids)
    lengths = symbols.length[first_idx] + symbols.length[last_idx] * is_pair
    # An unpaired symbol also depends on the neighbor it would otherwise have been paired with.
    context = _merge_contexts(
        symbols, first_idx - ~is_left[first_idx], last_idx + is_left[last_idx]
    )
    return Symbols(ids, lengths, *context), is_pair


def _merge_contexts(
    symbols: Symbols, first: np.ndarray, last: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge the contexts of symbols ``first`` through ``last``, which may be out of bounds by one."""
    starts = np.concatenate([symbols.context_start[:1] - 1, symbols.context_start])
    ends = np.concatenate([symbols.context_end, symbols.context_end[-1:] + 1])
    return starts[first + 1], ends[last]
