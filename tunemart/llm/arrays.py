"""NumPy helpers for processing a batch of texts concatenated into one flat array."""

from collections.abc import Callable, Iterable
from itertools import repeat

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

# 2**64 divided by the golden ratio: an odd multiplier with good bit mixing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def hash_all(strings: Iterable[bytes], seed: int = 0) -> np.ndarray:
    """Compute a 64-bit hash of each string, deterministically across machines."""
    return np.fromiter(map(xxh3_64_intdigest, strings, repeat(seed)), np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit-mixing function to 64-bit values."""
    mixed = values * _HASH_MULTIPLIER
    mixed ^= mixed >> np.uint64(29)
    return mixed


def hash_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash ordered pairs of 64-bit values."""
    mixed = mix64(left)
    mixed += right
    return mix64(mixed)


def reduce_windows(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by combining possibly overlapping halves."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width += step
    return values


def hash_windows(values: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` 64-bit values."""
    return reduce_windows(values, width, hash_pairs)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for every start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the segment lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def mark_run_starts(values: np.ndarray) -> np.ndarray:
    """Return a mask of the first element in each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def mark_singleton_runs(is_run_start: np.ndarray) -> np.ndarray:
    """Return a mask of single-element runs, given the output of :func:`mark_run_starts`."""
    is_singleton = is_run_start.copy()
    is_singleton[:-1] &= is_run_start[1:]
    return is_singleton


def stable_sort(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stably sort values from 0 to 2**31, returning the sorted values and their original indices.

    Packing value and index into one 64-bit key is several times faster than a stable ``argsort``.
    """
    packed = values.astype(np.int64, copy=False) << 32
    packed |= np.arange(len(values))
    packed.sort()
    return packed >> 32, packed & 0xFFFFFFFF


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split flat values into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )
