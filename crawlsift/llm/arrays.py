"""NumPy helpers for ragged arrays: many short sequences concatenated into one flat array."""

import math
from collections.abc import Iterator

import numpy as np

# The SplitMix64 finaliser multipliers, and 2**64 divided by the golden ratio as an odd base for polynomial hashing.
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)
_GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
# Number of 64-bit values per block, small enough to stay in the CPU cache between operations.
_BLOCK_VALUES = 1 << 14


def mix64(values: np.ndarray, salt: int = 0) -> np.ndarray:
    """Apply a pseudorandom bijection to unsigned 64-bit integers. Each salt selects a different bijection."""
    mixed = values + np.uint64((salt + 1) * _GOLDEN_RATIO_64 % 2**64)
    mixed ^= mixed >> 30
    mixed *= _MIX_1
    mixed ^= mixed >> 27
    mixed *= _MIX_2
    mixed ^= mixed >> 31
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each concatenated sequence, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return all indices in the ranges defined by `starts` and `lengths`, in order."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def find_runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run of consecutive elements that are equal on all keys."""
    is_run_start = np.zeros(len(keys[0]), bool)
    is_run_start[:1] = True
    for key in keys:
        is_run_start[1:] |= key[1:] != key[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def iter_chunk_slices(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Yield slices of consecutive items whose total size, excluding the last item, is less than `target_size`."""
    for start, length in zip(*find_runs(lengths_to_offsets(sizes)[:-1] // target_size)):
        yield slice(int(start), int(start + length))


def _powers(base: int, count: int) -> np.ndarray:
    """Return `base` to the powers 1 to `count`, modulo 2**64. An outer product is faster than one long `cumprod`."""
    table_width = math.isqrt(count) + 1
    low_powers = np.cumprod(np.full(table_width, base, np.uint64))
    return np.outer(
        low_powers[-1] ** np.arange(table_width, dtype=np.uint64), low_powers
    ).ravel()[:count]


class RollingHashes:
    """Position-independent Karp-Rabin hashes of an array's substrings, each computed in constant time."""

    def __init__(self, symbols: np.ndarray):
        terms = _powers(_GOLDEN_RATIO_64, len(symbols))
        terms *= symbols + np.uint64(1)
        self._sums = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum(terms, out=self._sums[1:])
        self._inverse_powers = _powers(
            pow(_GOLDEN_RATIO_64, -1, 2**64), len(symbols) + 1
        )

    def of(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        return mix64(
            (self._sums[starts + lengths] - self._sums[starts])
            * self._inverse_powers[starts]
        )

    def sliding(self, window_size: int) -> np.ndarray:
        """Return the hash of every sliding window of `window_size` symbols."""
        hashes = self._sums[window_size:] - self._sums[:-window_size]
        for start in range(0, len(hashes), _BLOCK_VALUES):
            block = hashes[start : start + _BLOCK_VALUES]
            block[:] = mix64(block * self._inverse_powers[start : start + len(block)])
        return hashes
