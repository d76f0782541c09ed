"""Position-independent signatures for word sequences, computed by recompression (Jeż, 2015).

Each round replaces runs of the same symbol, and then every left-right symbol pair, with new symbols. A symbol is
identified by a hash of its content, which also determines whether it is left or right in a given round. Symbols are
therefore globally consistent without a shared dictionary. A window is compressed identically wherever it occurs,
except for its boundary symbols, which could merge with the surrounding text. These are trimmed in each round, and
together the trimmed symbols cover the whole window.
"""

import itertools

import numpy as np

from crawlsift.llm.arrays import lengths_to_parent_indices, find_runs, mix64

# An anchor stores its symbol's word count from this bit upward, so the largest anchor is the longest symbol.
_LENGTH_SHIFT = 56
_RUN_SALT, _PAIR_SALT, _FIRST_FREE_SALT = range(3)


class _RecompressionState:
    """Compression state of a text and its windows. `low` and `high` bound each active window's remaining symbols."""

    def __init__(self, word_hashes: np.ndarray, starts: np.ndarray, length: int):
        self.symbols = word_hashes
        self.widths = np.ones(len(word_hashes), np.uint64)
        self.low, self.high = starts, starts + length
        self.anchors = np.zeros(len(starts), np.uint64)
        self.names = np.zeros(len(starts), np.uint64)
        self._salts = itertools.count(_FIRST_FREE_SALT)

    def _set_aside(self, positions: np.ndarray, counts: np.ndarray) -> None:
        """Add `counts` copies of the symbol at `positions` to each window's hash (`names`) and update its anchor."""
        anchors = (
            np.minimum(self.widths, 255) << _LENGTH_SHIFT
            | self.symbols >> 64 - _LENGTH_SHIFT
        )
        self.names += mix64(self.symbols, next(self._salts)).take(
            positions, mode="clip"
        ) * counts.astype(np.uint64)
        np.maximum(
            self.anchors,
            anchors.take(positions, mode="clip") * (counts > 0),
            out=self.anchors,
        )

    def _trim(self, left_counts: np.ndarray, right_counts: np.ndarray) -> None:
        """Trim both ends of each window. The arrays give the number of symbols to trim at each boundary position."""
        counts = np.minimum(
            left_counts.take(self.low, mode="clip"), self.high - self.low
        )
        self._set_aside(self.low, counts)
        self.low = self.low + counts
        last = self.high - 1
        counts = np.minimum(right_counts.take(last, mode="clip"), self.high - self.low)
        self._set_aside(last, counts)
        self.high = self.high - counts

    def _merge(
        self,
        starts: np.ndarray,
        sizes: np.ndarray,
        merged_idx: np.ndarray,
        new_symbols: np.ndarray,
    ) -> None:
        """Collapse each group into one symbol. The multi-symbol groups at `merged_idx` become `new_symbols`."""
        group_idx = np.append(lengths_to_parent_indices(sizes), len(sizes))
        self.low, self.high = group_idx[self.low], group_idx[self.high]
        self.widths = np.diff(
            np.cumsum(self.widths)[starts + sizes - 1], prepend=np.uint64(0)
        )
        self.symbols = self.symbols[starts]
        self.symbols[merged_idx] = new_symbols

    def compress_runs(self) -> None:
        starts, sizes = find_runs(self.symbols)
        run_offsets = np.arange(len(self.symbols)) - np.repeat(starts, sizes)
        self._trim(np.repeat(sizes, sizes) - run_offsets, run_offsets + 1)
        merged_idx = np.flatnonzero(sizes > 1)
        new_symbols = mix64(
            mix64(self.symbols[starts[merged_idx]], _RUN_SALT)
            + sizes[merged_idx].astype(np.uint64)
        )
        self._merge(starts, sizes, merged_idx, new_symbols)

    def compress_pairs(self) -> None:
        is_left = mix64(self.symbols, next(self._salts)) >= 2**63
        self._trim(~is_left, is_left)
        starts = np.flatnonzero(np.append(True, is_left[1:] | ~is_left[:-1]))
        sizes = np.diff(starts, append=len(is_left))
        merged_idx = np.flatnonzero(sizes > 1)
        new_symbols = mix64(
            mix64(self.symbols[starts[merged_idx]], _PAIR_SALT)
            + self.symbols[starts[merged_idx] + 1]
        )
        self._merge(starts, sizes, merged_idx, new_symbols)

    def keep(self, mask: np.ndarray) -> None:
        self.low, self.high = self.low[mask], self.high[mask]
        self.anchors, self.names = self.anchors[mask], self.names[mask]


def compute_window_signatures(
    word_hashes: np.ndarray, starts: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return an anchor and a hash for each window of `length` words, given unsigned 64-bit word hashes.

    Both depend only on the words in the window. The anchor is the longest symbol in the window's decomposition and
    is usually shared with adjacent windows. The hash covers all symbols in the decomposition.
    """
    anchors = np.empty(len(starts), np.uint64)
    hashes = np.empty(len(starts), np.uint64)
    state = _RecompressionState(word_hashes, starts, length)
    active_idx = np.arange(len(starts))
    while len(active_idx):
        state.compress_runs()
        state.compress_pairs()
        done = state.low == state.high
        if done.any():
            anchors[active_idx[done]], hashes[active_idx[done]] = (
                state.anchors[done],
                state.names[done],
            )
            active_idx = active_idx[~done]
            state.keep(~done)
    return anchors, hashes
