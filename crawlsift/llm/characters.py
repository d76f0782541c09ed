"""Hashed word and character n-gram features for the classifiers."""

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa

from crawlsift.llm.arrays import (
    RollingHashes,
    lengths_to_offsets,
    iter_chunk_slices,
    expand_ranges,
)
from crawlsift.llm.batches import CHUNK_BYTES

_SPACE = ord(" ")


class Words:
    """Lowercased words from a batch of texts, each padded with a space on both sides.

    For each occurrence, `texts` holds the source text index and `kinds` holds the vocabulary index. For each
    vocabulary entry, `names` holds its hash and `lengths` holds its character count, including the two spaces.
    """

    def __init__(
        self,
        parts: list[str],
        text_indices: np.ndarray,
        is_word_char: Callable[[str], bool],
    ):
        code_points = np.frombuffer(f" {' '.join(parts)} ".encode("utf-32-le"), "<u4")
        translation_table = np.full(code_points.max() + 1, _SPACE, np.uint32)
        for character in filter(
            is_word_char, map(chr, np.flatnonzero(np.bincount(code_points)))
        ):
            translation_table[ord(character)] = ord(character.lower()[0])
        code_points = translation_table[code_points]

        boundaries = np.flatnonzero(np.diff(code_points != _SPACE))
        starts = boundaries[::2]
        lengths = boundaries[1::2] - boundaries[::2] + 2
        part_offsets = lengths_to_offsets([len(part) + 1 for part in parts])
        self.texts = text_indices[
            np.searchsorted(part_offsets, starts, side="right") - 1
        ]
        self._hashes = RollingHashes(code_points)
        self.kinds, self.names = pd.factorize(self._hashes.of(starts, lengths))
        representative_indices = np.empty(len(self.names), np.int64)
        representative_indices[self.kinds] = np.arange(len(starts))
        self._starts = starts[representative_indices]
        self.lengths = lengths[representative_indices]

    def ngrams(
        self, n: int, vocab_indices: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the vocabulary index and hash of each character n-gram in the given words (by default, all)."""
        vocab_indices = (
            np.arange(len(self.names)) if vocab_indices is None else vocab_indices
        )
        counts = np.maximum(self.lengths[vocab_indices] - n + 1, 0)
        starts = self._starts[vocab_indices]
        if n == 1:
            starts, counts = starts + 1, counts - 2
        return np.repeat(vocab_indices, counts), self._hashes.of(
            expand_ranges(starts, counts), n
        )


def _split_text(text: str) -> Iterator[str]:
    """Split text into parts of bounded length, breaking at a space where possible."""
    start = 0
    while len(text) - start > CHUNK_BYTES:
        space_index = text.rfind(" ", start + 1, start + CHUNK_BYTES)
        end = space_index if space_index > 0 else start + CHUNK_BYTES
        yield text[start:end]
        start = end
    yield text[start:]


def iter_word_chunks(
    texts: pa.Array, is_word_char: Callable[[str], bool]
) -> Iterator[Words]:
    """Tokenise texts into word chunks of bounded size. Texts must be non-null, and a long one spans several chunks."""
    parts, text_indices = [], []
    for text_index, encoded in enumerate(texts.cast(pa.large_binary()).to_pylist()):
        for part in _split_text(encoded.decode(errors="replace")):
            parts.append(part)
            text_indices.append(text_index)
    for chunk_slice in iter_chunk_slices(
        [len(part) + 1 for part in parts], CHUNK_BYTES
    ):
        yield Words(
            parts[chunk_slice], np.array(text_indices[chunk_slice]), is_word_char
        )
