"""Prefix-free parsing and suffix sorting based on it (Boucher et al., 2019).

A trigger is a byte window whose rolling hash is at most a threshold. A phrase runs from one trigger to the end of the
next, so no phrase suffix longer than a trigger is a proper prefix of another. Two suffixes of the text are therefore
ordered by the remainder of their phrases, with ties broken by the phrases that follow. Only the distinct phrases and
the short sequence of their ranks need sorting, which for repetitive text is far less data than the text itself.
"""

from typing import NamedTuple

import numpy as np

from crawlsift.llm.arrays import RollingHashes, lengths_to_parent_indices, find_runs
from crawlsift.llm.batches import flatten_bytes, extract_substrings

TRIGGER_BYTES = 8


class Parse(NamedTuple):
    """The ordered phrases of a batch of texts, as parallel arrays of text index, absolute byte offset and length."""

    texts: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    def between_triggers(self) -> "Parse":
        """Return the interior phrases, dropping the first and last phrase of each text.

        The same bytes parse as an interior phrase wherever they are preceded by at least one byte.
        """
        interior = 1 + np.flatnonzero(self.texts[:-2] == self.texts[2:])
        return Parse(
            self.texts[interior], self.starts[interior], self.lengths[interior]
        )


def parse(hashes: RollingHashes, offsets: np.ndarray, spacing: int) -> Parse:
    """Split the non-empty texts delimited by `offsets` at triggers, which are `spacing` bytes apart on average."""
    triggers = np.flatnonzero(
        hashes.sliding(TRIGGER_BYTES) <= np.uint64((2**64 - 1) // spacing)
    )
    triggers = triggers[
        triggers + TRIGGER_BYTES
        <= offsets[np.searchsorted(offsets, triggers, side="right")]
    ]
    starts = np.sort(np.append(offsets[:-1], triggers))
    starts = starts[find_runs(starts)[0]]
    text_indices = np.searchsorted(offsets, starts, side="right") - 1
    ends = np.minimum(
        np.append(starts[1:], offsets[-1]) + TRIGGER_BYTES, offsets[text_indices + 1]
    )
    return Parse(text_indices, starts, ends - starts)


def suffix_ranks(symbols: np.ndarray, lengths: np.ndarray, depth: int) -> np.ndarray:
    """Return the inverse suffix array of concatenated sequences, comparing the first `depth` symbols of each suffix.

    Equal suffixes share a rank. Prefix doubling starts with as many symbols as fit in one integer, and each round
    sorts only the suffixes that are still tied.
    """
    count = len(symbols)
    suffix_lengths = np.repeat(np.cumsum(lengths), lengths) - np.arange(count)
    symbol_bits = (int(symbols.max()) + 1).bit_length()
    prefix_len = min(63 // symbol_bits, depth)
    padded = np.append(symbols.astype(np.int64) + 1, np.zeros(prefix_len, np.int64))
    keys = np.zeros(count, np.int64)
    for offset in range(prefix_len):
        keys = keys << symbol_bits | padded[offset : offset + count] * (
            suffix_lengths > offset
        )

    ranks = np.zeros(count, np.int64)
    tied = np.arange(count)
    compared_len = 0
    while len(tied):
        order = np.argsort(keys)
        tied = tied[order]
        starts, sizes = find_runs(keys[order])
        ranks[tied] += np.repeat(starts, sizes) - np.repeat(*find_runs(ranks[tied]))
        compared_len = prefix_len
        prefix_len = min(2 * prefix_len, depth)
        tied = tied[
            np.repeat(sizes > 1, sizes)
            & (suffix_lengths[tied] >= compared_len)
            & (compared_len < depth)
        ]
        offset = prefix_len - compared_len
        next_ranks = np.where(
            suffix_lengths[tied] > offset, ranks.take(tied + offset, mode="clip") + 1, 0
        )
        keys = ranks[tied] * (count + 1) + next_ranks
    return ranks


def sort_suffixes(
    data: np.ndarray,
    offsets: np.ndarray,
    positions: np.ndarray,
    depth: int,
    spacing: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at `positions` by at least their first `depth` bytes. Suffixes stop at text boundaries.

    Also returns each suffix's rank in the dictionary's suffix array. Suffixes with the same first `depth` bytes have
    the same rank.
    """
    phrases = parse(RollingHashes(data), offsets, spacing)
    encoded = extract_substrings(
        data, phrases.starts, phrases.lengths
    ).dictionary_encode()
    dictionary, entry_offsets = flatten_bytes(encoded.dictionary)
    entry_starts = entry_offsets[encoded.indices.to_numpy()]

    dictionary_ranks = suffix_ranks(dictionary, np.diff(entry_offsets), depth)
    parse_ranks = suffix_ranks(
        dictionary_ranks[entry_starts], np.bincount(phrases.texts), depth
    )
    next_parse_ranks = np.append(
        (parse_ranks[1:] + 1) * (phrases.texts[1:] == phrases.texts[:-1]), 0
    )

    phrase_indices = lengths_to_parent_indices(
        np.diff(phrases.starts, append=len(data))
    )[positions]
    rank_in_phrase = dictionary_ranks[
        entry_starts[phrase_indices] + positions - phrases.starts[phrase_indices]
    ]
    order = np.argsort(
        rank_in_phrase * (len(next_parse_ranks) + 1) + next_parse_ranks[phrase_indices],
        kind="stable",
    )
    return positions[order], rank_in_phrase[order]
