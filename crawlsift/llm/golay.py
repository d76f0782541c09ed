"""Fuzzy hashing of 64-bit fingerprints with the binary Golay code, with no false negatives up to Hamming distance 4.

The code is perfect: each 23-bit word lies within three bits of exactly one of its 4,096 codewords. A fingerprint is
split into three segments, and each segment is mapped to the indices of the codewords that it and its neighbours decode
to, six at most. Two segments that differ in two bits have a neighbour in common, and so share an index.

Four differing bits are either distributed over the segments as (2, 1, 1), or leave at least one segment unchanged.
There are therefore two key types:

- one index per segment, tolerating two differing bits in one segment and one in each of the others: 36 bits;
- one exact segment, plus an index of the next (tolerating two bits) or the previous (tolerating one): 33 bits or more.

Each fingerprint produces about 120 keys. Two unrelated fingerprints collide on a key with a probability of about one
in five million.
"""

import itertools

import numpy as np

MAX_DISTANCE = 4
MEAN_KEYS = 120

# The generator polynomial of the (23, 12) Golay code: x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR = 0b110001110101
_WORD_BITS, _CHECK_BITS, _INDEX_BITS = 23, 11, 12
_MAX_INDICES = 6
# The bit offset and width of each segment.
_SEGMENTS = ((0, 22), (22, 21), (43, 21))
# The key type is stored from this bit upwards, so keys of different types never collide.
_KIND_SHIFT = 36


def _syndromes(words: np.ndarray) -> np.ndarray:
    """Return the remainder of each word divided by the generator polynomial."""
    for bit in range(_WORD_BITS - 1, _CHECK_BITS - 1, -1):
        words = words ^ (words >> bit & 1) * (_GENERATOR << bit - _CHECK_BITS)
    return words


def _errors_by_syndrome() -> np.ndarray:
    patterns = (
        bits
        for weight in range(4)
        for bits in itertools.combinations(range(_WORD_BITS), weight)
    )
    errors = np.array([sum(1 << bit for bit in bits) for bits in patterns])
    return errors[np.argsort(_syndromes(errors))]


_ERRORS = _errors_by_syndrome()


def decode(words: np.ndarray) -> np.ndarray:
    """Return the index of the codeword nearest to each 23-bit word."""
    return (words ^ _ERRORS[_syndromes(words)]) >> _CHECK_BITS


def _candidate_indices(
    segments: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return six codeword index slots per segment, and masks of the slots needed to match at distance 1 and 2.

    Of two segments one bit apart, one has even parity. It only needs its own index, because the odd-parity segment
    lists the indices of all its neighbours.
    """
    decoded = np.sort(decode(segments[:, None] ^ 1 << np.arange(_WORD_BITS)), axis=1)
    sentinel = 1 << _INDEX_BITS
    decoded[:, 1:][decoded[:, 1:] == decoded[:, :-1]] = sentinel
    indices = np.sort(decoded, axis=1)[:, :_MAX_INDICES]
    two_bit_mask = indices != sentinel
    is_odd = np.bitwise_count(segments) % 2 == 1
    return (
        indices,
        two_bit_mask & (is_odd[:, None] | (indices == decode(segments)[:, None])),
        two_bit_mask,
    )


def _reshape_for_broadcast(
    per_segment: tuple[np.ndarray, ...],
) -> tuple[np.ndarray, ...]:
    """Reshape the three segments' arrays so that they broadcast to the Cartesian product of their slots."""
    first, second, third = per_segment
    return first[:, :, None, None], second[:, None, :, None], third[:, None, None, :]


def fuzzy_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of join keys and their signed 64-bit fingerprints.

    Any two fingerprints within `MAX_DISTANCE` bits share at least one key.
    """
    segments = [
        fingerprints >> offset & (1 << width) - 1 for offset, width in _SEGMENTS
    ]
    indices, one_bit_masks, two_bit_masks = zip(*map(_candidate_indices, segments))

    (a, b, c), (a1, b1, c1), (a2, b2, c2) = map(
        _reshape_for_broadcast, (indices, one_bit_masks, two_bit_masks)
    )
    candidates = [
        (
            (a << _INDEX_BITS | b) << _INDEX_BITS | c,
            a2 & b1 & c1 | a1 & b2 & c1 | a1 & b1 & c2,
        )
    ]
    for exact_pos, segment in enumerate(segments):
        for fuzzy_pos, masks in (
            ((exact_pos + 1) % 3, two_bit_masks),
            ((exact_pos - 1) % 3, one_bit_masks),
        ):
            candidates.append(
                (segment[:, None] << _INDEX_BITS | indices[fuzzy_pos], masks[fuzzy_pos])
            )

    keys = [
        values[mask] | key_type << _KIND_SHIFT
        for key_type, (values, mask) in enumerate(candidates)
    ]
    row_indices = [np.nonzero(mask)[0] for _, mask in candidates]
    return np.concatenate(keys), fingerprints[np.concatenate(row_indices)]
