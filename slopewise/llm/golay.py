"""Fuzzy hashing of 64-bit fingerprints with the binary Golay code.

The (23, 12) code is perfect: every 23-bit word is within Hamming distance 3 of a unique codeword.
Decoding a word and its 23 neighbours yields one or six codewords. Two words within distance 2 have
a common neighbour, so they share at least one codeword (Berkovich and El-Qawasmeh, 2000).
"""

from itertools import combinations

import numpy as np

MAX_DISTANCE = 4
# The generator polynomial x^11 + x^9 + x^7 + x^6 + x^5 + x + 1.
_GENERATOR = 0b1010_1110_0011
_WORD_BITS, _CHECK_BITS, _NEARBY = 23, 11, 6
# The three fingerprint segments, as (bit offset, bit width).
_SEGMENTS = ((0, 22), (22, 21), (43, 21))


def bit_patterns(n_bits: int, max_weight: int) -> list[int]:
    """Return all `n_bits`-bit integers with at most `max_weight` bits set."""
    combos_by_weight = (
        combinations(range(n_bits), weight) for weight in range(max_weight + 1)
    )
    return [
        sum(1 << bit for bit in bits) for combos in combos_by_weight for bits in combos
    ]


def _syndromes(words: np.ndarray) -> np.ndarray:
    for bit in range(_WORD_BITS - 1, _CHECK_BITS - 1, -1):
        words = words ^ (words >> bit & 1) * (_GENERATOR << bit - _CHECK_BITS)
    return words


_FLIPS = np.array(bit_patterns(_WORD_BITS, 1))
_ERRORS = np.array(bit_patterns(_WORD_BITS, 3))
_ERROR_BY_SYNDROME = _ERRORS[np.argsort(_syndromes(_ERRORS))]


def nearby_codewords(words: np.ndarray) -> np.ndarray:
    """Return six 12-bit codeword indices per word, all identical if only one codeword is nearby."""
    errors = _ERROR_BY_SYNDROME[_syndromes(words)[:, None] ^ _syndromes(_FLIPS)]
    indices = np.sort((words[:, None] ^ _FLIPS ^ errors) >> _CHECK_BITS, axis=1)
    # With six codewords, each appears exactly four times among the 24 decodings.
    return indices[:, :: len(_FLIPS) // _NEARBY]


def fuzzy_keys(fingerprints: np.ndarray, max_distance: int) -> np.ndarray:
    """Return a row of blocking keys per fingerprint. Pairs within `max_distance` bits share a key.

    By the pigeonhole principle, two errors leave one segment intact and the next within two bits,
    so each key concatenates a segment with a codeword of the next. Up to five errors leave two
    segments within two bits each, so keys for larger distances concatenate a codeword from each.
    """
    segments = [
        fingerprints >> offset & (1 << width) - 1 for offset, width in _SEGMENTS
    ]
    codewords = [nearby_codewords(segment) for segment in segments]
    keys = []
    for i, segment in enumerate(segments):
        prefixes = segment[:, None] if max_distance <= 2 else codewords[i]
        suffixes = codewords[(i + 1) % len(segments)]
        pairs = prefixes[:, :, None] << _WORD_BITS - _CHECK_BITS | suffixes[:, None, :]
        keys.append(pairs.reshape(len(segment), -1) * len(segments) + i)
    return np.hstack(keys)
