"""Fuzzy hashing of 64-bit fingerprints with the binary Golay code.

The Golay code is a perfect code: every 23-bit word is within Hamming distance 3 of exactly one of its 4,096
codewords. A word's *indices* identify the codewords within distance 4 of it, of which there are either one or six.
Two words within distance 2 of each other share an index: that of the codeword nearest to a word halfway between them.

A fingerprint's keys combine each of its four 16-bit quarters, unchanged, with each index of the 23-bit segment that
follows that quarter, wrapping around at the end. Fingerprints within distance 3 of each other share a key. By the
pigeonhole principle, at least one quarter is identical in both. If the following segment contains at most two of
the differing bits, that quarter yields the shared key. If it contains all three, they fall in the next two
quarters. Then either they are all in the first of those and the second yields the key, or the remaining quarter does.
"""

from itertools import combinations

import numpy as np

MAX_DISTANCE = 3

# The generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR = 0b110001110101
_WORD_BITS, _INDEX_BITS, _CHECK_BITS = 23, 12, 11
_QUARTER_BITS = 16
_REACH, _MOST_INDICES = 4, 6


def _build_check_bit_table() -> np.ndarray:
    """Build a lookup table from each codeword's index (upper 12 bits) to its check bits (lower 11 bits)."""
    remainders = np.arange(1 << _INDEX_BITS) << _CHECK_BITS
    for shift in reversed(range(_INDEX_BITS)):
        remainders ^= (remainders >> (shift + _CHECK_BITS) & 1) * (_GENERATOR << shift)
    return remainders.astype(np.int16)


_CHECK_BIT_TABLE = _build_check_bit_table()


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    return _CHECK_BIT_TABLE[words >> _CHECK_BITS] ^ (words & ((1 << _CHECK_BITS) - 1))


def _build_correction_table() -> np.ndarray:
    """Map each syndrome to the upper 12 bits of its error patterns of weight at most 4, padded with -1."""
    bit_flips = (
        bits
        for weight in range(_REACH + 1)
        for bits in combinations(range(_WORD_BITS), weight)
    )
    errors = np.array([sum(1 << bit for bit in bits) for bits in bit_flips])
    errors = errors[np.argsort(_compute_syndromes(errors), kind="stable")]
    syndromes = _compute_syndromes(errors)
    table = np.full((1 << _CHECK_BITS, _MOST_INDICES), -1, np.int16)
    table[syndromes, np.arange(len(errors)) - np.searchsorted(syndromes, syndromes)] = (
        errors >> _CHECK_BITS
    )
    return table


_CORRECTIONS = _build_correction_table()


def nearby_indices(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Find the codewords within Hamming distance 4 of each 23-bit word.

    Returns parallel arrays of positions in `words` and codeword indices.
    """
    corrections = _CORRECTIONS[_compute_syndromes(words)]
    positions, slots = np.nonzero(corrections >= 0)
    return positions, (words[positions] >> _CHECK_BITS) ^ corrections[positions, slots]


def fuzzy_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Generate 4 to 24 keys per fingerprint, as parallel arrays of positions in `fingerprints` and 30-bit keys."""
    rotated = fingerprints.astype(np.uint64)
    positions, keys = [], []
    for quarter in range(4):
        prefixes = (rotated & ((1 << _QUARTER_BITS) - 1)).astype(
            np.int64
        ) | quarter << _QUARTER_BITS
        rotated = rotated >> _QUARTER_BITS | rotated << (64 - _QUARTER_BITS)
        rows, indices = nearby_indices(
            (rotated & ((1 << _WORD_BITS) - 1)).astype(np.int64)
        )
        positions.append(rows)
        keys.append(prefixes[rows] << _INDEX_BITS | indices)
    return np.concatenate(positions), np.concatenate(keys).astype(np.int32)
