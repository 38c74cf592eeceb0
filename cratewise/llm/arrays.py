"""NumPy helpers for ragged arrays, stored as many short sequences concatenated into one flat array."""

from __future__ import annotations

import numpy as np

# SplitMix64 constants.
_GAMMA = 0x9E3779B97F4A7C15
_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit integers."""
    mixed = values.astype(np.uint64, copy=False) + np.uint64(_GAMMA)
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return prefix sums from 0: the start offset of each sequence, followed by the end offset of the last."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def owners(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def runs(sorted_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    is_start = np.ones(len(sorted_values), bool)
    is_start[1:] = sorted_values[1:] != sorted_values[:-1]
    starts = np.flatnonzero(is_start)
    return starts, np.diff(starts, append=len(sorted_values))


def flag_duplicates(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two boolean masks: keys that occur more than once, and the first occurrence of each key."""
    order = np.argsort(keys)
    starts, lengths = runs(keys[order])
    is_duplicate = np.ones(len(keys), bool)
    is_first = np.zeros(len(keys), bool)
    is_duplicate[order[starts[lengths == 1]]] = False
    is_first[np.minimum.reduceat(order, starts)] = True
    return is_duplicate, is_first


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each non-empty byte span in ``data``, reading 8-byte words."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    word_view = np.ndarray(len(data), "<u8", padded, strides=(1,))
    word_counts = (ends - starts + 7) >> 3
    word_offsets = lengths_to_offsets(word_counts)
    byte_offsets = np.repeat(starts - 8 * word_offsets[:-1], word_counts) + np.arange(
        0, 8 * word_offsets[-1], 8
    )
    remaining = np.repeat(ends, word_counts) - byte_offsets
    words = word_view[byte_offsets] << (np.maximum(8 - remaining, 0) << 3).view(
        np.uint64
    )
    return np.add.reduceat(
        mix64(words + remaining.view(np.uint64) * np.uint64(_GAMMA)), word_offsets[:-1]
    )


class RollingHash:
    """Polynomial rolling hash over a sequence of hashes. Any window can be hashed in constant time."""

    def __init__(self, hashes: np.ndarray):
        powers = np.cumprod(np.full(len(hashes), _GAMMA, np.uint64))
        self._inverse_powers = np.cumprod(
            np.full(len(hashes), pow(_GAMMA, -1, 1 << 64), np.uint64)
        )
        self._sums = np.zeros(len(hashes) + 1, np.uint64)
        np.cumsum(hashes * powers, out=self._sums[1:])

    def of(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        return (
            self._sums[starts + lengths] - self._sums[starts]
        ) * self._inverse_powers[starts]


class HashIndex:
    """Static lookup index for well-mixed 64-bit keys. A bitmap of their leading bits filters out most misses."""

    def __init__(self, keys: np.ndarray):
        self._order = np.argsort(keys, kind="stable")
        self._keys = keys[self._order]
        prefix_bits = min(len(keys).bit_length() + 5, 24)
        self._shift = np.uint64(64 - prefix_bits)
        self._is_taken = np.zeros(1 << prefix_bits, bool)
        self._is_taken[keys >> self._shift] = True

    def may_hold(self, probes: np.ndarray) -> np.ndarray:
        """Test each probe for membership, with occasional false positives but no false negatives."""
        return self._is_taken[(probes >> self._shift).view(np.int64)]

    def find(self, probes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of all matches in ``probes`` (ascending) and in the original key array."""
        candidates = np.flatnonzero(self.may_hold(probes))
        starts = np.searchsorted(self._keys, probes[candidates], "left")
        counts = np.searchsorted(self._keys, probes[candidates], "right") - starts
        return np.repeat(candidates, counts), self._order[concat_ranges(starts, counts)]
