"""A minimal perfect hash function (BBHash) over 128-bit keys.

See Limasset, Rizk, Chikhi and Peterlongo, "Fast and scalable minimal perfect hashing for massive
key sets" (2017). Each level is a bitmap with a bit set for every key that does not collide at that
level; colliding keys fall through to the next. A key's slot is the rank of its bit, i.e. the number
of set bits before it. The function takes about 3.3 bits per key.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from rosterlake.llm.arrays import hash_pairs

NO_SLOT = -1

_BITS_PER_KEY = 2


def _bit_positions(keys: np.ndarray, level: int, num_words: int) -> np.ndarray:
    hashes = hash_pairs(hash_pairs(keys[:, 0], level), keys[:, 1])
    return (hashes % np.uint64(64 * num_words)).view(np.int64)


class PerfectHash:
    """Maps a fixed set of n keys onto slots 0 to n - 1. Keys are rows of two 64-bit integers."""

    def __init__(self, bitmap: np.ndarray, level_words: Sequence[int]) -> None:
        self.bitmap = bitmap
        self.level_words = level_words
        popcounts = np.bitwise_count(bitmap).astype(np.int64)
        self._set_before = np.cumsum(popcounts) - popcounts

    @classmethod
    def of(cls, keys: np.ndarray) -> PerfectHash:
        """Build the hash function from a non-empty array of distinct ``keys``."""
        levels = []
        while len(keys):
            num_words = _BITS_PER_KEY * len(keys) // 64 + 1
            positions = _bit_positions(keys, len(levels), num_words)
            has_single_key = np.bincount(positions, minlength=64 * num_words) == 1
            levels.append(np.packbits(has_single_key, bitorder="little").view("<u8"))
            keys = keys[~has_single_key[positions]]
        return cls(np.concatenate(levels), [len(level) for level in levels])

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's slot. Unknown keys get an arbitrary slot or ``NO_SLOT``."""
        slots = np.full(len(keys), NO_SLOT)
        pending = np.arange(len(keys))
        word_offset = 0
        for level, num_words in enumerate(self.level_words):
            positions = _bit_positions(keys[pending], level, num_words)
            word_indices = word_offset + (positions >> 6)
            prefix_bits = self.bitmap[word_indices] << (63 - (positions & 63)).view(
                np.uint64
            )
            is_set = prefix_bits >> 63 == 1
            ranks = self._set_before[word_indices] + np.bitwise_count(prefix_bits) - 1
            slots[pending[is_set]] = ranks[is_set]
            pending = pending[~is_set]
            word_offset = word_offset + num_words
        return slots
