"""A minimal perfect hash function based on BBHash (Limasset et al., 2017), for keys that are integer pairs.

Keys are hashed into a bit array. Keys that do not collide set their bit, and colliding keys are rehashed into a
smaller array at the next level. A key's slot is the rank of its bit (the number of set bits before it), so n keys
map exactly to slots 0 to n - 1. A lookup reads 1.6 levels on average, regardless of the number of keys.
"""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

import numpy as np

from matchspark.errors import InputError
from matchspark.llm.hashing import mix64

_BITS_PER_KEY = 2

# Distinct keys need far fewer levels, so reaching this limit indicates duplicate keys.
_MAX_LEVELS = 200


def hash_keys(keys: np.ndarray, seed: int) -> np.ndarray:
    """Return a 64-bit hash of each integer pair. Keys that differ in only one element never collide."""
    first, second = keys.astype(np.uint64).T
    return mix64(mix64(first + mix64(np.array([seed]).astype(np.uint64))) + second)


class PerfectHash(NamedTuple):
    """Concatenated bit arrays as 64-bit ``words``, with level offsets in ``starts`` and per-word ``ranks``."""

    starts: np.ndarray
    words: np.ndarray
    ranks: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        """Build the hash function for a set of distinct keys.

        Raises:
            InputError: If the keys contain duplicates.
        """
        levels = []
        while len(keys):
            if len(levels) == _MAX_LEVELS:
                raise InputError("The keys of a perfect hash must be distinct.")
            num_bits = -(-_BITS_PER_KEY * len(keys) // 64) * 64
            positions = _places(keys, len(levels), num_bits)
            is_collision_free = np.bincount(positions, minlength=num_bits) == 1
            levels.append(np.packbits(is_collision_free, bitorder="little").view("<u8"))
            keys = keys[~is_collision_free[positions]]
        words = np.concatenate([np.empty(0, np.uint64), *levels])
        popcounts = np.bitwise_count(words).astype(np.int64)
        return cls(
            np.cumsum([0, *map(len, levels)]), words, np.cumsum(popcounts) - popcounts
        )

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's slot. A key outside the build set maps to -1 or to another key's slot."""
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        for level, (start, end) in enumerate(pairwise(self.starts.tolist())):
            if not len(pending):
                break
            word, bit = np.divmod(
                _places(keys[pending], level, 64 * (end - start)) + 64 * start, 64
            )
            mask = np.uint64(1) << bit.astype(np.uint64)
            is_set = self.words[word] & mask != 0
            slots[pending[is_set]] = (
                self.ranks[word] + np.bitwise_count(self.words[word] & (mask - 1))
            )[is_set]
            pending = pending[~is_set]
        return slots


def _places(keys: np.ndarray, level: int, num_bits: int) -> np.ndarray:
    return (hash_keys(keys, level) % np.uint64(num_bits)).astype(np.int64)
