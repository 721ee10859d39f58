"""Minimal perfect hashing of 64-bit keys: n keys to the numbers 0 to n - 1, in a few bits each.

Every level hashes the keys that are left into a bit array; a key alone at its place is
settled there, the others go on to the next level. A key's number is the count of settled
places before its own.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from shiftpanel.llm.words import mixed

#: Places a key at every level.
ROOM = 2.0


class PerfectHash(NamedTuple):
    """``sizes`` places by level; ``settled`` has a bit for each, and ``before`` counts those before every byte."""

    sizes: np.ndarray
    settled: np.ndarray
    before: np.ndarray


def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mixed(keys + np.uint64(level * 0x9E3779B97F4A7C15 % (1 << 64))) % np.uint64(size)).astype(np.int64)


def built(keys: np.ndarray) -> PerfectHash:
    """The hash function of distinct uint64 keys."""
    sizes, bits = [], []
    while len(keys):
        size = 8 * int(np.ceil(ROOM * len(keys) / 8))
        place = _places(keys, len(sizes), size)
        alone = np.bincount(place, minlength=size) == 1
        sizes.append(size)
        bits.append(np.packbits(alone))
        keys = keys[~alone[place]]
    settled = np.concatenate(bits) if bits else np.zeros(0, np.uint8)
    return PerfectHash(np.array(sizes, np.int64), settled, np.cumsum(np.bitwise_count(settled), dtype=np.int64) - np.bitwise_count(settled))


def numbers(function: PerfectHash, keys: np.ndarray) -> np.ndarray:
    """The keys' numbers; a key that the function wasn't built from gets any number, or -1."""
    out, left, start = np.full(len(keys), -1, np.int64), np.arange(len(keys)), 0
    for level, size in enumerate(function.sizes.tolist()):
        place = start + _places(keys[left], level, size)
        byte, bit = function.settled[place >> 3], (place & 7).astype(np.uint8)
        found = (byte >> (np.uint8(7) - bit)) & np.uint8(1) == 1
        earlier = np.bitwise_count(byte[found] >> (np.uint8(7) - bit[found])).astype(np.int64) - 1
        out[left[found]] = function.before[place[found] >> 3] + earlier
        left, start = left[~found], start + size
    return out
