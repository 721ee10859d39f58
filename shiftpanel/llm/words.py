"""Words, shingles and their 64-bit fingerprints for whole Arrow columns, in numpy.

A word is a longest run of bytes other than space and 0x09-0x0D. Fingerprints are
polynomial sums over the bytes (or words) modulo 2**64, finished by a mixing step; they
depend on content alone, so every task computes the same ones.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes hashed at a time; keeps the temporary arrays in cache.
PIECE = 1 << 19

_GAP = np.zeros(256, bool)
_GAP[[9, 10, 11, 12, 13, 32]] = True
_LETTER = np.random.default_rng(20_240_501).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWERED = _LETTER.copy()
_LOWERED[65:91] = _LETTER[97:123]
_BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xFF51AFD7ED558CCD)
_STEP = np.uint64(0xD6E8FEB86659FD93)
_power = {1: np.ones(1, np.uint64), -1: np.ones(1, np.uint64)}


def _powers(n: int, sign: int) -> np.ndarray:
    """The base's powers 0 to n - 1 (sign 1), or those of its inverse (sign -1)."""
    if len(_power[sign]) < n:
        factors = np.full(max(n, PIECE + 1024), pow(_BASE, sign, 1 << 64), np.uint64)
        factors[0] = 1
        _power[sign] = np.multiply.accumulate(factors)
    return _power[sign][:n]


def mixed(h: np.ndarray) -> np.ndarray:
    """A bijection that spreads every input bit over the output."""
    h = h ^ (h >> np.uint64(32))
    h *= _MIX
    h ^= h >> np.uint64(29)
    h *= _STEP
    return h ^ (h >> np.uint64(32))


class Words(NamedTuple):
    """The words of all texts of a column; text i has words ``first[i]`` to ``first[i + 1]``."""

    hash: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    data: np.ndarray


def buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and the offsets of its values; null counts as empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[bounds[0] : bounds[-1]], bounds - bounds[0]


def _cuts(data: np.ndarray) -> list[int]:
    """Positions after gaps, about PIECE bytes apart."""
    cuts, at = [0], PIECE
    while at < len(data):
        gap = np.flatnonzero(_GAP[data[at : at + 4096]][:1]) if _GAP[data[at]] else np.flatnonzero(_GAP[data[at : at + 4096]])
        if len(gap):
            cuts.append(at + int(gap[0]) + 1)
            at = cuts[-1] + PIECE
        else:
            at += 4096
    return [c for c in cuts if c < len(data)] + [len(data)]


def words(texts: pa.Array, lower: bool = False) -> Words:
    """All words of a text column; ``lower`` hashes A-Z as a-z."""
    data, bounds = buffers(texts)
    letter = _LOWERED if lower else _LETTER
    cuts, found = _cuts(data), []
    for a, b in zip(cuts, cuts[1:]):
        piece = data[a:b]
        inside = ~_GAP[piece]
        edges = bounds[np.searchsorted(bounds, a) : np.searchsorted(bounds, b, "right")] - a
        begins, ends = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        ends[:-1] &= ~inside[1:]
        at = edges[edges < b - a]
        begins[at] = inside[at]
        at = edges[edges > 0] - 1
        ends[at] = inside[at]
        start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        total = np.zeros(b - a + 1, np.uint64)
        np.cumsum(letter[piece] * _powers(b - a, 1), out=total[1:])
        found.append((mixed((total[end] - total[start]) * _powers(b - a, -1)[start]), start + a, end + a))
    if not found:
        empty = np.zeros(0, np.int64)
        return Words(np.zeros(0, np.uint64), empty, empty, np.zeros(len(bounds), np.int64), data)
    hashes, start, end = (np.concatenate(x) for x in zip(*found))
    return Words(hashes, start, end, np.searchsorted(start, bounds), data)


def runs(hashes: np.ndarray, k: int) -> np.ndarray:
    """Fingerprints of every k values in a row, whatever text they belong to."""
    if len(hashes) < k:
        return np.zeros(0, np.uint64)
    power, n = [pow(int(_STEP), j, 1 << 64) for j in range(k)], len(hashes) - k + 1
    if k <= 8:
        out = hashes[:n].copy()
        for j in range(1, k):
            out += hashes[j : j + n] * np.uint64(power[j])
        return mixed(out)
    forward = np.full(len(hashes), _STEP, np.uint64)
    forward[0] = 1
    back = np.full(n, pow(int(_STEP), -1, 1 << 64), np.uint64)
    back[0] = 1
    total = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * np.multiply.accumulate(forward), out=total[1:])
    return mixed((total[k:] - total[:-k]) * np.multiply.accumulate(back))


def ranges(first: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``first[i]``, ``first[i] + 1``, ... (``counts[i]`` values) for every i."""
    before = np.cumsum(counts) - counts
    return np.arange(counts.sum()) + np.repeat(first - before, counts)


def shingles(found: Words, k: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of the k-word shingles of every text, and where each text's begin.

    A text of fewer than k words has its whole sequence as its only one; a text without
    words has none. Repeats stay.
    """
    sizes = np.diff(found.first)
    counts = np.where(sizes >= k, sizes - k + 1, np.minimum(sizes, 1))
    every = runs(found.hash, k)
    at = ranges(found.first[:-1], counts)
    out = every[np.minimum(at, len(every) - 1)] if len(every) else np.zeros(len(at), np.uint64)
    first = np.concatenate([[0], np.cumsum(counts)])
    for i in np.flatnonzero((sizes > 0) & (sizes < k)):
        whole = found.hash[found.first[i] : found.first[i + 1]]
        out[first[i]] = runs(whole, len(whole))[0] ^ np.uint64(len(whole))
    return out, first


def shingle_sets(found: Words, k: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """As ``shingles``, each text's sorted and without repeats."""
    every, first = shingles(found, k)
    sets = [np.unique(every[a:b]) for a, b in zip(first, first[1:])]
    return (np.concatenate(sets) if sets else every), np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int64)
