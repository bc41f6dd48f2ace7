"""Vectorised word hashing of UTF-8 texts.

A word is a maximal run of bytes outside space and 0x09-0x0D, with A-Z in
lower case. A word's hash is a polynomial of its bytes modulo 2**64, taken
from running sums over the whole text, so no Python loop runs per word.
"""

from __future__ import annotations

import numpy as np

#: Texts are hashed in slices of about this many bytes, cut between words.
SLICE = 1 << 21
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256)
_LOWER[65:91] += 32
#: A random 64-bit value for each byte, after lower-casing.
_VALUE = np.random.default_rng(20240).integers(1, 1 << 63, 256, dtype=np.uint64)[_LOWER]

_powers = np.ones(1, dtype=np.uint64)
_inverses = np.ones(1, dtype=np.uint64)


def _tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE**i and BASE**-i for i up to n."""
    global _powers, _inverses
    if len(_powers) <= n:
        size = max(n + 1, 2 * len(_powers), 1 << 14)
        for_base = np.full(size, BASE, dtype=np.uint64)
        for_inverse = np.full(size, INVERSE, dtype=np.uint64)
        for_base[0] = for_inverse[0] = 1
        _powers = np.multiply.accumulate(for_base)
        _inverses = np.multiply.accumulate(for_inverse)
    return _powers, _inverses


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _slice_hashes(raw: np.ndarray) -> np.ndarray:
    space = _SPACE[raw]
    edges = np.flatnonzero(np.diff(space, prepend=True, append=True))
    starts, ends = edges[::2], edges[1::2]
    powers, inverses = _tables(len(raw))
    sums = np.zeros(len(raw) + 1, dtype=np.uint64)
    np.cumsum(_VALUE[raw] * powers[: len(raw)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverses[starts])


def word_hashes(data: bytes) -> np.ndarray:
    """The hash of every word of a UTF-8 text, in order."""
    raw = np.frombuffer(data, dtype=np.uint8)
    if len(raw) <= SLICE:
        return _slice_hashes(raw)
    cuts, parts = [0], []
    while len(raw) - cuts[-1] > SLICE:
        gap = np.flatnonzero(_SPACE[raw[cuts[-1] + SLICE :]][: SLICE * 8])
        if not len(gap):
            break
        cuts.append(cuts[-1] + SLICE + int(gap[0]))
    for start, end in zip(cuts, [*cuts[1:], len(raw)], strict=True):
        parts.append(_slice_hashes(raw[start:end]))
    return np.concatenate(parts)


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every run of ``size`` words; a shorter text is one shingle."""
    if not len(words):
        return words
    size = min(size, len(words))
    out = words[: len(words) - size + 1].copy()
    for i in range(1, size):
        out = mix(out * np.uint64(BASE) + words[i : len(words) - size + 1 + i])
    return mix(out + np.uint64(size))
