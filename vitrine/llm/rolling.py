"""Polynomial prefix hashes: the hash of any part of a byte string in constant time."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

BASES = (0x5851F42D4C957F2D, 0x2545F4914F6CDD1D, 0x9E3779B97F4A7C15)


@lru_cache(maxsize=1)
def _powers(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base modulo 2^64, and of its inverse."""
    inverse = pow(base, -1, 1 << 64)
    return tuple(np.cumprod(np.concatenate((np.ones(1, np.uint64), np.full(n, x, np.uint64))), dtype=np.uint64) for x in (base, inverse))


class PrefixHashes:
    """Hashes of the parts of `data`; equal parts have equal hashes wherever they lie."""

    def __init__(self, data: np.ndarray, base: int = BASES[0]):
        room = 1 << max(12, int(len(data)).bit_length())
        up, self.down = _powers(base, room)
        self.sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:len(data)], dtype=np.uint64)))

    def of(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (self.sums[end] - self.sums[begin]) * self.down[begin]

    def runs(self, length: int) -> np.ndarray:
        """The hash of every part of one length."""
        n = max(0, len(self.sums) - length)
        return (self.sums[length:] - self.sums[:n]) * self.down[:n]


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Spreads the bits, so that the least hash of some strings is a random one of them."""
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(29))


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every `width` neighbours along the last axis, by doubling."""
    have = 1
    while have < width:
        step = min(have, width - have)
        values = np.minimum(values[..., :-step], values[..., step:])
        have += step
    return values
