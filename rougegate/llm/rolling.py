"""Rolling (Rabin-Karp) hashes of all windows of a sequence, modulo 2**64."""

from __future__ import annotations

from functools import cache

import numpy as np

#: Two odd bases give two independent hashes of a window.
BASES = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)


@cache
def _powers(base: int, size: int) -> np.ndarray:
    powers = np.full(size, base, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


class RollingHash:
    """Hashes of any part of ``values`` (unsigned 64-bit) in constant time."""

    def __init__(self, values: np.ndarray, base: int = BASES[0]):
        size = 1 << max(10, int(len(values)).bit_length())
        self._shift = _powers(pow(base, -1, 1 << 64), size)
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * _powers(base, size)[:len(values)], out=self._sums[1:])

    def parts(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self._sums[ends] - self._sums[starts]) * self._shift[starts]

    def windows(self, width: int) -> np.ndarray:
        """One hash for each start; empty if there are fewer than ``width`` values."""
        n = max(0, len(self._sums) - width)
        return (self._sums[width:] - self._sums[:n]) * self._shift[:n]
