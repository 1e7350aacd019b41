"""Vectorised Rabin-Karp rolling hashes over spans of a sequence, modulo 2**64."""

import numpy as np

# Two odd multipliers with well-distributed bits: the 64-bit golden ratio and an XXH64 prime.
PRIMARY_BASE = 0x9E3779B97F4A7C15
SECONDARY_BASE = 0xC2B2AE3D27D4EB4F


class RollingHash:
    """Precomputes prefix sums to give the polynomial hash of any span in constant time."""

    def __init__(self, symbols: np.ndarray, base: int = PRIMARY_BASE):
        self._sums = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum(symbols * _powers(base, len(symbols)), out=self._sums[1:])
        self._inverses = _powers(pow(base, -1, 1 << 64), len(symbols))

    def spans(self, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        """Return the hash of the symbols in each ``[start, end)`` span."""
        return mix_bits(
            (self._sums[ends] - self._sums[starts]) * self._inverses[starts]
        )

    def windows(self, width: int) -> np.ndarray:
        """Return the hash of every sliding window of ``width`` symbols, in order."""
        return self.spans(slice(max(len(self._sums) - width, 0)), slice(width, None))


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply an avalanche mix to unsigned values. It is bijective, so it adds no collisions."""
    values = (values ^ values >> np.uint64(32)) * np.uint64(SECONDARY_BASE)
    return values ^ values >> np.uint64(29)


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))
