"""Hashes of many byte ranges of a text at once."""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xFF51AFD7ED558CCD)
_BYTES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers = {}


def _powers_of(base: int, n: int) -> np.ndarray:
    if len(_powers.get(base, ())) < n:
        steps = np.full(max(n, 1 << 16), base, dtype=np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    values = (values ^ (values >> np.uint64(32))) * _MIX
    return values ^ (values >> np.uint64(29))


class RangeHashes:
    """Polynomial hashes of any ranges of ``data``; equal ranges hash alike everywhere."""

    def __init__(self, data: np.ndarray, codes: np.ndarray = _BYTES):
        self._sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(codes[data] * _powers_of(_BASE, len(data))[:len(data)], out=self._sums[1:])
        self._back = _powers_of(pow(_BASE, -1, 1 << 64), len(data) + 1)

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self._sums[ends] - self._sums[starts]) * self._back[starts] + (ends - starts).astype(np.uint64))

    def of_width(self, width: int) -> np.ndarray:
        """Hashes of all ranges of one width."""
        return mixed((self._sums[width:] - self._sums[:-width]) * self._back[:len(self._sums) - width])


_lower = _BYTES.copy()
_lower[65:91] = _BYTES[97:123]
LOWER_BYTES = _lower
