"""Minima of shingle sets under many universal hash permutations."""

from __future__ import annotations

import numpy as np

PERMUTATIONS = 128

# Multiplication by an odd factor and a shift permute the 32-bit numbers.
_RANDOM = np.random.default_rng(13)
_FACTORS = _RANDOM.integers(0, 1 << 31, PERMUTATIONS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _RANDOM.integers(0, 1 << 32, PERMUTATIONS, dtype=np.uint32)


def minima(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of a shingle set under each permutation; the largest number if it is empty."""
    out = np.full(PERMUTATIONS, 0xFFFFFFFF, np.uint32)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    for i in range(0, len(short), 4096):
        values = _FACTORS[:, None] * short[i:i + 4096] + _SHIFTS[:, None]
        np.minimum(out, values.min(axis=1), out=out)
    return out
