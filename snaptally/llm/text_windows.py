"""Hashes of all windows of a sequence at once, in numpy."""

from __future__ import annotations

import numpy as np

_BASE = np.uint64(0x9E3779B97F4A7C15)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread integers over all 64 bits."""
    x = values.astype(np.uint64) + _BASE
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTES = mixed(np.arange(256))


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash for each run of ``width`` values, by its first position.

    Windows of 1, 2, 4, ... values are joined to the width asked for, so the
    work is a few passes over the array whatever the width.
    """
    if len(values) < width:
        return np.empty(0, np.uint64)
    power = _BYTES[values] if values.dtype == np.uint8 else mixed(values)
    factor, size = _BASE | np.uint64(1), 1
    joined, joined_size = None, 0
    with np.errstate(over="ignore"):
        while True:
            if width & size:
                if joined is None:
                    joined = power
                else:
                    count = len(values) - joined_size - size + 1
                    joined = joined[:count] * factor + power[joined_size : joined_size + count]
                joined_size += size
            if joined_size == width:
                return joined[: len(values) - width + 1]
            power = power[: len(power) - size] * factor + power[size:]
            factor, size = factor * factor, 2 * size


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each run of ``width`` values, by its first position."""
    size = 1
    while size < width:
        step = min(size, width - size)
        values = np.minimum(values[:-step], values[step:])
        size += step
    return values
