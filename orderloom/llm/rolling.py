"""Sliding-window hashes and minima, computed in O(log width) passes."""

from collections.abc import Iterator

import numpy as np

_BYTE_VALUES, _MULTIPLIERS = (
    np.random.default_rng(0).integers(2**64, size=(2, 256), dtype="u8") | 1
)


def rolling_hashes(data: bytes, width: int) -> np.ndarray:
    """Return a 64-bit hash of each window of ``width`` bytes. The high bits are the best mixed."""
    hashes = _BYTE_VALUES.take(np.frombuffer(data, np.uint8))
    for multiplier, shift in zip(_MULTIPLIERS, _doubling_shifts(width), strict=False):
        hashes = hashes[:-shift] * multiplier + hashes[shift:]
    return hashes


def rolling_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each window of ``width`` values."""
    for shift in _doubling_shifts(width):
        values = np.minimum(values[:-shift], values[shift:])
    return values


def _doubling_shifts(width: int) -> Iterator[int]:
    """Yield the offset between the two windows merged at each doubling step, up to ``width``."""
    current_width = 1
    while current_width < width:
        yield min(current_width, width - current_width)
        current_width *= 2
