"""Build depth-limited suffix arrays and their longest previous factor (LPF) arrays."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view


def build_suffix_array(
    data: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at ``starts`` by their first ``depth`` bytes.

    Each suffix must have at least ``depth`` bytes. Returns the sort order as indices into
    ``starts``, and each suffix's longest common prefix (LCP) length with its predecessor.
    """
    prefixes = sliding_window_view(data, depth)[starts]
    order = np.argsort(prefixes.view(f"S{depth}").ravel(), kind="stable")
    prefixes = prefixes[order]
    mismatches = np.ones((len(order), depth + 1), bool)
    np.not_equal(prefixes[1:], prefixes[:-1], out=mismatches[1:, :depth])
    return order, mismatches.argmax(axis=1)


def longest_previous_factors(positions: np.ndarray, lcp: np.ndarray) -> np.ndarray:
    """Return each sorted suffix's maximum LCP length with any suffix at an earlier position.

    The best match is the nearest suffix with a smaller position, in either direction of the
    suffix array (Crochemore and Ilie, 2008).
    """
    previous_lcp = _lcp_with_previous_smaller(positions, lcp)
    next_lcp = _lcp_with_previous_smaller(positions[::-1], np.roll(lcp, -1)[::-1])
    return np.maximum(previous_lcp, next_lcp[::-1])


def _lcp_with_previous_smaller(positions: np.ndarray, lcp: np.ndarray) -> np.ndarray:
    """Use pointer jumping to find each suffix's LCP with the previous one at a smaller position."""
    pointers = np.arange(len(positions)) - 1
    lengths = lcp.copy()
    active = np.arange(len(positions))
    while len(active):
        active = active[
            (lengths[active] > 0) & (positions[pointers[active]] > positions[active])
        ]
        skipped = pointers[active]
        lengths[active] = np.minimum(lengths[active], lengths[skipped])
        pointers[active] = pointers[skipped]
    return lengths
