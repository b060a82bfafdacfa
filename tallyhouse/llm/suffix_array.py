"""Suffix array, longest common prefix (LCP) and longest previous factor (LPF) computation for one bucket of suffixes."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def longest_previous_factors(
    prefixes: np.ndarray, positions: np.ndarray, shortest: int = 1
) -> np.ndarray:
    """Return each suffix's longest common prefix length, in bytes, with any suffix at a strictly smaller position.

    Each row of ``prefixes`` holds the leading bytes of one suffix, so its width caps the result. In suffix order, the
    best earlier match is the nearest preceding or following suffix with a smaller position (Crochemore and Ilie, 2008).
    Factors shorter than ``shortest`` bytes are pruned and reported as 0.
    """
    order = build_suffix_array(prefixes)
    lcp = _build_lcp_array(prefixes[order])
    positions = positions[order]
    lcp_previous = _match_with_previous_smaller(positions, lcp[:-1], shortest)
    lcp_next = _match_with_previous_smaller(positions[::-1], lcp[:0:-1], shortest)[::-1]
    factors = np.empty(len(order), lcp.dtype)
    factors[order] = np.maximum(lcp_previous, lcp_next)
    return factors


def build_suffix_array(prefixes: np.ndarray) -> np.ndarray:
    """Return the row indices of ``prefixes`` in lexicographic byte order."""
    count, width = prefixes.shape
    keys = pa.Array.from_buffers(
        pa.binary(width), count, [None, pa.py_buffer(np.ascontiguousarray(prefixes))]
    )
    return pc.sort_indices(keys).to_numpy().view(np.int64)


def _build_lcp_array(sorted_prefixes: np.ndarray) -> np.ndarray:
    """Return the LCP length of each row with the previous row, padded with a 0 at both ends."""
    mismatches = sorted_prefixes[1:] != sorted_prefixes[:-1]
    first_diff = mismatches.argmax(axis=1)
    lcp = np.zeros(len(sorted_prefixes) + 1, np.int32)
    lcp[1:-1] = np.where(
        mismatches[np.arange(len(first_diff)), first_diff],
        first_diff,
        sorted_prefixes.shape[1],
    )
    return lcp


def _match_with_previous_smaller(
    positions: np.ndarray, lcp: np.ndarray, shortest: int
) -> np.ndarray:
    """Use pointer jumping to reach each suffix's previous smaller position and return the minimum LCP along the path."""
    previous = np.arange(-1, len(positions) - 1)
    match_lengths = lcp.copy()
    pending = np.flatnonzero(match_lengths >= shortest)
    while len(pending := pending[positions[previous[pending]] >= positions[pending]]):
        skipped = previous[pending]
        match_lengths[pending] = np.minimum(
            match_lengths[pending], match_lengths[skipped]
        )
        previous[pending] = previous[skipped]
        pending = pending[match_lengths[pending] >= shortest]
    return np.where(match_lengths >= shortest, match_lengths, 0)
