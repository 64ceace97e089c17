"""Build suffix arrays and longest common prefix (LCP) arrays for integer sequences in linear memory.

Both functions require the last symbol to be a unique sentinel, so that no comparison runs past the end.
"""

from __future__ import annotations

import numpy as np

COMPARISONS_PER_PASS = 1 << 21


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start offsets of the sorted suffixes, using prefix doubling (Larsson and Sadakane, TCS 2007).

    Each pass sorts only the suffixes that are still tied, so text without long repeats needs only a few sorts.
    """
    n_symbols = len(symbols)
    suffix_array = np.arange(n_symbols)
    rank = np.empty(n_symbols, np.int64)
    tied_indices = np.arange(n_symbols)
    keys = symbols
    prefix_length = 1
    while len(tied_indices):
        sort_order = np.argsort(keys)
        suffixes = suffix_array[tied_indices][sort_order]
        keys = keys[sort_order]
        is_group_start = np.append(True, keys[1:] != keys[:-1])
        suffix_array[tied_indices], rank[suffixes] = suffixes, np.maximum.accumulate(
            tied_indices * is_group_start
        )
        is_tied = ~(is_group_start & np.append(is_group_start[1:], True))
        tied_indices = tied_indices[is_tied]
        suffixes = suffixes[is_tied]
        keys = rank[suffixes] * n_symbols + rank[suffixes + prefix_length]
        prefix_length = 2 * prefix_length
    return suffix_array


def build_lcp_array(symbols: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return the length of the longest common prefix of each suffix in ``suffix_array`` and its predecessor.

    If two adjacent suffixes are preceded by the same symbol, their LCP is one less than that of the suffixes starting
    one position earlier. The remaining (irreducible) values sum to O(n log n) and are computed by direct comparison
    (Karkkainen, Manzini and Puglisi, CPM 2009).
    """
    first_symbols = symbols[suffix_array]
    prev_symbols = symbols[suffix_array - 1]
    irreducible = np.flatnonzero(
        (first_symbols[1:] == first_symbols[:-1])
        & (prev_symbols[1:] != prev_symbols[:-1])
    )
    starts = suffix_array[irreducible + 1]
    shifts = suffix_array[irreducible] - suffix_array[irreducible + 1]
    ends, match_length = np.arange(len(symbols)), 1
    while len(starts):
        width = max(min(match_length, COMPARISONS_PER_PASS // len(starts)), 1)
        positions = starts[:, None] + np.arange(match_length, match_length + width)
        mismatches = symbols.take(positions, mode="clip") != symbols.take(
            positions + shifts[:, None], mode="clip"
        )
        has_mismatch = mismatches.any(axis=1)
        ends[starts[has_mismatch]] += match_length + mismatches[has_mismatch].argmax(
            axis=1
        )
        starts = starts[~has_mismatch]
        shifts = shifts[~has_mismatch]
        match_length = match_length + width
    return np.maximum.accumulate(ends)[suffix_array] - suffix_array
