"""Suffix arrays and longest common prefix (LCP) arrays for integer sequences, in linear memory.

The sequence must end with a unique sentinel symbol.
"""

import numpy as np

from tiffin.llm.arrays import run_start_mask

# Budget of symbol comparisons per step when extending common prefixes.
_COMPARISONS_PER_STEP = 1 << 20


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of the sorted suffixes, using prefix doubling on groups that are still tied.

    Based on Larsson and Sadakane, "Faster suffix sorting", 2007.
    """
    size = len(symbols)
    suffixes = np.arange(size)
    rank = np.empty(size, np.int64)
    tied = np.arange(size)
    keys = symbols
    prefix_length = 1
    while len(tied):
        order = np.argsort(keys)
        suffixes[tied] = starts = suffixes[tied][order]
        is_group_start = run_start_mask(keys[order])
        rank[starts] = np.maximum.accumulate(tied * is_group_start)
        still_tied = np.flatnonzero(
            ~(is_group_start & np.append(is_group_start[1:], True))
        )
        tied = tied[still_tied]
        starts = starts[still_tied]
        keys = rank[starts] * size + rank[starts + prefix_length]
        prefix_length *= 2
    return suffixes


def build_lcp_array(symbols: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Return the LCP length of each sorted suffix and its predecessor, or 0 for the first suffix.

    Only adjacent suffixes whose match cannot be extended to the left (maximal repeats) are compared. Any
    other match ends where the match at the previous position ends (Kärkkäinen, Manzini and Puglisi,
    "Permuted longest-common-prefix array", 2009).
    """
    leading = symbols[suffixes]
    preceding = symbols[suffixes - 1]
    left_maximal = np.flatnonzero(
        (leading[1:] == leading[:-1]) & (preceding[1:] != preceding[:-1])
    )
    starts = suffixes[left_maximal + 1]
    ends = np.arange(len(symbols))
    ends[starts] += _common_prefix_lengths(symbols, starts, suffixes[left_maximal])
    return np.maximum.accumulate(ends)[suffixes] - suffixes


def longest_repeats(symbols: np.ndarray) -> np.ndarray:
    """Return the length of the longest repeated substring starting at each position.

    This is the depth of the innermost LCP interval containing that position's suffix.
    """
    suffixes = build_suffix_array(symbols)
    lcp = build_lcp_array(symbols, suffixes)
    lengths = np.empty(len(symbols), np.int64)
    lengths[suffixes] = np.maximum(lcp, np.append(lcp[1:], 0))
    return lengths


def _common_prefix_lengths(
    symbols: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the LCP length for each pair of positions, assuming their first symbols are equal."""
    lengths = np.ones(len(left), np.int64)
    active, width = np.arange(len(left)), 1
    while len(active):
        offsets = lengths[active, None] + np.arange(width)
        left_block, right_block = (
            symbols.take(starts[active, None] + offsets, mode="clip")
            for starts in (left, right)
        )
        n_matched = np.logical_and.accumulate(left_block == right_block, axis=1).sum(
            axis=1
        )
        lengths[active] += n_matched
        active = active[n_matched == width]
        width = max(1, min(2 * width, _COMPARISONS_PER_STEP // max(len(active), 1)))
    return lengths
