"""Suffix array construction by prefix doubling (Larsson and Sadakane, 2007) and repeated substring detection."""

import numpy as np


def build_suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and the longest common prefix (LCP) length of each suffix with the next.

    The last symbol must be unique. Each pass doubles the sorted prefix length and re-sorts only the
    suffixes that are still tied, so typical text takes two or three passes.
    """
    n, prefix_length = len(symbols), 1
    suffix_array = np.arange(n)
    unsorted_indices = np.arange(n)
    keys = symbols
    rank = np.zeros(n, np.int64)
    while len(unsorted_indices):
        sort_order = np.argsort(keys)
        suffix_array[unsorted_indices] = starts = suffix_array[unsorted_indices][
            sort_order
        ]
        keys = keys[sort_order]
        is_group_start = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        rank[starts] = np.maximum.accumulate(
            np.where(is_group_start[:-1], unsorted_indices, 0)
        )
        is_tied = ~(is_group_start[:-1] & is_group_start[1:])
        unsorted_indices = unsorted_indices[is_tied]
        starts = starts[is_tied]
        keys = rank[starts] * n + rank[starts + prefix_length]
        prefix_length = 2 * prefix_length
    return suffix_array, _compute_lcp_array(
        symbols, suffix_array[:-1], suffix_array[1:]
    )


def longest_repeat_lengths(symbols: np.ndarray) -> np.ndarray:
    """Return, for each position, the length of the longest substring starting there that also occurs elsewhere.

    This is the depth of the innermost LCP interval containing the suffix. Every maximal repeat is
    such a substring, and every other repeat is contained in one.
    """
    suffix_array, lcp = build_suffix_array(symbols)
    lengths = np.empty(len(symbols), np.int64)
    lengths[suffix_array] = np.maximum(np.append(lcp, 0), np.append(0, lcp))
    return lengths


def covered_by_repeats(lengths: np.ndarray, min_length: int) -> np.ndarray:
    """Return a mask of positions inside repeats of at least ``min_length``, given ``longest_repeat_lengths``."""
    positions = np.arange(len(lengths))
    return (
        np.maximum.accumulate(np.where(lengths >= min_length, positions + lengths, 0))
        > positions
    )


def _compute_lcp_array(
    symbols: np.ndarray, suffixes: np.ndarray, next_suffixes: np.ndarray
) -> np.ndarray:
    """Compute the LCP of adjacent suffixes in linear memory (Kärkkäinen, Manzini and Puglisi, 2009).

    If the same symbol precedes both suffixes, their common prefix ends where that of the pair one position
    earlier does. Only the remaining (irreducible) pairs are compared, in growing blocks, in O(n log n) steps.
    """
    is_irreducible = symbols[suffixes - 1] != symbols[next_suffixes - 1]
    left, right = suffixes[is_irreducible], next_suffixes[is_irreducible]
    ends = np.zeros(len(symbols), np.int64)
    matched_length = 0
    while len(left):
        offsets = matched_length + np.arange(
            min(matched_length + 1, len(symbols) // len(left))
        )
        mismatches = np.not_equal(
            *(
                symbols.take(side[:, None] + offsets, mode="clip")
                for side in (left, right)
            )
        )
        is_done = mismatches.any(axis=1)
        ends[left[is_done]] = (
            left[is_done] + matched_length + mismatches[is_done].argmax(axis=1)
        )
        left, right, matched_length = (
            left[~is_done],
            right[~is_done],
            matched_length + len(offsets),
        )
    return np.maximum.accumulate(ends)[suffixes] - suffixes
