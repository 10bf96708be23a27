"""Byte-level prediction by partial matching (PPM; Cleary and Witten, 1984), with escape method C and exclusion.

Each *n-gram* packs a byte and its context (the preceding bytes) into one big-endian integer.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# This byte never occurs in UTF-8. It pads the start of each text and is never predicted.
BOUNDARY_BYTE = 0xFF
MAX_ORDER = 6
_BLOCK_BYTES = 1 << 21


def iter_ngram_blocks(
    texts: list[bytes], order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the n-gram ending at each byte and the index of its source text, in blocks of bounded size."""
    padding = bytes([BOUNDARY_BYTE]) * order
    buffer = np.frombuffer(padding + padding.join(texts), np.uint8)
    text_offsets = np.cumsum([0, *(order + len(text) for text in texts)])
    for start in range(order, len(buffer), _BLOCK_BYTES):
        end = min(start + _BLOCK_BYTES, len(buffer))
        ngrams = np.zeros(end - start, np.int64)
        for lag in reversed(range(order + 1)):
            ngrams <<= 8
            ngrams |= buffer[start - lag : end - lag]
        text_indices = np.repeat(
            np.arange(len(texts), dtype=np.int32),
            np.diff(text_offsets.clip(start, end)),
        )
        is_text = buffer[start:end] != BOUNDARY_BYTE
        yield ngrams[is_text], text_indices[is_text]


class _TotalsTable(NamedTuple):
    """A lookup table of column totals, indexed by sorted keys."""

    keys: np.ndarray
    totals: np.ndarray

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """Look up the totals for ``keys``, returning zero for missing keys."""
        indices = np.searchsorted(self.keys, keys).clip(max=len(self.keys) - 1)
        return self.totals[:, indices] * (self.keys[indices] == keys)


def _sum_by_key(keys: np.ndarray, *columns: np.ndarray) -> _TotalsTable:
    unique_keys, group_indices = np.unique(keys, return_inverse=True)
    return _TotalsTable(
        unique_keys,
        np.array([np.bincount(group_indices, column) for column in columns]),
    )


def _suffix_bytes(ngrams: np.ndarray, count: int) -> np.ndarray:
    return ngrams & ((1 << 8 * count) - 1)


class ContextTree:
    """Static counts of how often each byte follows each context of up to ``order`` bytes.

    Levels are stored as sorted arrays, longest contexts first. If ``base_tree`` supplies the shorter
    contexts of all n-grams, only the n-grams of the branches that will be queried are required.
    """

    def __init__(
        self,
        ngrams: np.ndarray,
        counts: np.ndarray,
        order: int,
        base_tree: "ContextTree | None" = None,
    ):
        self.levels = list(base_tree.levels) if base_tree else []
        for context_length in range(len(self.levels), order + 1):
            edges = _sum_by_key(_suffix_bytes(ngrams, context_length + 1), counts)
            ones = np.ones(len(edges.keys))
            parent_counts = (
                self.levels[0][1](_suffix_bytes(edges.keys, context_length))[0]
                if context_length
                else ones
            )
            nodes = _sum_by_key(edges.keys >> 8, edges.totals[0], ones, parent_counts)
            self.levels.insert(0, (context_length, edges, nodes))

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte, given its context.

        A context that has not seen the byte escapes to the next shorter one, with an escape weight equal to
        its number of candidate bytes. Those bytes are excluded from all shorter contexts. Below the empty
        context the remaining bytes are uniformly distributed, so the probabilities for any context sum to one.
        """
        bits = np.zeros(len(ngrams))
        pending = np.arange(len(ngrams))
        num_excluded = excluded_total = np.zeros(len(ngrams))
        for context_length, edges, nodes in self.levels:
            suffixes = _suffix_bytes(ngrams[pending], context_length + 1)
            count, (total, num_distinct, parent_counts) = edges(suffixes)[0], nodes(
                suffixes >> 8
            )
            num_candidates = num_distinct - num_excluded
            is_seen = count > 0
            weight = np.where(is_seen, count, num_candidates)
            total_weight = total - excluded_total + num_candidates
            bits[pending] -= np.log2(
                np.divide(
                    weight,
                    total_weight,
                    out=np.ones(len(pending)),
                    where=num_candidates > 0,
                )
            )
            pending = pending[~is_seen]
            num_excluded = num_distinct[~is_seen]
            excluded_total = parent_counts[~is_seen]
        bits[pending] += np.log2(256 - num_excluded)
        return bits
