"""Vectorized tokenization of text batches into terms.

A *term* is a run of ASCII letters, digits and non-ASCII characters, with ASCII letters lowercased.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Lowercases term bytes and maps all other bytes to zero.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0 for byte in range(256)
).lower()


class TermCounts(NamedTuple):
    """Sparse document-term matrix: ``vocabulary[terms[i]]`` occurs ``counts[i]`` times in text ``texts[i]``."""

    vocabulary: pa.Array
    texts: np.ndarray
    terms: np.ndarray
    counts: np.ndarray


def count_terms(texts: Sequence[bytes]) -> TermCounts:
    """Count the occurrences of each distinct term in each UTF-8 text, ordered by text index."""
    normalized, starts, ends, terms_per_text = _find_term_boundaries(texts)
    offsets = np.concatenate([[0], np.cumsum(ends - starts)])
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(normalized.replace(b"\0", b"")),
    ]
    encoded = pa.Array.from_buffers(
        pa.large_binary(), len(starts), buffers
    ).dictionary_encode()
    packed_keys, counts = np.unique_counts(
        np.repeat(np.arange(len(texts)) << 32, terms_per_text)
        | encoded.indices.to_numpy()
    )
    return TermCounts(
        encoded.dictionary.cast(pa.binary()),
        packed_keys >> 32,
        packed_keys & 0xFFFFFFFF,
        counts,
    )


def count_total_terms(texts: Sequence[bytes]) -> np.ndarray:
    """Return the number of terms in each text, including duplicates."""
    return _find_term_boundaries(texts)[-1]


def group_by_text(
    values: pa.Array, text_indices: np.ndarray, text_count: int
) -> pa.ListArray:
    """Group ``values`` into one list per text. ``text_indices`` must be sorted in ascending order."""
    return pa.ListArray.from_arrays(
        np.searchsorted(text_indices, np.arange(text_count + 1)).astype(np.int32),
        values,
    )


def _find_term_boundaries(
    texts: Sequence[bytes],
) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
    """Return the normalized, concatenated texts, each term's start and end offset, and the term count per text."""
    normalized = b"\0".join([b"", *texts, b""]).translate(_NORMALIZATION_TABLE)
    boundaries = np.flatnonzero(np.diff(np.frombuffer(normalized, np.uint8) != 0))
    starts, ends = boundaries[::2], boundaries[1::2]
    text_ends = np.cumsum([len(text) + 1 for text in texts])
    return (
        normalized,
        starts,
        ends,
        np.diff(np.searchsorted(starts, text_ends), prepend=0),
    )
