"""Rule-based filters for short or repetitive texts, using a word-level suffix array."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchmill.functions.columns import labels
from watchmill.llm.suffix_array import covered_by_repeats, longest_repeat_lengths
from watchmill.llm.texts import map_texts

_SYMBOLS = b"#*$%&|<>"
_PHRASE_WORDS = 3
_METRICS_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "covered_chars bigint, longest_repeat bigint, repeats array<struct<start: bigint, end: bigint>>"
)


class QualityThresholds(NamedTuple):
    """Thresholds for the quality rules. Lengths are in words."""

    min_words: int = 50
    # Maximum fraction of words in trigrams that occur more than once.
    max_phrase_share: float = 0.5
    # Shorter repeats are ignored, since common phrases recur in any language.
    shortest_repeat: int = 5
    # Maximum fraction of word characters inside repeats, including the first occurrence.
    max_covered_share: float = 0.3
    max_repeat_words: int = 200


def apply_quality_rules(
    docs: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id``, full-text metrics, ``failed_rules`` and ``kept`` (true if no rule failed) for each row.

    * ``n_words``, ``word_chars``, ``n_symbols`` and ``n_dup_lines`` (non-blank lines that
      duplicate an earlier line);
    * ``n_repeat_words``: the number of words in trigrams that occur more than once;
    * ``repeats``: the union of the maximal repeated substrings, as ranges of 0-based word indices;
    * ``covered_share``: the fraction of word characters inside ``repeats``;
    * ``longest_repeat``: the length of the longest repeat, in words. Occurrences may overlap.

    Rows are processed independently with no shuffle, so null ids and duplicate rows are preserved.
    Null and empty texts have zero metrics and fail ``too_short``. A value equal to its threshold passes.
    Memory use is linear in the length of the longest text. Empty input returns no rows.
    """
    metrics = map_texts(
        text_col,
        lambda texts: _compute_metrics(texts, thresholds.shortest_repeat),
        _METRICS_SCHEMA,
    )
    metrics_df = docs.select(
        F.col(id_col).alias("doc_id"), metrics.alias("measures")
    ).select("doc_id", "measures.*")
    metrics_df = metrics_df.withColumn(
        "covered_share", F.zeroifnull(F.try_divide("covered_chars", "word_chars"))
    )
    rules = {
        "too_short": F.col("n_words") < thresholds.min_words,
        "repeated_phrases": F.col("n_repeat_words")
        > thresholds.max_phrase_share * F.col("n_words"),
        "covered_by_repeats": F.col("covered_share") > thresholds.max_covered_share,
        "long_repeat": F.col("longest_repeat") > thresholds.max_repeat_words,
    }
    flagged_df = metrics_df.drop("covered_chars").withColumn(
        "failed_rules", labels(rules)
    )
    return flagged_df.withColumn("kept", F.size("failed_rules") == 0)


def _compute_metrics(texts: pa.Array, min_repeat_words: int) -> pa.Array:
    """Compute metrics with one suffix array per chunk. Texts use disjoint word ids, so repeats never cross texts."""
    word_ids, word_chars, text_starts = _encode_words(texts)
    repeat_lengths = longest_repeat_lengths(word_ids)
    is_covered = covered_by_repeats(repeat_lengths, min_repeat_words)
    raw_texts = texts.to_pylist()
    metrics = {
        "n_words": np.diff(text_starts, append=len(word_ids)) - 1,
        "word_chars": np.add.reduceat(word_chars, text_starts),
        "n_symbols": [
            len(text) - len(text.translate(None, _SYMBOLS)) for text in raw_texts
        ],
        "n_dup_lines": [_count_duplicate_lines(text) for text in raw_texts],
        "n_repeat_words": np.add.reduceat(
            covered_by_repeats(repeat_lengths, _PHRASE_WORDS), text_starts
        ),
        "covered_chars": np.add.reduceat(word_chars * is_covered, text_starts),
        "longest_repeat": np.maximum.reduceat(repeat_lengths, text_starts),
        "repeats": _find_covered_ranges(is_covered, text_starts),
    }
    return pa.StructArray.from_arrays(list(metrics.values()), list(metrics))


def _encode_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return word ids, word lengths and each text's start offset. Every text ends with an empty sentinel word."""
    terminated = pc.binary_join_element_wise(texts.cast(pa.string()), " ", "")
    words = pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(terminated))
    encoded = words.flatten().dictionary_encode()
    word_ids = (
        words.value_parent_indices().to_numpy() * len(encoded.dictionary)
        + encoded.indices.to_numpy()
    )
    word_chars = pc.utf8_length(encoded.dictionary).take(encoded.indices).to_numpy()
    return (
        word_ids,
        word_chars.astype(np.int64),
        words.offsets.to_numpy()[:-1].astype(np.int64),
    )


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _find_covered_ranges(is_covered: np.ndarray, text_starts: np.ndarray) -> pa.Array:
    """Return the contiguous ranges of covered words in each text. The trailing sentinel is never covered."""
    starts, ends = np.flatnonzero(np.diff(is_covered, prepend=False)).reshape(-1, 2).T
    base_offsets = text_starts[np.searchsorted(text_starts, starts, "right") - 1]
    list_offsets = np.append(np.searchsorted(starts, text_starts), len(starts)).astype(
        np.int32
    )
    ranges = pa.StructArray.from_arrays(
        [starts - base_offsets, ends - base_offsets], ["start", "end"]
    )
    return pa.ListArray.from_arrays(list_offsets, ranges)
