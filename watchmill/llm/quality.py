"""Document quality classifier: an additive model over language-agnostic text features."""

import io
import math
import string
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchmill.llm.additive_model import AdditiveModel, fit_additive_model
from watchmill.llm.corpus import get_usable_labels
from watchmill.llm.texts import map_texts, split_into_segments

_BYTE_CLASSES = {
    "lower_case_share": string.ascii_lowercase.encode(),
    "upper_case_share": string.ascii_uppercase.encode(),
    "digit_share": string.digits.encode(),
    "stop_share": b".,;:",
    "exclamation_share": b"!?",
    "symbol_share": b"#*$%&|<>=@^~_+/\\{}[]",
    "punctuation_share": string.punctuation.encode(),
    "line_end_share": b"\n",
    "non_ascii_share": bytes(range(0x80, 0x100)),
}
_BYTE_CLASS_MATRIX = np.array(
    [[byte in members for members in _BYTE_CLASSES.values()] for byte in range(256)],
    float,
)
_SHORT_WORD_BYTES = 3
_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)

FEATURES = (
    *_BYTE_CLASSES,
    "log_words",
    "mean_word_bytes",
    "short_word_share",
    "plain_word_share",
    "vocabulary_growth",
    "top_word_share",
    "distinct_trigram_share",
    "distinct_line_share",
    "compressed_share",
)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_rows: int = 50_000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> AdditiveModel:
    """Fit a binary quality classifier on at most ``max_rows`` labels, sampled by a hash of the document id.

    ``FEATURES`` are computed on the executors, and the model is fitted on the collected, bounded feature
    matrix. Null labels and labels with no matching document are excluded, and duplicate rows count once.
    With no labels (e.g. an empty table), the model scores every text 0.5.
    """
    sort_keys = [F.xxhash64("doc_id"), "doc_id", "label"]
    sampled_labels = F.broadcast(
        get_usable_labels(labels, label_col, docs, id_col)
        .orderBy(*sort_keys)
        .limit(max_rows)
    )

    examples = docs.select(
        F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")
    ).join(sampled_labels, "doc_id")
    features = map_texts(
        "text",
        lambda texts: pa.array(extract_text_features(texts).tolist()),
        "array<double>",
    )
    # Several texts may share an id, so reapply the row limit after the join.
    examples = examples.select("doc_id", "label", features.alias("features")).distinct()
    table = examples.orderBy(*sort_keys, "features").limit(max_rows).toArrow()
    feature_matrix = (
        table["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    return fit_additive_model(feature_matrix, table["label"].to_numpy())


def quality_score(text: Column | str, model: AdditiveModel) -> Column:
    """Return the predicted probability of label 1 for the full text. Null is scored as an empty string."""
    return map_texts(
        text,
        lambda texts: pa.array(model.probabilities(extract_text_features(texts))),
        "double",
    )


def score_quality(
    docs: DataFrame,
    model: AdditiveModel,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id`` and ``score`` for every input row, including duplicates and rows with null ids."""
    return docs.select(
        F.col(id_col).alias("doc_id"), quality_score(text_col, model).alias("score")
    )


def keep_good_documents(
    docs: DataFrame,
    model: AdditiveModel,
    threshold: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Filter to rows whose ``quality_score`` is at least ``threshold``. Each row is scored on its own text only."""
    return docs.filter(quality_score(text_col, model) >= threshold)


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return a matrix with one row of ``FEATURES`` per text, computed over the full text.

    To save memory, each text is tokenized one segment at a time (see ``split_into_segments``), and words,
    trigrams and lines are compared by their 64-bit hashes.
    """
    compressor = zstandard.ZstdCompressor(level=1)
    return np.array(
        [_compute_features(text, compressor) for text in texts.to_pylist()]
    ).reshape(-1, len(FEATURES))


def _compute_features(text: bytes, compressor: zstandard.ZstdCompressor) -> list[float]:
    if not text or text.isspace():
        return [0.0] * len(FEATURES)
    byte_counts, alpha_word_count, short_word_count, word_hashes = _compute_text_stats(
        text
    )
    vocab_size, top_count = _distinct_and_top_count(word_hashes)
    trigram_hashes = (
        word_hashes[:-2] * _HASH_BASE + word_hashes[1:-1]
    ) * _HASH_BASE + word_hashes[2:]
    line_hashes = _hash_parts(
        line.removesuffix(b"\n") for line in io.BytesIO(text) if not line.isspace()
    )
    return [
        *byte_counts @ _BYTE_CLASS_MATRIX / len(text),
        math.log(len(word_hashes)),
        len(text) / len(word_hashes),
        short_word_count / len(word_hashes),
        alpha_word_count / len(word_hashes),
        math.log(vocab_size + 1) / math.log(len(word_hashes) + 1),
        (top_count - 1) / len(word_hashes),
        _distinct_ratio(trigram_hashes),
        _distinct_ratio(line_hashes),
        len(compressor.compress(text)) / len(text),
    ]


def _compute_text_stats(text: bytes) -> tuple[np.ndarray, int, int, np.ndarray]:
    """Return the byte histogram, alphabetic word count, short alphabetic word count and hashes of all words."""
    byte_counts = np.zeros(256, np.int64)
    alpha_word_count = 0
    short_word_count = 0
    hashes = []
    for segment in split_into_segments(text):
        words = segment.split()
        lengths = np.fromiter(map(len, filter(bytes.isalpha, words)), np.int64)
        byte_counts += np.bincount(np.frombuffer(segment, np.uint8), minlength=256)
        alpha_word_count += len(lengths)
        short_word_count += np.count_nonzero(lengths <= _SHORT_WORD_BYTES)
        hashes.append(_hash_parts(words))
    return byte_counts, alpha_word_count, short_word_count, np.concatenate(hashes)


def _hash_parts(parts: Iterable[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, parts), np.uint64)


def _distinct_and_top_count(hashes: np.ndarray) -> tuple[int, int]:
    counts = np.unique_counts(hashes).counts
    return len(counts), counts.max()


def _distinct_ratio(hashes: np.ndarray) -> float:
    sorted_hashes = np.sort(hashes)
    return (np.count_nonzero(sorted_hashes[1:] != sorted_hashes[:-1]) + 1) / max(
        len(sorted_hashes), 1
    )
