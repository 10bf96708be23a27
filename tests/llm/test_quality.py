"""Test the additive model on known target functions, and the quality classifier on held-out labels."""

import math
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import create_docs_df, numbered, generate_text, write_corpus
from tests.support import AttrDict, assert_rows_equal, read_table, collect_rows
from watchmill.llm import quality, queries, texts
from watchmill.llm.additive_model import fit_additive_model
from watchmill.llm.quality import fit_quality_model, keep_good_documents, score_quality


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 3 == 1


def evaluate_accuracy(label_fn, **options) -> float:
    x_train, x_test = np.random.default_rng(1).random((2, 3000, 4))
    model = fit_additive_model(x_train, label_fn(x_train).astype(float), **options)
    return np.mean((model.probabilities(x_test) >= 0.5) == label_fn(x_test))


def test_main_effect_learns_an_interval():
    assert (
        evaluate_accuracy(lambda features: abs(features[:, 2] - 0.5) < 0.2, pairs=0)
        > 0.98
    )


def test_learning_xor_requires_a_pairwise_interaction():
    def xor_labels(features):
        return (features[:, 1] > 0.5) != (features[:, 3] > 0.5)

    assert evaluate_accuracy(xor_labels, pairs=0) < 0.6
    assert evaluate_accuracy(xor_labels, pairs=1) > 0.95


def test_additive_model_matches_reference_gradient_boosting():
    rng = np.random.default_rng(2)
    features = rng.integers(0, 8, (400, 3)).astype(float)
    labels = (
        rng.random(400)
        < 0.1 + 0.5 * (abs(features[:, 0] - 4) < 2) + 0.04 * features[:, 1]
    ).astype(float)

    def fit_tree(
        values: np.ndarray,
        residuals: np.ndarray,
        hessians: np.ndarray,
        node_mask: np.ndarray,
        depth: int,
    ) -> np.ndarray:
        def node_score(mask: np.ndarray) -> float:
            return residuals[mask].sum() ** 2 / (hessians[mask].sum() + 1)

        splits = [
            (node_mask & (values <= threshold), node_mask & (values > threshold))
            for threshold in range(8)
        ]
        best_split = max(splits, key=lambda split: sum(map(node_score, split)))
        if depth and sum(map(node_score, best_split)) - node_score(node_mask) > 4:
            return sum(
                fit_tree(values, residuals, hessians, child_mask, depth - 1)
                for child_mask in best_split
            )
        return node_mask * residuals[node_mask].sum() / (hessians[node_mask].sum() + 1)

    log_odds = np.full(400, math.log((labels.sum() + 1) / (401 - labels.sum())))
    for values in [*features.T] * 20:
        probs = 1 / (1 + np.exp(-log_odds))
        log_odds += 0.05 * fit_tree(
            values, labels - probs, probs * (1 - probs), np.ones(400, bool), 2
        )
    assert fit_additive_model(features, labels, pairs=0, cycles=20).log_odds(
        features
    ) == pytest.approx(log_odds)


def test_held_out_accuracy_without_label_leakage(spark, corpus_dir, corpus, tmp_path):
    scored = {
        row.doc_id: row
        for row in collect_rows(queries.quality_scores(spark, corpus_dir))
    }
    assert len(scored) == len(corpus)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        for row in scored.values()
    )
    assert all(row.held_out == is_held_out(row.doc_id) for row in scored.values())
    labels = read_table(corpus_dir, "labels")
    for true_class in (0, 1):
        held_out_ids = [
            label.doc_id
            for label in labels
            if is_held_out(label.doc_id) and label.quality == true_class
        ]
        assert (
            np.mean([scored[doc_id].predicted == true_class for doc_id in held_out_ids])
            > 0.9
        )

    flipped_labels = [
        AttrDict(label, quality=label.quality ^ is_held_out(label.doc_id))
        for label in labels
    ]
    docs_without_metadata = [
        AttrDict(doc, lang=None, source=None) for doc in reversed(corpus)
    ]
    assert_rows_equal(
        queries.quality_scores(
            spark, write_corpus(tmp_path, docs_without_metadata, flipped_labels)
        ),
        scored.values(),
    )


def test_feature_extraction_does_not_truncate_long_texts():
    (features,) = quality.extract_text_features(
        pa.array([b"word " * 600_000 + b"#### " * 200_000])
    )
    assert dict(zip(quality.FEATURES, features))["symbol_share"] == pytest.approx(0.2)


def test_features_capture_long_range_repetition():
    passage = b"".join(b"a%d b%d c%d\n" % (n, n, n) for n in range(60_000))
    assert len(passage) > 1 << 20
    features = dict(
        zip(quality.FEATURES, quality.extract_text_features(pa.array([passage * 5]))[0])
    )
    assert features["distinct_line_share"] == 0.2
    assert features["distinct_trigram_share"] == 180_000 / 899_998
    assert features["top_word_share"] == 4 / 900_000
    assert features["log_words"] == math.log(900_000)
    assert features["vocabulary_growth"] == math.log(180_001) / math.log(900_001)


def test_features_are_independent_of_segment_boundaries(monkeypatch):
    examples = pa.array(
        [
            b"",
            b" \n",
            b"one",
            b"one two",
            b"a b c\n \n      a b c\na b c",
            generate_text(1, 500).encode(),
        ]
    )
    expected = quality.extract_text_features(examples)
    monkeypatch.setattr(texts, "_SEGMENT", re.compile(rb"(?s).{1,3}\S*"))
    assert np.array_equal(quality.extract_text_features(examples), expected)


def test_training_sample_is_limited_to_max_rows(spark, monkeypatch):
    monkeypatch.setattr(
        quality, "fit_additive_model", lambda features, labels: features.shape
    )
    docs_df = create_docs_df(
        spark, [dict(doc_id=n % 40, text=generate_text(n, 9)) for n in range(120)]
    )
    labels_df = spark.range(60).selectExpr("id AS doc_id", "1 AS quality")
    assert fit_quality_model(docs_df, labels_df, max_rows=25) == (
        25,
        len(quality.FEATURES),
    )


def test_unmatched_labels_do_not_count_toward_max_rows(spark, monkeypatch):
    monkeypatch.setattr(
        quality, "fit_additive_model", lambda features, labels: len(features)
    )
    docs_df = create_docs_df(spark, numbered([generate_text(n, 9) for n in range(40)]))
    assert (
        fit_quality_model(
            docs_df,
            spark.range(100_000).selectExpr("id AS doc_id", "1 AS quality"),
            max_rows=50,
        )
        == 40
    )


def test_all_documents_score_one_half_and_are_kept_without_usable_labels(spark):
    docs_df = create_docs_df(spark, numbered([None, "", "text"]))
    labels_df = spark.createDataFrame(
        [(0, None), (None, 0), (404, 0)], "doc_id bigint, quality int"
    )
    model = fit_quality_model(docs_df, labels_df)
    assert_rows_equal(score_quality(docs_df, model), [(0, 0.5), (1, 0.5), (2, 0.5)])
    assert_rows_equal(keep_good_documents(docs_df, model), collect_rows(docs_df))
