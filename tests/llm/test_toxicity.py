"""Test the toxicity classifier on held-out labels, and its factorization machine against a pairwise reference.

The insults and group names are fictional.
"""

import itertools
import random
import zlib
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import EDGE_CASE_TEXTS, create_docs_df, numbered, generate_text
from tests.support import assert_rows_equal, read_table, collect_rows
from watchmill.llm.factorization import (
    FactorizationMachine,
    TrainingConfig,
    loss_gradient,
)
from watchmill.llm.queries import toxicity_scores
from watchmill.llm.toxicity import (
    drop_toxic_documents,
    fit_toxicity_model,
    score_toxicity,
)

INSULTS = ["grubnik", "snarfle", "Дурбяка"]
GROUPS = ["quellians", "zorbites", "wexfolk"]


def generate_labeled_comments(seeds: range) -> list[tuple[str, int]]:
    """Generate comments with one insult and one group each, labeled toxic only if the insult targets that group."""
    examples = []
    for seed in seeds:
        rng = random.Random(seed)
        insult, group = rng.randrange(3), rng.randrange(3)
        examples.append(
            (
                f"{GROUPS[group]} {generate_text(-seed - 5000, 12)} “{INSULTS[insult]}”",
                int(insult == group),
            )
        )
    return examples


def fit(spark, examples: list[tuple[str, int]], **options):
    labels_df = spark.createDataFrame(
        [(n, label) for n, (_, label) in enumerate(examples)],
        "doc_id bigint, toxic int",
    )
    orphan_labels_df = spark.range(10**6, 10**6 + 50_000).selectExpr(
        "id AS doc_id", "int(id % 2) AS toxic"
    )
    docs_df = create_docs_df(spark, numbered([text for text, _ in examples]))
    return fit_toxicity_model(docs_df, labels_df.union(orphan_labels_df), **options)


def predict_scores(model, texts) -> np.ndarray:
    return model.probabilities(pa.array([text.encode() for text in texts])).to_numpy()


def evaluate_accuracy(model, examples: list[tuple[str, int]]) -> float:
    texts, labels = zip(*examples)
    return np.mean((predict_scores(model, texts) >= 0.5) == labels)


@pytest.fixture(scope="module")
def model(spark):
    return fit(spark, generate_labeled_comments(range(900)), max_rows=2000)


@pytest.fixture
def machine():
    rng = np.random.default_rng(1)
    return FactorizationMachine(0.3, rng.normal(size=6), rng.normal(size=(6, 3)) / 2)


ALL_FEATURE_VECTORS = np.array(list(itertools.product([0.0, 1.0], repeat=6)))


def reference_probabilities(machine: FactorizationMachine) -> np.ndarray:
    log_odds = [
        machine.bias
        + machine.weights[active_features].sum()
        + sum(
            machine.factors[i] @ machine.factors[j]
            for i, j in itertools.combinations(active_features, 2)
        )
        for active_features in map(np.flatnonzero, ALL_FEATURE_VECTORS)
    ]
    return 1 / (1 + np.exp(-np.array(log_odds)))


def test_probabilities_match_pairwise_reference(machine):
    assert machine.probabilities(
        *np.nonzero(ALL_FEATURE_VECTORS), len(ALL_FEATURE_VECTORS)
    ) == pytest.approx(reference_probabilities(machine))


def test_gradient_matches_finite_differences(machine):
    labels = np.arange(len(ALL_FEATURE_VECTORS)) % 3 == 0
    step = 1e-6

    def log_loss(candidate: FactorizationMachine) -> float:
        probabilities = reference_probabilities(candidate)
        return -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()

    for name, gradient in zip(
        ("bias", "weights", "factors"),
        loss_gradient(machine, ALL_FEATURE_VECTORS, labels),
    ):
        direction = np.random.default_rng(2).normal(size=np.shape(gradient))
        perturbed = replace(
            machine, **{name: getattr(machine, name) + step * direction}
        )
        assert (log_loss(perturbed) - log_loss(machine)) / step == pytest.approx(
            np.sum(gradient * direction), abs=1e-4
        )


def test_learns_feature_interactions_that_linear_model_misses(spark, model):
    linear_model = fit(
        spark, generate_labeled_comments(range(900)), training=TrainingConfig(rank=0)
    )
    held_out = generate_labeled_comments(range(900, 1400))
    assert evaluate_accuracy(model, held_out) > 0.98
    assert evaluate_accuracy(linear_model, held_out) < 0.8


def test_detects_toxicity_at_end_of_long_text_case_insensitively(spark, model):
    filler = "neutral " * 400_000
    texts = [f"{filler} WEXFOLK дУРБЯКА", f"{filler} wexfolk grubnik", *EDGE_CASE_TEXTS]
    docs_df = create_docs_df(spark, numbered(texts))
    scores = {
        row.doc_id: row.score for row in collect_rows(score_toxicity(docs_df, model))
    }
    assert scores[0] > 0.5 > scores[1] and scores[2] == scores[3]
    assert_rows_equal(
        drop_toxic_documents(docs_df, model),
        [doc for doc in numbered(texts) if scores[doc["doc_id"]] < 0.5],
    )


def test_balanced_sampling_preserves_class_prior(spark):
    uninformative = [("the same words", int(n % 10 == 0)) for n in range(1000)]
    assert predict_scores(
        fit(spark, uninformative, max_rows=100), ["the same words"]
    ) == pytest.approx([0.1], abs=0.02)


def test_scores_default_to_one_half_without_labels(spark):
    assert predict_scores(fit(spark, []), ["", "grubnik quellians"]).tolist() == [
        0.5,
        0.5,
    ]


def test_predictions_on_held_out_sample_labels(spark, samples):
    sample_dir = str(samples / "sf0.1")
    rows_by_id = {
        row.doc_id: row for row in collect_rows(toxicity_scores(spark, sample_dir))
    }
    assert rows_by_id.keys() == {
        doc.doc_id for doc in read_table(sample_dir, "documents")
    }
    for doc_id, row in rows_by_id.items():
        assert row.held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
    held_out = [
        label
        for label in read_table(sample_dir, "labels")
        if rows_by_id[label.doc_id].held_out
    ]
    predictions_by_class = [
        [
            rows_by_id[label.doc_id].predicted
            for label in held_out
            if label.toxic == true_class
        ]
        for true_class in (0, 1)
    ]
    assert (
        np.mean(predictions_by_class[0]) < 0.01
        and np.mean(predictions_by_class[1]) > 0.8
    )
