"""Test PII detection against Python regular expressions, and the label model against simulated labeling functions.

All names, addresses and numbers are synthetic test data.
"""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import create_docs_df, numbered, write_corpus
from tests.support import assert_rows_equal, collect_rows
from watchmill.llm import queries
from watchmill.llm.personal_data import (
    find_personal_data,
    fit_span_classifier,
    fit_and_find_personal_data,
)
from watchmill.llm.weak_supervision import fit_label_model


def is_card_number(value: str) -> bool:
    digits = [int(digit) for digit in reversed(re.sub("[ -]", "", value))]
    return (
        13 <= len(digits) <= 19
        and (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10
        == 0
    )


RULE_BASED_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card_number),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= sum(map(str.isdigit, value)) <= 15,
    ),
}


def test_rule_based_spans_match_reference_on_corpus_and_fuzzed_texts(
    spark, corpus, tmp_path
):
    rng = random.Random(1)
    fragments = [
        *"@..  -+(_𠀋\n",
        "a@b.c",
        "0255.",
        "256",
        "1.2",
        "+49 ",
        "5550",
        "4111 1111 1111 1111",
        "x",
    ]
    fuzzed_texts = ["".join(rng.choices(fragments, k=60)) for _ in range(400)]
    long_texts = ["1 " * 100_000, "a@b" + ".c" * 50_000, "é 10.0.0.1, " * 700]
    docs = numbered([*[doc.text for doc in corpus], *fuzzed_texts, *long_texts])
    findings = collect_rows(
        queries.personal_data_findings(spark, write_corpus(tmp_path, docs)).orderBy(
            "doc_id"
        )
    )
    for doc, row in zip(docs, findings, strict=True):
        spans = []
        for kind, (pattern, is_valid) in RULE_BASED_DETECTORS.items():
            kind_spans = [
                match.span()
                for match in re.finditer(pattern, doc["text"] or "")
                if is_valid(match[0])
            ]
            spans += [f"{kind}:{start}:{end}" for start, end in kind_spans]
            assert row[f"n_{kind}"] == len(kind_spans), doc
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert [span for span in row.spans.split(",") if span in spans] == spans
        assert row.spans == ",".join(spans) or row.doc_id >= len(corpus)


def test_classifier_redacts_context_dependent_pii(spark):
    redactions = {
        "Dear Maria Garcia, welcome": "Dear <name>, welcome",
        "My name is Zorba Quillon.": "My name is <name>.",
        "Call (415) 555-0132 today": "Call <phone> today",
        "SSN: 219-09-9999": "SSN: <ssn>",
        "born on 1984-02-29": "born on <birthdate>",
        "IBAN DE89 3704 0044 0532 0130 00": "IBAN <iban>",
        "write to jo [at] gmail [dot] com": "write to <email>",
        "lives at 12 Orchard Lane": "lives at <address>",
        "from 10.0.0.7 or +1 (415) 555-0132": "from <ip> or <phone>",
    }
    non_pii_texts = [
        "released 2021-03-04",
        "the Martin Museum",
        "order 219-00-9999",
        "Green Tea",
        "4111 1111 1111 1112",
    ]
    non_pii_texts.append(None)
    docs_df = create_docs_df(spark, numbered([*redactions, *non_pii_texts]))
    findings_df = find_personal_data(docs_df, fit_span_classifier(docs_df))
    assert_rows_equal(
        findings_df.select("doc_id", "redacted"),
        enumerate([*redactions.values(), *non_pii_texts]),
    )


def generate_texts_with_names(
    seed: int, syllables: str
) -> tuple[list[str], set[tuple]]:
    """Return texts containing out-of-gazetteer names or other capitalised phrases, and the spans of the names."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    words = "golden brown valued customer green tea annual report white paper open house late summer".split()
    name_templates = [
        "Dear {}, welcome",
        "Contact {} today",
        "so {} said no",
        "we met {} there",
        "ask Dr. {} first",
    ]
    phrase_templates = ["Dear {}, welcome", "read the {} first", "our {} is here"]
    shared_templates = ["then {} came up", "- {} -", "a note about {}"]

    def generate_name() -> str:
        return (
            rng.choice([""] * 8 + ["O'", "Mc"])
            + "".join(rng.choices(syllable_list, k=3)).title()
        )

    texts, spans = [], set()
    for doc_id in range(600):
        is_name = doc_id % 2 == 0
        value = (
            f"{generate_name()} {generate_name()}"
            if is_name
            else " ".join(rng.sample(words, 2)).title()
        )
        template = rng.choice(
            (name_templates if is_name else phrase_templates) + shared_templates
        )
        value = value.split()[1] if "Dr." in template else value
        texts.append(" ".join([template.format(value), *rng.choices(words, k=6)]))
        if is_name:
            spans.add((doc_id, template.index("{"), template.index("{") + len(value)))
    return texts, spans


def test_detecting_out_of_gazetteer_names_requires_training(spark):
    (train_texts, _), (test_texts, true_spans) = generate_texts_with_names(
        1, "ta ri mo sen vul"
    ), generate_texts_with_names(2, "ka dor pli an zu")

    def precision_and_recall(training_corpus: list[str]) -> tuple[float, float]:
        model = fit_span_classifier(create_docs_df(spark, numbered(training_corpus)))
        spans_df = find_personal_data(
            create_docs_df(spark, numbered(test_texts)), model
        ).select("doc_id", F.inline("spans"))
        predicted = {(span.doc_id, span.start, span.end) for span in spans_df.collect()}
        return len(predicted & true_spans) / len(predicted), len(
            predicted & true_spans
        ) / len(true_spans)

    trained_scores = precision_and_recall(train_texts)
    untrained_scores = precision_and_recall([])
    assert min(trained_scores) >= 0.95 and max(untrained_scores) < 0.8


def test_fit_and_find_matches_separate_steps_and_persists_no_text(spark):
    docs_df = create_docs_df(
        spark,
        numbered(
            [
                *generate_texts_with_names(1, "ta ri mo sen vul")[0],
                "write to jo@example.org",
                None,
            ]
        ),
    )
    actual_df = fit_and_find_personal_data(docs_df)
    expected_df = find_personal_data(docs_df, fit_span_classifier(docs_df)).select(
        "doc_id", F.inline_outer("spans")
    )
    assert_rows_equal(
        actual_df.select("doc_id", F.inline_outer("spans")), collect_rows(expected_df)
    )
    persisted = str(spark.read.parquet(*actual_df.inputFiles()).collect())
    assert "email" in persisted and not re.search("example|write to|welcome", persisted)


def test_label_model_matches_reference_em_fixed_point():
    rng = np.random.default_rng(2)
    true_labels = rng.choice([-1, 1], (300, 1))
    votes = true_labels * rng.choice([1, 1, 1, 1, -1, 0, 0], (300, 4))
    features = (rng.random((300, 2)) < 0.5 + 0.3 * true_labels * [1, -1]).astype(float)
    patterns, counts = np.unique(
        np.hstack([votes, features]), axis=0, return_counts=True
    )
    model = fit_label_model(patterns[:, :4], patterns[:, 4:], counts)

    reliabilities, weights = [0.85] * 4, np.zeros(2)
    for _ in range(150):
        correct_votes = [17.0] * 4
        total_votes = [20] * 4
        gradient = -0.25 * (features.sum(axis=0) + 16) * weights
        for row_votes, row_features in zip(votes.tolist(), features):
            prior = 1 / (1 + np.exp(-row_features @ weights))
            joint_probs = {1: prior, -1: 1 - prior}
            cast_votes = [
                (labeler, vote) for labeler, vote in enumerate(row_votes) if vote
            ]
            for labeler, vote in cast_votes:
                joint_probs[vote] *= reliabilities[labeler]
                joint_probs[-vote] *= 1 - reliabilities[labeler]
            for labeler, vote in cast_votes:
                correct_votes[labeler] += joint_probs[vote] / sum(joint_probs.values())
                total_votes[labeler] += 1
            gradient += (
                joint_probs[1] / sum(joint_probs.values()) - prior
            ) * row_features
        reliabilities = np.divide(correct_votes, total_votes).tolist()
        weights = weights + gradient / 150
    assert [*model.reliabilities, *model.trait_weights] == pytest.approx(
        [*reliabilities, *weights], abs=1e-4
    )


def test_label_model_learns_reliabilities_and_classifier_without_labels():
    rng = np.random.default_rng(1)
    reliabilities = np.array([0.95, 0.85, 0.7, 0.6, 0.55])
    true_labels = rng.choice([-1, 1], (20_000, 1))
    votes = (
        true_labels
        * np.where(rng.random((20_000, 5)) < reliabilities, 1, -1)
        * (rng.random((20_000, 5)) < 0.6)
    )
    features = (rng.random((20_000, 2)) < 0.5 + 0.35 * true_labels * [1, -1]).astype(
        float
    )
    patterns, counts = np.unique(
        np.hstack([votes, features]), axis=0, return_counts=True
    )
    model = fit_label_model(patterns[:, :5], patterns[:, 5:], counts)

    assert model.reliabilities == pytest.approx(reliabilities, abs=0.05)
    is_correct = (model.probabilities(votes, features) > 0.5) == (true_labels[:, 0] > 0)
    assert (
        is_correct.mean()
        > np.mean((votes.sum(axis=1) > 0) == (true_labels[:, 0] > 0)) + 0.05
    )
    assert is_correct[~votes.any(axis=1)].mean() > 0.75
