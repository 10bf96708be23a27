"""Test model quality on the holdout set and check that holdout labels never leak into training."""

from itertools import product

import pytest

from tests.feed_model import get_feed_model
from tests.support import (
    AttrDict,
    assert_rows_equal,
    read_table,
    collect_rows,
    write_tables,
)
from watchmill.plans import learning


def accuracy(predictions: list[AttrDict], true_labels: dict) -> float:
    outcomes = [
        true_labels[key] == predicted
        for key, is_held_out, predicted in map(dict.values, predictions)
        if is_held_out
    ]
    return sum(outcomes) / len(outcomes)


def test_occupations_are_learned_from_titles(spark, samples):
    data_dir = str(samples / "sf0.01")
    true_labels = {
        role.fact_id: role.occupation_code
        for role in get_feed_model(data_dir).facts("role")
    }
    assert (
        accuracy(
            collect_rows(learning.learn_occupation_codes(spark, data_dir)), true_labels
        )
        >= 0.85
    )


def test_entity_types_are_learned_from_names(spark, samples):
    data_dir = str(samples / "sf0.1")
    true_labels = {
        entity.entity_id: entity.entity_type
        for entity in read_table(data_dir, "entities")
    }
    assert (
        accuracy(
            collect_rows(learning.learn_entity_types(spark, data_dir)), true_labels
        )
        >= 0.75
    )


def test_match_scores_meet_auc_threshold_and_ignore_holdout_labels(
    spark, samples, tmp_path
):
    model = get_feed_model(str(samples / "sf0.01"))
    requests = model.table("search_requests")
    true_labels = {request.request_id: request.is_match for request in requests}
    rows = collect_rows(learning.learn_match_scores(spark, str(samples / "sf0.01")))
    positive_scores, negative_scores = (
        [row.match_score for row in rows if true_labels[row.request_id] is label]
        for label in (True, False)
    )
    assert (
        sum(pos > neg for pos, neg in product(positive_scores, negative_scores))
        / len(positive_scores)
        / len(negative_scores)
        >= 0.88
    )

    flipped_requests = [
        AttrDict(row, is_match=not row.is_match) if row.request_id % 5 == 0 else row
        for row in requests
    ]
    subject_tables = {
        name: model.table(name) for name in ("subject_names", "subject_facts")
    }
    assert_rows_equal(
        learning.learn_match_scores(
            spark,
            write_tables(tmp_path, search_requests=flipped_requests, **subject_tables),
        ),
        rows,
    )


def test_scores_all_unlabelled_and_holdout_requests(spark, odd_dir):
    requests = [
        row
        for row in get_feed_model(odd_dir).table("search_requests")
        if row.candidate_id is not None
    ]
    rows = collect_rows(learning.learn_match_scores(spark, odd_dir))
    non_training_ids = {
        row.request_id
        for row in requests
        if row.is_match is None or row.request_id % 5 == 0
    }
    assert sorted(row.request_id for row in rows) == sorted(non_training_ids)
    assert all(0 <= row.match_score <= 1 for row in rows)


@pytest.mark.parametrize("held_out_type", ["BANK", "UNSEEN"])
def test_entity_type_model_uses_only_training_names(spark, tmp_path, held_out_type):
    training_examples = [("BANK", "North Savings")] * 6 + [
        ("COMPANY", "South Mining")
    ] * 7
    entities = {5 * n + 1: entity for n, entity in enumerate(training_examples)}
    entities |= {
        5: (held_out_type, "  east  SAVINGS"),
        2: ("ORGANIZATION", "Savings"),
        3: (None, None),
        4: (None, "Other"),
    }
    data_dir = write_tables(
        tmp_path,
        entities=[
            dict(entity_id=key, entity_type=label)
            for key, (label, _) in entities.items()
        ],
        subject_names=[
            dict(name_id=key, subject_id=key, subject_type="ENTITY", entity_name=name)
            for key, (_, name) in entities.items()
        ],
    )
    expected = [
        (5, True, "BANK"),
        (2, False, "BANK"),
        (3, False, "COMPANY"),
        (4, False, "COMPANY"),
    ]
    assert_rows_equal(learning.learn_entity_types(spark, data_dir), expected)


@pytest.mark.parametrize("held_out_code", [1, 3])
def test_occupation_model_uses_only_training_titles(spark, tmp_path, held_out_code):
    roles = {
        5 * n + 1: role
        for n, role in enumerate([(1, "Mayor of Alby")] * 6 + [(2, "High Judge")] * 7)
    }
    roles |= {
        5: (held_out_code, " deputy  MAYOR"),
        2: (99, "Deputy Mayor"),
        3: (None, "?"),
        4: (1, " "),
        7: (1, None),
    }
    data_dir = write_tables(
        tmp_path,
        code_lists=[dict(list_name="occupation", code=code) for code in "123"],
        subject_facts=[
            dict(
                fact_id=key,
                fact_kind="role",
                subject_type="PERSON",
                role_fact=dict(occupation_code=code, title=title),
            )
            for key, (code, title) in roles.items()
        ],
    )
    assert_rows_equal(
        learning.learn_occupation_codes(spark, data_dir),
        [(5, True, 1), (2, False, 1), (3, False, 2)],
    )


def test_predictions_are_null_without_training_rows(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, entities=[dict(entity_id=5, entity_type="BANK"), dict(entity_id=6)]
    )
    assert_rows_equal(
        learning.learn_entity_types(spark, data_dir),
        [(5, True, None), (6, False, None)],
    )
