"""Tests that the many buckets generated per requested name are not broadcast. All names are synthetic."""

import random

import pytest

from tests.metering import capture_metrics
from tests.support import assert_rows_equal, collect_rows, write_tables
from watchmill.operators.joins import salted_join
from watchmill.plans import screening

REQUESTS, SUBJECTS = 50, 400


@pytest.fixture(scope="module")
def misspelt_requests(tmp_path_factory) -> str:
    """Write sanctioned entities and search requests for the first ``REQUESTS`` names, each missing its first letter."""
    rng = random.Random(1)
    names = [
        "".join(rng.choice("bdkmnrst") + rng.choice("aiu") for _ in range(9))
        for _ in range(SUBJECTS)
    ]
    subject_keys = [
        dict(subject_type="ENTITY", subject_id=key) for key in range(SUBJECTS)
    ]
    return write_tables(
        tmp_path_factory.mktemp("misspelt"),
        entities=[dict(entity_id=key) for key in range(SUBJECTS)],
        subject_names=[
            dict(subject_keys[key], name_id=key, entity_name=name)
            for key, name in enumerate(names)
        ],
        subject_facts=[
            dict(subject_keys[key], fact_id=key, fact_kind="sanction", sanction_fact={})
            for key in range(SUBJECTS)
        ],
        search_requests=[
            dict(request_id=key, subject_type="ENTITY", name_text=name[1:])
            for key, name in enumerate(names[:REQUESTS])
        ],
    )


def assert_matched_with_small_broadcasts(spark, job, data_dir: str) -> None:
    with capture_metrics(spark) as metrics:
        matches = collect_rows(job(spark, data_dir))
    assert sorted((row.request_id, row.subject_id) for row in matches) == [
        (key, key) for key in range(REQUESTS)
    ]
    assert metrics.most_rows_broadcast <= 2 * SUBJECTS


def test_phonetic_matching_does_not_broadcast_buckets(spark, misspelt_requests):
    assert_matched_with_small_broadcasts(
        spark, screening.match_names_across_scripts, misspelt_requests
    )


def test_fuzzy_screening_does_not_broadcast_buckets(spark, misspelt_requests):
    assert_matched_with_small_broadcasts(
        spark, screening.screen_names_fuzzy, misspelt_requests
    )


def test_fuzzy_screening_does_not_broadcast_requests_subjects_or_matches(
    spark, misspelt_requests
):
    with capture_metrics(spark) as metrics:
        matches_df = screening.screen_names_fuzzy(spark, misspelt_requests)
        assert_rows_equal(matches_df, [(key, key, 1, 1) for key in range(REQUESTS)])
    assert metrics.most_rows_broadcast == 0


def test_salted_join_does_not_broadcast_replicated_rows_of_hot_bucket(spark):
    probes_df = spark.range(80).selectExpr("id div 80 AS bucket", "id AS probe")
    entries_df = spark.range(5).selectExpr("id div 80 AS bucket", "id AS entry")
    with capture_metrics(spark) as metrics:
        assert (
            len(
                collect_rows(
                    salted_join(probes_df, entries_df, ["bucket"], rows_per_salt=10)
                )
            )
            == 400
        )
    assert metrics.most_rows_broadcast <= 5
