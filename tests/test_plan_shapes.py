"""Tests for the physical plan properties that the jobs need in order to scale."""

import re

import pytest

from watchmill import open_tables
from watchmill.feed.rules import MISSING_VALUE, TOO_LONG
from watchmill.feed.subjects import ALL_COLUMNS, parse_with_codes
from watchmill.plans import jobs

# Jobs that build a single lazy plan, so explain() covers all of their work.
SINGLE_PLAN_JOBS = """
    approx_record_sizes approx_source_reach audit_column_rules audit_foreign_keys audit_unique_keys country_exposure
    decode_type_codes description_hierarchy description_rollup element_census entity_profiles flatten_descriptions
    flatten_places frequent_name_words office_holders profile_gaps sanction_periods sanctioned_associates
    sanctions_in_force sanctions_monthly search_person_names search_reference_lists shared_addresses
    vessel_owner_exposure
""".split()


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("job", SINGLE_PLAN_JOBS)
def test_plan_has_no_broadcast_cartesian_single_partition_or_python_udf(
    spark, odd_dir, settings, plan_of, job
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert not re.findall(
        "Broadcast|Cartesian|SinglePartition|EvalPython",
        plan_of(jobs()[job](spark, odd_dir)),
    )


def test_filters_are_pushed_down_and_pagination_avoids_full_sort(
    spark, odd_dir, plan_of
):
    plan = plan_of(jobs()["find_persons"](spark, odd_dir))
    assert "EqualTo(gender,Female)" in plan
    assert "TakeOrderedAndProject" in plan


def test_reading_one_fact_kind_prunes_other_fact_columns(spark, odd_dir, plan_of):
    plan = plan_of(jobs()["normalize_partial_dates"](spark, odd_dir))
    assert "EqualTo(fact_kind,date)" in plan
    assert set(re.findall(r"\w+_fact(?=:struct)", plan)) == {"date_fact"}


def test_record_validation_parses_xml_once_without_shuffle(spark, odd_dir, plan_of):
    records_df = open_tables(spark, odd_dir)["feed_records"]
    plan = plan_of(
        parse_with_codes(records_df, ALL_COLUMNS, [MISSING_VALUE, TOO_LONG]).filter(
            "is_sound"
        )
    )
    assert "Exchange" not in plan
    assert len(re.findall(r"from_xml\(StructField\(@id", plan)) == 1


@pytest.mark.parametrize(
    ("job", "scans"), [("audit_foreign_keys", 3), ("code_list_usage", 1)]
)
def test_audits_limit_fact_table_scans(spark, odd_dir, settings, plan_of, job, scans):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    assert plan_of(jobs()[job](spark, odd_dir)).count("subject_facts.parquet") == scans
