"""Tests for jobs on stored facts whose date rules or nested output are easier to express in Python than in SQL."""

from collections import defaultdict
from datetime import date

import pytest

from tests.feed_model import (
    MONTH_NAMES,
    get_feed_model,
    date_from_parts,
    lenient_date,
    strip,
    subject_key,
)
from tests.store_model import covers_report_date, listed
from tests.support import AttrDict, assert_rows_equal, collect_rows, write_tables
from watchmill import open_tables
from watchmill.plans import audits, citations, profiles, sanctions

PROFILE_KINDS = "description role date birth_place sanction address document vessel image source".split()


def test_normalize_partial_dates(spark, data_dir):
    month_numbers = {
        spelling: n
        for n, name in enumerate(MONTH_NAMES, 1)
        for spelling in (name, name[:3], str(n))
    }
    expected = []
    for fact in get_feed_model(data_dir).facts("date"):
        month_text = (strip(fact.date_month) or "").lower()
        month = month_numbers.get(
            month_text.lstrip("0") if month_text.isdigit() else month_text
        )
        month_name = month and MONTH_NAMES[month - 1].title()
        parsed_date = lenient_date(fact.date_day, month, fact.date_year)
        date_parts = (
            (
                parsed_date.isoformat(),
                parsed_date.year,
                parsed_date.month,
                parsed_date.day,
            )
            if parsed_date
            else [None] * 4
        )
        expected.append(
            (
                fact.fact_id,
                month,
                month_name,
                month_name and month_name[:3],
                *date_parts,
            )
        )
    assert_rows_equal(audits.normalize_partial_dates(spark, data_dir), expected)


def test_office_holders(spark, data_dir):
    def resolve_date_bound(day, month, year, default_month_day):
        is_year_only = strip(month) is None and 100 <= (year or 0) <= 9999
        return (
            date(year, *default_month_day)
            if is_year_only
            else date_from_parts(day, strip(month), year)
        )

    model, expected = get_feed_model(data_dir), []
    for role in model.facts("role"):
        start = resolve_date_bound(
            role.start_day, role.start_month, role.start_year, (1, 1)
        )
        end = resolve_date_bound(role.end_day, role.end_month, role.end_year, (12, 31))
        person = role.subject_type == "PERSON" and model.stored.get(subject_key(role))
        if person and not person.deceased and covers_report_date(start, end):
            occupation = model.entry_name("occupation", role.occupation_code)
            is_sanctioned = subject_key(role) in listed(data_dir)
            expected.append(
                (
                    role.fact_id,
                    role.subject_id,
                    role.title,
                    occupation,
                    start,
                    end,
                    is_sanctioned,
                )
            )
    assert_rows_equal(sanctions.office_holders(spark, data_dir), expected)


def test_approx_source_reach_is_within_tolerance(spark, data_dir):
    subjects_by_source = defaultdict(list)
    for fact in get_feed_model(data_dir).facts("source"):
        if None not in (fact.subject_id, fact.info_source_id):
            subjects_by_source[fact.info_source_id].append(subject_key(fact))
    rows = collect_rows(citations.approx_source_reach(spark, data_dir))
    assert {row.info_source_id: row.citation_count for row in rows} == {
        key: len(subjects) for key, subjects in subjects_by_source.items()
    }
    for row in rows:
        assert row.subject_estimate == pytest.approx(
            len(set(subjects_by_source[row.info_source_id])), rel=0.03
        )


@pytest.mark.parametrize(
    ("job", "kind"),
    [(profiles.entity_profiles, "ENTITY"), (profiles.person_profiles, "PERSON")],
)
def test_profiles(spark, data_dir, job, kind):
    model = get_feed_model(data_dir)
    children = defaultdict(list)
    source_names = {
        row.info_source_id: row.source_name
        for row in model.table("information_sources")
    }
    for name in model.table("subject_names"):
        children[subject_key(name), "names"].append(name)
    for fact in (
        fact for fact_kind in PROFILE_KINDS for fact in model.facts(fact_kind)
    ):
        for level in ("description1", "description2", "description3"):
            fact[f"{level}_text"] = model.entry_name(level, fact.get(f"{level}_id"))
        fact["country_name"] = model.entry_name("country", fact.country_code)
        fact["sanction_name"] = model.entry_name(
            "sanctions_reference", fact.reference_code
        )
        fact["occupation_name"] = model.entry_name("occupation", fact.occupation_code)
        fact["source_name"] = source_names.get(fact.info_source_id)
        if fact.fact_kind != "source" or fact.source_name:
            array_column = (
                "addresses" if fact.fact_kind == "address" else f"{fact.fact_kind}s"
            )
            children[subject_key(fact), array_column].append(fact)

    result_df = job(spark, data_dir)
    fields_by_array_column = {
        field.name: field.dataType.elementType.names
        for field in result_df.schema
        if field.dataType.typeName() == "array"
    }
    expected = {
        subject: AttrDict(row, part_no=1)
        for subject, row in model.stored.items()
        if subject[0] == kind
    }
    for subject, row in expected.items():
        for name, fields in fields_by_array_column.items():
            sorted_items = sorted(
                children[subject, name],
                key=lambda item: (not item.is_primary, item.name_id or item.fact_id),
            )
            row[name] = [
                {field: item.get(field) for field in fields} for item in sorted_items
            ]
    assert_rows_equal(result_df, expected.values())


def test_concatenated_profile_parts_match_full_profile(spark, odd_dir):
    tables = open_tables(spark, odd_dir)
    ids_df = spark.createDataFrame([(21,), (21,), (404,)], "id bigint")
    (full_profile,) = collect_rows(
        profiles.build_profiles(tables, "PERSON", ids=ids_df)
    )
    parts = collect_rows(
        profiles.build_profiles(tables, "PERSON", ids=ids_df, items_per_part=7).orderBy(
            "part_no"
        )
    )
    array_columns = [
        name for name, value in full_profile.items() if isinstance(value, list)
    ]
    assert [part.part_no for part in parts] == list(range(1, len(parts) + 1))
    assert {sum(len(part[name]) for name in array_columns) for part in parts[:-1]} == {
        7
    }
    for name in array_columns:
        assert [item for part in parts for item in part[name]] == full_profile[name]


def test_large_entity_is_sorted_in_parts_and_returned_as_one_row(spark, tmp_path):
    ids = range(400_000, 0, -3)
    names = [
        dict(
            name_id=n,
            subject_id=1 if n % 10 else 2,
            subject_type="ENTITY",
            is_primary=n % 7 == 0,
        )
        for n in ids
    ]
    data_dir = write_tables(
        tmp_path, entities=[dict(entity_id=1), dict(entity_id=2)], subject_names=names
    )
    expected = sorted((n for n in ids if n % 10), key=lambda n: (n % 7 != 0, n))
    profile_df = profiles.entity_profiles(spark, data_dir, ids=[1])
    assert_rows_equal(profile_df.select("entity_id", "names.name_id"), [(1, expected)])
