"""Test searches and lookups with non-default parameters."""

import pytest

from tests.feed_model import get_feed_model, subject_key
from tests.support import assert_rows_equal, collect_rows
from watchmill import open_tables
from watchmill.plans import categories, citations, lookups, search


def test_pagination_returns_all_rows_in_order(spark, odd_dir):
    persons_df = open_tables(spark, odd_dir)["persons"]
    pages = [
        search.find(persons_df, {"deceased": False}, limit=4, offset=offset)
        for offset in range(0, 28, 4)
    ]
    actual_ids = [
        row.person_id
        for page_df in pages
        for row in page_df.orderBy("row_no").collect()
    ]
    assert actual_ids == sorted(
        row.person_id
        for row in get_feed_model(odd_dir).table("persons")
        if row.deceased is False
    )


def test_empty_string_filter_is_ignored_but_null_matches_nothing(spark, odd_dir):
    persons_df = open_tables(spark, odd_dir)["persons"]
    assert search.find(persons_df, {"gender": ""}).count() == persons_df.count()
    assert search.find(persons_df, {"gender": None}).isEmpty()
    with pytest.raises(ValueError, match="negative"):
        search.find(persons_df, {}, offset=-1)


def test_batch_lookup_keeps_unmatched_keys(spark, odd_dir):
    keys = [
        ("country", "XA"),
        ("name_type", "Person:3"),
        ("name_type", "Entity:3"),
        ("country", None),
    ]
    keys_df = spark.createDataFrame(keys, "list_name string, code string")
    actual_df = search.batch_lookup(
        open_tables(spark, odd_dir)["code_lists"], keys_df
    ).select("list_name", "code", "entry_name")
    assert_rows_equal(
        actual_df,
        [(*key, get_feed_model(odd_dir).entry_names.get(key)) for key in keys],
    )


def test_filters_cited_sources_by_subject(spark, odd_dir):
    tables = open_tables(spark, odd_dir)
    keys_df = spark.createDataFrame(
        [("PERSON", 21)], "subject_type string, subject_id bigint"
    )
    expected = [
        row
        for row in collect_rows(citations.get_cited_sources(tables))
        if subject_key(row) == ("PERSON", 21)
    ]
    assert expected
    assert_rows_equal(citations.get_cited_sources(tables, keys_df), expected)
    assert_rows_equal(
        citations.sources_of_subjects(spark, odd_dir, person_ids=[21]), expected
    )


def test_single_subject_lookup_matches_batch_lookup_and_has_all_fields(spark, odd_dir):
    batch_rows = [
        row
        for row in collect_rows(lookups.lookup_subjects(spark, odd_dir))
        if subject_key(row) == ("PERSON", 21)
    ]
    subject_df = lookups.lookup_subjects(
        spark, odd_dir, person_ids=[21, 21, 404], all_fields=True
    )
    assert_rows_equal(subject_df.select(*batch_rows[0]), batch_rows)
    names = [
        name
        for name in get_feed_model(odd_dir).table("subject_names")
        if subject_key(name) == ("PERSON", 21)
    ]
    assert_rows_equal(subject_df.filter("section = 'name'").select("name.*"), names)
    roles = [
        role
        for role in get_feed_model(odd_dir).facts("role")
        if subject_key(role) == ("PERSON", 21)
    ]
    assert_rows_equal(
        subject_df.filter("role IS NOT NULL OR section = 'role'").select("role.*"),
        roles,
    )


def test_description_hierarchy_filters_roots_by_parent_code(spark, samples):
    data_dir = str(samples / "sf0.001")
    entries = get_feed_model(data_dir).table("code_lists")

    def get_child_codes(list_name: str, parent_code: int) -> list[int]:
        return [
            int(row.code)
            for row in entries
            if (row.list_name, row.parent_code) == (list_name, parent_code)
        ]

    roots = get_child_codes("description2", 1)
    paths = [[root] for root in roots] + [
        [root, child]
        for root in roots
        for child in get_child_codes("description3", root)
    ]
    hierarchy_df = categories.description_hierarchy(
        spark, data_dir, root_filters={"x": {"tree_level": 2, "parent_code": 1}}
    )
    assert len(paths) > len(roots)
    assert_rows_equal(
        hierarchy_df.select("row_no", "id_path"), enumerate(sorted(paths), 1)
    )
