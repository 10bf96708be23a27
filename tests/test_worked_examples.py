"""Test jobs on small synthetic inputs against hand-computed results."""

from datetime import date

import pytest

from tests.support import assert_rows_equal, write_tables
from watchmill.plans import jobs

GIB = 2**30


@pytest.fixture
def run(spark, tmp_path):
    return lambda job_name, **tables: jobs()[job_name](
        spark, write_tables(tmp_path, **tables)
    )


def table(columns: str, *rows: tuple, **common_fields) -> list[dict]:
    return [dict(zip(columns.split(), row), **common_fields) for row in rows]


def entities(*ids: int) -> list[dict]:
    return [dict(entity_id=entity_id) for entity_id in ids]


def make_entity_links(*edges: tuple[int, int], **common_fields) -> list[dict]:
    rows = [(association_id, *edge) for association_id, edge in enumerate(edges, 1)]
    return table(
        "association_id source_id target_id",
        *rows,
        source_type="ENTITY",
        target_type="ENTITY",
        **common_fields,
    )


def sanctions(*periods: tuple) -> list[dict]:
    """Build sanction fact rows from (entity ID, reference code, start date, end date) tuples."""
    return [
        dict(
            fact_id=fact_id,
            subject_type="ENTITY",
            subject_id=entity_id,
            fact_kind="sanction",
        )
        | dict(sanction_fact=dict(reference_code=code, start_date=start, end_date=end))
        for fact_id, (entity_id, code, start, end) in enumerate(periods, 1)
    ]


def test_validates_file_size_extension_and_existence(run):
    result_df = run(
        "validate_feed_files",
        feed_files=table(
            "file_id file_name size_bytes",
            (1, "A.XML", 10 * GIB),
            (2, "b.xml", 10 * GIB + 1),
            (3, "c.xml.gz", 1),
            (4, ".xml", 1),
        ),
        feed_records=table("record_id file_id", (1, 1), (1, 1), (2, 1), (3, 9)),
    )
    assert_rows_equal(
        result_df.drop("file_name"),
        [
            (1, ".xml", "ok", 2),
            (2, ".xml", "too_large", 0),
            (3, ".gz", "bad_extension", 0),
            (4, "", "bad_extension", 0),
            (9, None, "not_found", 1),
        ],
    )


def test_code_usage_counts_only_column_matching_fact_kind(run):
    place = dict(country_code="XA")
    result_df = run(
        "code_list_usage",
        code_lists=table(
            "list_name code",
            ("country", "XA"),
            ("name_type", "Person:1"),
            ("name_type", "Entity:1"),
        ),
        subject_names=table("name_id subject_type name_type_id", (1, "PERSON", 1)),
        subject_facts=table(
            "fact_id fact_kind",
            *enumerate(["address", "birth_place", "image"], 1),
            address_fact=place,
            birth_place_fact=place,
        ),
    )
    assert_rows_equal(
        result_df.select("code", "use_count"),
        [("XA", 2), ("Person:1", 1), ("Entity:1", 0)],
    )


def test_sorts_entities_by_id_and_by_date_with_nulls_last(run):
    rows = [
        (1, None, "chg"),
        (2, date(2025, 1, 2), "chg"),
        (3, date(2025, 1, 1), "chg"),
        (4, None, "CHG"),
    ]
    result_df = run(
        "find_entities",
        entities=table(
            "entity_id record_date record_action",
            *rows,
            active_status="ACTIVE",
            entity_type="COMPANY",
        ),
    )
    by_id = enumerate([1, 2, 3], 1)
    by_date = enumerate([3, 2, 1], 1)
    expected = [
        *[("entity_id", *row) for row in by_id],
        *[("record_date", *row) for row in by_date],
    ]
    assert_rows_equal(result_df.select("order_column", "row_no", "entity_id"), expected)


def test_association_filters_are_case_sensitive_and_exclude_nulls(run):
    links = table(
        "association_id source_type source_id target_type target_id relationship_code is_former",
        (1, "PERSON", 3, "ENTITY", 5, 1, False),
        (2, "PERSON", 4, "ENTITY", 5, 1, None),
        (3, "person", 3, "entity", 5, 1, False),
        (4, "ENTITY", 9, "PERSON", 9, 20, True),
    )
    result_df = run(
        "find_associations",
        persons=[dict(person_id=3)],
        entities=entities(6, 5),
        associations=links,
    )
    expected = [("all", 1), ("public_figure", 1), ("special_entity", 4)]
    assert_rows_equal(result_df.select("search_name", "association_id"), expected)


def test_entity_name_search_handles_wildcards_and_accents(run):
    names = [
        (1, 1, "élan trading"),
        (2, 1, "Elan"),
        (3, 1, "Altis Deep Mining"),
        (4, 1, "tis mn"),
        (5, 404, "Trading"),
    ]
    result_df = run(
        "search_entity_names",
        entities=entities(1),
        subject_names=table(
            "name_id subject_id entity_name", *names, subject_type="ENTITY"
        ),
    )
    assert_rows_equal(
        result_df.select("search_term", "name_id"),
        [("TRADING", 1), ("É", 1), ("tis%m_n", 3)],
    )


def test_network_follows_link_direction_and_returns_latest_note(run):
    result_df = run(
        "association_network_details",
        entities=entities(1),
        associations=make_entity_links((1, 2), (2, 3), (4, 2), (3, 5), (5, 6)),
        association_details=table(
            "detail_id association_id notes",
            (8, 2, "new"),
            (7, 2, "old"),
            (9, 5, "too far"),
        ),
    )
    expected = [(1, 1, None), (2, 2, "new"), (3, 1, None), (3, 3, None), (3, 4, None)]
    assert_rows_equal(result_df.select("depth", "association_id", "notes"), expected)


def test_network_sizes_do_not_double_count_self_loops_or_cycles(run):
    links = make_entity_links(
        (1, 2), (2, 3), (2, 3), (3, 1), (4, 4), (5, 6), (6, 5), (7, 404)
    )
    assert_rows_equal(
        run("network_sizes", entities=entities(1, 4, 5, 7, 8), associations=links).drop(
            "subject_type"
        ),
        [
            (1, 1, 1, 2, 4),
            (4, 1, 1, 1, 1),
            (5, 1, 1, 2, 2),
            (7, 1, 0, 1, 0),
            (8, 0, 0, 0, 0),
        ],
    )


def test_merges_adjacent_sanction_periods(run):
    facts = sanctions(
        (1, 7, None, date(2020, 1, 31)),
        (1, 7, date(2020, 2, 1), date(2020, 3, 1)),
        (1, 7, date(2020, 3, 3), None),
    )
    assert_rows_equal(
        run("sanction_periods", subject_facts=facts).select(
            "period_no", "start_date", "end_date", "fact_count"
        ),
        [(1, None, date(2020, 3, 1), 2), (2, date(2020, 3, 3), None, 1)],
    )


def test_exposed_days_count_overlaps_once_and_exclude_gaps(run):
    facts = sanctions(
        (2, 7, None, date(2025, 2, 3)),
        (2, 8, date(2025, 2, 2), date(2025, 2, 5)),
        (2, None, date(2025, 2, 28), None),
    )
    links = table(
        "link_id owner_id associate_id start_date",
        (1, 1, 2, date(2025, 2, 1)),
        (2, 2, 2, date(2025, 2, 1)),
        (3, 2, 404, date(2025, 2, 1)),
        (4, 2, 1, None),
        associate_type="ENTITY",
    )
    result_df = run(
        "links_during_sanctions",
        entities=entities(1, 2),
        special_entity_links=links,
        subject_facts=facts,
    )
    assert_rows_equal(
        result_df,
        [
            (
                "special_entity_links",
                1,
                "associate",
                "ENTITY",
                2,
                date(2025, 2, 1),
                date(2025, 3, 1),
                7,
            )
        ],
    )


def test_dated_link_audit_reports_each_rule_violation(run):
    links = table(
        "link_id owner_id associate_type associate_id relationship_code end_month",
        (1, 1, "ENTITY", 1, 3, "m" * 20),
        (2, 1, "ENTITY", 1, 3, "m" * 21),
        (3, None, "entity", 1, 4),
        (4, None, "entity", 1, 4),
        (5, 2, "PERSON", 1, None),
    )
    code_lists = table("list_name code", ("relationship", "3"), ("occupation", "4"))
    result_df = run(
        "audit_dated_links",
        entities=entities(1),
        special_entity_links=links,
        code_lists=code_lists,
    )
    expected = [(2, "too_long", None), (2, "repeated_key", 1)]
    expected += [(5, "unknown_owner", None), (5, "unknown_associate", None)]
    expected += [
        (link_id, rule, None)
        for link_id in (3, 4)
        for rule in ("bad_type", "unknown_code")
    ]
    assert_rows_equal(result_df.drop("table_name"), expected)


def test_reconciliation_reports_link_table_mismatches(run):
    dated_links = table(
        "link_id associate_id is_former",
        *[(1, 2, None), (2, 3), (3, 3), (4, 4, True), (5, 6)],
        owner_id=1,
        associate_type="ENTITY",
    )
    links = make_entity_links((1, 2), (1, 3), (1, 4), (1, 5), is_former=False)
    assert_rows_equal(
        run(
            "reconcile_link_tables",
            associations=links,
            special_entity_links=dated_links,
        ).select("target_id", "finding"),
        [
            (3, "count_differs"),
            (4, "former_differs"),
            (5, "only_association"),
            (6, "only_dated"),
        ],
    )


def test_dated_link_search_paginates_and_ignores_zero_code_filter(run):
    rows = [(link_id, link_id == 21) for link_id in range(1, 24)]
    links = table(
        "link_id is_former",
        *rows,
        owner_id=3,
        associate_id=5,
        associate_type="ENTITY",
        relationship_code=9,
    )
    result_df = run(
        "find_dated_links",
        persons=[dict(person_id=3)],
        entities=entities(5),
        public_figure_links=links,
    )
    expected = [
        *[("of_person", link_id) for link_id in range(1, 24)],
        ("to_entity", 22),
        ("to_entity", 23),
    ]
    assert_rows_equal(result_df.select("search_name", "link_id"), expected)
