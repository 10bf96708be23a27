"""Tests for cursor and deep-offset pagination, checked against a full sort."""

import pytest

from tests.metering import capture_metrics
from tests.support import assert_rows_equal, collect_rows
from watchmill import open_tables
from watchmill.operators.ordering import page, page_per_group
from watchmill.plans.search import association_pages, find, search_names


@pytest.fixture
def rows(spark):
    """Rows with many ties and nulls in ``word`` and ``rank``. Half of them have a null ``team``."""
    columns = [
        "nullif(id % 2, 0) AS team",
        "nullif(string(hash(id) % 3), '0') AS word",
        "nullif(id % 4, 1) AS rank",
    ]
    return spark.range(0, 40_000, 1, 8).selectExpr("id", *columns)


def sorted_ids(rows: list) -> list[int]:
    def nulls_last_key(row) -> list[tuple]:
        return [(value is None, value) for value in (row.word, row.rank, row.id)]

    return [row.id for row in sorted(rows, key=nulls_last_key)]


def test_concatenated_pages_match_full_sort(rows):
    small_df, sort_keys, paged_rows, cursor = (
        rows.filter("id < 60"),
        ["word", "rank", "id"],
        [],
        None,
    )
    while page_rows := page(small_df, sort_keys, 7, after=cursor).collect():
        paged_rows += page_rows
        cursor = [page_rows[-1][name] for name in sort_keys]
    assert [row.id for row in paged_rows] == sorted_ids(small_df.collect())


def test_cursor_pagination_applies_limit_before_shuffle_at_any_depth(spark, rows):
    with capture_metrics(spark) as metrics:
        page_rows = page_per_group(
            rows, ["team"], ["id"], 5, after={None: [30_000], 1: [20_001]}
        ).collect()
    assert sorted(row.id for row in page_rows) == [
        *range(20_003, 20_013, 2),
        *range(30_002, 30_012, 2),
    ]
    assert metrics.most_rows_into_a_task <= 8 * 2 * 5


def test_deep_offset_does_not_shuffle_whole_group_to_one_task(spark, rows, settings):
    settings(
        {
            "spark.sql.shuffle.partitions": "16",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    sort_keys = ["word", "rank", "id"]
    all_rows = rows.collect()
    with capture_metrics(spark) as metrics:
        team_pages = page_per_group(
            rows, ["team"], sort_keys, 10, offset=5000
        ).collect()
        global_page = page(rows, sort_keys, 10, offset=30_000).collect()
    assert metrics.most_rows_into_a_task < len(all_rows) / 4
    assert [(row.row_no, row.id) for row in global_page] == list(
        enumerate(sorted_ids(all_rows)[30_000:30_010], 1)
    )
    for team in (None, 1):
        expected = sorted_ids([row for row in all_rows if row.team == team])[5000:5010]
        assert [(row.row_no, row.id) for row in team_pages if row.team == team] == list(
            enumerate(expected, 1)
        )


def test_cursor_length_must_match_sort_keys(rows):
    with pytest.raises(ValueError, match="2 sort keys"):
        page(rows, ["word", "id"], 5, after=[1])


def test_association_page_cursors_return_same_pages_as_offsets(spark, odd_dir):
    associations_df = open_tables(spark, odd_dir)["associations"]
    for page_end in association_pages(spark, odd_dir, limit=40).collect():
        page_df = find(
            associations_df,
            {},
            order_by="start_date",
            limit=40,
            after=[page_end.start_date, page_end.association_id],
        )
        assert_rows_equal(
            page_df,
            collect_rows(
                find(
                    associations_df,
                    {},
                    order_by="start_date",
                    limit=40,
                    offset=40 * page_end.page_no,
                )
            ),
        )


def test_each_search_term_resumes_from_its_own_cursor(spark, odd_dir):
    tables = open_tables(spark, odd_dir)
    terms = ["a", "n"]
    first_page_ends = (
        search_names(tables, "PERSON", terms, limit=3).filter("row_no = 3").collect()
    )
    cursors = {row.search_term: [row.person_id, row.name_id] for row in first_page_ends}
    second_page = collect_rows(search_names(tables, "PERSON", terms, limit=3, offset=3))
    assert len(second_page) == 6
    assert_rows_equal(
        search_names(tables, "PERSON", terms, limit=3, after=cursors), second_page
    )
