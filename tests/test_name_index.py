"""Test that name index searches match a full scan, before and after store updates."""

import re

import pytest

from tests.feed_model import strip
from tests.metering import capture_metrics
from tests.support import assert_rows_equal, collect_rows, write_tables
from watchmill import Store, open_tables
from watchmill.plans.search import search_names
from watchmill.sources.layouts import NAME_INDEX

NAMES = [
    "Åsa Dorsen",
    "100% Oil",
    "a_b\\c",
    "ΟΔΥΣΣΕΥΣ",
    "İpek",
    "李明",
    "𠀋x",
    " ",
    "",
    "two\nlines",
    "aaa",
    None,
]
SEARCH_TERMS = [
    "DORS",
    "å",
    "a",
    "sa d",
    "%",
    "_",
    "___",
    "d_r%n",
    "0% o",
    "b\\c",
    "\\",
]
SEARCH_TERMS += ["ς", "i̇p", "明", "_x", "o%l", "aaaa", " "]


def brute_force_search(
    subject_type: str, term: str, names_by_subject: dict
) -> set[int]:
    """Scan all names and return the IDs of subjects of the given type with a name containing the LIKE pattern."""
    pattern = re.compile(
        "".join(
            {"%": ".*", "_": "."}.get(char, re.escape(char)) for char in term.lower()
        ),
        re.DOTALL,
    )
    return {
        subject_id
        for (kind, subject_id), texts in names_by_subject.items()
        if kind == subject_type and any(map(pattern.search, texts))
    }


def expected_search_texts(subject_type: str, names: list) -> list[str]:
    def get_name_variants(name) -> list:
        if subject_type == "PERSON":
            return [
                name.single_string_name,
                f"{name.first_name or ''} {name.surname or ''}",
            ]
        return [name.entity_name]

    return [
        text.lower()
        for name in names
        for text in get_name_variants(name)
        if text is not None
    ]


@pytest.fixture(scope="module")
def odd_names(spark, tmp_path_factory):
    columns = ["first_name", "surname", "single_string_name", "entity_name"]
    names = [
        {"subject_type": subject_type, "subject_id": subject_id, column: text}
        for subject_id, text in enumerate([*NAMES, "Dorsen, an orphan"])
        for subject_type in ("PERSON", "ENTITY")
        for column in columns
    ]
    subjects = [
        dict(person_id=subject_id, entity_id=subject_id)
        for subject_id in range(len(NAMES))
    ]
    names = [dict(name, name_id=name_id) for name_id, name in enumerate(names)]
    return write_tables(
        tmp_path_factory.mktemp("names"),
        subject_names=names,
        persons=subjects,
        entities=subjects,
    )


def test_selective_search_scans_few_index_rows(spark, samples, large_store):
    surname_counts_df = (
        large_store["subject_names"]
        .filter("length(surname) > 6")
        .groupBy("surname")
        .count()
        .sort("count", "surname")
    )
    terms = [surname_counts_df.first().surname]
    with capture_metrics(spark) as metrics:
        rows = collect_rows(search_names(large_store, "PERSON", terms))
    assert rows and metrics.rows_read < 0.05 * large_store.row_count(NAME_INDEX)
    assert_rows_equal(
        search_names(open_tables(spark, str(samples / "sf0.1")), "PERSON", terms), rows
    )


def test_deleting_names_shuffles_remaining_postings_only_on_write(
    spark, settings, tmp_path
):
    names = [
        dict(
            name_id=key, subject_type="ENTITY", subject_id=key, entity_name=str(key**6)
        )
        for key in range(3000)
    ]
    store = Store(
        spark, seed=open_tables(spark, write_tables(tmp_path, subject_names=names))
    )
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    store.organize(tables=[], indexes=[NAME_INDEX])
    draft = store.draft()
    with capture_metrics(spark) as metrics:
        draft.swap("subject_names", store["subject_names"].filter("name_id % 30 = 0"))
    assert metrics.rows_shuffled < 1.5 * store.row_count(NAME_INDEX)
    assert_rows_equal(
        draft[NAME_INDEX], collect_rows(store[NAME_INDEX].filter("name_id % 30 != 0"))
    )
