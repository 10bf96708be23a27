"""Tests that the relational schema contains each row of the store exactly once."""

from collections import Counter

from tests.feed_model import get_feed_model, date_from_parts, strip
from tests.support import assert_rows_equal, read_table
from watchmill import open_tables
from watchmill.plans.exports import export_relational_tables
from watchmill.relational import create_views

FACT_KINDS_BY_TYPE = {
    "PERSON": "description role date birth_place sanction address document image source".split(),
    "ENTITY": "description date sanction address vessel image source".split(),
}


def pluralize(word: str) -> str:
    return {"address": "addresses", "country": "countries"}.get(word, f"{word}s")


def test_export_writes_every_row_to_its_table(spark, data_dir, tmp_path):
    model = get_feed_model(data_dir)
    expected = Counter()
    for owner in ("public_figure", "special_entity"):
        expected[f"{owner}_associations"] = len(model.table(f"{owner}_links"))
    for table in (
        "persons",
        "entities",
        "associations",
        "association_details",
        "information_sources",
    ):
        expected[table] = len(model.table(table))
    for entry in model.table("code_lists"):
        expected[
            pluralize(
                "description_type"
                if entry.list_name.startswith("description")
                else entry.list_name
            )
        ] += 1
    ids_by_table = {}
    for subject_type, kinds in FACT_KINDS_BY_TYPE.items():
        for kind, rows in {
            "name": model.table("subject_names"),
            **{kind: model.facts(kind) for kind in kinds},
        }.items():
            row_ids = [
                row.name_id or row.fact_id
                for row in rows
                if row.subject_type == subject_type
            ]
            ids_by_table[f"{subject_type.lower()}_{pluralize(kind)}"] = sorted(row_ids)
    expected.update({table: len(row_ids) for table, row_ids in ids_by_table.items()})

    assert_rows_equal(
        export_relational_tables(spark, data_dir, out_dir=str(tmp_path)),
        expected.items(),
    )
    assert {
        table: sorted(row.id for row in read_table(str(tmp_path), table))
        for table in ids_by_table
    } == ids_by_table


def test_views_support_sql_queries(spark, odd_dir):
    session = spark.newSession()
    model = get_feed_model(odd_dir)
    create_views(open_tables(session, odd_dir))
    result_df = session.sql(
        """SELECT d.id, d.date, t.name
           FROM persons p
           JOIN person_dates d ON d.person_id = p.id
           LEFT JOIN date_types t ON t.date_type_id = d.date_type_id AND t.record_type = 'Person'"""
    )
    expected = [
        (
            fact.fact_id,
            (
                date_from_parts(fact.date_day, strip(fact.date_month), fact.date_year)
                if fact.date_day
                else None
            ),
            model.entry_name("date_type", f"Person:{fact.date_type_id}"),
        )
        for fact in model.facts("date")
        if fact.subject_type == "PERSON" and ("PERSON", fact.subject_id) in model.stored
    ]
    assert_rows_equal(result_df, expected)
