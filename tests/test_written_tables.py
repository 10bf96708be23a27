"""Verify the tables that load jobs write by reading them back from the store."""

from datetime import date, datetime

import pytest

from tests.feed_model import get_feed_model
from tests.support import AttrDict, assert_rows_equal, collect_rows, write_tables
from watchmill import Store, open_tables
from watchmill.cli import main
from watchmill.plans import (
    audits,
    dated_links,
    link_loads,
    neighbourhoods,
    store_loads,
    table_loads,
)
from watchmill.schema import CORE_TABLES, REPAIRED_TABLES, row_id


def test_submitted_notes_are_appended_and_appear_in_network_details(
    spark, tmp_path, capsys
):
    link = dict(
        association_id=5,
        source_id=1,
        source_type="ENTITY",
        target_id=2,
        target_type="PERSON",
    )
    existing_note = dict(detail_id=40, association_id=5, notes=" as it was ")
    data_dir = write_tables(
        tmp_path,
        entities=[dict(entity_id=1)],
        associations=[link],
        association_details=[existing_note],
    )
    store_dir = str(tmp_path / "store")
    submissions_dir = str(tmp_path / "submitted")
    Store(spark, store_dir, seed=open_tables(spark, data_dir)).publish()
    spark.createDataFrame(
        [
            (1, 5, " later ", None, None, date(2020, 5, 6), datetime(2025, 2, 1)),
            (2, 5, "sooner", "Feb", 2021, date(2020, 5, 6), datetime(2025, 1, 1)),
            (3, 6, "no such link", None, None, None, datetime(2025, 1, 1)),
        ],
        "detail_id int, association_id int, notes string, start_month string, start_year int, start_date date, "
        "created_at timestamp_ntz",
    ).write.parquet(submissions_dir)
    assert main(["add-notes", submissions_dir, "--store", store_dir]) == 0
    assert "Appended 2 notes and rejected 1" in capsys.readouterr().out

    store = Store(spark, store_dir)
    assert_rows_equal(
        store["association_details"].select("detail_id", "notes", "start_date"),
        [
            (40, " as it was ", None),
            (41, "sooner", date(2021, 2, 1)),
            (42, "later", date(2020, 5, 6)),
        ],
    )
    assert_rows_equal(
        store["rejected_details"].select("detail_id", "reject_reason"),
        [(3, "unknown_association")],
    )
    assert_rows_equal(
        neighbourhoods.association_network_details(spark, store_dir).select(
            "detail_id", "notes"
        ),
        [(42, "later")],
    )


def test_cascade_delete_leaves_no_orphans_in_checked_details(spark, odd_dir, tmp_path):
    store_dir = str(tmp_path)
    all_notes = collect_rows(
        table_loads.load_association_details(spark, odd_dir, store_dir=store_dir)
    )
    valid_notes = [note for note in all_notes if not note.reject_reason]
    assert_rows_equal(
        Store(spark, store_dir)["checked_details"].select(
            "detail_id", "start_date", "notes"
        ),
        valid_notes,
    )
    assert Store(spark, store_dir)["flagged_details"].count() == len(all_notes) - len(
        valid_notes
    )

    store_loads.cascade_delete_subjects(spark, store_dir, store_dir=store_dir)
    store = Store(spark, store_dir)
    assert 0 < store["checked_details"].count() < len(valid_notes)
    assert (
        store["checked_details"]
        .join(store["associations"], "association_id", "left_anti")
        .isEmpty()
    )


def test_repair_retains_or_quarantines_every_row_and_is_idempotent(
    spark, odd_dir, tmp_path
):
    store_dir = str(tmp_path)
    changes_df = store_loads.repair_store(spark, odd_dir, store_dir=store_dir)
    changes = {(row.table_name, row.row_id): row for row in collect_rows(changes_df)}
    store = Store(spark, store_dir)
    assert store.version == 1
    assert {change.outcome for change in changes.values()} == {
        "orphan",
        "merged",
        "repointed",
    }
    for table in CORE_TABLES.keys() & REPAIRED_TABLES:
        retained, removed = [], []
        for row in get_feed_model(odd_dir).table(table):
            change = changes.get((table, row[row_id(table)]), AttrDict())
            if change.outcome == "repointed":
                row = AttrDict(
                    row, info_source_id=change.kept_id, association_id=change.kept_id
                )
            (removed if change.outcome in ("orphan", "merged") else retained).append(
                row | change
            )
        assert_rows_equal(store[table], retained)
        assert_rows_equal(store[f"removed_{table}"], removed)

    assert store_loads.repair_store(spark, store_dir, store_dir=store_dir).isEmpty()
    assert (
        audits.audit_unique_keys(spark, store_dir)
        .filter("table_name != 'subject_names'")
        .isEmpty()
    )
    assert (
        dated_links.audit_dated_links(spark, store_dir)
        .filter("rule_name NOT IN ('unknown_code', 'too_long')")
        .isEmpty()
    )


def test_link_load_quarantines_invalid_links_and_assigns_consecutive_ids(
    spark, odd_dir, tmp_path
):
    link_loads.load_associations(spark, odd_dir, store_dir=str(tmp_path))
    store = Store(spark, str(tmp_path))
    assert_rows_equal(
        store["rejected_links"],
        [link for link in get_feed_model(odd_dir).links if link.reason],
    )
    ids = sorted(row.association_id for row in collect_rows(store["associations"]))
    assert ids == list(range(1, len(ids) + 1))


def test_root_table_load_quarantines_rejected_records_with_raw_xml(
    spark, odd_dir, tmp_path
):
    table_loads.load_entities(spark, odd_dir, store_dir=str(tmp_path))
    rejected = [
        record
        for record in get_feed_model(odd_dir).subjects
        if record.faults and record.record_tag == "Entity"
    ]
    assert_rows_equal(
        Store(spark, str(tmp_path))["rejected_records"].drop("reasons"), rejected
    )
