"""Tests for multi-table load jobs, checked against the row-by-row reference model."""

from collections import Counter, defaultdict

import pytest

from tests.feed_model import count_facts, link_key, get_feed_model, subject_key
from tests.support import AttrDict, assert_rows_equal, read_table, collect_rows
from watchmill import Store
from watchmill.feed.records import rejected
from watchmill.feed.subjects import validate_subjects
from watchmill.plans import feed_reports, store_loads, table_loads
from watchmill.schema import FACT_FIELDS, SUBJECT_KEY, row_id
from watchmill.sources.store import open_inputs_and_store
from watchmill.views import facts


def test_apply_deliveries_reconciles_row_counts_and_stores_delivered_facts(
    spark, data_dir, tmp_path
):
    model = get_feed_model(data_dir)
    codes = {
        *model.entry_names,
        *[(entry.list_name, entry.code) for entry in model.entries if not entry.faults],
    }
    accepted = [
        subject
        for subject in model.read_subjects(model.records, codes)
        if not subject.faults
    ]
    latest_by_key = {subject_key(subject): subject for subject in accepted}
    links = [
        link
        for link in model.read_links(
            model.records, {*model.stored, *latest_by_key}, codes
        )
        if not link.reason
    ]
    new_subject_counts = Counter(
        subject_type for subject_type, _ in latest_by_key.keys() - model.stored.keys()
    )
    cited_sources = {
        source.source_name for subject in accepted for source in subject.source
    }
    added_counts = {
        "code_lists": len(codes) - len(model.entry_names),
        "persons": new_subject_counts["PERSON"],
        "entities": new_subject_counts["ENTITY"],
        "subject_names": sum(len(subject.names) for subject in latest_by_key.values()),
        "subject_facts": sum(count_facts(latest_by_key.values()).values()),
        "information_sources": len(
            cited_sources
            - {row.source_name for row in model.table("information_sources")}
        ),
        "associations": len(
            {*map(link_key, links)} - {*map(link_key, model.table("associations"))}
        ),
    }
    expected = []
    for table, num_added in added_counts.items():
        num_before = len(model.table(table))
        num_removed = sum(
            subject_key(row) in latest_by_key for row in model.table(table)
        )
        expected.append(
            (
                table,
                num_before,
                num_removed,
                num_added,
                num_before - num_removed + num_added,
            )
        )
    assert_rows_equal(
        store_loads.apply_deliveries(spark, data_dir, store_dir=str(tmp_path)), expected
    )

    store = Store(spark, str(tmp_path))
    assert store.version == 1
    for table, *_, num_after in expected:
        assert store[table].count() == num_after
    is_new = f"fact_id > {max(row.fact_id for row in model.table('subject_facts'))}"
    assert (
        store["subject_facts"]
        .filter(f"({is_new}) != (created_at IS NOT NULL)")
        .isEmpty()
    )
    for kind in FACT_FIELDS:
        fields = (kind, "company") if kind == "address" else (kind,)
        expected_facts = [
            AttrDict(subject, **fact)
            for subject in latest_by_key.values()
            for field in fields
            for fact in subject.get(field, [])
        ]
        assert_rows_equal(
            facts(store, kind).filter(is_new).drop("fact_id"), expected_facts
        )
    citations_df = (
        facts(store, "source")
        .filter(is_new)
        .join(store["information_sources"], "info_source_id")
    )
    assert_rows_equal(
        citations_df.select(*SUBJECT_KEY, "source_name"),
        {
            (*key, source.source_name)
            for key, subject in latest_by_key.items()
            for source in subject.source
        },
    )


def test_load_latest_feeds(spark, data_dir):
    model, expected = get_feed_model(data_dir), []
    files = sorted(
        model.table("feed_files"),
        key=lambda file: (-file.modified_at.timestamp(), file.file_name),
    )
    for feed_type in ("full", "delta", "incremental"):
        matching_files = [
            file
            for file in files
            if feed_type in file.file_name.lower()
            and file.file_name.lower().endswith(".xml")
        ]
        file = matching_files[0] if matching_files else AttrDict()
        status = (
            "no_file"
            if not matching_files
            else "too_large" if file.size_bytes > 10 * 2**30 else "loaded"
        )
        file_subjects = [
            subject
            for subject in model.subjects
            if subject.file_id == file.file_id and status == "loaded"
        ]
        loaded_counts = Counter(
            subject_type
            for subject_type, _ in {
                subject_key(subject) for subject in file_subjects if not subject.faults
            }
        )
        num_rejected = sum(bool(subject.faults) for subject in file_subjects)
        expected.append(
            (
                feed_type,
                file.file_id,
                file.file_name,
                status,
                loaded_counts["PERSON"],
                loaded_counts["ENTITY"],
                num_rejected,
            )
        )
    assert_rows_equal(store_loads.load_latest_feeds(spark, data_dir), expected)


def test_resumed_load_matches_uninterrupted_load(spark, data_dir, tmp_path):
    model = get_feed_model(data_dir)
    seen_keys = set()
    expected = []
    for file_id in sorted({record.file_id for record in model.records}):
        file_subjects, num_before = [
            subject for subject in model.subjects if subject.file_id == file_id
        ], len(seen_keys)
        accepted_keys = [
            subject_key(subject) for subject in file_subjects if not subject.faults
        ]
        seen_keys.update(accepted_keys)
        num_inserted = len(seen_keys) - num_before
        expected.append(
            (
                file_id,
                num_inserted,
                len(accepted_keys) - num_inserted,
                len(file_subjects) - len(accepted_keys),
                len(seen_keys),
            )
        )
    assert_rows_equal(
        store_loads.resume_stopped_load(spark, data_dir, store_dir=str(tmp_path)),
        expected,
    )
    store = Store(spark, str(tmp_path))
    assert_rows_equal(
        store["persons"].drop("last_updated"),
        [row for row in model.last.values() if row.record_tag == "Person"],
    )
    assert store["rejected_records"].count() == len(model.subjects) - len(
        model.accepted
    )


def test_commit_list_batches(spark, data_dir, tmp_path):
    batches = defaultdict(list)
    expected = []
    committed_entries = {}
    for entry in get_feed_model(data_dir).entries:
        batches[entry.file_id, entry.list_name.rstrip("123")].append(entry)
    for (file_id, list_name), entries in batches.items():
        valid_entries = [entry for entry in entries if not entry.faults]
        is_committed = len(valid_entries) == len(entries) or list_name in (
            "country",
            "sanctions_reference",
        )
        expected.append(
            (
                file_id,
                list_name,
                len(entries),
                len(entries) - len(valid_entries),
                is_committed,
                len(valid_entries) * is_committed,
            )
        )
        committed_entries |= {
            (entry.list_name, entry.code): entry
            for entry in valid_entries
            if is_committed
        }
    assert_rows_equal(
        store_loads.commit_list_batches(spark, data_dir, store_dir=str(tmp_path)),
        expected,
    )
    assert_rows_equal(
        Store(spark, str(tmp_path))["code_lists"].drop("parent_code"),
        committed_entries.values(),
    )


def test_cascading_delete(spark, data_dir, tmp_path):
    model = get_feed_model(data_dir)
    deleted_subjects = {
        subject for subject, row in model.stored.items() if row.record_action == "del"
    }
    deleted_association_ids = {
        row.association_id
        for row in model.table("associations")
        if {(row.source_type, row.source_id), (row.target_type, row.target_id)}
        & deleted_subjects
    }
    deleted_ids = {
        "persons": {
            key for subject_type, key in deleted_subjects if subject_type == "PERSON"
        },
        "entities": {
            key for subject_type, key in deleted_subjects if subject_type == "ENTITY"
        },
        "subject_names": {
            row.name_id
            for row in model.table("subject_names")
            if subject_key(row) in deleted_subjects
        },
        "subject_facts": {
            row.fact_id
            for row in model.table("subject_facts")
            if subject_key(row) in deleted_subjects
        },
        "associations": deleted_association_ids,
        "association_details": {
            row.detail_id
            for row in model.table("association_details")
            if row.association_id in deleted_association_ids
        },
    }
    result_df = store_loads.cascade_delete_subjects(
        spark, data_dir, store_dir=str(tmp_path)
    )
    assert_rows_equal(
        result_df, [(table, key) for table, keys in deleted_ids.items() for key in keys]
    )
    store = Store(spark, str(tmp_path))
    for table, keys in deleted_ids.items():
        remaining_ids = sorted(row[row_id(table)] for row in collect_rows(store[table]))
        assert remaining_ids == sorted(
            {row[row_id(table)] for row in model.table(table)} - keys
        )


def test_apply_deliveries_quarantines_rejected_subjects_with_raw_xml(
    spark, odd_dir, tmp_path
):
    actual_dir = str(tmp_path / "loaded")
    expected_dir = str(tmp_path / "checked")
    store_loads.apply_deliveries(spark, odd_dir, store_dir=actual_dir)
    tables, store = open_inputs_and_store(spark, odd_dir, expected_dir)
    expected = rejected(
        validate_subjects(
            tables.feed, Store(spark, actual_dir)["code_lists"], keep_xml=True
        )
    )
    expected = collect_rows(
        store.publish(append={"rejected_records": expected})["rejected_records"]
    )
    assert any(record.raw_xml for record in expected)
    assert_rows_equal(
        Store(spark, actual_dir)["rejected_records"].filter(
            "record_tag IN ('Person', 'Entity')"
        ),
        expected,
    )


@pytest.mark.parametrize(
    "job",
    [
        table_loads.load_persons,
        feed_reports.quarantine_records,
        store_loads.resume_stopped_load,
    ],
)
def test_partial_loads_quarantine_each_rejected_record_once_with_raw_xml(
    spark, odd_dir, tmp_path, job
):
    job(spark, odd_dir, store_dir=str(tmp_path / "store"))
    xml_by_record_id = {
        record.record_id: record.raw_xml
        for record in read_table(odd_dir, "feed_records")
    }
    quarantined_df = Store(spark, str(tmp_path / "store"))["rejected_records"].select(
        "record_id", "raw_xml"
    )
    expected = {
        (record.record_id, xml_by_record_id[record.record_id])
        for record in collect_rows(quarantined_df)
    }
    assert any(xml for _, xml in expected)
    assert_rows_equal(quarantined_df, expected)
