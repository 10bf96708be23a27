"""Test the feed delivery reports against the row-by-row reference model."""

import re
from collections import Counter, defaultdict
from datetime import datetime
from itertools import groupby, product

from tests.feed_model import LINK_TAGS, get_feed_model, subject_key
from tests.support import AttrDict, assert_rows_equal, collect_rows, write_tables
from watchmill import Store
from watchmill.plans import feed_reports

STATE_COLUMNS = ["record_action", "active_status", "gender", "deceased", "entity_type"]
# Each entry is (record section, field, code list that the field references).
CODED_FIELDS = [
    ("names", "name_type_id", "name_type"),
    ("date", "date_type_id", "date_type"),
    ("role", "role_type_id", "role_type"),
    ("role", "occupation_code", "occupation"),
    ("sanction", "reference_code", "sanctions_reference"),
    *[
        ("description", f"description{level}_id", f"description{level}")
        for level in (1, 2, 3)
    ],
    *[
        (section, "country_code", "country")
        for section in ("address", "company", "birth_place")
    ],
]


def test_quarantine_retains_all_reasons_and_raw_xml(spark, data_dir, tmp_path):
    rejected = [
        subject for subject in get_feed_model(data_dir).subjects if subject.faults
    ]
    result_df = feed_reports.quarantine_records(
        spark, data_dir, store_dir=str(tmp_path)
    )
    assert_rows_equal(
        result_df,
        [
            AttrDict(subject, reason=reason)
            for subject in rejected
            for reason in subject.faults
        ],
    )
    assert_rows_equal(
        Store(spark, str(tmp_path))["rejected_records"].drop("reasons"), rejected
    )


def test_missing_codes(spark, data_dir):
    model = get_feed_model(data_dir)
    records_by_code = defaultdict(set)
    for subject, (section, field, list_name) in product(model.subjects, CODED_FIELDS):
        prefix = (
            f"{subject.record_tag}:" if list_name in ("name_type", "date_type") else ""
        )
        for value in filter(None, (item[field] for item in subject.get(section, []))):
            records_by_code[list_name, f"{prefix}{value}"].add(
                (subject.file_id, subject.record_id)
            )
    missing = {
        entry: records
        for entry, records in records_by_code.items()
        if entry not in model.entry_names
    }
    delivered = {
        (entry.list_name, entry.code) for entry in model.entries if not entry.faults
    }
    expected = [
        (*entry, len(records), min(records)[0], entry in delivered)
        for entry, records in missing.items()
    ]
    assert_rows_equal(feed_reports.missing_codes(spark, data_dir), expected)
    assert len(set().union(*missing.values())) == sum(
        "unknown_code" in subject.faults for subject in model.subjects
    )


def test_subjects_absent_from_full_feed(spark, data_dir):
    model = get_feed_model(data_dir)
    full_files = [
        file
        for file in model.table("feed_files")
        if re.search(r"full.*\.xml(\.gz)?$", file.file_name, re.I)
    ]
    latest_full_file = min(
        full_files, key=lambda file: (-file.modified_at.timestamp(), file.file_name)
    )
    delivered_keys = {
        subject_key(subject)
        for subject in model.subjects
        if subject.file_id >= latest_full_file.file_id
    }
    absent_keys = model.stored.keys() - delivered_keys
    expected = [
        AttrDict(
            model.stored[subject_type, subject_id],
            subject_type=subject_type,
            subject_id=subject_id,
        )
        for subject_type, subject_id in absent_keys
    ]
    assert 0 < len(absent_keys) < len(model.stored)
    assert_rows_equal(feed_reports.absent_from_full_feed(spark, data_dir), expected)


def test_latest_full_file_can_be_gzipped(spark, tmp_path):
    file_names = {1: "old_full.xml", 2: "new_full.XML.GZ", 3: "delta.xml"}
    data_dir = write_tables(
        tmp_path,
        persons=[dict(person_id=n) for n in (1, 2, 3)],
        feed_files=[
            dict(file_id=n, file_name=name, modified_at=datetime(2025, 3, n))
            for n, name in file_names.items()
        ],
        feed_records=[
            dict(
                record_id=n,
                file_id=n,
                record_tag="Person",
                raw_xml=f'<Person id="{n}"/>',
            )
            for n in file_names
        ],
    )
    assert_rows_equal(
        feed_reports.absent_from_full_feed(spark, data_dir).select("subject_id"), [(1,)]
    )


def test_load_report(spark, data_dir):
    model = get_feed_model(data_dir)
    failure_flags = defaultdict(list)
    links = [
        AttrDict(record, faults=record.root is None)
        for record in model.records
        if record.record_tag in LINK_TAGS
    ]
    for record in model.subjects + model.entries + links:
        for tag in (record.record_tag, "ALL"):
            failure_flags[record.file_id, tag].append(bool(record.faults))
    expected = [
        (*key, len(flags), flags.count(False), sum(flags), sum(flags) / len(flags))
        for key, flags in failure_flags.items()
    ]
    assert_rows_equal(feed_reports.load_report(spark, data_dir), expected)


def test_element_census(spark, data_dir):
    model = get_feed_model(data_dir)
    element_counts = defaultdict(list)
    for record in model.records + model.list_records:
        if record.root is not None:
            for name, count in Counter(
                element.tag for element in record.root.iter()
            ).items():
                element_counts[record.record_tag, name].append(count)
    expected = [
        (*key, sum(counts), len(counts), max(counts))
        for key, counts in element_counts.items()
    ]
    assert_rows_equal(feed_reports.element_census(spark, data_dir), expected)


def test_record_size_percentiles_are_within_rank_tolerance(spark, data_dir):
    sizes_by_tag = defaultdict(list)
    for record in get_feed_model(data_dir).records:
        if record.raw_xml is not None:
            sizes_by_tag[record.record_tag].append(len(record.raw_xml.encode()))
    rows = collect_rows(feed_reports.approx_record_sizes(spark, data_dir))
    assert sorted(row.record_tag for row in rows) == sorted(sizes_by_tag)
    for row in rows:
        sizes = sorted(sizes_by_tag[row.record_tag])
        assert (row.record_count, row.max_bytes) == (len(sizes), sizes[-1])
        for percentile in (50, 90, 99):
            acceptable_sizes = [
                size
                for rank, size in enumerate(sizes, 1)
                if abs(rank - percentile * len(sizes) / 100) <= 1 + len(sizes) / 1000
            ]
            assert row[f"p{percentile}_bytes"] in acceptable_sizes


def test_delivery_changes(spark, data_dir):
    def format_value(value):
        return str(value).lower() if isinstance(value, bool) else value

    model, expected = get_feed_model(data_dir), []
    for key in model.last.keys() & model.stored.keys():
        old, new = model.stored[key], model.last[key]
        is_stale = bool(
            old.record_date and new.record_date and new.record_date < old.record_date
        )
        changed_columns = [
            name for name in STATE_COLUMNS if old.get(name) != new.get(name)
        ]
        expected += [
            (
                *key,
                name,
                format_value(old.get(name)),
                format_value(new.get(name)),
                is_stale,
            )
            for name in changed_columns
        ]
    assert_rows_equal(feed_reports.delivery_changes(spark, data_dir), expected)


def test_record_history(spark, data_dir):
    expected = []
    for key, records in groupby(
        sorted(get_feed_model(data_dir).accepted, key=subject_key), subject_key
    ):
        runs = [
            (state, list(run))
            for state, run in groupby(
                records, lambda record: [record.get(name) for name in STATE_COLUMNS]
            )
        ]
        start_file_ids = [run[0].file_id for _, run in runs] + [None]
        expected += [
            (*key, n, *state, start_file_ids[n - 1], start_file_ids[n], len(run))
            for n, (state, run) in enumerate(runs, 1)
        ]
    assert_rows_equal(feed_reports.record_history(spark, data_dir), expected)
