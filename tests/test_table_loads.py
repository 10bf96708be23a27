"""Compare single-table loads with a reference model that writes the same records row by row."""

from collections import Counter

import pytest

from tests.feed_model import (
    Node,
    get_feed_model,
    period_dates,
    strip,
    subject_key,
    parse_date,
)
from tests.support import AttrDict, assert_rows_equal, collect_rows
from watchmill import Store
from watchmill.plans import table_loads


def upserted(stored: dict, incoming: dict) -> list[AttrDict]:
    merged = {key: AttrDict(row, outcome="kept") for key, row in stored.items()}
    merged |= {
        key: AttrDict(row, outcome="updated" if key in stored else "inserted")
        for key, row in incoming.items()
    }
    return list(merged.values())


def test_upserts_code_lists(spark, data_dir):
    model = get_feed_model(data_dir)
    stored = {(row.list_name, row.code): row for row in model.table("code_lists")}
    incoming = {
        (entry.list_name, entry.code): AttrDict(entry)
        for entry in model.entries
        if not entry.faults
    }
    merged = stored | incoming
    for entry in incoming.values():
        if (
            entry.list_name == "sanctions_reference"
            and ("description2", str(entry.parent_code)) not in merged
        ):
            entry["parent_code"] = None
    assert_rows_equal(
        table_loads.load_reference_lists(spark, data_dir), upserted(stored, incoming)
    )


@pytest.mark.parametrize(
    ("job", "kind"),
    [(table_loads.load_persons, "PERSON"), (table_loads.load_entities, "ENTITY")],
)
def test_upserts_root_tables(spark, data_dir, job, kind):
    model = get_feed_model(data_dir)
    stored, incoming = (
        {key: row for key, row in rows.items() if key[0] == kind}
        for rows in (model.stored, model.last)
    )
    assert_rows_equal(job(spark, data_dir), upserted(stored, incoming))


def test_sets_last_updated_only_for_incoming_persons(spark, odd_dir, tmp_path):
    table_loads.load_persons(spark, odd_dir, store_dir=str(tmp_path))
    updated_df = (
        Store(spark, str(tmp_path))["persons"]
        .filter("last_updated IS NOT NULL")
        .select("person_id")
    )
    assert_rows_equal(
        updated_df,
        [
            (subject_id,)
            for kind, subject_id in get_feed_model(odd_dir).last
            if kind == "PERSON"
        ],
    )


def test_upserts_information_sources_by_name(spark, data_dir):
    model = get_feed_model(data_dir)
    sources = [
        AttrDict(row, mentions=0, is_new=False)
        for row in model.table("information_sources")
    ]
    for mention in (source for subject in model.accepted for source in subject.source):
        if all(row.source_name != mention.source_name for row in sources):
            next_id = max((row.info_source_id for row in sources), default=0) + 1
            sources.append(
                AttrDict(
                    info_source_id=next_id,
                    source_name=mention.source_name,
                    mentions=0,
                    is_new=True,
                )
            )
        for row in sources:
            if row.source_name == mention.source_name:
                row.update(
                    {name: value for name, value in mention.items() if value},
                    mentions=row.mentions + 1,
                )
    assert_rows_equal(table_loads.load_information_sources(spark, data_dir), sources)


def test_inserts_only_new_source_links(spark, data_dir):
    model, new_links = get_feed_model(data_dir), {}
    names_by_id = {
        row.info_source_id: row.source_name
        for row in model.table("information_sources")
    }
    existing_pairs = {
        (*subject_key(fact), names_by_id.get(fact.info_source_id))
        for fact in model.facts("source")
    }
    for subject in model.accepted:
        for source in subject.source:
            if (
                pair := (*subject_key(subject), source.source_name)
            ) not in existing_pairs:
                stored_id = min(
                    (
                        key
                        for key, name in names_by_id.items()
                        if name == source.source_name
                    ),
                    default=None,
                )
                new_links.setdefault(pair, (*pair, stored_id, subject.record_id))
    assert_rows_equal(
        table_loads.link_subject_sources(spark, data_dir), new_links.values()
    )


def test_linking_sources_is_idempotent(spark, odd_dir, tmp_path):
    assert not table_loads.link_subject_sources(
        spark, odd_dir, store_dir=str(tmp_path)
    ).isEmpty()
    sources = collect_rows(Store(spark, str(tmp_path))["information_sources"])
    assert table_loads.link_subject_sources(
        spark, odd_dir, store_dir=str(tmp_path)
    ).isEmpty()
    assert_rows_equal(Store(spark, str(tmp_path))["information_sources"], sources)


def test_replaces_names_of_incoming_subjects(spark, data_dir):
    model = get_feed_model(data_dir)
    unchanged = [
        AttrDict(row, stored_id=row.name_id)
        for row in model.table("subject_names")
        if subject_key(row) not in model.last
    ]
    incoming = [
        AttrDict(subject, **name)
        for subject in model.last.values()
        for name in subject.names
    ]
    assert_rows_equal(
        table_loads.replace_delivered_names(spark, data_dir), unchanged + incoming
    )


def test_conflicting_names_are_skipped(spark, data_dir, tmp_path):
    model, inserted = get_feed_model(data_dir), []
    existing_keys = {
        (*subject_key(row), row.name_type, row.is_primary)
        for row in model.table("subject_names")
    }
    for subject in model.accepted:
        for ordinal, name in enumerate(subject.names, 1):
            key = (*subject_key(subject), name.name_type, name.is_primary)
            if None in key or key not in existing_keys:
                existing_keys.add(key)
                main_name = name.entity_name or name.surname or name.single_string_name
                inserted.append(
                    AttrDict(subject, **name, ordinal=ordinal, main_name=main_name)
                )
    assert_rows_equal(
        table_loads.insert_names_skip_conflicts(
            spark, data_dir, store_dir=str(tmp_path)
        ),
        inserted,
    )
    id_counts = Counter(
        row.name_id
        for row in collect_rows(Store(spark, str(tmp_path))["subject_names"])
    )
    assert (
        len(id_counts)
        == id_counts.total()
        == len(model.table("subject_names")) + len(inserted)
    )


def test_normalizes_and_validates_association_details(spark, data_dir):
    model, expected = get_feed_model(data_dir), []
    stored_ids = {row.association_id for row in model.table("associations")}
    for raw in model.table("association_details"):
        row = AttrDict(
            {
                name: strip(value) if isinstance(value, str) else value
                for name, value in raw.items()
            }
        )
        row.update(
            association_id=row.association_id or None,
            confidence_level=row.confidence_level or None,
        )
        violations = {
            "missing_association": row.association_id is None,
            "too_long": any(
                len(text or "") > 20
                for text in (row.start_month, row.end_month, row.verification_status)
            ),
            "bad_confidence": row.confidence_level not in (None, 1, 2, 3, 4, 5),
            "unknown_association": row.association_id not in stored_ids,
        }
        expected.append(
            AttrDict(
                row,
                **period_dates(row),
                reject_reason=next(filter(violations.get, violations), None),
            )
        )
    assert_rows_equal(table_loads.load_association_details(spark, data_dir), expected)


def test_loads_simple_dialect(spark, data_dir):
    model, rows = get_feed_model(data_dir), {}
    for record in (record for record in model.records if record.root is not None):
        node = Node(record.root, set())
        if record.record_tag == "person" and (key := node.number("@id", 64)):
            names = dict(
                first_name=node.text("firstName"), main_name=node.text("lastName")
            )
            rows["PERSON", key] = AttrDict(
                record,
                person_id=key,
                event_date=parse_date(node.text("dateOfBirth")),
                **names,
            )
        elif record.record_tag == "entity" and (key := node.number("@id", 64)):
            rows["ENTITY", key] = AttrDict(
                record,
                entity_id=key,
                main_name=node.text("name"),
                notes=node.text("description"),
            )
        elif record.record_tag == "association":
            link = dict(
                person_id=node.number("personId", 64),
                entity_id=node.number("entityId", 64),
            )
            link["link_type"] = node.text("type")
            rows[tuple(link.values())] = AttrDict(
                record, event_date=parse_date(node.text("startDate")), **link
            )
    known_keys = {*model.stored, *rows}
    expected = [
        row
        for row in rows.values()
        if row.record_tag != "association"
        or {("PERSON", row.person_id), ("ENTITY", row.entity_id)} <= known_keys
    ]
    assert_rows_equal(table_loads.load_simple_feed(spark, data_dir), expected)
