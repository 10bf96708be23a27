"""Check that a store stays consistent across many changes, using row-by-row reference models."""

import random
from collections import Counter, defaultdict

import pytest

from tests.feed_model import count_facts, link_key, subject_key
from tests.metering import capture_metrics
from tests.support import AttrDict, assert_rows_equal, create_feed_df, collect_rows
from watchmill import Store
from watchmill.loading import sync
from watchmill.loading.sync import sync_profiles
from watchmill.schema import CORE_TABLES, DATED_LINK_OWNER_TYPES, FACT_FIELDS, row_id
from watchmill.sources.layouts import get_layout

TABLES_WITH_IDS = [table for table in CORE_TABLES if get_layout(table).id_column]
LINK_TABLES = {"associations": None, **DATED_LINK_OWNER_TYPES}
COMPARED_FIELDS = {kind: fields.names for kind, fields in FACT_FIELDS.items()} | {
    "source": ["source_name"]
}
COMPARED_FIELDS |= {
    "name": CORE_TABLES["subject_names"].names[3:-1],
    "sanction": ["reference_code", "start_date", "end_date"],
}


class ReferenceStore:
    """In-memory model of the store state that ``maintain_store`` needs: each row's ID and foreign keys."""

    def __init__(self, model):
        self.model = model
        self.actions = {
            subject: row.record_action for subject, row in model.stored.items()
        }
        tables = [table for table in TABLES_WITH_IDS if table != "information_sources"]
        self.rows = {
            table: [AttrDict(row, id=row[row_id(table)]) for row in model.table(table)]
            for table in tables
        }
        for table, owner_type in DATED_LINK_OWNER_TYPES.items():
            for row in self.rows[table]:
                row.update(source_type=owner_type, source_id=row.owner_id)
                row.update(target_type=row.associate_type, target_id=row.associate_id)
        self.spent = {
            table: max([0, *[row.id for row in rows]])
            for table, rows in self.rows.items()
        }

    def keep(self, table: str, predicate) -> None:
        self.rows[table] = list(filter(predicate, self.rows[table]))

    def add(self, table: str, row: AttrDict) -> None:
        self.spent[table] += 1
        self.rows[table].append(AttrDict(row, id=self.spent[table]))

    def purge(self) -> None:
        remaining = self.actions = {
            subject: action
            for subject, action in self.actions.items()
            if action != "del"
        }
        for table in ("subject_names", "subject_facts"):
            self.keep(table, lambda row: subject_key(row) in remaining)
        for table in LINK_TABLES:
            self.keep(
                table,
                lambda row: link_key(row)[:2] in remaining
                and link_key(row)[2:4] in remaining,
            )
        association_ids = {row.id for row in self.rows["associations"]}
        self.keep(
            "association_details", lambda row: row.association_id in association_ids
        )

    def load(self, records: list) -> None:
        codes = set(self.model.entry_names)
        latest = {
            subject_key(record): record
            for record in self.model.read_subjects(records, codes)
            if not record.faults
        }
        self.actions |= {
            subject: record.record_action for subject, record in latest.items()
        }
        for table in ("subject_names", "subject_facts"):
            self.keep(table, lambda row: subject_key(row) not in latest)
            for record in latest.values():
                for _ in range(
                    len(record.names)
                    if table == "subject_names"
                    else sum(count_facts([record]).values())
                ):
                    self.add(table, record)
        valid_links = [
            link
            for link in self.model.read_links(records, set(self.actions), codes)
            if not link.reason
        ]
        for table, owner_type in LINK_TABLES.items():
            existing_keys = set(map(link_key, self.rows[table]))
            for link in valid_links:
                if (
                    owner_type in (None, link.source_type)
                    and link_key(link) not in existing_keys
                ):
                    existing_keys.add(link_key(link))
                    self.add(table, link)


def count_stored_items(read_table) -> dict[tuple, Counter]:
    """Count each subject's names and facts by their compared fields. Exported rows never resolve to a source added by a load."""
    items = defaultdict(Counter)
    sources = {row.info_source_id: row for row in read_table("information_sources")}
    for row in read_table("subject_names") + read_table("subject_facts"):
        section = row.fact_kind or "name"
        fields = row.get(f"{section}_fact") or {} if section in FACT_FIELDS else row
        if (source := sources.get(row.info_source_id)) and (
            row.created_at or not source.created_at
        ):
            fields = dict(fields, source_name=source.source_name)
        items[subject_key(row)][
            section, *map(fields.get, COMPARED_FIELDS.get(section, ()))
        ] += 1
    return items


def count_delivered_items(record: AttrDict) -> Counter:
    sections = AttrDict(
        record, name=record.names, address=record.address + (record.company or [])
    )
    sections["source"] = {
        source.source_name: source for source in record.source
    }.values()
    return Counter(
        (kind, *map(item.get, fields))
        for kind, fields in COMPARED_FIELDS.items()
        for item in sections.get(kind, [])
    )


def test_reinserted_name_gets_new_id_and_sync_is_idempotent(spark):
    def make_person_records(*surnames: str) -> list[str]:
        values = "".join(
            f"<NameValue><Surname>{surname}</Surname></NameValue>"
            for surname in surnames
        )
        return [
            f'<Person id="1"><NameDetails><Name>{values}</Name></NameDetails></Person>'
        ]

    store = Store(spark)
    changes_df = sync_profiles(
        store.draft(),
        create_feed_df(
            spark,
            make_person_records(*"AAB"),
            make_person_records(*"A"),
            make_person_records(*"BA"),
        ),
    )
    assert_rows_equal(
        changes_df.select("file_id", "kept", "added", "removed"),
        [(1, 0, 3, 0), (2, 1, 0, 2), (3, 1, 1, 0)],
    )
    assert store.highest_id("subject_names") == 4

    files_before = store["subject_names"].inputFiles()
    assert sync_profiles(
        store.draft(), create_feed_df(spark, make_person_records(*"AB"))
    ).isEmpty()
    assert store["subject_names"].inputFiles() == files_before


def test_items_of_unskewed_subjects_are_shuffled_once(spark):
    subject_exprs = [
        "'PERSON' AS subject_type",
        "id div 200 AS subject_id",
        "'name' AS section",
    ]
    state_exprs = ["id % 2 AS state", "if(id % 2 = 0, 1, NULL) AS next_file_id"]
    items_df = spark.range(2000).selectExpr(
        *subject_exprs, *state_exprs, "string(id div 4) AS item", "id AS name_id"
    )
    with capture_metrics(spark) as metrics:
        assert len(collect_rows(sync._with_lifecycle(items_df, "name_id"))) == 2000
    assert metrics.rows_shuffled < 2100


@pytest.mark.parametrize("crowd", [3, 100], ids=["crowded", "ordinary"])
def test_row_is_removed_by_first_file_that_omits_it_from_its_subject(
    spark, monkeypatch, crowd
):
    def make_person_xml(person_id: int, surnames: str) -> str:
        values = "".join(
            f"<NameValue><Surname>{surname}</Surname></NameValue>"
            for surname in surnames
        )
        return f'<Person id="{person_id}"><NameDetails><Name>{values}</Name></NameDetails></Person>'

    monkeypatch.setattr(sync, "_CROWD", crowd)
    store = Store(spark)
    files = [
        [make_person_xml(1, "AAB"), make_person_xml(2, "C")],
        [make_person_xml(1, "AAB")],
        [make_person_xml(1, "A"), make_person_xml(2, "D")],
        [make_person_xml(1, "B")],
    ]
    sync_profiles(store.draft(), create_feed_df(spark, *files))
    lifecycles = defaultdict(dict)
    for change in collect_rows(store["name_changes"]):
        lifecycles[change.name_id, change.surname][change.change_kind] = change.file_id
    actual = Counter(
        (surname, lifecycle["added"], lifecycle.get("removed"))
        for (_, surname), lifecycle in lifecycles.items()
    )
    assert actual == Counter(
        [
            ("A", 1, 3),
            ("A", 1, 4),
            ("B", 1, 3),
            ("B", 4, None),
            ("C", 1, 3),
            ("D", 3, None),
        ]
    )
    assert_rows_equal(
        store["subject_names"].select("subject_id", "surname"), [(1, "B"), (2, "D")]
    )
