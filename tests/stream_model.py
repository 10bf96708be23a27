"""Expected final output of each streaming query, computed from the full tables in pure Python."""

from collections import Counter, defaultdict
from datetime import datetime

from tests.feed_model import get_feed_model, subject_key
from tests.store_model import full_name, listed_names, words
from tests.support import AttrDict


def expected_ingested_subjects(data_dir: str) -> list[AttrDict]:
    model = get_feed_model(data_dir)
    delivery_counts = Counter(map(subject_key, model.accepted))
    return [
        AttrDict(
            row,
            subject_type=subject_type,
            subject_id=subject_id,
            delivery_count=delivery_counts[subject_type, subject_id],
        )
        for (subject_type, subject_id), row in (model.stored | model.last).items()
    ]


def held_links(data_dir: str) -> list[AttrDict]:
    model = get_feed_model(data_dir)
    available_at = defaultdict(lambda: datetime.max)
    buffered_links = []
    available_at.update(dict.fromkeys(model.stored, datetime.min))
    for subject in model.accepted:
        available_at[subject_key(subject)] = min(
            available_at[subject_key(subject)], subject.received_at
        )
    for link in (link for link in model.links if link.source_id and link.target_id):
        target_available_at = min(
            available_at["PERSON", link.target_id],
            available_at["ENTITY", link.target_id],
        )
        if (
            ready_at := max(
                available_at[link.source_type, link.source_id], target_available_at
            )
        ) > link.received_at:
            buffered_links.append(
                AttrDict(
                    link, released_at=None if ready_at == datetime.max else ready_at
                )
            )
    return buffered_links


def sanction_changes(data_dir: str) -> list[AttrDict]:
    model = get_feed_model(data_dir)
    codes_by_subject = defaultdict(set)
    events = []
    for fact in model.facts("sanction"):
        codes_by_subject[subject_key(fact)] |= {fact.reference_code} - {None}
    for subject in model.accepted:
        old_codes, new_codes = codes_by_subject[subject_key(subject)], {
            sanction.reference_code for sanction in subject.sanction
        }
        events += [
            AttrDict(subject, reference_code=code, change_kind="added")
            for code in new_codes - old_codes
        ]
        events += [
            AttrDict(subject, reference_code=code, change_kind="removed")
            for code in old_codes - new_codes
        ]
        codes_by_subject[subject_key(subject)] = new_codes
    return events


def daily_volume(data_dir: str) -> list[tuple]:
    model = get_feed_model(data_dir)
    groups = defaultdict(list)
    totals = []
    raw_counts = Counter(
        (row.received_at.date(), row.record_tag) for row in model.table("feed_records")
    )
    for record in model.records:
        groups[record.received_at.date(), record.record_tag].append(record)
    for key, records in groups.items():
        total_bytes = sum(len((record.raw_xml or "").encode()) for record in records)
        totals.append(
            (
                *key,
                len(records),
                raw_counts[key] - len(records),
                sum(record.root is None for record in records),
                total_bytes,
            )
        )
    return totals


def alerts(data_dir: str) -> list[dict]:
    names_by_match_key = defaultdict(list)
    alerts_by_key = {}
    for name in sorted(listed_names(data_dir), key=lambda name: name.name_id):
        names_by_match_key[name.subject_type, *words(full_name(name))].append(name)
    for request in get_feed_model(data_dir).table("search_requests"):
        for name in (
            names_by_match_key[request.subject_type, *words(request.name_text)]
            if words(request.name_text)
            else ()
        ):
            alerts_by_key.setdefault(
                (request.request_id, name.subject_id), request | name
            )
    return list(alerts_by_key.values())
