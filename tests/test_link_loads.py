"""Test the link load jobs against a reference model that upserts the same links row by row."""

from itertools import groupby

from tests.feed_model import link_key, get_feed_model
from tests.support import AttrDict, assert_rows_equal, collect_rows
from watchmill import Store
from watchmill.plans import link_loads


def test_upserts_associations(spark, data_dir, tmp_path):
    model = get_feed_model(data_dir)
    existing = model.table("associations")
    incoming = {
        link_key(link): AttrDict(link, start_date=None, end_date=None)
        for link in model.links
        if not link.reason
    }
    expected = [
        AttrDict(
            incoming.get(key, row),
            stored_id=row.association_id,
            outcome="updated" if key in incoming else "kept",
        )
        for row, key in zip(existing, map(link_key, existing))
    ]
    expected += [
        AttrDict(incoming[key], outcome="inserted")
        for key in incoming.keys() - map(link_key, existing)
    ]
    assert_rows_equal(
        link_loads.load_associations(spark, data_dir, store_dir=str(tmp_path)), expected
    )
    ids = {
        row.association_id
        for row in collect_rows(Store(spark, str(tmp_path))["associations"])
    }
    assert len(ids - {None}) == len(expected)


def test_duplicate_links_update_dates_but_not_date_parts(spark, data_dir):
    expected = {}
    for link in (link for link in get_feed_model(data_dir).links if not link.reason):
        endpoints = dict(
            owner_id=link.source_id,
            associate_id=link.target_id,
            associate_type=link.target_type,
        )
        row = expected.setdefault(
            link_key(link), AttrDict(link, link_kind=link.record_tag, **endpoints)
        )
        row.update(
            is_former=link.is_former, start_date=link.start_date, end_date=link.end_date
        )
    assert_rows_equal(
        link_loads.load_specific_links(spark, data_dir), expected.values()
    )


def test_quarantines_invalid_links(spark, data_dir):
    assert_rows_equal(
        link_loads.quarantine_links(spark, data_dir),
        [link for link in get_feed_model(data_dir).links if link.reason],
    )


def test_invalid_link_rejects_entire_batch(spark, data_dir, tmp_path):
    expected, committed_links = [], {}
    parsed_links = [link for link in get_feed_model(data_dir).links if link.ordinal]
    for record_id, batch in groupby(parsed_links, lambda link: link.record_id):
        links, count_before = list(batch), len(committed_links)
        invalid_count = sum(link.reason is not None for link in links)
        if not invalid_count:
            committed_links |= {link_key(link): link for link in links}
        inserted_count = len(committed_links) - count_before
        expected.append(
            (
                record_id,
                len(links),
                invalid_count,
                not invalid_count,
                inserted_count,
                0 if invalid_count else len(links) - inserted_count,
            )
        )
    assert_rows_equal(
        link_loads.commit_link_batches(spark, data_dir, store_dir=str(tmp_path)),
        expected,
    )
    written_df = Store(spark, str(tmp_path))["associations"]
    assert_rows_equal(
        written_df.drop("association_id", "start_date", "end_date", "last_updated"),
        committed_links.values(),
    )
