"""Merge a delivery into each table of a draft, without publishing it.

A merge rewrites only the key ranges affected by the delivery and tags each row in them with an
``outcome``: inserted, updated or kept. New rows get sequential ids after the highest id ever stored in their table.
"""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchmill.feed.records import accepted, items, effective_from_file_id
from watchmill.functions.dates import period_dates
from watchmill.functions.text import parse_strict_int
from watchmill.operators.frames import union_all
from watchmill.operators.joins import order_keys_ids_first, skew_aware_join
from watchmill.operators.merge import (
    INSERTED,
    KEPT,
    assign_ids_to_inserted,
    deduplicate_by_key,
    upsert,
    with_sequential_ids,
)
from watchmill.schema import (
    DATED_LINK_KEY,
    FACT_FIELDS,
    FACT_LISTS,
    FEED_ORDER,
    LINK_ORDER,
    NATURAL_KEYS,
    PERIOD_COLUMNS,
    ROOT_TABLES,
    SUBJECT_KEY,
    TABLES,
    row_id,
)
from watchmill.sources.scratch import materialize
from watchmill.sources.store import Draft, Tables
from watchmill.views import filter_by_subject_type

DATED_LINK_TABLES = {
    "PublicFigure": "public_figure_links",
    "SpecialEntity": "special_entity_links",
}
# Columns updated when an existing link is delivered again.
LINK_STATE = ["is_former", "start_date", "end_date"]

# Maps each array column of a parsed record to its fact kind. Sources are referenced by id instead.
_FACT_GROUPS = {FACT_LISTS[kind]: kind for kind in FACT_FIELDS} | {
    "company_details": "address"
}


def load_timestamp() -> Column:
    """Return the current UTC time as a literal, so all tables and retries of a load share one timestamp."""
    return F.lit(datetime.now(UTC).replace(tzinfo=None).isoformat()).cast(
        "timestamp_ntz"
    )


def read_with_outcomes(draft: Draft, table: str) -> DataFrame:
    """Read all rows of a table after a merge, each with its ``outcome``."""
    return draft.whole(table).fillna({"outcome": KEPT})


def get_known_codes(
    stored: DataFrame, entries: DataFrame, file_by_file: bool = False
) -> DataFrame:
    """Return distinct stored or accepted codes. With ``file_by_file``, a new code is effective from its first file."""
    since_file = F.when(F.lit(file_by_file), F.col("file_id"))
    all_codes = union_all(
        [stored, entries.filter("is_accepted").withColumn("since_file", since_file)]
    )
    return all_codes.groupBy("list_name", "code").agg(
        F.min(effective_from_file_id(all_codes)).alias("since_file")
    )


def merge_code_lists(
    stored: DataFrame, entries: DataFrame, file_by_file: bool = False
) -> DataFrame:
    """Upsert accepted code list entries, nulling a sanctions list's category if it is not in ``get_known_codes``."""
    key = ["list_name", "code"]
    columns = TABLES["code_lists"].names
    categories = get_known_codes(stored, entries, file_by_file).filter(
        "list_name = 'description2'"
    )
    categories = categories.select(
        parse_strict_int(F.col("code")).alias("parent_code"), "since_file"
    )
    entries = entries.filter("is_accepted").select(*columns, *FEED_ORDER)
    incoming = skew_aware_join(
        deduplicate_by_key(entries, key, FEED_ORDER), categories, ["parent_code"]
    )
    is_parent_valid = (F.col("since_file") <= F.col("file_id")) | (
        F.col("list_name") != "sanctions_reference"
    )
    incoming = incoming.withColumn(
        "parent_code", F.when(is_parent_valid, F.col("parent_code"))
    )
    return upsert(stored, incoming.select(*columns), key)


def build_subject_rows(
    latest_records: DataFrame, subject_type: str, loaded_at: Column
) -> DataFrame:
    """Build person or entity table rows from ``latest_records``, which has one record per subject."""
    table, key = ROOT_TABLES[subject_type]
    subjects = filter_by_subject_type(latest_records, subject_type).withColumns(
        {key: F.col("subject_id"), "last_updated": loaded_at}
    )
    return subjects.select(*TABLES[table].names)


def merge_subjects(
    draft: Draft, latest_records: DataFrame, subject_type: str, loaded_at: Column
) -> None:
    """Upsert the persons or entities in ``latest_records``."""
    (table, key), incoming = ROOT_TABLES[subject_type], build_subject_rows(
        latest_records, subject_type, loaded_at
    )
    draft.rewrite(table, incoming, lambda stored: upsert(stored, incoming, [key]))


def extract_source_mentions(validated: DataFrame) -> DataFrame:
    """Return one row per Source element of each accepted record."""
    return items(accepted(validated), "sources", *SUBJECT_KEY, *FEED_ORDER)


def build_source_upserts(
    tables: Tables, mentions: DataFrame, loaded_at: Column
) -> DataFrame:
    """Build upsert rows for the mentioned source names, with a ``mentions`` count. Nulls never overwrite values.

    New names get consecutive ids in order of first mention.
    """
    mention_order = F.struct(*FEED_ORDER, "ordinal")
    detail_cols = ["source_description", "source_url"]
    incoming = materialize(
        mentions.groupBy("source_name").agg(
            *[
                F.max_by(name, F.when(F.col(name).isNotNull(), mention_order)).alias(
                    name
                )
                for name in detail_cols
            ],
            F.count("*").alias("mentions"),
            F.min(mention_order).alias("first_mention"),
        )
    )
    stored = materialize(
        tables.fetch("information_sources", incoming.select("source_name"))
    )
    stored_with_mentions = stored.withColumn("mentions", F.lit(0).cast("bigint"))
    merged = upsert(
        stored_with_mentions,
        incoming,
        ["source_name"],
        refresh=[*detail_cols, "mentions"],
        nulls_overwrite=False,
    )
    created_at = F.when(F.col("outcome") == INSERTED, loaded_at).otherwise(
        F.col("created_at")
    )
    max_id = tables.highest_id("information_sources")
    with_ids = assign_ids_to_inserted(
        merged.withColumn("created_at", created_at),
        "info_source_id",
        max_id,
        ["first_mention"],
    )
    return materialize(with_ids.select(*stored.columns, "mentions", "outcome"))


def get_source_ids(sources: DataFrame) -> DataFrame:
    """Return the id used to cite each source name, taking the smallest if the name has several."""
    return sources.groupBy("source_name").agg(
        F.min("info_source_id").alias("info_source_id")
    )


def build_source_facts(citations: DataFrame, sources: DataFrame) -> DataFrame:
    """Build facts linking subjects to the sources they cite, joining on ``source_name``."""
    resolved = skew_aware_join(
        citations, get_source_ids(sources), ["source_name"], "inner"
    )
    return resolved.select(
        *SUBJECT_KEY, F.lit("source").alias("fact_kind"), "info_source_id"
    )


def build_name_rows(records: DataFrame) -> DataFrame:
    """Explode the records' names into ``subject_names`` rows, keeping ``record_id``."""
    return records.select(*SUBJECT_KEY, "record_id", F.inline("names"))


def build_fact_rows(records: DataFrame, sources: DataFrame) -> DataFrame:
    """Build ``subject_facts`` rows from the records, with one citation per record and source name."""
    return union_all(
        [
            extract_non_source_facts(records),
            build_source_facts(extract_citations(records), sources),
        ]
    )


def extract_non_source_facts(records: DataFrame, *extra_cols: str) -> DataFrame:
    """Extract facts of every kind except 'source', along with the record's ``extra_cols``."""
    with_dates = records.withColumn(
        "sanctions", F.transform("sanctions", _with_sanction_dates)
    )
    return with_dates.select(
        *SUBJECT_KEY,
        *extra_cols,
        F.inline(
            F.concat(*[_to_fact_structs(*group) for group in _FACT_GROUPS.items()])
        ),
    )


def extract_citations(records: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one row per distinct ``source_name`` in each record, along with the record's ``extra_cols``."""
    return records.select(
        *SUBJECT_KEY,
        *extra_cols,
        F.explode(F.array_distinct("sources.source_name")).alias("source_name"),
    )


def _with_sanction_dates(sanction: Column) -> Column:
    dates = period_dates(sanction)
    return F.struct(
        *[
            dates.get(name, sanction[name]).alias(name)
            for name in FACT_FIELDS["sanction"].names
        ]
    )


def _to_fact_structs(array_col: str, kind: str) -> Column:
    """Convert array elements to the common fact schema, setting the field for ``kind`` and leaving the rest null."""
    columns = ", ".join(
        f"{'item' if field_kind == kind else 'NULL'} AS {field_kind}_fact"
        for field_kind in FACT_FIELDS
    )
    return F.expr(
        f"transform({array_col}, item -> struct('{kind}' AS fact_kind, {columns}))"
    )


def prepare_child_rows(
    tables: Tables, table: str, incoming: DataFrame, loaded_at: Column
) -> DataFrame:
    """Add the load timestamp and ids never before used in ``table`` to incoming names or facts."""
    return with_sequential_ids(
        incoming, row_id(table), tables.highest_id(table)
    ).withColumn("created_at", loaded_at)


def replace_children(
    draft: Draft,
    table: str,
    incoming: DataFrame,
    loaded_at: Column,
    replaced: DataFrame,
) -> None:
    """Delete the stored names or facts of the ``replaced`` subjects, then insert the incoming rows."""
    new_rows = prepare_child_rows(draft, table, incoming, loaded_at)
    affected_keys = new_rows.select("subject_id").union(replaced.select("subject_id"))
    draft.rewrite(
        table, affected_keys, lambda stored: merge_children(stored, new_rows, replaced)
    )


def merge_children(
    stored: DataFrame, new_rows: DataFrame, replaced: DataFrame
) -> DataFrame:
    """Union ``new_rows`` with the stored rows of all subjects not in ``replaced``."""
    retained = skew_aware_join(
        stored,
        replaced.select(*SUBJECT_KEY),
        order_keys_ids_first(SUBJECT_KEY),
        "left_anti",
    )
    return union_all(
        [
            retained.withColumn("outcome", F.lit(KEPT)),
            new_rows.withColumn("outcome", F.lit(INSERTED)),
        ]
    )


def merge_associations(
    draft: Draft, links: DataFrame, loaded_at: Column, null_codes_match: bool = False
) -> None:
    """Upsert valid links into ``associations``. Feed dates are stored only in the dated link tables."""
    key = order_keys_ids_first(NATURAL_KEYS["associations"])
    incoming = links.select(*key, "is_former", *LINK_ORDER)
    incoming = deduplicate_by_key(
        incoming, key, LINK_ORDER, nulls_match=null_codes_match
    ).drop(*LINK_ORDER)
    null_date = F.lit(None).cast("date")
    incoming = incoming.withColumns(
        {"start_date": null_date, "end_date": null_date, "last_updated": loaded_at}
    )
    _merge_links(
        draft, "associations", links, incoming, key, nulls_match=null_codes_match
    )


def merge_dated_links(
    draft: Draft,
    links: DataFrame,
    record_tag: str,
    loaded_at: Column,
    null_codes_match: bool = False,
) -> None:
    """Upsert valid links for one record tag. A match updates ``is_former`` and the dates, but never the date parts."""
    column_mapping = {
        "source_id": "owner_id",
        "target_id": "associate_id",
        "target_type": "associate_type",
    }
    tag_links = links.filter(F.col("record_tag") == record_tag).withColumnsRenamed(
        column_mapping
    )
    with_dates = tag_links.withColumns(period_dates()).select(
        *DATED_LINK_KEY, *LINK_STATE, *PERIOD_COLUMNS, *LINK_ORDER
    )
    incoming = deduplicate_by_key(
        with_dates,
        DATED_LINK_KEY,
        LINK_ORDER,
        from_first=PERIOD_COLUMNS,
        nulls_match=null_codes_match,
    )
    incoming = incoming.drop(*LINK_ORDER).withColumn("created_at", loaded_at)
    table = DATED_LINK_TABLES[record_tag]
    _merge_links(
        draft,
        table,
        tag_links,
        incoming,
        DATED_LINK_KEY,
        refresh=LINK_STATE,
        nulls_match=null_codes_match,
    )


def _merge_links(
    draft: Draft,
    table: str,
    affected_keys: DataFrame,
    incoming: DataFrame,
    key: Sequence[str],
    **upsert_kwargs,
) -> None:
    incoming = materialize(incoming)

    def upsert_links(stored: DataFrame) -> DataFrame:
        upserted = upsert(stored, incoming, key, sifted=True, **upsert_kwargs)
        return assign_ids_to_inserted(upserted, row_id(table), draft.highest_id(table))

    draft.rewrite(table, affected_keys, upsert_links)
