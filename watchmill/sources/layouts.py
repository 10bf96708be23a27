"""Storage layouts for each table, and the optional secondary indexes a store can maintain."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchmill.functions.names import searchable_texts, text_ngram_hashes
from watchmill.schema import (
    DATED_LINK_OWNER_TYPES,
    FEED_ORDER,
    LINK_ORDER,
    SUBJECT_KEY,
    row_id,
)
from watchmill.sources.key_ranges import Layout

NAME_INDEX = "name_postings"

_SUBJECT_RANGE_KEY = ["subject_id"]
_BY_SOURCE = ["source_id", "target_id"]
_BY_TARGET = ["target_id", "source_id"]


def _range_layout(
    key: Sequence[str], id_column: str | None = None, **layout_options: Sequence[str]
) -> Layout:
    return Layout(key, is_log=False, id_column=id_column, **layout_options)


# A second key column lets a high-degree node's rows span multiple range partitions. Unlisted tables default to a plain log.
_TABLE_LAYOUTS = {
    "persons": _range_layout(["person_id"]),
    "entities": _range_layout(["entity_id"]),
    "subject_names": _range_layout(_SUBJECT_RANGE_KEY, "name_id"),
    "subject_facts": _range_layout(
        _SUBJECT_RANGE_KEY,
        "fact_id",
        grouped_by=["fact_kind"],
        sought_by=["info_source_id"],
    ),
    "information_sources": _range_layout(
        ["info_source_id"], "info_source_id", sought_by=["source_name"]
    ),
    "associations": _range_layout(
        _BY_SOURCE, "association_id", sought_by=["target_id"]
    ),
    **dict.fromkeys(
        DATED_LINK_OWNER_TYPES,
        _range_layout(
            ["owner_id", "associate_id"], "link_id", sought_by=["associate_id"]
        ),
    ),
    "association_details": _range_layout(["association_id", "detail_id"], "detail_id"),
    "checked_details": _range_layout(["association_id", "detail_id"]),
    "held_links": _range_layout(_BY_SOURCE),
    **dict.fromkeys(
        [
            "subject_origins",
            "subject_deliveries",
            "subject_arrivals",
            "delivered_sanctions",
            "sanction_changes",
        ],
        _range_layout(_SUBJECT_RANGE_KEY),
    ),
    **dict.fromkeys(
        ["ingested_records", "measured_records", "rejected_records", "rejected_links"],
        Layout(FEED_ORDER),
    ),
    **dict.fromkeys(
        ["load_ledger", "name_changes", "fact_changes", "profile_changes"],
        Layout(["file_id"]),
    ),
    "seen_files": Layout(["file_id"], id_column="file_id"),
    "screening_alerts": Layout(["request_id"]),
}

# Key columns for upserts and deletes, for tables that are not keyed by their first column.
_ROW_KEYS = {
    **dict.fromkeys(
        ["subject_origins", "subject_deliveries", "sanction_changes"], SUBJECT_KEY
    ),
    "held_links": LINK_ORDER,
}


class Index(NamedTuple):
    """A secondary index on ``table``, range-partitioned by ``key``. Rows are copied, or transformed by ``derive`` if set."""

    table: str
    key: Sequence[str]
    derive: Callable[[DataFrame], DataFrame] | None = None

    def rows(self, table_df: DataFrame) -> DataFrame:
        return self.derive(table_df) if self.derive else table_df


def name_postings(names: DataFrame) -> DataFrame:
    """Return one posting per n-gram of each name's searchable texts, including ``text`` so searches avoid a name lookup."""
    texts_df = names.select(
        *SUBJECT_KEY, "name_id", F.explode(searchable_texts()).alias("text")
    )
    return texts_df.select(
        F.explode(text_ngram_hashes(F.col("text"))).alias("gram"), "*"
    )


LINK_INDEXES = {
    "associations_by_target": Index("associations", _BY_TARGET),
    **{
        f"{table}_by_associate": Index(table, ["associate_id", "owner_id"])
        for table in DATED_LINK_OWNER_TYPES
    },
}
INDEXES = LINK_INDEXES | {
    NAME_INDEX: Index("subject_names", ["gram", "subject_id"], name_postings),
    "information_sources_by_name": Index("information_sources", ["source_name"]),
    "held_links_by_target": Index("held_links", _BY_TARGET),
}


def get_layout(name: str) -> Layout:
    """Return the storage layout of a table or index."""
    return (
        _range_layout(INDEXES[name].key)
        if name in INDEXES
        else _TABLE_LAYOUTS.get(name, Layout())
    )


def row_key(name: str) -> list[str]:
    """Return the key columns for upserts and deletes. An index uses the row key of its base table."""
    table = INDEXES[name].table if name in INDEXES else name
    return _ROW_KEYS.get(table) or [row_id(table)]
