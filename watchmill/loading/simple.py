"""Load the simple dialect: <person>, <entity> and <association> records."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchmill.feed.layout import SIMPLE_LAYOUT
from watchmill.feed.parsing import parse_records
from watchmill.feed.records import rejected
from watchmill.feed.rules import MISSING_VALUE, with_validation_result
from watchmill.operators.frames import union_all, union_labelled
from watchmill.operators.joins import with_match_flag
from watchmill.operators.merge import deduplicate_by_key
from watchmill.schema import FEED_ORDER, ROOT_TABLES
from watchmill.sources.scratch import materialize, scratch_scope
from watchmill.sources.store import Store

# Target table and key columns for each record tag.
SIMPLE_TABLES = {
    "person": ("simple_persons", ["person_id"]),
    "entity": ("simple_entities", ["entity_id"]),
    "association": ("simple_associations", ["person_id", "entity_id", "link_type"]),
}
# Ids are the only required fields in this dialect.
_MISSING_ID = replace(MISSING_VALUE, reason="missing_id")


def load_simple_records(store: Store, records: DataFrame) -> DataFrame:
    """Upsert simple-dialect records, keeping the latest per key. Returns all rows with their ``record_tag``.

    An association is rejected unless its person and its entity each exist in the store or in the delivery.
    """
    with scratch_scope(store.spark):
        validated = materialize(
            _validate_references(
                store,
                materialize(parse_records(records, SIMPLE_LAYOUT, rules=[_MISSING_ID])),
            )
        )
        merged = {
            table: _merge(store, validated, tag)
            for tag, (table, _) in SIMPLE_TABLES.items()
        }
        written = store.publish(
            merged, append={"rejected_records": rejected(validated)}
        )
    return union_labelled(
        "record_tag", {tag: written[table] for tag, (table, _) in SIMPLE_TABLES.items()}
    )


def _validate_references(store: Store, parsed: DataFrame) -> DataFrame:
    flagged, reject_conditions = parsed, {}
    for subject_type, (root_table, key) in ROOT_TABLES.items():
        tag = subject_type.lower()
        simple_table, _ = SIMPLE_TABLES[tag]
        stored_dfs = [
            store[table] for table in (root_table, simple_table) if table in store
        ]
        incoming = parsed.filter(F.col("is_sound") & (F.col("record_tag") == tag))
        known_ids = union_all(
            df.select(key) for df in (*stored_dfs, incoming)
        ).distinct()
        flagged = with_match_flag(flagged, known_ids, [key], f"{tag}_is_known")
        reject_conditions[f"unknown_{tag}"] = F.col(key).isNotNull() & ~F.col(
            f"{tag}_is_known"
        )
    return with_validation_result(flagged, reject_conditions)


def _merge(store: Store, validated: DataFrame, tag: str) -> DataFrame:
    table, key = SIMPLE_TABLES[tag]
    columns = [
        *FEED_ORDER,
        *[field.name for field in SIMPLE_LAYOUT.values if field.only_in == tag],
    ]
    df = validated.filter(F.col("is_accepted") & (F.col("record_tag") == tag))
    df = df.select(*columns, F.lit(True).alias("is_delivered"))
    if table in store:
        df = df.unionByName(store[table].withColumn("is_delivered", F.lit(False)))
    return deduplicate_by_key(
        df, key, ["is_delivered", *FEED_ORDER], nulls_match=True
    ).select(*columns)
