"""Streaming upserts of persons and entities from records that may arrive out of order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from watchmill.feed.records import deduplicate_records, rejected
from watchmill.feed.subjects import ROOT_COLUMNS, validate_subjects
from watchmill.loading.merges import load_timestamp, build_subject_rows
from watchmill.operators.frames import repartition_if_small, union_all
from watchmill.schema import FEED_ORDER, ROOT_TABLES, SUBJECT_KEY
from watchmill.sources.scratch import materialize
from watchmill.sources.store import Draft, Store, Tables
from watchmill.streaming.runner import not_seen, publish_batches
from watchmill.views import get_root_rows


def start_ingest(
    records_df: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Upsert a stream of feed records into the root tables and quarantine rejected records.

    ``subject_deliveries`` tracks the feed position of each subject's latest record, so a late record
    is counted but never overwrites newer data. Lateness is unbounded, so the ids used for deduplication
    are stored in the ``ingested_records`` table rather than in streaming state. Each micro-batch reads
    and rewrites only the affected key ranges.
    """
    return publish_batches(records_df, store, "ingest", _write_batch, every=every)


def _write_batch(draft: Draft, batch_df: DataFrame) -> None:
    store, loaded_at = draft.store, load_timestamp()
    validated_df = validate_subjects(
        repartition_if_small(batch_df), store["code_lists"], ROOT_COLUMNS, keep_xml=True
    )
    validated_df = materialize(
        deduplicate_records(
            not_seen(validated_df, store, "ingested_records", FEED_ORDER)
        )
    )
    accepted_df = validated_df.filter("is_accepted")
    state_df = materialize(
        _merge_ingest_state(
            store.fetch("subject_deliveries", accepted_df.select(*SUBJECT_KEY)),
            accepted_df,
        )
    )
    updates_df = state_df.filter("is_new")
    upserts = {
        table: build_subject_rows(updates_df, subject_type, loaded_at)
        for subject_type, (table, _) in ROOT_TABLES.items()
    }
    upserts["subject_deliveries"] = state_df.select(
        *SUBJECT_KEY, *FEED_ORDER, "delivery_count"
    )
    appends = {
        "rejected_records": rejected(validated_df),
        "ingested_records": validated_df.select(*FEED_ORDER),
    }
    draft.write(upsert=upserts, append=appends)


def _merge_ingest_state(state_df: DataFrame, accepted_df: DataFrame) -> DataFrame:
    """Return the latest record and running record count per subject in a batch. ``is_new`` flags records from this batch."""
    new_df = accepted_df.withColumns(
        {"is_new": F.lit(True), "delivery_count": F.lit(1)}
    )
    latest_record = F.max_by(
        F.struct(*FEED_ORDER, *ROOT_COLUMNS, "is_new"), F.struct(*FEED_ORDER)
    )
    return (
        union_all([new_df, state_df])
        .groupBy(*SUBJECT_KEY)
        .agg(
            latest_record.alias("winner"),
            F.sum("delivery_count").alias("delivery_count"),
        )
        .select(*SUBJECT_KEY, "winner.*", "delivery_count")
    )


def get_ingested_subjects(store: Tables) -> DataFrame:
    """Return every subject with the record that last updated it and its count of accepted records."""
    return (
        get_root_rows(store)
        .join(store["subject_deliveries"], SUBJECT_KEY, "left")
        .select(
            *SUBJECT_KEY,
            "record_id",
            "record_action",
            "record_date",
            "active_status",
            "delivery_count"
        )
        .fillna({"delivery_count": 0})
    )
