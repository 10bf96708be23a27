"""Tracking of pending links that arrive before their source or target subject."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from watchmill.feed.links import end_ids, parse_links
from watchmill.feed.subjects import validate_subjects, exclude_stored_subjects
from watchmill.operators.frames import repartition_if_small, union_all
from watchmill.operators.joins import semi_join, skew_aware_join
from watchmill.schema import ENTITY, LINK_ORDER, PERSON, SOURCE_KEY, SUBJECT_KEY
from watchmill.sources.scratch import materialize
from watchmill.sources.store import Draft, Store, Tables
from watchmill.streaming.runner import publish_batches
from watchmill.views import subjects

_LINK_COLUMNS = [*LINK_ORDER, *SOURCE_KEY, "target_id", "received_at"]
_WAS_HELD_FILTER = "released_at IS NULL OR released_at > received_at"
_MIN_TIMESTAMP = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"


def start_pending_link_tracker(
    records_df: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Track links that arrive before one of their endpoints, and their release times. See ``held_links``.

    A subject is available if it is already stored, or from the arrival time of its first accepted record, as
    tracked in ``subject_arrivals``. Each micro-batch evaluates its own links and the held links to its subjects.
    """
    return publish_batches(records_df, store, "link_holding", _write_batch, every=every)


def held_links(store: Tables) -> DataFrame:
    """Return links that were held for a missing endpoint. Pending links have a null ``released_at`` and never expire.

    The underlying table also retains links that a subject record processed later showed did not need to be held.
    """
    return store["held_links"].filter(_WAS_HELD_FILTER).drop("file_id", "received_at")


def _write_batch(draft: Draft, batch_df: DataFrame) -> None:
    store = draft.store
    batch_df = repartition_if_small(batch_df)
    accepted_df = validate_subjects(
        exclude_stored_subjects(batch_df, store), store["code_lists"]
    ).filter("is_accepted")
    arrivals_df = materialize(
        accepted_df.groupBy(*SUBJECT_KEY).agg(
            F.min("received_at").alias("available_at")
        )
    )
    draft.write(append={"subject_arrivals": arrivals_df})

    held_dfs = [
        store.fetch("held_links", arrivals_df.select("subject_id").toDF(id_column))
        for id_column in ("source_id", "target_id")
    ]
    affected_df = union_all(held_dfs).withColumn("was_held", F.lit(True))
    new_df = (
        parse_links(batch_df)
        .dropna(subset=["source_id", "target_id"])
        .withColumn("was_held", F.lit(False))
    )
    links_df = materialize(
        union_all([affected_df, new_df])
        .groupBy(*_LINK_COLUMNS)
        .agg(F.bool_or("was_held").alias("was_held"))
    )

    endpoints_df = end_ids(links_df)
    existing_df = subjects(store, near=endpoints_df).withColumn(
        "available_at", F.expr(_MIN_TIMESTAMP)
    )
    available_df = semi_join(
        union_all([existing_df, draft.near("subject_arrivals", endpoints_df)]),
        endpoints_df,
        ["subject_id"],
    )
    upserts_df = _with_release_time(links_df, available_df).filter(
        f"was_held OR {_WAS_HELD_FILTER}"
    )
    draft.write(
        upsert={
            "held_links": materialize(upserts_df.select(*_LINK_COLUMNS, "released_at"))
        }
    )
    draft.add_indexes("held_links_by_target")


def _with_release_time(links_df: DataFrame, available_df: DataFrame) -> DataFrame:
    """Add ``released_at``: the earliest time both the source and a person or entity with the target id were available."""
    min_times = [
        F.min(F.when(F.col("subject_type") == kind, F.col("available_at")))
        for kind in (PERSON, ENTITY)
    ]
    first_seen_df = available_df.groupBy("subject_id").agg(*min_times)
    for endpoint in ("source", "target"):
        links_df = skew_aware_join(
            links_df,
            first_seen_df.toDF(
                f"{endpoint}_id", f"{endpoint}_person_at", f"{endpoint}_entity_at"
            ),
            [f"{endpoint}_id"],
        )
    source_time = F.when(
        F.col("source_type") == PERSON, F.col("source_person_at")
    ).otherwise(F.col("source_entity_at"))
    target_time = F.least("target_person_at", "target_entity_at")
    both_available = source_time.isNotNull() & target_time.isNotNull()
    return links_df.withColumn(
        "released_at", F.when(both_available, F.greatest(source_time, target_time))
    )
