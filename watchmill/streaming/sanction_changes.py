"""Change events for subjects that a feed delivery adds to or removes from a sanctions list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from watchmill.feed.records import accepted
from watchmill.feed.subjects import validate_subjects
from watchmill.operators.frames import repartition_if_small, union_all
from watchmill.operators.ordering import with_group_row_number
from watchmill.schema import FEED_ORDER, SUBJECT_KEY
from watchmill.sources.scratch import materialize
from watchmill.sources.store import Draft, Store
from watchmill.streaming.runner import not_seen, publish_batches
from watchmill.views import facts


def start_sanction_monitor(
    records_df: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain ``sanction_changes``, with one event per code that an accepted record 'added' or 'removed'.

    Each record is compared with the subject's previous record in feed order, or with the stored facts if it
    is the first. ``delivered_sanctions`` retains every record's codes so that late records can be ordered
    correctly: events are recomputed for the subjects in each micro-batch and left unchanged for all others.
    """
    return publish_batches(
        records_df, store, "sanction_watch", _write_batch, every=every
    )


def _write_batch(draft: Draft, batch_df: DataFrame) -> None:
    store = draft.store
    accepted_df = accepted(
        validate_subjects(
            repartition_if_small(batch_df), store["code_lists"], ["sanctions"]
        )
    )
    codes = F.array_distinct("sanctions.reference_code").alias("codes")
    accepted_df = materialize(accepted_df.select(*SUBJECT_KEY, *FEED_ORDER, codes))
    new_df = materialize(
        not_seen(accepted_df, store, "delivered_sanctions", [*SUBJECT_KEY, *FEED_ORDER])
    )
    history_df = store.fetch(
        "delivered_sanctions", new_df.select(*SUBJECT_KEY)
    ).unionByName(new_df)
    events_df = materialize(
        sanction_changes(history_df, facts(store, "sanction", near=new_df))
    )
    # A new record can only add to a subject's events, so the upsert never needs to delete all of them.
    draft.write(
        append={"delivered_sanctions": new_df}, upsert={"sanction_changes": events_df}
    )


def sanction_changes(history_df: DataFrame, stored_facts_df: DataFrame) -> DataFrame:
    """Derive change events from each subject's full history of ``codes``, using ``stored_facts_df`` as the initial state.

    A code counts +1 in a record and -1 in the preceding state, so unchanged codes sum to zero.
    """
    event_key = ["record_id", "reference_code", *SUBJECT_KEY]
    ordered_df = with_group_row_number(
        history_df, SUBJECT_KEY, FEED_ORDER, carry="codes"
    )
    states_df = ordered_df.selectExpr(
        "record_id", *SUBJECT_KEY, "stack(2, 1, codes, -1, previous) AS (sign, codes)"
    )
    signed_codes_df = states_df.withColumn("reference_code", F.explode("codes"))
    first_records_df = history_df.groupBy(*SUBJECT_KEY).agg(
        F.min(F.struct(*FEED_ORDER))["record_id"].alias("record_id")
    )
    baseline_df = (
        stored_facts_df.select(*SUBJECT_KEY, "reference_code")
        .dropna()
        .distinct()
        .join(first_records_df, SUBJECT_KEY)
    )
    return (
        union_all([signed_codes_df, baseline_df.withColumn("sign", F.lit(-1))])
        .groupBy(*event_key)
        .agg(F.sum("sign").alias("sign"))
        .filter("sign != 0")
        .select(
            *event_key,
            F.when(F.col("sign") > 0, "added").otherwise("removed").alias("change_kind")
        )
    )
