"""Streaming alerts for screening requests that match a sanctioned subject's name."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from watchmill.functions.names import full_name
from watchmill.functions.text import bag_of_words_key
from watchmill.operators.joins import salted_join
from watchmill.schema import SUBJECT_KEY
from watchmill.sources.scratch import materialize
from watchmill.sources.store import Draft, Store
from watchmill.streaming.runner import not_seen, publish_batches
from watchmill.views import DEFAULT_REPORT_DATE, get_sanctioned_names


def start_alerts(
    requests_df: DataFrame,
    store: Store,
    every: str | None = None,
    as_of: date = DEFAULT_REPORT_DATE,
) -> StreamingQuery:
    """Append to ``screening_alerts`` for each sanctioned subject whose name has the same bag of words as a request.

    The screening list is read once, when the query starts. Duplicate requests alert only once, however late they arrive.
    """
    names_df = get_sanctioned_names(store, as_of).groupBy(
        *SUBJECT_KEY, bag_of_words_key(full_name()).alias("words")
    )
    names_df = materialize(names_df.agg(F.min("name_id").alias("name_id")))

    def write_batch(draft: Draft, batch_df: DataFrame) -> None:
        alerts_df = salted_join(
            materialize(batch_df.distinct(), store.spark),
            names_df,
            ["subject_type", "words"],
        )
        new_alerts_df = not_seen(
            materialize(alerts_df.drop("words")),
            draft.store,
            "screening_alerts",
            ["request_id", "subject_id"],
        )
        draft.write(append={"screening_alerts": new_alerts_df})

    keyed_df = requests_df.select(
        "request_id",
        "subject_type",
        "requested_at",
        bag_of_words_key(F.col("name_text")).alias("words"),
    )
    return publish_batches(keyed_df, store, "alerts", write_batch, every=every)
