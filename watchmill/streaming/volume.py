"""Daily feed volume monitoring."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from watchmill.functions.xml import is_sound
from watchmill.operators.frames import repartition_if_small, union_all
from watchmill.schema import FEED_ORDER, TABLES
from watchmill.sources.scratch import materialize
from watchmill.sources.store import Draft, Store
from watchmill.streaming.runner import not_seen, publish_batches

_GROUP_KEY = ["received_day", "record_tag"]


def start_volume_monitor(
    records_df: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain ``daily_volume``: counts of distinct records, duplicates, malformed XML and bytes per day and tag.

    The table has only a few rows per day and is fully overwritten, so late records are always counted.
    ``measured_records`` tracks the records already counted, to detect duplicates.
    """
    return publish_batches(
        records_df, store, "volume_monitor", _write_batch, every=every
    )


def _write_batch(draft: Draft, batch_df: DataFrame) -> None:
    store, raw_xml = draft.store, F.col("raw_xml")
    metrics = {"is_sound": is_sound(raw_xml), "xml_bytes": F.octet_length(raw_xml)}
    metrics_df = repartition_if_small(batch_df).withColumns(
        {"received_day": F.col("received_at").cast("date"), **metrics}
    )
    counts_df = materialize(
        metrics_df.groupBy(*FEED_ORDER, *_GROUP_KEY, *metrics).count(), store.spark
    )
    draft.write(
        append={
            "measured_records": not_seen(
                counts_df.drop("count"), store, "measured_records", FEED_ORDER
            )
        }
    )

    # Count every row as a duplicate, then subtract one for each new record.
    duplicates_df = counts_df.selectExpr(*_GROUP_KEY, "count AS repeat_count")
    new_df = draft.written["measured_records"].selectExpr(
        *_GROUP_KEY,
        "1 AS record_count",
        "-1 AS repeat_count",
        "int(NOT is_sound) AS malformed_count",
        "xml_bytes"
    )
    totals = [
        F.zeroifnull(F.sum(name)).alias(name)
        for name in TABLES["daily_volume"].names
        if name not in _GROUP_KEY
    ]
    draft.write(
        {
            "daily_volume": union_all([store["daily_volume"], duplicates_df, new_df])
            .groupBy(*_GROUP_KEY)
            .agg(*totals)
        }
    )
