"""Clean, validate and store analyst notes on associations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchmill.functions.columns import any_of, first_matching_label
from watchmill.functions.dates import period_dates
from watchmill.functions.text import strip
from watchmill.operators.frames import conform_to_schema
from watchmill.operators.joins import semi_join, skew_aware_join, with_match_flag
from watchmill.operators.merge import with_sequential_ids
from watchmill.schema import CONFIDENCE_RANGE, TABLES, MAX_TEXT_LENGTHS
from watchmill.sources.scratch import materialize, scratch_scope
from watchmill.sources.store import Store, Tables


def validate_details(details: DataFrame, associations: DataFrame) -> DataFrame:
    """Return the notes with trimmed strings, start and end dates, and a ``reject_reason`` (null if valid).

    Each date is built from its date parts, falling back to the full date supplied with the note.
    """
    details = conform_to_schema(details, TABLES["association_details"])
    string_cols = [name for name, dtype in details.dtypes if dtype == "string"]
    cleaned_cols = {name: strip(F.col(name)) for name in string_cols}
    cleaned_cols |= {
        name: F.nullifzero(name) for name in ("association_id", "confidence_level")
    }
    date_cols = {
        name: F.coalesce(date_from_parts, name)
        for name, date_from_parts in period_dates().items()
    }
    details = details.withColumns(cleaned_cols).withColumns(date_cols)
    reject_reason = first_matching_label(
        {
            "missing_association": F.col("association_id").isNull(),
            "too_long": any_of(
                F.length(name) > MAX_TEXT_LENGTHS[name]
                for name in string_cols
                if name in MAX_TEXT_LENGTHS
            ),
            "bad_confidence": ~F.col("confidence_level").between(*CONFIDENCE_RANGE),
            "unknown_association": ~F.col("is_stored"),
        }
    )
    flagged = with_match_flag(details, associations, ["association_id"], "is_stored")
    return flagged.select(*details.columns, reject_reason.alias("reject_reason"))


def append_notes(store: Store, submissions: DataFrame) -> DataFrame:
    """Append valid ``submissions`` to ``association_details`` and the rest to ``rejected_details`` in one version.

    Submissions may have any ``association_details`` columns, including ``start_date`` and ``end_date``.
    Valid rows get sequential ids after the highest id ever stored, ordered by ``created_at`` and then by
    their submitted ``detail_id``. Returns the valid rows as written, with the original id in
    ``submitted_id``. Existing notes are not modified.
    """
    with scratch_scope(store.spark):
        association_ids = conform_to_schema(
            submissions, TABLES["association_details"]
        ).select("association_id")
        validated = materialize(
            validate_details(submissions, store.fetch("associations", association_ids))
        )
        valid = (
            validated.filter("reject_reason IS NULL")
            .selectExpr("*", "detail_id AS submitted_id")
            .drop("reject_reason")
        )
        max_id = store.highest_id("association_details")
        with_ids = with_sequential_ids(
            valid, "detail_id", max_id, ["created_at", "submitted_id"]
        )
        rejected = validated.filter("reject_reason IS NOT NULL")
        written = store.publish(
            append={"association_details": with_ids, "rejected_details": rejected}
        )
    return written["association_details"]


def with_note_counts(notes: DataFrame, tables: Tables) -> DataFrame:
    """Add the association's ``note_count`` and an ``is_latest`` flag (highest id per association) to stored notes."""
    by_association = semi_join(
        tables["association_details"], notes, ["association_id"]
    ).groupBy("association_id")
    note_stats = by_association.agg(
        F.count("*").alias("note_count"), F.max("detail_id").alias("latest_id")
    )
    joined = skew_aware_join(notes, note_stats, ["association_id"])
    return joined.withColumn(
        "is_latest", F.col("detail_id") == F.col("latest_id")
    ).drop("latest_id")
