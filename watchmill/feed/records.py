"""Transformations shared by all record types."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchmill.functions.xml import is_sound
from watchmill.operators.frames import with_columns_computed_once
from watchmill.operators.joins import split_by_bloom_filter
from watchmill.schema import FEED_ORDER

_MIN_FILE_ID = -(2**63)


def effective_from_file_id(df: DataFrame) -> Column:
    """Return the first ``file_id`` that may reference a code or subject: ``since_file`` if set, else the minimum ID."""
    return F.coalesce(*{"since_file"} & {*df.columns}, F.lit(_MIN_FILE_ID))


def deduplicate_records(records: DataFrame) -> DataFrame:
    """Drop duplicates of records that were ingested more than once.

    Call this after parsing to shuffle only the columns needed downstream instead of the raw XML.
    """
    return records.dropDuplicates(FEED_ORDER)


def filter_well_formed(records: DataFrame) -> DataFrame:
    """Return the records whose ``raw_xml`` is a single well-formed element."""
    flagged = with_columns_computed_once(
        records, is_sound(F.col("raw_xml")).alias("is_sound")
    )
    return flagged.filter("is_sound").drop("is_sound")


def accepted(validated: DataFrame) -> DataFrame:
    """Return the accepted records, deduplicated."""
    return deduplicate_records(validated.filter("is_accepted"))


def rejected(validated: DataFrame) -> DataFrame:
    """Return the rejected records, deduplicated, as rows for ``rejected_records``."""
    subject_columns = ["subject_id"] if "subject_id" in validated.columns else []
    return deduplicate_records(validated.filter("NOT is_accepted")).select(
        *FEED_ORDER, "record_tag", *subject_columns, "reasons", "raw_xml"
    )


def with_raw_xml(df: DataFrame, records: DataFrame) -> DataFrame:
    """Join ``raw_xml`` from ``records`` onto a small ``df``, so the XML need not be carried through a load."""
    candidates, _ = split_by_bloom_filter(
        records.select(*FEED_ORDER, "raw_xml"), df.select(*FEED_ORDER)
    )
    return df.drop("raw_xml").join(deduplicate_records(candidates), FEED_ORDER, "left")


def items(
    records: DataFrame, array_column: str, *keep_columns: str | Column
) -> DataFrame:
    """Explode an array column into rows with ``keep_columns``, a 1-based ``ordinal`` and each item's fields."""
    exploded = records.select(
        *keep_columns, F.posexplode(array_column).alias("ordinal", "_item")
    )
    return exploded.select(
        *exploded.columns[:-2], (F.col("ordinal") + 1).alias("ordinal"), "_item.*"
    )
