"""Reports on incoming feed files: contents, validation failures and the changes a load would make."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watchmill.feed.layout import LINK_LAYOUT
from watchmill.feed.lists import check_list_entries
from watchmill.feed.parsing import parse_records
from watchmill.feed.records import (
    accepted,
    deduplicate_records,
    rejected,
    filter_well_formed,
    with_raw_xml,
)
from watchmill.feed.subjects import (
    validate_subjects,
    get_latest_records,
    parse_subjects,
    parse_with_codes,
    find_unknown_codes,
)
from watchmill.functions.columns import is_true
from watchmill.functions.xml import extract_element_names
from watchmill.operators.frames import union_all
from watchmill.operators.joins import anti_join, with_match_flag
from watchmill.operators.ordering import with_group_row_number
from watchmill.schema import FEED_ORDER, SUBJECT_KEY
from watchmill.sources import drop_folder
from watchmill.sources.scratch import materialize
from watchmill.sources.store import open_inputs_and_store, open_tables
from watchmill.views import get_root_rows

# Root table columns tracked for changes because they affect screening.
TRACKED_COLUMNS = [
    "record_action",
    "active_status",
    "gender",
    "deceased",
    "entity_type",
]


def validate_feed_files(
    spark: SparkSession, data_dir: str, *, max_bytes: int = drop_folder.MAX_FILE_BYTES
) -> DataFrame:
    """Validate each file that is listed in ``feed_files`` or has records, without parsing its contents."""
    tables = open_tables(spark, data_dir)
    record_counts = (
        deduplicate_records(tables["feed_records"]).groupBy("file_id").count()
    )
    file_name = F.col("file_name")
    return (
        tables["feed_files"]
        .join(record_counts, "file_id", "full")
        .select(
            "file_id",
            "file_name",
            drop_folder.extension(file_name).alias("extension"),
            drop_folder.verdict(file_name, F.col("size_bytes"), max_bytes).alias(
                "verdict"
            ),
            F.zeroifnull("count").alias("record_count"),
        )
    )


def quarantine_records(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Quarantine rejected Person and Entity records with their raw XML. Return one row per record and reason."""
    tables, store = open_inputs_and_store(spark, data_dir, store_dir)
    validated_records = validate_subjects(tables.feed, store["code_lists"])
    written = store.publish(
        append={
            "rejected_records": with_raw_xml(
                rejected(validated_records), tables["feed_records"]
            )
        }
    )
    return written["rejected_records"].select(
        "record_id",
        F.explode("reasons").alias("reason"),
        "file_id",
        "record_tag",
        "subject_id",
    )


def missing_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each unknown code that causes rejections, with its record count and the first file that references it.

    ``is_delivered`` is true if the feed's own code lists include the code, so loading them first resolves
    the rejections. Other codes need to be raised with the feed supplier.
    """
    tables = open_tables(spark, data_dir)
    code_key = ["list_name", "code"]
    well_formed_records = parse_with_codes(tables.feed).filter("is_sound")
    unknown_codes = find_unknown_codes(
        well_formed_records, tables["code_lists"], "record_id"
    ).distinct()
    code_counts = unknown_codes.groupBy(*code_key).agg(
        F.count("*").alias("record_count"), F.min("file_id").alias("first_file_id")
    )
    feed_codes = (
        check_list_entries(tables["feed_lists"])
        .filter("is_accepted")
        .select(*code_key)
        .distinct()
    )
    return with_match_flag(code_counts, feed_codes, code_key, "is_delivered")


def absent_from_full_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored subjects missing from the latest full file and all later files. Empty if there is no full file.

    Loads never delete rows, so these subjects may have been silently removed upstream. Any well-formed
    record counts as present, even if rejected. The full file may be uncompressed or gzipped.
    """
    tables = open_tables(spark, data_dir)
    stored_subjects = get_root_rows(tables).select(
        *SUBJECT_KEY, "record_action", "record_date", "active_status"
    )
    files = tables["feed_files"].withColumn(
        "file_name", drop_folder.without_gz(F.col("file_name"))
    )
    latest_full_file = drop_folder.newest_files(files, ["full"]).first()
    if latest_full_file is None:
        return stored_subjects.limit(0)
    feed_subjects = parse_subjects(
        tables.feed.filter(F.col("file_id") >= latest_full_file.file_id), columns=()
    ).filter("is_sound")
    return anti_join(stored_subjects, feed_subjects, SUBJECT_KEY)


def load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count processed, succeeded and failed records per file and tag, with file totals under the tag 'ALL'.

    A link record succeeds if it is well-formed, even if its individual links are rejected.
    """
    tables = open_tables(spark, data_dir)
    validation_results = [
        validate_subjects(tables.feed, tables["code_lists"]),
        parse_records(tables.feed, LINK_LAYOUT, columns=()).withColumnRenamed(
            "is_sound", "is_accepted"
        ),
        check_list_entries(tables["feed_lists"]),
    ]
    records = union_all(
        df.select(*FEED_ORDER, "record_tag", "is_accepted") for df in validation_results
    ).distinct()
    processed = F.count("*")
    failed = F.count_if(~F.col("is_accepted"))
    return (
        records.groupingSets(
            [["file_id", "record_tag"], ["file_id"]], "file_id", "record_tag"
        )
        .agg(
            processed.alias("processed"),
            (processed - failed).alias("succeeded"),
            failed.alias("failed"),
            (failed / processed).alias("error_rate"),
        )
        .fillna({"record_tag": "ALL"})
    )


def element_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count XML element occurrences in the well-formed records of each tag, to detect schema drift."""
    tables = open_tables(spark, data_dir)

    def count_elements_per_record(records: DataFrame) -> DataFrame:
        with_element_names = deduplicate_records(
            filter_well_formed(records).withColumn(
                "names", extract_element_names(F.col("raw_xml"))
            )
        )
        elements = with_element_names.withColumn("element_name", F.explode("names"))
        return elements.groupBy(*FEED_ORDER, "record_tag", "element_name").count()

    return (
        union_all(map(count_elements_per_record, [tables.feed, tables["feed_lists"]]))
        .groupBy("record_tag", "element_name")
        .agg(
            F.sum("count").alias("occurrences"),
            F.count("*").alias("record_count"),
            F.max("count").alias("max_per_record"),
        )
    )


def approx_record_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum and approximate percentile record sizes per tag, in bytes. Rank error is at most 0.01%."""
    records = open_tables(spark, data_dir)["feed_records"].filter("raw_xml IS NOT NULL")
    sizes = records.select(
        *FEED_ORDER,
        "record_tag",
        F.octet_length("raw_xml").cast("bigint").alias("bytes"),
    )
    percentiles = [50, 90, 99]
    estimates = F.percentile_approx(
        "bytes", [percentile / 100 for percentile in percentiles], 10_000
    )
    return (
        sizes.distinct()
        .groupBy("record_tag")
        .agg(
            F.count("*").alias("record_count"),
            F.max("bytes").alias("max_bytes"),
            *[
                estimates[i].alias(f"p{percentile}_bytes")
                for i, percentile in enumerate(percentiles)
            ],
        )
    )


def delivery_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored values that a load would overwrite. ``is_stale`` flags incoming data older than the stored record."""
    tables = open_tables(spark, data_dir)
    compared_columns = [*TRACKED_COLUMNS, "record_date"]
    stored = get_root_rows(tables).select(
        *SUBJECT_KEY, F.struct(*compared_columns).alias("old")
    )
    incoming = get_latest_records(
        validate_subjects(tables.feed, tables["code_lists"], compared_columns),
        compared_columns,
    )
    value_pairs = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.col(f"old.{name}").cast("string").alias("old_value"),
            F.col(name).cast("string").alias("new_value"),
        )
        for name in TRACKED_COLUMNS
    ]
    is_stale = is_true(F.col("record_date") < F.col("old.record_date"))
    comparison = incoming.join(stored, SUBJECT_KEY).select(
        *SUBJECT_KEY, F.inline(F.array(*value_pairs)), is_stale.alias("is_stale")
    )
    return comparison.filter("old_value IS DISTINCT FROM new_value")


def record_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the history that upserts overwrite (SCD Type 2): one version per run of a subject's unchanged state."""
    tables = open_tables(spark, data_dir)
    records = accepted(
        validate_subjects(tables.feed, tables["code_lists"], TRACKED_COLUMNS)
    )
    records = materialize(
        records.select(
            *SUBJECT_KEY, *FEED_ORDER, F.struct(*TRACKED_COLUMNS).alias("state")
        )
    )
    changes = with_group_row_number(
        records, SUBJECT_KEY, FEED_ORDER, carry="state"
    ).filter("state IS DISTINCT FROM previous")
    version_starts = changes.select(
        *SUBJECT_KEY,
        "state",
        F.col("row_no").alias("place"),
        F.struct("file_id", F.col("row_no").alias("place")).alias("start"),
        (F.col("row_count") + 1).alias("end_place"),
    )
    return with_group_row_number(
        version_starts, SUBJECT_KEY, ["place"], carry="start"
    ).select(
        *SUBJECT_KEY,
        F.col("row_no").cast("int").alias("version_no"),
        "state.*",
        F.col("start.file_id").alias("from_file_id"),
        F.col("next.file_id").alias("to_file_id"),
        (F.coalesce("next.place", "end_place") - F.col("place")).alias("record_count"),
    )
