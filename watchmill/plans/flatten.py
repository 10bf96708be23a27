"""Flatten the nested elements of person and entity feed records into rows.

These jobs reflect the raw feed: they read every well-formed record that has an id, even if it
would fail validation or a later record supersedes it. ``ordinal`` is an element's position among
elements of the same kind within the record. Each job parses only the elements it returns.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from watchmill.feed.layout import SUBJECT_LAYOUT
from watchmill.feed.records import items, deduplicate_records
from watchmill.feed.subjects import SUBJECT_TAGS, parse_subjects, repeats_type
from watchmill.functions.columns import any_of
from watchmill.functions.dates import (
    date_from_complete_parts,
    period_dates,
    date_part_columns,
)
from watchmill.schema import (
    DESCRIPTION_LISTS,
    ENTITY,
    FACT_FIELDS,
    NAME_PARTS,
    PERSON,
    ROOT_TABLES,
    SUBJECT_KEY,
)
from watchmill.sources.store import Tables, open_tables
from watchmill.views import decode

_ITEM_KEY = ["record_id", "ordinal"]


def _records(feed: DataFrame, *groups: str) -> DataFrame:
    # XML tag names cannot be escaped, so records without this substring can be skipped before parsing.
    outer_tags = [
        f"<{group.path[0].element}" for group in SUBJECT_LAYOUT.narrowed(*groups).groups
    ]
    filtered_feed = feed.filter(
        any_of(F.col("raw_xml").contains(tag) for tag in outer_tags)
    )
    return deduplicate_records(
        parse_subjects(filtered_feed, groups).filter(
            "is_sound AND subject_id IS NOT NULL"
        )
    )


def _filter_records_by_type(tables: Tables, subject_type: str, group: str) -> DataFrame:
    """Return the records of one subject type, with ``subject_id`` renamed to its root table's key."""
    _, id_column = ROOT_TABLES[subject_type]
    filtered_feed = tables.feed.filter(
        F.col("record_tag") == SUBJECT_TAGS[subject_type]
    )
    return _records(filtered_feed, group).withColumnRenamed("subject_id", id_column)


def _explode_group(records: DataFrame, group: str, *subject_columns: str) -> DataFrame:
    exploded = items(records, group, "record_id", *subject_columns)
    return exploded.select(*_ITEM_KEY, *exploded.drop(*_ITEM_KEY).columns)


def _name_columns(subject_type: str) -> list[str]:
    return ["name_type", "name_type_id", *NAME_PARTS[subject_type], "is_primary"]


def flatten_person_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per person name in the feed."""
    names = _explode_group(
        _filter_records_by_type(open_tables(spark, data_dir), PERSON, "names"),
        "names",
        "person_id",
    )
    return names.select(*_ITEM_KEY, "person_id", *_name_columns(PERSON))


def flatten_entity_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per entity name in the feed. ``repeats_type`` flags a name type seen earlier in the record."""
    records = _filter_records_by_type(open_tables(spark, data_dir), ENTITY, "names")
    repeat_flags = repeats_type(F.col("names"))
    flagged_names = F.zip_with(
        "names",
        repeat_flags,
        lambda name, is_repeat: name.withField("repeats_type", is_repeat),
    )
    names = _explode_group(
        records.withColumn("names", flagged_names), "names", "entity_id"
    )
    return names.select(*_ITEM_KEY, "entity_id", *_name_columns(ENTITY), "repeats_type")


def flatten_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per description category in the feed, with the codes of all three levels decoded."""
    tables = open_tables(spark, data_dir)
    descriptions = _explode_group(
        _records(tables.feed, "descriptions"), "descriptions", *SUBJECT_KEY
    )
    return decode(
        descriptions,
        tables["code_lists"],
        **{f"{level}_text": f"{level}_id" for level in DESCRIPTION_LISTS},
    )


def flatten_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per person role in the feed, with its period as separate date parts."""
    return _explode_group(
        _filter_records_by_type(open_tables(spark, data_dir), PERSON, "roles"),
        "roles",
        "person_id",
    )


def flatten_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per date in the feed. ``full_date`` is null unless day, month and year are all present."""
    dates = _explode_group(
        _records(open_tables(spark, data_dir).feed, "dates"), "dates", *SUBJECT_KEY
    )
    return dates.select(
        *dates.drop("notes").columns,
        date_from_complete_parts(*date_part_columns("date")).alias("full_date"),
        "notes",
    )


def flatten_sanctions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per sanctions entry in the feed, with its period as both dates and date parts."""
    sanctions = _explode_group(
        _records(open_tables(spark, data_dir).feed, "sanctions"),
        "sanctions",
        *SUBJECT_KEY,
    )
    return sanctions.withColumns(period_dates()).select(
        *_ITEM_KEY, *SUBJECT_KEY, *FACT_FIELDS["sanction"].names
    )


def flatten_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per address, company location and birth place in the feed. ``origin`` is the XML element name."""
    tables = open_tables(spark, data_dir)
    origin_columns = {
        "Address": F.col("addresses"),
        "CompanyDetails": F.col("company_details"),
        "Place": F.transform("birth_places", _to_address_struct),
    }
    records = _records(
        tables.feed, "addresses", "company_details", "birth_places"
    ).withColumns(origin_columns)
    unpivoted = records.unpivot(
        ["record_id", *SUBJECT_KEY], list(origin_columns), "origin", "places"
    )
    places = items(unpivoted, "places", "record_id", "origin", *SUBJECT_KEY)
    return decode(places, tables["code_lists"], country_name="country_code").select(
        "record_id",
        "origin",
        "ordinal",
        *SUBJECT_KEY,
        "address_line",
        "city",
        "country_code",
        "country_name",
        "url",
    )


def _to_address_struct(place: Column) -> Column:
    mapped_fields = {"city": place["place_name"], "country_code": place["country_code"]}
    null_string = F.lit(None).cast("string")
    return F.struct(
        *[
            mapped_fields.get(name, null_string).alias(name)
            for name in FACT_FIELDS["address"].names
        ]
    )


def flatten_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per person identity document in the feed."""
    return _explode_group(
        _filter_records_by_type(open_tables(spark, data_dir), PERSON, "documents"),
        "documents",
        "person_id",
    )


def flatten_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per image in the feed, excluding images without a URL."""
    return _explode_group(
        _records(open_tables(spark, data_dir).feed, "images"), "images", *SUBJECT_KEY
    ).filter("url IS NOT NULL")


def flatten_vessels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per entity vessel in the feed."""
    return _explode_group(
        _filter_records_by_type(open_tables(spark, data_dir), ENTITY, "vessels"),
        "vessels",
        "entity_id",
    )
