"""Jobs that merge the feed into a single store table or a small group of related tables.

Each job publishes a new version of the store at ``store_dir``. A new store is initialized from the
tables in ``data_dir``, which are never modified. If ``store_dir`` is omitted, the store is created
in a new directory under ``spark.checkpoint.dir``.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watchmill.feed.lists import check_list_entries
from watchmill.feed.records import accepted, items, rejected, with_raw_xml
from watchmill.feed.subjects import (
    ROOT_COLUMNS,
    SUBJECT_TAGS,
    validate_subjects,
    get_latest_records,
)
from watchmill.loading import merges
from watchmill.loading.details import validate_details
from watchmill.loading.simple import load_simple_records
from watchmill.operators.frames import run_in_parallel
from watchmill.operators.joins import anti_join, skew_aware_join
from watchmill.operators.merge import INSERTED, KEPT, drop_key_conflicts
from watchmill.schema import (
    ENTITY,
    FEED_ORDER,
    NATURAL_KEYS,
    PERSON,
    ROOT_TABLES,
    SUBJECT_KEY,
)
from watchmill.sources.scratch import materialize
from watchmill.sources.store import Store, Tables, open_inputs_and_store
from watchmill.views import facts

log = logging.getLogger(__name__)


def load_reference_lists(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Upsert the incoming entries of all ten code lists. Returns every entry with its ``outcome``."""
    tables, store = open_inputs_and_store(spark, data_dir, store_dir)
    entries = materialize(check_list_entries(tables["feed_lists"]))
    written_tables = store.publish(
        {"code_lists": merges.merge_code_lists(store["code_lists"], entries)},
        append={"rejected_records": rejected(entries)},
    )
    log.info(
        "Skipped %d faulty list entries", written_tables["rejected_records"].count()
    )
    return written_tables["code_lists"]


def _load_root_table(tables: Tables, store: Store, subject_type: str) -> DataFrame:
    table, _ = ROOT_TABLES[subject_type]
    records = tables.feed.filter(F.col("record_tag") == SUBJECT_TAGS[subject_type])
    validated_records = validate_subjects(records, store["code_lists"], ROOT_COLUMNS)
    draft = store.draft()
    latest_records = materialize(get_latest_records(validated_records, ROOT_COLUMNS))
    run_in_parallel(
        store.spark,
        lambda: merges.merge_subjects(
            draft, latest_records, subject_type, merges.load_timestamp()
        ),
        lambda: draft.write(
            append={
                "rejected_records": with_raw_xml(
                    rejected(validated_records), tables["feed_records"]
                )
            }
        ),
    )
    draft.commit()
    return merges.read_with_outcomes(draft, table).drop("last_updated")


def load_persons(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Upsert each person's latest accepted record. Returns every person with its ``outcome``.

    The entire record is quarantined if any of its names or facts fails validation.
    """
    return _load_root_table(*open_inputs_and_store(spark, data_dir, store_dir), PERSON)


def load_entities(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Upsert the latest accepted record of each company, organization or vessel, as ``load_persons`` does for persons."""
    return _load_root_table(*open_inputs_and_store(spark, data_dir, store_dir), ENTITY)


def _get_source_mentions(tables: Tables, store: Store) -> DataFrame:
    return merges.extract_source_mentions(
        validate_subjects(tables.feed, store["code_lists"], ["sources"])
    )


def load_information_sources(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Upsert the sources cited by accepted records. Returns every source with its mention count."""
    tables, store = open_inputs_and_store(spark, data_dir, store_dir)
    draft = store.draft()
    table = "information_sources"
    draft.write(
        upsert={
            table: merges.build_source_upserts(
                store, _get_source_mentions(tables, store), merges.load_timestamp()
            )
        }
    )
    draft.commit()
    sources = merges.read_with_outcomes(draft, table).fillna({"mentions": 0})
    return sources.withColumn("is_new", F.col("outcome") == INSERTED).drop(
        "outcome", "created_at"
    )


def link_subject_sources(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Insert a source fact for each cited (subject, source name) pair that is not yet in the store.

    Returns the new pairs with the first record that cites each. ``stored_source_id`` is null if
    the source itself had to be created.
    """
    tables, store = open_inputs_and_store(spark, data_dir, store_dir)
    link_key = [*SUBJECT_KEY, "source_name"]
    stored_sources = store["information_sources"]
    mentions = materialize(_get_source_mentions(tables, store))
    existing_links = skew_aware_join(
        facts(store, "source"), stored_sources, ["info_source_id"], "inner"
    )
    incoming_links = mentions.groupBy(*link_key).agg(
        F.min(F.struct(*FEED_ORDER))["record_id"].alias("record_id")
    )
    new_links = materialize(anti_join(incoming_links, existing_links, link_key))

    draft = store.draft()
    loaded_at = merges.load_timestamp()
    source_upserts = merges.build_source_upserts(store, mentions, loaded_at)
    new_facts = merges.prepare_child_rows(
        store,
        "subject_facts",
        merges.build_source_facts(new_links, source_upserts),
        loaded_at,
    )
    draft.write(
        upsert={"information_sources": source_upserts},
        append={"subject_facts": new_facts},
    )
    draft.commit()
    log.info("Inserted %d source links", draft.written["subject_facts"].count())
    return skew_aware_join(
        new_links, merges.get_source_ids(stored_sources), ["source_name"]
    ).select(*link_key, F.col("info_source_id").alias("stored_source_id"), "record_id")


def replace_delivered_names(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Replace the stored names of each subject in the feed with those from its latest accepted record.

    Returns all resulting names: retained ones with their ``stored_id``, new ones with their ``record_id``.
    """
    tables, store = open_inputs_and_store(spark, data_dir, store_dir)
    latest_records = materialize(
        get_latest_records(
            validate_subjects(tables.feed, store["code_lists"], ["names"]), ["names"]
        )
    )
    draft = store.draft()
    merges.replace_children(
        draft,
        "subject_names",
        merges.build_name_rows(latest_records),
        merges.load_timestamp(),
        replaced=latest_records,
    )
    draft.commit()
    return merges.read_with_outcomes(draft, "subject_names").select(
        F.when(F.col("outcome") == KEPT, F.col("name_id")).alias("stored_id"),
        "record_id",
        *SUBJECT_KEY,
        "name_type",
        "first_name",
        "surname",
        "single_string_name",
        "entity_name",
        "is_primary",
    )


def insert_names_skip_conflicts(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Insert names from all accepted records, skipping conflicts on subject and name type. Returns the inserted names."""
    tables, store = open_inputs_and_store(spark, data_dir, store_dir)
    records = accepted(validate_subjects(tables.feed, store["code_lists"], ["names"]))
    incoming_names = materialize(items(records, "names", *SUBJECT_KEY, *FEED_ORDER))
    existing_names = store.near("subject_names", incoming_names.select("subject_id"))
    new_names = drop_key_conflicts(
        incoming_names,
        existing_names,
        NATURAL_KEYS["subject_names"],
        [*FEED_ORDER, "ordinal"],
    )
    new_names = merges.prepare_child_rows(
        store, "subject_names", new_names, merges.load_timestamp()
    )
    inserted_names = store.publish(append={"subject_names": new_names})["subject_names"]
    inserted_count = inserted_names.count()
    log.info(
        "Inserted %d names and skipped %d",
        inserted_count,
        incoming_names.count() - inserted_count,
    )
    main_name = F.coalesce("entity_name", "surname", "single_string_name")
    return inserted_names.select(
        "record_id",
        "ordinal",
        *SUBJECT_KEY,
        "name_type",
        "is_primary",
        main_name.alias("main_name"),
    )


def load_association_details(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Clean and validate analysts' notes on associations, and derive their dates.

    Processes all stored notes, writing valid ones to ``checked_details`` and invalid ones to
    ``flagged_details``. Returns both, with ``reject_reason``. New notes are added by ``append_notes``,
    which uses a separate quarantine.
    """
    _, store = open_inputs_and_store(spark, data_dir, store_dir)
    validated_details = materialize(
        validate_details(store["association_details"], store["associations"])
    )
    store.publish(
        {
            "checked_details": validated_details.filter("reject_reason IS NULL").drop(
                "reject_reason"
            ),
            "flagged_details": validated_details.filter("reject_reason IS NOT NULL"),
        }
    )
    return validated_details.select(
        "detail_id",
        "association_id",
        "start_date",
        "end_date",
        "notes",
        "source_text",
        "confidence_level",
        "verification_status",
        "reject_reason",
    )


def load_simple_feed(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Load the simple lowercase feed format into three dedicated tables. Returns the rows of all three."""
    tables, store = open_inputs_and_store(spark, data_dir, store_dir)
    return load_simple_records(store, tables.feed).select(
        "record_id",
        "record_tag",
        "person_id",
        "entity_id",
        "link_type",
        "first_name",
        "main_name",
        "notes",
        "event_date",
    )
