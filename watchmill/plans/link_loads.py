"""Load the links between subjects. ``store_dir`` works as in ``table_loads``."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from watchmill.feed.links import (
    check_links,
    end_ids,
    known_subjects,
    parse_links,
    rejected_links,
    valid_links,
)
from watchmill.feed.subjects import validate_subjects, exclude_stored_subjects
from watchmill.loading import merges
from watchmill.operators.frames import run_in_parallel, union_labelled
from watchmill.operators.merge import INSERTED, drop_key_conflicts
from watchmill.schema import (
    DATED_LINK_KEY,
    DATED_LINK_OWNER_TYPES,
    FEED_ORDER,
    LINK_ORDER,
    NATURAL_KEYS,
    PERIOD_COLUMNS,
)
from watchmill.sources.scratch import materialize
from watchmill.sources.store import Store, Tables, open_inputs_and_store, open_tables
from watchmill.views import subjects


def _validate_feed_links(feed: DataFrame, tables: Tables) -> DataFrame:
    code_lists = tables["code_lists"]
    new_subjects, links = run_in_parallel(
        tables.spark,
        lambda: validate_subjects(exclude_stored_subjects(feed, tables), code_lists),
        lambda: materialize(parse_links(feed)),
    )
    return check_links(
        links,
        known_subjects(subjects(tables, near=end_ids(links)), new_subjects),
        code_lists,
    )


def load_associations(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Upsert the valid links into ``associations`` and return every association with its ``outcome``.

    Invalid links are quarantined individually; valid links from the same record are still loaded.
    """
    tables, store = open_inputs_and_store(spark, data_dir, store_dir)
    draft = store.draft()
    links = materialize(_validate_feed_links(tables.feed, store))
    run_in_parallel(
        spark,
        lambda: merges.merge_associations(
            draft, valid_links(links), merges.load_timestamp()
        ),
        lambda: draft.write(append={"rejected_links": rejected_links(links)}),
    )
    draft.commit()
    stored_id = F.when(F.col("outcome") != INSERTED, F.col("association_id")).alias(
        "stored_id"
    )
    return (
        merges.read_with_outcomes(draft, "associations")
        .select(stored_id, "*")
        .drop("association_id", "last_updated")
    )


def load_specific_links(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Upsert the valid links into the dated link tables for public figures and special entities.

    Returns the union of both tables. In a new store both start empty, so they reflect only the feed.
    """
    tables = open_tables(spark, data_dir)
    store = Store(spark, store_dir, seed=tables.without(*DATED_LINK_OWNER_TYPES))
    draft = store.draft()
    links = materialize(_validate_feed_links(tables.feed, store))
    merge_links = partial(
        merges.merge_dated_links,
        draft,
        valid_links(links),
        loaded_at=merges.load_timestamp(),
    )
    run_in_parallel(
        spark,
        *[partial(merge_links, tag) for tag in merges.DATED_LINK_TABLES],
        lambda: draft.write(append={"rejected_links": rejected_links(links)}),
    )
    draft.commit()
    dated_links = union_labelled(
        "link_kind",
        {tag: store[table] for tag, table in merges.DATED_LINK_TABLES.items()},
    )
    return dated_links.select(
        "link_kind", *DATED_LINK_KEY, *merges.LINK_STATE, *PERIOD_COLUMNS
    )


def quarantine_links(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Quarantine the invalid links in the feed and return each with its first rejection ``reason``."""
    tables, store = open_inputs_and_store(spark, data_dir, store_dir)
    published = store.publish(
        append={
            "rejected_links": rejected_links(_validate_feed_links(tables.feed, store))
        }
    )
    return published["rejected_links"].drop("file_id")


def commit_link_batches(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Load each record's links atomically: one invalid link rejects the whole record. A new store starts empty.

    Returns one row per record that has links, with its inserted and updated link counts.
    """
    tables = open_tables(spark, data_dir)
    store = Store(spark, store_dir)
    existing_links = store["associations"]
    # All links of a record come from a single input row, so each window partition fits in one task.
    invalid_count = F.count("reason").over(Window.partitionBy(*FEED_ORDER))
    links = _validate_feed_links(tables.feed, tables).filter("is_sound")
    links = materialize(links.withColumn("invalid_count", invalid_count))
    accepted_links = links.filter("invalid_count = 0")
    draft = store.draft()
    merges.merge_associations(draft, accepted_links, merges.load_timestamp())
    draft.commit()

    natural_key = NATURAL_KEYS["associations"]
    inserts = drop_key_conflicts(
        accepted_links.select(*natural_key, *LINK_ORDER),
        existing_links,
        natural_key,
        LINK_ORDER,
    )
    batches = links.groupBy(*FEED_ORDER, "invalid_count").agg(
        F.count("*").alias("link_count")
    )
    is_committed = F.col("invalid_count") == 0
    inserted_count = F.zeroifnull("count")
    return batches.join(
        inserts.groupBy(*FEED_ORDER).count(), FEED_ORDER, "left"
    ).select(
        "record_id",
        "link_count",
        "invalid_count",
        is_committed.alias("is_committed"),
        inserted_count.alias("inserted"),
        F.when(is_committed, F.col("link_count") - inserted_count)
        .otherwise(0)
        .alias("updated"),
    )
