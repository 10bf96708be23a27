"""Jobs that update multiple store tables at once. See ``table_loads`` for how ``store_dir`` is handled."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from watchmill.feed.lists import check_list_entries
from watchmill.feed.records import deduplicate_records, rejected
from watchmill.loading.delivery import Delivery, LoadOptions, load_subjects
from watchmill.loading.merges import merge_code_lists
from watchmill.loading.purge import purge_subjects
from watchmill.loading.repair import repair
from watchmill.loading.resumable import ResumableLoader
from watchmill.operators.frames import count_rows_per_frame, run_in_parallel, union_all
from watchmill.operators.joins import skew_aware_join
from watchmill.schema import DESCRIPTION_LISTS
from watchmill.sources import drop_folder
from watchmill.sources.scratch import materialize
from watchmill.sources.store import Store, open_inputs_and_store, open_tables
from watchmill.views import get_root_rows

# Lists whose invalid entries are skipped instead of failing the batch.
PARTIAL_LOAD_LISTS = ("country", "sanctions_reference")
# Tables whose purged rows are reported by default. The others hold redundant copies of links and notes.
REPORTED_PURGE_TABLES = (
    "persons",
    "entities",
    "subject_names",
    "subject_facts",
    "associations",
    "association_details",
)

_NO_FILE_ROW = Row(file_id=None, file_name=None, verdict="no_file")


def apply_deliveries(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    options: LoadOptions = LoadOptions(),
) -> DataFrame:
    """Merge all deliveries into the store as one version. Returns per-table row counts, which must reconcile."""
    tables, store = open_inputs_and_store(spark, data_dir, store_dir)
    draft = store.draft()
    Delivery(draft, options).write(tables.feed, tables["feed_lists"], reconciled=True)
    draft.commit()
    return store["load_counts"]


def load_latest_feeds(
    spark: SparkSession,
    data_dir: str,
    *,
    feed_types: Sequence[str] = drop_folder.FEED_TYPES,
    store_dir: str | None = None,
) -> DataFrame:
    """Load persons and entities from the latest file of each feed type into ``<store_dir>/<type>``.

    Returns one row per feed type. ``status`` is 'loaded', 'no_file' or 'too_large'. There is no
    fallback to an older file if the latest one is rejected.
    """
    tables = open_tables(spark, data_dir)
    latest_files = drop_folder.newest_files(tables["feed_files"], feed_types)
    latest_files = latest_files.withColumn(
        "verdict", drop_folder.verdict(F.col("file_name"), F.col("size_bytes"))
    )
    files_by_type = {
        file.feed_type: file for file in latest_files.take(len(feed_types))
    }
    tables_to_count = {
        "person_count": "persons",
        "entity_count": "entities",
        "rejected": "rejected_records",
    }

    def load_feed(feed_type: str) -> DataFrame:
        file = files_by_type.get(feed_type, _NO_FILE_ROW)
        store = Store(spark, f"{store_dir}/{feed_type}" if store_dir else None)
        if file.verdict == "ok":
            load_subjects(
                store,
                tables.feed.filter(F.col("file_id") == file.file_id),
                tables["code_lists"],
            )
        return count_rows_per_frame(
            {name: store[table] for name, table in tables_to_count.items()}
        ).select(
            F.lit(feed_type).alias("feed_type"),
            F.lit(file.file_id).cast("bigint").alias("file_id"),
            F.lit(file.file_name).cast("string").alias("file_name"),
            F.lit("loaded" if file.verdict == "ok" else file.verdict).alias("status"),
            *tables_to_count,
        )

    return union_all(
        run_in_parallel(
            spark, *[partial(load_feed, feed_type) for feed_type in feed_types]
        )
    )


def resume_stopped_load(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_commit: int | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Simulate failure and recovery of ``ResumableLoader`` on an empty store. Returns the ledger of loaded files.

    The first run commits once, writes the next file and stops before committing it. The second run
    finishes the load using only the state persisted in the store. The third run must be a no-op.
    By default, each commit covers half of the files.
    """
    tables = open_tables(spark, data_dir)
    store_root = Store(spark, store_dir).root
    records = tables["feed_records"]
    if files_per_commit is None:
        files_per_commit = max(
            1, (records.select("file_id").distinct().count() + 1) // 2
        )

    def create_loader() -> ResumableLoader:
        return ResumableLoader(
            Store(spark, store_root), records, tables["code_lists"], files_per_commit
        )

    interrupted_loader = create_loader()
    if files := interrupted_loader.next_files():
        interrupted_loader.write(files).commit()
    if files := interrupted_loader.next_files():
        interrupted_loader.write(files[:1])
    create_loader().run()
    if create_loader().run():
        raise RuntimeError(f"A finished load changed {store_root} again")
    return Store(spark, store_root)["load_ledger"]


def commit_list_batches(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Load code lists in one batch per file and list. A new store starts empty.

    An invalid entry fails its entire batch, except for ``PARTIAL_LOAD_LISTS``. The three description
    levels are treated as one list. Returns one row per batch.
    """
    tables = open_tables(spark, data_dir)
    store = Store(spark, store_dir)
    list_name = F.col("list_name")
    batch_list = F.when(list_name.isin(DESCRIPTION_LISTS), "description").otherwise(
        list_name
    )
    entries = materialize(
        deduplicate_records(check_list_entries(tables["feed_lists"])).withColumn(
            "batch_list", batch_list
        )
    )
    batch_key = ["file_id", "batch_list"]
    batches = (
        entries.groupBy(*batch_key)
        .agg(
            F.count("*").alias("entries"),
            F.count_if(~F.col("is_accepted")).alias("faulty"),
        )
        .withColumn(
            "is_committed",
            (F.col("faulty") == 0) | F.col("batch_list").isin(*PARTIAL_LOAD_LISTS),
        )
        .withColumn(
            "upserted",
            F.when(F.col("is_committed"), F.col("entries") - F.col("faulty")).otherwise(
                0
            ),
        )
    )
    entries_to_commit = skew_aware_join(
        entries, batches.filter("is_committed"), batch_key, "left_semi"
    )
    merged_lists = merge_code_lists(store["code_lists"], entries_to_commit)
    store.publish(
        {"code_lists": merged_lists}, append={"rejected_records": rejected(entries)}
    )
    return batches.withColumnRenamed("batch_list", "list_name")


def cascade_delete_subjects(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    reported_tables: Sequence[str] = REPORTED_PURGE_TABLES,
) -> DataFrame:
    """Purge subjects whose latest action is 'del', cascading to all dependent rows.

    Returns the rows deleted from ``reported_tables``, or from all tables if it is empty.
    """
    _, store = open_inputs_and_store(spark, data_dir, store_dir)
    deleted_rows = purge_subjects(
        store, get_root_rows(store).filter("record_action = 'del'")
    )
    return (
        deleted_rows.filter(F.col("table_name").isin(*reported_tables))
        if reported_tables
        else deleted_rows
    )


def repair_store(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Remove orphaned rows and deduplicate sources, citations and links. Returns each changed row and the change made."""
    _, store = open_inputs_and_store(spark, data_dir, store_dir)
    return repair(store)
