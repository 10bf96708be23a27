"""Load multiple deliveries with exactly-once semantics, resuming after an interruption at any point."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from watchmill.feed.records import deduplicate_records, rejected, with_raw_xml
from watchmill.feed.subjects import ROOT_COLUMNS, validate_subjects, get_latest_records
from watchmill.loading.merges import load_timestamp, build_subject_rows
from watchmill.operators.frames import (
    count_rows_per_frame,
    values_to_df,
    repartition_if_small,
)
from watchmill.schema import ROOT_TABLES, SUBJECT_KEY
from watchmill.sources.scratch import materialize, scratch_scope
from watchmill.sources.store import Draft, Store
from watchmill.views import subjects


class ResumableLoader:
    """Load persons and entities in file order, committing in batches of ``files_per_commit`` files.

    The ``load_ledger`` table has one row per loaded file and is published in the same version
    as that file's data, so a new run processes exactly the files missing from the ledger.
    Each commit rewrites only the id ranges affected by its files.
    """

    def __init__(
        self,
        store: Store,
        records: DataFrame,
        code_lists: DataFrame,
        files_per_commit: int,
    ):
        if files_per_commit < 1:
            raise ValueError("files_per_commit must be at least 1")
        self.store = store
        self.records = records
        self.code_lists = code_lists
        self.files_per_commit = files_per_commit

    def run(self) -> int:
        """Load all files that are not in the ledger yet. Returns the number of commits."""
        num_commits = 0
        while file_ids := self.next_files():
            self.write(file_ids).commit()
            num_commits += 1
        return num_commits

    def next_files(self) -> list[int]:
        """Return the file ids for the next commit, or an empty list once all files are loaded."""
        pending = (
            self.records.select("file_id")
            .distinct()
            .join(self.store["load_ledger"], "file_id", "left_anti")
        )
        return [
            row.file_id
            for row in pending.orderBy("file_id").take(self.files_per_commit)
        ]

    def write(self, file_ids: list[int]) -> Draft:
        """Write the rows and ledger entries for the given files without committing them."""
        store = self.store
        draft = self.store.draft()
        loaded_at = load_timestamp()
        records = self.records.filter(F.col("file_id").isin(file_ids))
        with scratch_scope(store.spark):
            validated = materialize(
                deduplicate_records(
                    validate_subjects(
                        repartition_if_small(records), self.code_lists, ROOT_COLUMNS
                    )
                )
            )
            rejected_records = with_raw_xml(rejected(validated), records)
            latest_records = materialize(get_latest_records(validated, ROOT_COLUMNS))
            draft.write(
                upsert={
                    table: build_subject_rows(latest_records, subject_type, loaded_at)
                    for subject_type, (table, _) in ROOT_TABLES.items()
                },
                append={
                    "load_ledger": self._ledger_rows(file_ids, validated),
                    "rejected_records": rejected_records,
                },
            )
        return draft

    def _ledger_rows(self, file_ids: list[int], validated: DataFrame) -> DataFrame:
        stored = subjects(self.store, near=validated)
        stored_count = sum(
            self.store.row_count(table) for table, _ in ROOT_TABLES.values()
        )
        first_file_per_subject = (
            validated.filter("is_accepted")
            .groupBy(*SUBJECT_KEY)
            .agg(F.min("file_id").alias("file_id"))
        )
        frames_to_count = {
            "inserted": first_file_per_subject.join(stored, SUBJECT_KEY, "left_anti"),
            "accepted": validated.filter("is_accepted"),
            "rejected": validated.filter("NOT is_accepted"),
            "reported": values_to_df(self.store.spark, "file_id", file_ids),
        }
        # An unpartitioned window is safe here: there is only one row per file in this commit.
        cumulative_inserted = F.sum("inserted").over(Window.orderBy("file_id"))
        return count_rows_per_frame(frames_to_count, "file_id").select(
            "file_id",
            "inserted",
            (F.col("accepted") - F.col("inserted")).alias("updated"),
            "rejected",
            (stored_count + cumulative_inserted).alias("subjects_after"),
        )
