"""Named Parquet tables and a versioned store with atomic multi-table commits.

Data files are immutable. Each write goes to new folders, and a versioned manifest lists the folders
that make up each table. Readers use the latest manifest, so they see all of a load or none of it,
and a load can read the tables it is overwriting. A table is the union of the rows in its folders.
Large tables are range-partitioned by key, one folder per range, and only affected ranges are rewritten.
"""

import json
import logging
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import partial
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from watchmill.operators.frames import (
    conform_to_schema,
    run_in_parallel,
    repartition_if_small,
    union_all,
)
from watchmill.operators.joins import semi_join, anti_join, split_by_bloom_filter
from watchmill.schema import (
    CORE_TABLES,
    DATED_LINK_OWNER_TYPES,
    INPUT_TABLES,
    STORE_TABLES,
    TABLES,
)
from watchmill.sources import key_ranges
from watchmill.sources.filesystem import SharedPath
from watchmill.sources.key_ranges import Folder
from watchmill.sources.layouts import INDEXES, get_layout, row_key
from watchmill.sources.scratch import materialize, scratch_scope, get_checkpoint_dir

log = logging.getLogger(__name__)

_MANIFEST_DIR = "versions"
# Compact this many of a log table's latest folders when their combined row count is below the target range size.
_COMPACTION_FAN_IN = 8

DataFrameMap = Mapping[str, DataFrame]


class Table(NamedTuple):
    """A table's schema and data folders. ``spent_id`` is the id high-water mark across all its previous folders."""

    schema: StructType
    folders: Sequence[Folder]
    spent_id: int = 0


class Tables:
    """A catalog of tables by name: ``tables["persons"]`` returns a DataFrame."""

    def __init__(self, spark: SparkSession, catalog: Mapping[str, Table]):
        self.spark = spark
        self.catalog = {
            name: Table(schema, []) for name, schema in STORE_TABLES.items()
        } | dict(catalog)

    def __contains__(self, name: str) -> bool:
        """Return whether the table or index exists, even if it is empty."""
        return name in self.catalog

    def __getitem__(self, name: str) -> DataFrame:
        table = self.catalog[name]
        return key_ranges.scan_folders(self.spark, table.schema, table.folders)

    @property
    def feed(self) -> DataFrame:
        """The ``feed_records`` table, repartitioned if needed so that parsing uses every core."""
        return repartition_if_small(self["feed_records"])

    def without(self, *names: str) -> "Tables":
        """Return a copy of the catalog with the named tables empty and their indexes dropped."""
        excluded = {
            *names,
            *[name for name, index in INDEXES.items() if index.table in names],
        }
        return Tables(
            self.spark,
            {
                name: table
                for name, table in self.catalog.items()
                if name not in excluded
            },
        )

    def near(self, name: str, keys_df: DataFrame) -> DataFrame:
        """Return a range-pruned scan: a superset of the rows that match ``keys_df`` on all of its columns.

        Reads the table or a covering index, provided its key starts with some of those columns.
        Otherwise falls back to a full table scan. Pruning may evaluate ``keys_df`` once.
        """
        covering_indexes = [
            index
            for index, spec in INDEXES.items()
            if spec.table == name and not spec.derive and index in self
        ]
        for source in (name, *covering_indexes):
            if key_prefix := list(
                takewhile(keys_df.columns.__contains__, get_layout(source).key)
            ):
                table = self.catalog[source]
                return key_ranges.scan_by_keys(
                    self.spark, table.schema, table.folders, keys_df.select(*key_prefix)
                )
        return self[name]

    def fetch(self, name: str, keys_df: DataFrame) -> DataFrame:
        """Return exactly the rows that match ``keys_df`` on all of its columns. See ``near`` for pruning."""
        return semi_join(self.near(name, keys_df), keys_df, keys_df.columns).select(
            *self.catalog[name].schema.names
        )

    def row_count(self, name: str) -> int:
        """Return a table's row count from the statistics recorded when its folders were written."""
        return sum(folder.rows for folder in self._measured(name).folders)

    def highest_id(self, name: str) -> int:
        """Return the highest id the table has ever held, or 0. Higher ids can be assigned to new rows."""
        table = self._measured(name)
        return max(
            [table.spent_id, *[folder.highest_id or 0 for folder in table.folders]]
        )

    def _measured(self, name: str) -> Table:
        """Return the table after collecting missing statistics for folders written outside the store."""
        table = self.catalog[name]
        if any(folder.rows is None for folder in table.folders):
            collect_stats = partial(
                key_ranges.collect_folder_stats,
                self.spark,
                table.schema,
                layout=get_layout(name),
            )
            folders = [
                collect_stats(folder) if folder.rows is None else folder
                for folder in table.folders
            ]
            table = self.catalog[name] = table._replace(folders=folders)
        return table


def open_tables(spark: SparkSession, location: str) -> Tables:
    """Open the latest version of a store, or a directory with one ``<name>.parquet`` per table.

    Input tables such as ``search_requests`` can be placed in a store's directory under the same naming
    convention. In a plain directory the two dated link tables are optional and read as empty if missing.
    """
    base_dir = SharedPath(spark, location)

    def build_catalog(schemas: Mapping[str, StructType]) -> dict[str, Table]:
        return {
            name: Table(schema, [Folder(f"{base_dir}/{name}.parquet")])
            for name, schema in schemas.items()
        }

    if (base_dir / _MANIFEST_DIR).exists():
        return Tables(
            spark, build_catalog(INPUT_TABLES) | Store(spark, location).catalog
        )
    missing_tables = [
        name
        for name in DATED_LINK_OWNER_TYPES
        if not (base_dir / f"{name}.parquet").exists()
    ]
    return Tables(spark, build_catalog(INPUT_TABLES | CORE_TABLES)).without(
        *missing_tables
    )


class Store(Tables):
    """A snapshot of the tables at ``root``, as of the latest version when the store was opened.

    A new store starts empty or from the ``seed`` tables, which it references and never modifies.
    If ``root`` is omitted, it uses a new directory under the cluster's shared checkpoint directory.
    """

    def __init__(
        self, spark: SparkSession, root: str | None = None, seed: Tables | None = None
    ):
        self.root = str(
            SharedPath(
                spark,
                root
                or f"{get_checkpoint_dir(spark)}/watchmill-store-{uuid.uuid4().hex}",
            )
        )
        self._manifests = SharedPath(spark, f"{self.root}/{_MANIFEST_DIR}")
        self.version = self._newest_version()
        self.marks: dict[str, int] = {}
        catalog = {} if seed is None else seed.catalog
        if self.version:
            manifest = json.loads(self._manifest(self.version).read_text())
            self.marks = manifest["marks"]
            catalog = {
                name: _from_manifest_entry(name, entry)
                for name, entry in manifest["tables"].items()
            }
        super().__init__(spark, catalog)

    def draft(self) -> "Draft":
        """Start a transaction for the next version."""
        return Draft(self)

    def publish(
        self, overwrite: DataFrameMap | None = None, append: DataFrameMap | None = None
    ) -> dict[str, DataFrame]:
        """Write tables with ``Draft.write`` and commit them as a single version."""
        draft = self.draft()
        written = draft.write(overwrite, append)
        draft.commit()
        return written

    def organize(
        self, tables: Iterable[str] = CORE_TABLES, indexes: Iterable[str] = ()
    ) -> None:
        """Range-partition ``tables`` by key, build ``indexes`` and commit the result as a new version.

        Skips partitioned tables and existing indexes. All subsequent writes keep the indexes up to date.
        """
        keyed_tables = [name for name in tables if not get_layout(name).is_log]
        draft = self.draft()
        draft.write(
            {
                name: self[name]
                for name in keyed_tables
                if any(not folder.low for folder in self.catalog[name].folders)
            }
        )
        draft.add_indexes(*indexes)
        if draft.written:
            draft.commit()

    def _manifest(self, version: int) -> SharedPath:
        return self._manifests / f"{version:010d}.json"

    def _newest_version(self) -> int:
        """Find the latest version by exponential search. Versions are contiguous, so no directory listing is needed."""
        version, step = 0, 1
        while step:
            if self._manifest(version + step).exists():
                version, step = version + step, 2 * step
            else:
                step //= 2
        return version

    def _advance(
        self, version: int, catalog: dict[str, Table], marks: dict[str, int]
    ) -> None:
        marks = self.marks | marks
        table_entries = {
            name: _to_manifest_entry(name, table) for name, table in catalog.items()
        }
        self._manifest(version).create_text(
            json.dumps({"marks": marks, "tables": table_entries})
        )
        self.version, self.catalog, self.marks = version, dict(catalog), marks


def open_inputs_and_store(
    spark: SparkSession, data_dir: str, store_dir: str | None
) -> tuple[Tables, Store]:
    """Open a load's input tables and its target store. A new store is seeded from the input tables."""
    tables = open_tables(spark, data_dir)
    return tables, Store(spark, store_dir, seed=tables)


class Draft(Tables):
    """A transaction that stages a store's next version. It reads its own writes; others see them only after ``commit``.

    ``written`` holds the rows from each table's latest write, read back from the new folders. They include
    columns outside the table's schema, such as a merge outcome, which are hidden from the store's readers.
    """

    def __init__(self, store: Store):
        super().__init__(store.spark, store.catalog)
        self.store = store
        self.written: dict[str, DataFrame] = {}
        self._version = store.version + 1
        self._untouched: dict[str, Sequence[Folder]] = {}

    def write(
        self,
        overwrite: DataFrameMap | None = None,
        append: DataFrameMap | None = None,
        upsert: DataFrameMap | None = None,
    ) -> dict[str, DataFrame]:
        """Overwrite, append to and upsert into separate tables in parallel. Upserts match on ``row_key``.

        The input for a range-partitioned table is evaluated up to three times, so materialize expensive inputs first.
        Returns the ``written`` rows by table name; for an append, only the new rows.
        """
        write_tasks = {
            name: partial(write_fn, name, df)
            for write_fn, dfs in (
                (self._replace, overwrite),
                (self._append, append),
                (self._upsert, upsert),
            )
            for name, df in (dfs or {}).items()
        }
        run_in_parallel(self.spark, *write_tasks.values())
        return {name: self.written[name] for name in write_tasks}

    def rewrite(
        self, name: str, keys_df: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Rewrite the key ranges that contain ``keys_df`` by applying ``transform`` to their existing rows.

        ``keys_df`` must have the table's key columns and cover every row that may be inserted, updated or deleted.
        Files in other ranges are left unchanged. Returns the ``written`` rows.
        """
        table = self._measured(name)
        layout = get_layout(name)
        plan = key_ranges.plan_rewrite(
            table.schema, table.folders, keys_df.select(*layout.key)
        )
        affected_folders = plan.touched if plan else []
        output_df = conform_to_schema(
            transform(
                key_ranges.scan_folders(self.spark, table.schema, affected_folders)
            ),
            table.schema,
        )
        new_folders = (
            key_ranges.write_ranges(output_df, self._new_path(name), layout, plan)
            if plan
            else []
        )
        self._exchange(name, affected_folders, new_folders, output_df.schema)
        return self.written[name]

    def swap(
        self, name: str, deletes_df: DataFrame, inserts_df: DataFrame | None = None
    ) -> None:
        """Apply deletes and inserts to a table. ``deletes_df`` only needs the ``row_key`` and range key columns."""
        insert_dfs = [] if inserts_df is None else [inserts_df]
        keys_df = union_all(
            df.select(*get_layout(name).key) for df in (deletes_df, *insert_dfs)
        )
        self.rewrite(
            name,
            keys_df,
            lambda existing_df: union_all(
                [anti_join(existing_df, deletes_df, row_key(name)), *insert_dfs]
            ),
        )

    def add_indexes(self, *names: str) -> None:
        """Build any of the named ``INDEXES`` that do not exist yet."""
        missing_indexes = {
            name: INDEXES[name].rows(self[INDEXES[name].table])
            for name in names
            if name not in self
        }
        self.write(missing_indexes)

    def whole(self, name: str) -> DataFrame:
        """Return a table's ``written`` rows unioned with its untouched rows, which have nulls in any extra columns."""
        untouched_df = key_ranges.scan_folders(
            self.spark, self.catalog[name].schema, self._untouched[name]
        )
        return union_all([self.written[name], untouched_df])

    def commit(self, marks: Mapping[str, int] | None = None) -> None:
        """Commit the staged writes, along with ``marks`` that checkpoint a writer's progress.

        Raises ``FileExistsError`` if another writer has committed since this draft was created.
        """
        self.store._advance(self._version, self.catalog, dict(marks or {}))
        log.info(
            "Published %s as version %d of %s",
            ", ".join(sorted(self.written)),
            self._version,
            self.store.root,
        )

    def _measured(self, name: str) -> Table:
        if name in self.store and name not in self.written:
            self.catalog[name] = self.store._measured(name)
        return self.catalog[name]

    def _replace(self, name: str, rows: DataFrame) -> None:
        self.catalog.setdefault(name, Table(TABLES.get(name, rows.schema), []))
        table = self._measured(name)
        layout = get_layout(name)
        path = self._new_path(name)
        rows = conform_to_schema(rows, table.schema)
        if layout.is_log:
            new_folders = key_ranges.write_batch(rows, path, layout)
        else:
            plan = key_ranges.plan_rewrite(table.schema, [], rows.select(*layout.key))
            new_folders = (
                key_ranges.write_ranges(rows, path, layout, plan) if plan else []
            )
        self._exchange(name, table.folders, new_folders, rows.schema)

    def _append(self, name: str, rows: DataFrame) -> None:
        if get_layout(name).is_log:
            self._merge_small_folders(name)
            self._extend_log(name, rows)
        else:
            flagged_df = rows.withColumn("is_appended", F.lit(True))
            written_df = self.rewrite(
                name, rows, lambda existing_df: union_all([existing_df, flagged_df])
            )
            self.written[name] = written_df.filter("is_appended").drop("is_appended")

    def _upsert(self, name: str, rows: DataFrame) -> None:
        self.rewrite(
            name,
            rows,
            lambda existing_df: union_all(
                [anti_join(existing_df, rows, row_key(name)), rows]
            ),
        )

    def _extend_log(
        self, name: str, rows: DataFrame, old_folders: Sequence[Folder] = ()
    ) -> None:
        rows = conform_to_schema(rows, self.catalog[name].schema)
        self._exchange(
            name,
            old_folders,
            key_ranges.write_batch(rows, self._new_path(name), get_layout(name)),
            rows.schema,
        )

    def _merge_small_folders(self, name: str) -> None:
        table = self._measured(name)
        target_rows = key_ranges.target_rows_per_range(self.row_count(name))
        candidates = table.folders[-_COMPACTION_FAN_IN:]
        if (
            len(candidates) == _COMPACTION_FAN_IN
            and sum(folder.rows for folder in candidates) < target_rows
        ):
            self._extend_log(
                name,
                key_ranges.scan_folders(self.spark, table.schema, candidates).hint(
                    "rebalance"
                ),
                candidates,
            )

    def _new_path(self, name: str) -> str:
        return f"{self.store.root}/{name}/{self._version:010d}-{uuid.uuid4().hex}"

    def _exchange(
        self,
        name: str,
        old_folders: Sequence[Folder],
        new_folders: Sequence[Folder],
        write_schema: StructType,
    ) -> None:
        """Replace ``old_folders`` with ``new_folders`` in the table and update its indexes."""
        max_id = self.highest_id(name)
        old_paths = {folder.path for folder in old_folders}
        schema, folders, _ = self.catalog[name]
        self._untouched[name] = [
            folder for folder in folders if folder.path not in old_paths
        ]
        self.catalog[name] = Table(
            schema, [*self._untouched[name], *new_folders], max_id
        )
        self.written[name] = key_ranges.scan_folders(
            self.spark, write_schema, new_folders
        )
        indexes = [
            index for index in INDEXES if INDEXES[index].table == name and index in self
        ]
        if indexes and (old_folders or new_folders):
            self._update_indexes(
                indexes,
                *[
                    key_ranges.scan_folders(self.spark, schema, group)
                    for group in (old_folders, new_folders)
                ],
            )

    def _update_indexes(
        self, indexes: Sequence[str], old_df: DataFrame, new_df: DataFrame
    ) -> None:
        """Update indexes incrementally, applying only the difference between the old and new rows."""
        signed_df = old_df.withColumn("_sign", F.lit(-1)).union(
            new_df.withColumn("_sign", F.lit(1))
        )
        with scratch_scope(self.spark):
            diff_df = materialize(
                signed_df.groupBy(*old_df.columns)
                .agg(F.sum("_sign").alias("_sign"))
                .filter("_sign != 0")
            )
            deletes_and_inserts = [
                diff_df.filter(condition).drop("_sign")
                for condition in ("_sign < 0", "_sign > 0")
            ]
            for index in indexes:
                (self._swap_derived if INDEXES[index].derive else self.swap)(
                    index, *deletes_and_inserts
                )

    def _swap_derived(
        self, index: str, deletes_df: DataFrame, inserts_df: DataFrame
    ) -> None:
        """Like ``swap``, for an index with many rows per table row. A Bloom filter limits the join to delete candidates."""
        build_index_rows = INDEXES[index].rows
        key_columns = row_key(index)

        def apply_changes(existing_df: DataFrame) -> DataFrame:
            candidates_df, unaffected_df = split_by_bloom_filter(
                existing_df, deletes_df.select(*key_columns)
            )
            return union_all(
                [
                    unaffected_df,
                    anti_join(candidates_df, build_index_rows(deletes_df), key_columns),
                    build_index_rows(inserts_df),
                ]
            )

        self.rewrite(
            index, build_index_rows(deletes_df.union(inserts_df)), apply_changes
        )


def _to_manifest_entry(name: str, table: Table) -> dict:
    return table._asdict() | {
        "schema": None if name in TABLES else table.schema.jsonValue()
    }


def _from_manifest_entry(name: str, entry: dict) -> Table:
    """Parse a manifest entry. Declared tables use the current schema, so columns can be added to an existing store."""
    schema = TABLES.get(name) or StructType.fromJson(entry["schema"])
    return Table(
        schema, [Folder(*folder) for folder in entry["folders"]], entry["spent_id"]
    )
