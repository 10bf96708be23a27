"""Repair foreign key and uniqueness violations in a store that was exported without its constraints."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchmill.functions.columns import first_matching_label
from watchmill.operators.constraints import find_duplicate_keys
from watchmill.operators.frames import run_in_parallel, union_all, union_labelled
from watchmill.operators.joins import skew_aware_join
from watchmill.references import SUBJECTS, ForeignKey, dependents, parent_keys
from watchmill.schema import (
    DATED_LINK_KEY,
    DATED_LINK_OWNER_TYPES,
    NATURAL_KEYS,
    row_id,
)
from watchmill.sources.layouts import row_key
from watchmill.sources.scratch import materialize
from watchmill.sources.store import DataFrameMap, Store, Tables

ORPHAN = "orphan"
MERGED = "merged"
REPOINTED = "repointed"

# Deduplication key per table. Names are excluded because a subject may have several of the same type.
_DEDUP_KEYS = {
    table: key for table, key in NATURAL_KEYS.items() if table != "subject_names"
}
_DEDUP_KEYS |= dict.fromkeys(DATED_LINK_OWNER_TYPES, DATED_LINK_KEY)


def repair(store: Store) -> DataFrame:
    """Publish a repaired version. Returns ``table_name``, ``row_id``, ``outcome`` and ``kept_id`` per changed row.

    1. *Orphan* rows, whose foreign key references a missing or orphaned parent, are removed.
    2. Duplicates are *merged* into the row with the smallest id, ``kept_id``. This covers sources with the
       same name, a subject's citations of the same name, and links with the same endpoints and non-null code.
    3. Citations and notes that referenced a merged row are *repointed* to ``kept_id``.

    Parent tables are processed before their children. Removed rows are archived in full to
    ``removed_<table>``. The repair is idempotent.
    """
    draft, changes = store.draft(), {}

    def repair_table(table: str, foreign_keys: Sequence[ForeignKey]) -> None:
        outcomes = _classify_changes(
            _resolve_foreign_keys(store, table, foreign_keys, changes), table
        )
        changed = materialize(store[table].join(outcomes, row_key(table)))
        repointed = changed.filter(F.col("outcome") == REPOINTED)
        repointed = repointed.withColumns(
            {
                fk.column: F.col("kept_id")
                for fk in foreign_keys
                if fk.parent in _DEDUP_KEYS
            }
        )
        draft.swap(table, changed, repointed.drop("outcome", "kept_id"))
        draft.write(
            append={f"removed_{table}": changed.filter(F.col("outcome") != REPOINTED)}
        )
        changes[table] = changed.select(
            F.col(row_id(table)).alias("row_id"), "outcome", "kept_id"
        )

    for level in (
        {"information_sources": []},
        *dependents([SUBJECTS, "information_sources"]),
    ):
        run_in_parallel(
            store.spark, *[partial(repair_table, *args) for args in level.items()]
        )
    draft.commit()
    return union_labelled("table_name", changes)


def _resolve_foreign_keys(
    tables: Tables,
    table: str,
    foreign_keys: Sequence[ForeignKey],
    changes: DataFrameMap,
) -> DataFrame:
    """Return the table's rows with an ``is_orphan`` flag and, where the parent was merged, its ``new_target`` id.

    Each foreign key column is set to the resolved parent id, or to null where the key does not apply.
    """
    df = tables[table].withColumns(
        {"is_orphan": F.lit(False), "new_target": F.lit(None).cast("bigint")}
    )
    for fk in foreign_keys:
        parents = parent_keys(tables, fk.parent)
        parent_id = parents.columns[-1]
        if fk.parent in changes:
            parents = parents.join(
                changes[fk.parent].withColumnRenamed("row_id", parent_id),
                parent_id,
                "left",
            )
            parents = parents.filter(~F.col("outcome").eqNullSafe(ORPHAN))
            parents = parents.select(
                parent_id, F.coalesce("kept_id", parent_id).alias("_target")
            )
        else:
            parents = parents.withColumn("_target", F.col(parent_id))
        target = F.col("_target")
        resolved_cols = {
            "is_orphan": F.col("is_orphan") | (fk.applies & target.isNull()),
            "new_target": F.coalesce("new_target", F.nullif(target, F.col(fk.column))),
            fk.column: F.when(fk.applies, F.coalesce(target, fk.column)),
        }
        df = (
            union_all([fk.join(df, parents, "left"), df.filter(~fk.applies)])
            .withColumns(resolved_cols)
            .drop(target)
        )
    return df


def _classify_changes(df: DataFrame, table: str) -> DataFrame:
    """Return the ``row_key`` columns, ``outcome`` and ``kept_id`` for changed rows only."""
    is_orphan = F.col("is_orphan")
    new_target = F.col("new_target")
    merged_into = F.lit(None).cast("bigint")
    if dedup_key := _DEDUP_KEYS.get(table):
        df = skew_aware_join(
            df,
            find_duplicate_keys(df.filter(~is_orphan), dedup_key, row_id(table)),
            dedup_key,
        )
        merged_into = F.when(
            F.col(row_id(table)) > F.col("first_id"), F.col("first_id")
        )
    outcome = first_matching_label(
        {
            ORPHAN: is_orphan,
            MERGED: merged_into.isNotNull(),
            REPOINTED: new_target.isNotNull(),
        }
    )
    kept_id = F.when(~is_orphan, F.coalesce(merged_into, new_target))
    return df.select(
        *row_key(table), outcome.alias("outcome"), kept_id.alias("kept_id")
    ).dropna(subset="outcome")
