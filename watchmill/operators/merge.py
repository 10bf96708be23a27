"""Set-based deduplication and upserts, with last-write-wins, first-write-wins or mixed semantics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchmill.functions.columns import any_of
from watchmill.operators.frames import union_all
from watchmill.operators.joins import (
    anti_join,
    skew_aware_join,
    disable_broadcast,
    split_by_bloom_filter,
)
from watchmill.operators.ordering import with_global_row_number

INSERTED = "inserted"
UPDATED = "updated"
KEPT = "kept"


def deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    *,
    from_first: Sequence[str] = (),
    nulls_match: bool = False,
) -> DataFrame:
    """Deduplicate to one row per key, as if the rows were written sequentially in ``order``.

    Columns in ``from_first`` come from the key's first row, and the rest from its last. Unless ``nulls_match``
    is set, keys containing a null never match, so those rows are all kept. Exact duplicates count once.
    This uses an aggregation, so hot keys are partially aggregated before the shuffle.
    """
    sort_key = F.struct(*order)
    group_cols = list(keys)
    if not nulls_match:
        group_cols.append(
            F.when(any_of(F.isnull(key) for key in keys), sort_key).alias("_alone")
        )
    aggregations = {}
    if from_first:
        aggregations["_first"] = F.min_by(F.struct(*from_first), sort_key)
    if from_last := [name for name in df.columns if name not in (*keys, *from_first)]:
        aggregations["_last"] = F.max_by(F.struct(*from_last), sort_key)
    deduplicated = df.groupBy(*group_cols).agg(
        *[expr.alias(alias) for alias, expr in aggregations.items()]
    )
    return deduplicated.select(*keys, *[f"{alias}.*" for alias in aggregations])


def upsert(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    *,
    refresh: Sequence[str] | None = None,
    nulls_overwrite: bool = True,
    nulls_match: bool = False,
    sifted: bool = False,
) -> DataFrame:
    """Upsert ``source``, which must have unique keys, into ``target`` and add an ``outcome`` column.

    A source row updates the ``refresh`` columns (by default all its non-key columns) of every matching
    target row, or is inserted if there is no match. If ``nulls_overwrite`` is false, nulls leave the
    target value unchanged. Keys containing a null never match unless ``nulls_match`` is set.

    Uses a left join plus an anti join rather than a full outer join, so that Spark can broadcast a
    small source and avoid shuffling the target. With ``sifted``, a Bloom filter limits the shuffle to target
    rows that may match, and the source is never broadcast. This costs an extra scan of both inputs.
    """
    refresh = (
        [name for name in source.columns if name not in keys]
        if refresh is None
        else refresh
    )
    if nulls_match:
        # Struct equality treats null fields as equal.
        target, source = (
            df.withColumn("_key", F.struct(*keys)) for df in (target, source)
        )
        keys = ["_key"]
    change = F.col("_change")

    def get_merged_value(name: str) -> Column:
        should_update = (
            change.isNotNull() if nulls_overwrite else change[name].isNotNull()
        )
        return F.when(should_update, change[name]).otherwise(F.col(name))

    outcome = F.when(change.isNotNull(), UPDATED).otherwise(KEPT)
    unchanged_dfs = []
    if sifted:
        target, unmatched = split_by_bloom_filter(target, source.select(*keys))
        source, unchanged_dfs = disable_broadcast(source), [
            unmatched.withColumn("outcome", F.lit(KEPT))
        ]
    merged = (
        skew_aware_join(
            target, source.select(*keys, F.struct(*refresh).alias("_change")), keys
        )
        .withColumns(
            {**{name: get_merged_value(name) for name in refresh}, "outcome": outcome}
        )
        .drop("_change")
    )
    inserted = anti_join(source, target, keys).withColumn("outcome", F.lit(INSERTED))
    return union_all([merged, *unchanged_dfs, inserted]).drop("_key")


def drop_key_conflicts(
    source: DataFrame, target: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the source rows whose key appears neither in ``target`` nor in an earlier source row."""
    non_key_cols = [name for name in source.columns if name not in keys]
    return anti_join(
        deduplicate_by_key(source, keys, order, from_first=non_key_cols), target, keys
    )


def with_sequential_ids(
    df: DataFrame, id_col: str, after: int, order: Sequence[str] = ()
) -> DataFrame:
    """Assign consecutive IDs in ``id_col``, starting at ``after`` + 1 and following ``order`` if given."""
    return (
        with_global_row_number(df, order)
        .withColumn(id_col, after + F.col("row_no"))
        .drop("row_no")
    )


def assign_ids_to_inserted(
    merged: DataFrame, id_col: str, after: int, order: Sequence[str] = ()
) -> DataFrame:
    """Assign new IDs to the inserted rows of an ``upsert`` result, leaving other rows unchanged."""
    is_new = F.col("outcome") == INSERTED
    return merged.filter(~is_new).unionByName(
        with_sequential_ids(merged.filter(is_new), id_col, after, order)
    )
