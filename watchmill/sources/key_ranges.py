"""Range-partitioned Parquet folders, which let operations on a few keys skip most of a table.

A *key* is a list of 64-bit integers, one per key column: the value of an integer, the hash of a string,
or the minimum value for null. Spark orders these arrays lexicographically, as Python does lists.
"""

import json
import math
from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from itertools import groupby, pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from watchmill.functions.columns import any_of
from watchmill.operators.frames import empty
from watchmill.sources.scratch import write_folder

Key = list[int]

_NULL, _GREATEST = -(2**63), 2**63 - 1
_RANGE_COLUMN = "key_range"
# Number of sampled keys between consecutive split points.
_SAMPLES_PER_RANGE = 16
# Maximum number of key intervals in the predicate pushed down to the Parquet reader.
_MAX_PUSHDOWN_INTERVALS = 64
# Readers skip data within a file page by page, so keep pages small.
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "1000"}


class Folder(NamedTuple):
    """A Parquet folder and its statistics, if known: row count, minimum and maximum key, and maximum row id."""

    path: str
    rows: int | None = None
    low: Key | None = None
    high: Key | None = None
    highest_id: int | None = None


class Layout(NamedTuple):
    """The physical storage layout of a table.

    Attributes:
        key: the columns that define each folder's key range.
        is_log: whether the table is append-only, with one folder per write. Otherwise key ranges are disjoint.
        id_column: the column whose values are generated from the table's id sequence.
        grouped_by: columns that precede the key in each file's sort order.
        sought_by: additional columns used for point lookups, which get a Bloom filter.
    """

    key: Sequence[str] = ()
    is_log: bool = True
    id_column: str | None = None
    grouped_by: Sequence[str] = ()
    sought_by: Sequence[str] = ()


def target_rows_per_range(table_row_count: int) -> int:
    """Return the target row count per range. Square-root scaling keeps both folder count and size growing slowly."""
    return 16 * math.isqrt(max(table_row_count, 1))


def scan_folders(
    spark: SparkSession, schema: StructType, folders: Sequence[Folder]
) -> DataFrame:
    """Read the given folders into one DataFrame."""
    return (
        spark.read.schema(schema).parquet(*[folder.path for folder in folders])
        if folders
        else empty(spark, schema)
    )


def collect_folder_stats(
    spark: SparkSession, schema: StructType, folder: Folder, layout: Layout
) -> Folder:
    """Return an externally written folder with its row count and maximum id filled in."""
    row_count, max_id = (
        scan_folders(spark, schema, [folder])
        .agg(F.count("*"), _max_id_aggregate(layout))
        .first()
    )
    return folder._replace(rows=row_count, highest_id=max_id)


def scan_by_keys(
    spark: SparkSession,
    schema: StructType,
    folders: Sequence[Folder],
    keys_df: DataFrame,
) -> DataFrame:
    """Return a superset of the rows whose leading key columns match a row of ``keys_df``.

    Folders whose range contains no requested key are pruned. In the rest, predicate pushdown skips
    non-matching pages. Only the minimum and maximum key between adjacent bounds are collected to the driver.
    """
    ranged_folders = [folder for folder in folders if folder.low]
    key_width = len(keys_df.columns)
    if len(ranged_folders) < 2:
        return scan_folders(spark, schema, folders)
    # The low key is an inclusive lower bound; appending an element to the high key gives an exclusive upper bound.
    bounds = sorted(
        bound
        for folder in ranged_folders
        for bound in (folder.low[:key_width], [*folder.high[:key_width], 0])
    )
    ranged_keys_df = _assign_key_range(
        keys_df.dropna(), schema, keys_df.columns, bounds
    )
    intervals = ranged_keys_df.groupBy(_RANGE_COLUMN).agg(
        *_key_bound_aggregates(schema, keys_df.columns)
    )
    intervals = sorted(
        (min_key, max_key) for _, min_key, max_key in intervals.collect()
    )
    min_keys = [min_key for min_key, _ in intervals]

    def may_contain_keys(folder: Folder) -> bool:
        return not folder.low or bisect_left(
            min_keys, folder.low[:key_width]
        ) < bisect_right(min_keys, folder.high[:key_width])

    df = scan_folders(spark, schema, list(filter(may_contain_keys, folders)))
    chunk_size = len(intervals) // _MAX_PUSHDOWN_INTERVALS + 1
    leading_key = _number(schema, keys_df.columns[0])
    interval_chunks = [
        intervals[start : start + chunk_size]
        for start in range(0, len(intervals), chunk_size)
    ]
    return df.filter(
        any_of(
            leading_key.between(chunk[0][0][0], chunk[-1][1][0])
            for chunk in interval_chunks
        )
    )


class RewritePlan(NamedTuple):
    """Folders to rewrite (``touched``) and split points (``cuts``) that give ranges of about ``size`` rows."""

    touched: list[Folder]
    cuts: list[Key]
    size: int


def plan_rewrite(
    schema: StructType, folders: Sequence[Folder], keys_df: DataFrame
) -> RewritePlan | None:
    """Plan which ``folders`` to rewrite for changes to the keys in ``keys_df``. Folders must have statistics.

    A key belongs to the last folder that starts at or before it. A range that would exceed twice
    the target size is split at sampled keys. A table without ranges is rewritten in full.
    Returns None if ``keys_df`` is empty, since there is nothing to write.
    """
    is_ranged = bool(folders) and all(folder.low for folder in folders)
    folders_by_range = (
        [[folder] for folder in sorted(folders, key=lambda folder: folder.low)]
        if is_ranged
        else [folders]
    )
    lower_bounds = [group[0].low for group in folders_by_range[1:]]
    key_expr = _key(schema, keys_df.columns)
    incoming_counts = dict(
        _assign_key_range(keys_df, schema, keys_df.columns, lower_bounds)
        .groupBy(_RANGE_COLUMN)
        .count()
        .collect()
    )
    if not incoming_counts:
        return None
    affected_folders = [
        folder for range_id in incoming_counts for folder in folders_by_range[range_id]
    ]
    split_points = [
        lower_bounds[range_id - 1] for range_id in incoming_counts if range_id
    ]

    target_size = target_rows_per_range(
        sum(folder.rows for folder in folders) + sum(incoming_counts.values())
    )
    if any(
        count + sum(folder.rows for folder in folders_by_range[range_id])
        > 2 * target_size
        for range_id, count in incoming_counts.items()
    ):
        all_keys_df = keys_df.select(key_expr).union(
            scan_folders(keys_df.sparkSession, schema, affected_folders).select(
                key_expr
            )
        )
        sampled_keys = sorted(
            row[0]
            for row in all_keys_df.sample(
                _SAMPLES_PER_RANGE / target_size, seed=0
            ).collect()
        )
        for _, range_keys in groupby(
            sampled_keys, lambda key: bisect_right(lower_bounds, key)
        ):
            split_points += list(range_keys)[
                _SAMPLES_PER_RANGE : -_SAMPLES_PER_RANGE // 2 : _SAMPLES_PER_RANGE
            ]
    # Isolate a hot key that fills more than one range, so that changes to adjacent keys do not rewrite it.
    split_points += [
        [*point, 0]
        for point, next_point in pairwise(sorted(split_points))
        if point == next_point
    ]
    return RewritePlan(affected_folders, sorted(split_points), target_size)


def write_ranges(
    df: DataFrame, path: str, layout: Layout, plan: RewritePlan
) -> list[Folder]:
    """Write one sorted folder per range in the plan. A hot key's range is split across several tasks."""
    options = _SMALL_PAGE_OPTIONS | {
        "parquet.bloom.filter.max.bytes": str(2 << plan.size.bit_length())
    }
    for column in filter(None, [layout.id_column, *layout.sought_by]):
        options[f"parquet.bloom.filter.enabled#{column}"] = "true"
    partitioned_df = _assign_key_range(df, df.schema, layout.key, plan.cuts).hint(
        "rebalance", _RANGE_COLUMN
    )
    write_folder(
        partitioned_df.sortWithinPartitions(
            _RANGE_COLUMN, *_sort_columns(df.schema, layout)
        ),
        path,
        [_RANGE_COLUMN],
        options,
    )

    written_df = df.sparkSession.read.schema(partitioned_df.schema).parquet(path)
    range_stats = (
        written_df.groupBy(_RANGE_COLUMN)
        .agg(*_stats_aggregates(df.schema, layout))
        .collect()
    )
    return [
        Folder(f"{path}/{_RANGE_COLUMN}={range_id}", *stats)
        for range_id, *stats in sorted(range_stats)
    ]


def write_batch(df: DataFrame, path: str, layout: Layout) -> list[Folder]:
    """Write one folder without a shuffle, collecting statistics during the write. Returns [] if ``df`` is empty."""
    observation = Observation()
    sorted_df = (
        df.sortWithinPartitions(*_sort_columns(df.schema, layout)) if layout.key else df
    )
    write_folder(
        sorted_df.observe(observation, *_stats_aggregates(df.schema, layout)),
        path,
        options=_SMALL_PAGE_OPTIONS,
    )
    return [Folder(path, **observation.get)] if observation.get["rows"] else []


def _number(schema: StructType, column: str) -> Column:
    return (
        F.xxhash64(column)
        if isinstance(schema[column].dataType, StringType)
        else F.col(column).cast("bigint")
    )


def _key_parts(schema: StructType, columns: Sequence[str]) -> list[Column]:
    return [F.coalesce(_number(schema, column), F.lit(_NULL)) for column in columns]


def _key(schema: StructType, columns: Sequence[str]) -> Column:
    return F.array(*_key_parts(schema, columns)).cast("array<bigint>")


def _sort_columns(schema: StructType, layout: Layout) -> list[Column | str]:
    return [*layout.grouped_by, *[_number(schema, column) for column in layout.key]]


def _assign_key_range(
    df: DataFrame, schema: StructType, columns: Sequence[str], bounds: Sequence[Key]
) -> DataFrame:
    """Add ``_RANGE_COLUMN``: the number of ascending ``bounds`` at or below the row's key, found by binary search.

    Each step is a scalar projection that determines one bit of the count. Whole-stage codegen fuses these
    with the scan, whereas a loop over arrays would be interpreted and would copy every row.
    """
    bounds = list(filter(None, (_ceiling_key(bound, len(columns)) for bound in bounds)))
    key_parts = {f"_key{i}": part for i, part in enumerate(_key_parts(schema, columns))}
    df = df.withColumns({**key_parts, _RANGE_COLUMN: F.lit(0)})
    for bit in reversed(range(len(bounds).bit_length())):
        pivots = bounds[2**bit - 1 :: 2 ** (bit + 1)]
        predicate = None
        for part, pivot_values in reversed(list(zip(key_parts, zip(*pivots)))):
            bound = f"get(from_json('{json.dumps(pivot_values)}', 'array<bigint>'), {_RANGE_COLUMN})"
            predicate = (
                f"if({bound} = {part}, {predicate}, {bound} < {part})"
                if predicate
                else f"{bound} <= {part}"
            )
        df = df.withColumn(
            _RANGE_COLUMN, F.expr(f"2 * {_RANGE_COLUMN} + if({predicate}, 1, 0)")
        )
    return df.drop(*key_parts)


def _ceiling_key(bound: Key, key_width: int) -> Key | None:
    """Return the smallest key of length ``key_width`` at or above ``bound``, which may have one extra element."""
    if len(bound) == key_width:
        return bound
    for i in reversed(range(key_width)):
        if bound[i] < _GREATEST:
            return [*bound[:i], bound[i] + 1, *[_NULL] * (key_width - i - 1)]
    return None


def _key_bound_aggregates(schema: StructType, columns: Sequence[str]) -> list[Column]:
    """Return the ``low`` and ``high`` key aggregates. Single-column keys use scalars to avoid a sort aggregate."""
    if len(columns) == 1:
        (part,) = _key_parts(schema, columns)
        return [F.array(F.min(part)).alias("low"), F.array(F.max(part)).alias("high")]
    key_expr = _key(schema, columns)
    return [F.min(key_expr).alias("low"), F.max(key_expr).alias("high")]


def _max_id_aggregate(layout: Layout) -> Column:
    return F.max(layout.id_column or F.lit(None).cast("bigint")).alias("highest_id")


def _stats_aggregates(schema: StructType, layout: Layout) -> list[Column]:
    return [
        F.count(F.lit(1)).alias("rows"),
        *_key_bound_aggregates(schema, layout.key),
        _max_id_aggregate(layout),
    ]
