"""Pagination, top-N per group, and row numbering for groups of any size."""

import json
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from watchmill.sources.scratch import materialize

SortOrder = Sequence[str | Column]
Cursor = Sequence[object]
Cursors = Mapping[object, Cursor]

# Sorted rows are numbered in slices of at most 2 ** 14 rows.
_SLICE_BITS = 14
# ``monotonically_increasing_id`` stores the row index in this many low bits, below the partition ID.
_ROW_BITS = 33
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


def _ascending(order: SortOrder) -> list[Column]:
    return [F.asc_nulls_last(column) for column in order]


def _validate_page_bounds(limit: int, offset: int) -> None:
    if limit < 0 or offset < 0:
        raise ValueError(
            f"limit and offset must not be negative, got {limit} and {offset}"
        )


def beyond(order: SortOrder, cursor: Cursor) -> Column:
    """Build a keyset pagination predicate for rows after ``cursor`` in ``order`` (ascending, nulls last).

    The predicate is pushed down to the scan, which skips the files of earlier pages if the data is sorted.
    """
    if len(cursor) != len(order):
        raise ValueError(
            f"a cursor needs one value for each of the {len(order)} sort keys, got {len(cursor)}"
        )
    is_after = F.lit(False)
    for key, value in reversed(list(zip(order, cursor))):
        key = F.col(key) if isinstance(key, str) else key
        is_after = (
            key.isNull() & is_after
            if value is None
            else key.isNull() | (key > value) | ((key == value) & is_after)
        )
    return is_after


def page(
    df: DataFrame,
    order: SortOrder,
    limit: int,
    offset: int = 0,
    after: Cursor | None = None,
) -> DataFrame:
    """Return one page of rows in ascending order, nulls last, numbered from 1 in ``row_no``.

    For the next page, pass the last row's ``order`` values as ``after``; ``order`` must have no ties.
    Each task then keeps only ``limit`` rows before the shuffle at any page depth, and inserts or deletes
    between calls do not shift the pages. A large ``offset`` + ``limit`` falls back to a distributed sort.
    """
    _validate_page_bounds(limit, offset)
    df = df if after is None else df.filter(beyond(order, after))
    if _is_deep_page(df, limit + offset):
        return _fetch_deep_page(df, [], order, limit, offset)
    page_df = df.orderBy(*_ascending(order)).offset(offset).limit(limit)
    # The unpartitioned window only processes the rows of this page.
    return page_df.withColumn(
        "row_no", F.row_number().over(Window.orderBy(*_ascending(order)))
    )


def page_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    limit: int,
    offset: int = 0,
    after: Cursors | None = None,
) -> DataFrame:
    """Return one ``page`` per group. ``after`` maps values of the first key to the cursors to resume from."""
    _validate_page_bounds(limit, offset)
    for group, cursor in (after or {}).items():
        df = df.filter(~F.col(keys[0]).eqNullSafe(group) | beyond(order, cursor))
    if _is_deep_page(df, limit + offset):
        return _fetch_deep_page(df, keys, order, limit, offset)
    row_number = F.row_number().over(
        Window.partitionBy(*keys).orderBy(*_ascending(order))
    )
    top_rows = df.withColumn("row_no", row_number).filter(
        F.col("row_no") <= offset + limit
    )
    return (
        top_rows.withColumn("row_no", F.col("row_no") - offset).filter("row_no > 0")
        if offset
        else top_rows
    )


def get_page_cursors(df: DataFrame, order: Sequence[str], limit: int) -> DataFrame:
    """Return each ``page_no`` with its ``row_count`` and its last row's ``order`` values (the next page's cursor).

    These cursors allow pages to be fetched directly and in parallel.
    """
    if limit < 1:
        raise ValueError(f"limit must be at least 1, got {limit}")
    numbered = with_global_row_number(df.select(*order), _ascending(order))
    page_ends = numbered.filter(
        (F.col("row_no") % limit == 0) | (F.col("row_no") == numbered.count())
    )
    page_no = f"(row_no - 1) div {limit} + 1 AS page_no"
    row_count = f"(row_no - 1) % {limit} + 1 AS row_count"
    return page_ends.selectExpr(page_no, row_count, *order)


def _is_deep_page(df: DataFrame, last_row: int) -> bool:
    """Check whether ``last_row`` exceeds Spark's threshold for applying a per-task limit before the shuffle."""
    return last_row > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )


def _fetch_deep_page(
    df: DataFrame, keys: Sequence[str], order: SortOrder, limit: int, offset: int
) -> DataFrame:
    # Wrap the keys in a struct so that groups with null keys are handled like any other.
    numbered = with_group_row_number(
        df.withColumn("_group", F.struct(F.lit(0), *keys)),
        ["_group"],
        _ascending(order),
    )
    page_df = numbered.filter(F.col("row_no").between(offset + 1, offset + limit))
    return page_df.select(
        *df.columns, (F.col("row_no") - offset).cast("int").alias("row_no")
    ).orderBy(*keys, "row_no")


def with_global_row_number(df: DataFrame, order: SortOrder = ()) -> DataFrame:
    """Add a global 1-based ``row_no`` without moving all rows to a single partition.

    After a distributed sort, each partition only needs its starting offset. That is one number per
    partition, so no join is required. Without ``order``, rows are numbered in their existing order.
    """
    sliced = _sort_into_slices(df, order)
    partition_id = F.shiftright("_place", _ROW_BITS).cast("int")
    partition_sizes = dict(sliced.groupBy(partition_id).count().collect())
    partition_starts = accumulate(
        (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
        initial=1,
    )
    first_row_no = F.from_json(
        F.lit(json.dumps(list(partition_starts))), "array<bigint>"
    )[partition_id]
    return sliced.select(
        *df.columns, (first_row_no + F.col("_place") % 2**_ROW_BITS).alias("row_no")
    )


def _sort_into_slices(df: DataFrame, order: SortOrder) -> DataFrame:
    """Add ``_place``, a row ID that increases with ``order``, and ``_slice``, within which IDs are consecutive."""
    ordered = df.orderBy(*order) if order else df
    indexed = materialize(ordered.withColumn("_place", F.monotonically_increasing_id()))
    return indexed.withColumn("_slice", F.shiftright("_place", _SLICE_BITS))


def with_group_row_number(
    df: DataFrame, keys: Sequence[str], order: SortOrder, carry: str | None = None
) -> DataFrame:
    """Number the rows of each group without moving a whole group to a single partition.

    Adds a 1-based ``row_no`` and the group's ``row_count``. If ``carry`` is given, ``previous`` and
    ``next`` hold that column's lag and lead values. Keys must not be null, and ``order`` must
    have no ties. Without keys, all rows form one group.

    A distributed sort splits the rows into slices of bounded size, and window functions run within each
    slice. Groups that span slices get their offsets and boundary values from a summary with one row per slice.
    """
    sliced = _sort_into_slices(df, [*keys, *order])
    slice_keys = [*keys, "_slice"]
    boundaries = _compute_slice_boundaries(sliced, keys, carry)

    slice_window = Window.partitionBy(*slice_keys).orderBy("_place")
    row_number = F.row_number().over(slice_window)
    slice_size = F.count("*").over(slice_window.rowsBetween(*_UNBOUNDED_FRAME))
    new_cols = {
        "row_no": F.zeroifnull("_before") + row_number,
        "row_count": F.coalesce("_total", slice_size),
    }
    if carry:
        new_cols["previous"] = F.when(row_number == 1, F.col("_previous")).otherwise(
            F.lag(carry).over(slice_window)
        )
        new_cols["next"] = F.when(row_number == slice_size, F.col("_next")).otherwise(
            F.lead(carry).over(slice_window)
        )
    return (
        sliced.join(boundaries, slice_keys, "left")
        .withColumns(new_cols)
        .select(*df.columns, *new_cols)
    )


def _compute_slice_boundaries(
    sliced: DataFrame, keys: Sequence[str], carry: str | None
) -> DataFrame:
    """Compute the row offset, group size and adjacent ``carry`` values for each slice of a multi-slice group."""
    group_window = Window.partitionBy(*keys).orderBy("_slice")
    aggregations = [F.count("*").alias("_size")]
    boundary_cols = {
        "_before": F.sum("_size").over(group_window) - F.col("_size"),
        "_total": F.sum("_size").over(group_window.rowsBetween(*_UNBOUNDED_FRAME)),
    }
    if carry:
        aggregations += [
            F.min_by(carry, "_place").alias("_head"),
            F.max_by(carry, "_place").alias("_tail"),
        ]
        boundary_cols |= {
            "_previous": F.lag("_tail").over(group_window),
            "_next": F.lead("_head").over(group_window),
        }
    slice_stats = (
        sliced.groupBy(*keys, "_slice").agg(*aggregations).withColumns(boundary_cols)
    )
    return slice_stats.filter("_total > _size").select(*keys, "_slice", *boundary_cols)
