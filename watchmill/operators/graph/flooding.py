"""Label propagation along arcs until convergence, the basis of all traversals of unknown depth.

Each iteration writes only a delta: the improved labels, and the ``shortcut_arcs`` output for the arcs
rewired in the previous iteration. Stable arcs are only read, and propagate only label updates.
Iterations 1, 4, 16 and so on are *sweeps*, which make all arcs eligible for shortcutting again and release
all earlier arc tables. Over n iterations, an arc that is never rewired is written about log n times.
"""

import itertools
from contextlib import nullcontext
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchmill.operators.frames import run_in_parallel, union_all
from watchmill.operators.graph.shortcuts import shortcut_arcs
from watchmill.operators.joins import semi_join, skew_aware_join, salted_join
from watchmill.sources.scratch import AppendOnlyTable, IterationTables

_SWEEP_INTERVAL = 4


@dataclass(frozen=True)
class _Arcs:
    """Newly rewired arcs that have yet to propagate their source labels (``moved``), and stable arcs (``resting``)."""

    moved: DataFrame
    resting: DataFrame
    any_moved: bool = True

    def not_into(self, nodes: DataFrame) -> "_Arcs":
        excluded = nodes.selectExpr("node AS dst")
        moved, resting = (
            skew_aware_join(df, excluded, ["dst"], "left_anti")
            for df in (self.moved, self.resting)
        )
        return replace(self, moved=moved, resting=resting)


@dataclass(frozen=True)
class _LabelState:
    """All labels so far, including superseded rows (``known``), and the last iteration's updates (``news``)."""

    known: DataFrame
    news: DataFrame
    any_news: bool = True


def propagate_labels(
    arcs: DataFrame,
    seeds: DataFrame,
    *,
    every_label: bool = False,
    breadth_first: bool = False
) -> DataFrame:
    """Return each ``node`` reachable from ``seeds``, with its nearest ``label`` and the distance in ``hops``.

    Ties are broken by the smallest label. ``arcs`` has ``src``, ``dst`` and ``hops``, and ``seeds`` has the
    same columns as the result. The first iteration reads both several times. With ``every_label``, a node
    has one row for each label that reaches it.

    Use ``breadth_first`` for nearest-label searches where seeds have zero hops and arcs have one. Iteration
    k then finalizes the nodes at k hops, and each sweep prunes the arcs into finalized nodes.
    """
    spark = arcs.sparkSession
    keys = ["node", "label"] if every_label else ["node"]
    arc_tables = IterationTables(spark)
    found = AppendOnlyTable(spark)
    arc_state = _Arcs(arcs, arcs.limit(0))
    labels = _LabelState(seeds, seeds.limit(0))
    next_sweep, min_active_hops = 1, 0
    for iteration in itertools.count(1):
        existing = labels.known.filter(F.col("hops") >= min_active_hops)
        update_arcs = _advance_shortcuts
        cleanup = nullcontext
        if iteration == next_sweep:
            update_arcs = _shortcut_all_arcs
            cleanup = arc_tables.superseding
            next_sweep = iteration * _SWEEP_INTERVAL
            if breadth_first:
                arc_state = arc_state.not_into(
                    existing.filter(F.col("hops") < iteration)
                )
                min_active_hops = iteration
        best = _select_nearest_labels(
            keys, existing, _build_messages(arc_state, labels, every_label)
        )
        update_labels = partial(
            _update_label_state,
            best if iteration == 1 else best.filter("is_news"),
            found,
        )
        # Both steps read the earlier arc tables, so release those only after both have finished.
        with cleanup():
            arc_state, labels = run_in_parallel(
                spark, partial(update_arcs, arc_state, arc_tables), update_labels
            )
        if not labels.any_news:
            return _select_nearest_labels(keys, labels.known, labels.news).drop(
                "is_news"
            )


def downstream_of_cycles(arcs: DataFrame) -> DataFrame:
    """Return each ``node`` on or downstream of a cycle, possibly with duplicates.

    All other nodes are removed by repeatedly trimming nodes with no incoming arcs. Each iteration writes
    the newly trimmed nodes. Their stable outgoing arcs are filtered out until a sweep drops them.
    """
    spark = arcs.sparkSession
    arc_tables = IterationTables(spark)
    trimmed = AppendOnlyTable(spark)
    arc_state = _Arcs(arcs, arcs.limit(0))
    stable_arcs = arcs.limit(0)
    next_sweep = 1
    for iteration in itertools.count(1):
        remaining = arc_state.moved.unionByName(stable_arcs)
        cleanup = nullcontext
        if iteration == next_sweep:
            arc_state = _Arcs(remaining, arcs.limit(0))
            stable_arcs = None
            cleanup = arc_tables.superseding
            next_sweep = iteration * _SWEEP_INTERVAL
        append_trimmed = partial(
            trimmed.append,
            remaining.select("src")
            .distinct()
            .subtract(remaining.select("dst").distinct()),
        )
        with cleanup():
            arc_state, newly_trimmed = run_in_parallel(
                spark,
                partial(_advance_cycle_shortcuts, arc_state, stable_arcs, arc_tables),
                append_trimmed,
            )
        stable_arcs = skew_aware_join(
            arc_state.resting, trimmed.read(newly_trimmed.schema), ["src"], "left_anti"
        )
        if newly_trimmed.isEmpty():
            return arc_state.moved.unionByName(stable_arcs).selectExpr("dst AS node")


def _build_messages(arcs: _Arcs, labels: _LabelState, every_label: bool) -> DataFrame:
    """Build the messages to destination nodes: all source labels along rewired arcs, only updates along stable ones."""
    routes = [
        (route_arcs, route_labels.selectExpr("node AS src", "label", "hops AS behind"))
        for route_arcs, route_labels in (
            (arcs.moved, labels.known),
            (arcs.resting, labels.news),
        )
    ]
    if every_label:
        # Semi join first so that only matching rows are salted. Both routes share a single salted join.
        join_inputs = [
            [
                semi_join(left, right, ["src"]).withColumn("route", F.lit(route))
                for left, right in (pair, pair[::-1])
            ]
            for route, pair in enumerate(routes)
        ]
        messages = salted_join(*map(union_all, zip(*join_inputs)), ["route", "src"])
    else:
        messages = union_all(
            skew_aware_join(route_arcs, route_labels, ["src"], "inner")
            for route_arcs, route_labels in routes
        )
    return messages.selectExpr(
        "dst AS node", "label", "try_add(behind, hops) AS hops"
    ).filter("hops IS NOT NULL")


def _select_nearest_labels(
    keys: list[str], existing: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Return the nearest label per ``keys``. ``is_news`` flags a candidate that improves on all existing rows."""
    rows = union_all(
        [
            existing.withColumn("is_news", F.lit(False)),
            candidates.withColumn("is_news", F.lit(True)),
        ]
    )
    sort_columns = [name for name in ("hops", "label", "is_news") if name not in keys]
    best = rows.groupBy(*keys).agg(F.min(F.struct(*sort_columns)).alias("best"))
    return best.select(*keys, "best.*").select("node", "label", "hops", "is_news")


def _update_label_state(rows: DataFrame, found: AppendOnlyTable) -> _LabelState:
    """Append an iteration's label updates to ``found`` and return the new state. The first also includes the seeds."""
    updates = found.append(rows).filter("is_news").drop("is_news")
    return _LabelState(found.read(updates.schema), updates, not updates.isEmpty())


def _advance_shortcuts(arcs: _Arcs, tables: IterationTables) -> _Arcs:
    return (
        _split_moved_arcs(
            tables.write(shortcut_arcs(arcs.moved, arcs.resting)), arcs.resting
        )
        if arcs.any_moved
        else arcs
    )


def _advance_cycle_shortcuts(
    arcs: _Arcs, stable_arcs: DataFrame | None, tables: IterationTables
) -> _Arcs:
    if not arcs.any_moved:
        return arcs
    return _split_moved_arcs(
        tables.write(shortcut_arcs(arcs.moved, stable_arcs, keep_cycles=True)),
        arcs.resting,
    )


def _shortcut_all_arcs(arcs: _Arcs, tables: IterationTables) -> _Arcs:
    return _split_moved_arcs(
        tables.write(shortcut_arcs(arcs.moved.unionByName(arcs.resting)))
    )


def _split_moved_arcs(shortcuts_df: DataFrame, *stable_arcs: DataFrame) -> _Arcs:
    """Split materialized ``shortcut_arcs`` output into rewired and unchanged arcs, adding the latter to ``stable_arcs``."""
    moved, unchanged = (
        shortcuts_df.filter(condition).drop("is_new")
        for condition in ("is_new", "NOT is_new")
    )
    any_moved = not moved.isEmpty()
    return _Arcs(
        moved if any_moved else moved.limit(0),
        union_all([*stable_arcs, unchanged]),
        any_moved,
    )
