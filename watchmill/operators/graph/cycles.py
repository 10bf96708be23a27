"""Strongly connected components by trimming and coloring (Orzan, 2004)."""

import itertools
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchmill.operators.frames import run_in_parallel, union_all
from watchmill.operators.graph.components import canonicalize_components
from watchmill.operators.graph.edges import join_endpoint_attributes, reverse_arcs
from watchmill.operators.graph.flooding import downstream_of_cycles, propagate_labels
from watchmill.sources.scratch import materialize


def strongly_connected_components(arcs: DataFrame) -> DataFrame:
    """Return each ``node`` on a multi-node cycle, with its ``component`` (smallest node id) and the component's ``size``.

    Nodes that are unreachable from any cycle, or cannot reach one, are trimmed. The rest are colored by
    their lowest-hash ancestor and descendant. If both colors are the same node, the colored node is in
    that node's component. No cycle spans different color pairs, so the remaining graph splits into smaller
    subgraphs and the steps repeat. Both steps use ``shortcut_arcs`` to traverse chains and rings.
    """
    members = []
    for iteration in itertools.count():
        downstream, upstream = _search_both_directions(downstream_of_cycles, arcs)
        arcs = materialize(
            join_endpoint_attributes(arcs, downstream.intersect(upstream))
        )

        ancestors, descendants = _search_both_directions(
            partial(_color_by_min_ancestor, seed=iteration), arcs
        )
        colors = ancestors.toDF("node", "above").join(
            descendants.toDF("node", "below"), "node"
        )
        members.append(
            colors.filter("above = below").selectExpr("node", "above AS leader")
        )
        arcs = join_endpoint_attributes(arcs, colors.filter("above != below"))
        arcs = materialize(
            arcs.filter("src_above = dst_above AND src_below = dst_below").select(
                "src", "dst"
            )
        )
        if arcs.isEmpty():
            return canonicalize_components(materialize(union_all(members))).filter(
                "size > 1"
            )


def _search_both_directions(
    search: Callable[[DataFrame], DataFrame], arcs: DataFrame
) -> list[DataFrame]:
    graphs = [
        df.withColumn("hops", F.lit(0))
        for df in (arcs.select("src", "dst"), reverse_arcs(arcs))
    ]
    return run_in_parallel(
        arcs.sparkSession, *[partial(search, graph) for graph in graphs]
    )


def _color_by_min_ancestor(arcs: DataFrame, seed: int) -> DataFrame:
    """Set each node's ``colour`` to the node with the lowest hash among itself and its ancestors."""
    nodes = arcs.selectExpr("explode(array(src, dst)) AS node").distinct()
    initial_labels = nodes.selectExpr(
        "node", f"struct(xxhash64(node, {seed}) AS turn, node) AS label", "0 AS hops"
    )
    return propagate_labels(arcs, initial_labels).selectExpr(
        "node", "label.node AS colour"
    )
