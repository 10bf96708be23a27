"""Community detection by label propagation under the constant Potts model (Traag et al., 2011)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchmill.operators.frames import union_all
from watchmill.operators.graph.components import connected_components
from watchmill.operators.graph.edges import (
    join_endpoint_attributes,
    symmetrize_edges,
    compute_degrees,
)
from watchmill.operators.graph.triangles import find_triangles
from watchmill.operators.joins import semi_join, anti_join, skew_aware_join
from watchmill.operators.ordering import page_per_group
from watchmill.sources.scratch import IterationTables, materialize

# Scale weights to integers so that their sums do not depend on row order.
_SCALE = 1_000_000
# A node moves only if its gain exceeds this margin.
_MARGIN = _SCALE // 10
# Spark applies a per-group row limit of up to this size before the shuffle.
_MAX_CONCURRENT_MOVES = 1000
# Nodes that would wait more than this many iterations to leave a community are moved out in bulk.
_MAX_WAIT = 8


def detect_communities(edges: DataFrame, resolution: float = 0.01) -> DataFrame:
    """Return each ``node`` in a community of two or more, with its ``component`` (smallest node id) and ``size``.

    ``edges`` must be a materialized simple graph. Edges are weighted by the neighbourhood overlap of their
    endpoints, so edges within a dense cluster weigh more than edges to a hub. Nodes join the community
    to which they have the highest total weight, minus a penalty of ``resolution`` per member, until
    convergence. The penalty keeps communities dense regardless of graph size. A community that ends up
    disconnected is split into its connected components.
    """
    arcs = materialize(symmetrize_edges(_weight_edges_by_overlap(edges)))
    strongest_neighbour = F.max_by("dst", F.struct("weight", -F.col("dst")))
    labels = materialize(
        arcs.groupBy("src")
        .agg(F.least("src", strongest_neighbour))
        .toDF("node", "label")
    )
    labels = optimize_labels(arcs, labels, int(resolution * _SCALE))
    return connected_components(
        materialize(
            join_endpoint_attributes(edges, labels).filter("src_label = dst_label")
        )
    )


def optimize_labels(arcs: DataFrame, labels: DataFrame, price: int) -> DataFrame:
    """Return each ``node`` with its ``label`` once no move along the weighted ``arcs`` gains more than the margin.

    ``price`` is the penalty per community member. Concurrent moves can cancel out each other's gains, so
    each iteration applies only non-conflicting ones. The objective (total intra-community weight minus
    penalties) therefore increases with every iteration, which guarantees termination.

    Only a few nodes may leave a community per iteration. A large backlog, such as the leaves of a hub,
    is moved out in bulk. Each iteration re-evaluates only the nodes that the previous one may have affected.
    """
    tables = IterationTables(arcs.sparkSession)
    backlog_limit = _MAX_WAIT * _concurrent_move_limit(price)
    seed, active_nodes = 0, None
    while True:
        proposals = tables.write(
            _propose_moves(arcs, labels, active_nodes, price, seed)
        )
        backlogs = proposals.groupBy("label").agg(
            F.count_if("is_adrift").alias("adrift")
        )
        (max_backlog,) = backlogs.agg(F.max("adrift")).first()
        if max_backlog is None:
            return labels
        with tables.superseding():
            backlogged = backlogs.filter(F.col("adrift") > backlog_limit)
            moves = (
                tables.write(_build_singleton_moves(proposals, backlogged, labels))
                if max_backlog > backlog_limit
                else None
            )
            if moves is None or moves.isEmpty():
                moves, seed = (
                    tables.write(_select_compatible_moves(proposals, arcs, price)),
                    seed + 1,
                )
            labels_with_targets = labels.join(
                moves.select("node", "target"), "node", "left"
            )
            shrinking_members = tables.write(
                semi_join(labels, moves, ["label"]).select("node")
            )
            active_nodes = tables.write(
                _find_active_nodes(arcs, labels, proposals, moves, shrinking_members)
            )
            labels = tables.write(
                labels_with_targets.select(
                    "node", F.coalesce("target", "label").alias("label")
                )
            )


def _weight_edges_by_overlap(edges: DataFrame) -> DataFrame:
    """Compute each edge's ``weight``: its two endpoints plus their common neighbours, normalized by their degrees."""
    triangle_edges = find_triangles(edges).selectExpr(
        "stack(3, a, b, b, c, a, c) AS (one, other)"
    )
    occurrences = triangle_edges.selectExpr(
        "least(one, other) AS src", "greatest(one, other) AS dst"
    ).unionByName(edges)
    edge_counts = join_endpoint_attributes(
        occurrences.groupBy("src", "dst").count(), compute_degrees(edges)
    )
    overlap = (F.col("count") + 1) / F.sqrt("src_degree") / F.sqrt("dst_degree")
    return edge_counts.select(
        "src", "dst", (overlap * _SCALE).cast("bigint").alias("weight")
    )


def _propose_moves(
    arcs: DataFrame,
    labels: DataFrame,
    active_nodes: DataFrame | None,
    price: int,
    seed: int,
) -> DataFrame:
    """Return each ``node`` that would gain by moving from ``label`` to ``target``, with a random priority ``turn``.

    If ``active_nodes`` is given, only those nodes are evaluated. ``is_adrift`` flags weakly attached nodes,
    whose weight to their current community is less than half of their penalty in it.
    """
    active_labels = labels
    if active_nodes is not None:
        arcs = arcs.join(active_nodes.toDF("dst"), "dst", "left_semi")
        active_labels = labels.join(active_nodes, "node", "left_semi")
    votes = skew_aware_join(
        arcs, labels.toDF("src", "target"), ["src"], "inner"
    ).selectExpr("dst AS node", "target", "weight")
    self_votes = active_labels.selectExpr(
        "node", "label", "label AS target", f"{price + _MARGIN} AS weight"
    )
    vote_totals = (
        union_all([votes, self_votes])
        .groupBy("node", "target")
        .agg(F.sum("weight"), F.max("label"))
    )
    sizes = labels.groupBy("label").count().toDF("target", "size")
    candidates = skew_aware_join(
        vote_totals.toDF("node", "target", "weight", "label"),
        sizes,
        ["target"],
        "inner",
    )
    sort_key = F.struct(
        F.col("weight") - price * F.col("size"),
        F.isnotnull("label"),
        F.bitwise_not("target"),
    )
    best = candidates.groupBy("node").agg(
        F.max("label").alias("label"),
        F.max_by("target", sort_key).alias("target"),
        F.expr(
            f"bool_or(target = label AND 2 * (weight - {price + _MARGIN}) < {price} * (size - 1)) AS is_adrift"
        ),
    )
    return best.filter("target != label").withColumn(
        "turn", F.xxhash64("node", F.lit(seed))
    )


def _select_compatible_moves(
    proposals: DataFrame, arcs: DataFrame, price: int
) -> DataFrame:
    """Select the proposed moves that can be applied concurrently.

    If a node would leave the community that its neighbour joins, the move with the higher ``turn`` is deferred.
    Moves into and out of each community are capped so that the margin covers their effect on each other's penalty.
    """
    conflicts = join_endpoint_attributes(arcs, proposals).filter(
        "src_target = dst_label OR dst_target = src_label"
    )
    accepted = proposals.join(
        conflicts.filter("src_turn < dst_turn").selectExpr("dst AS node"),
        "node",
        "left_anti",
    )
    for group_key in ("target", "label"):
        accepted = page_per_group(
            accepted, [group_key], ["turn"], _concurrent_move_limit(price)
        ).drop("row_no")
    return accepted


def _concurrent_move_limit(price: int) -> int:
    return min(_MARGIN // max(price, 1) + 1, _MAX_CONCURRENT_MOVES)


def _build_singleton_moves(
    proposals: DataFrame, backlogged: DataFrame, labels: DataFrame
) -> DataFrame:
    """Build moves that turn weakly attached nodes in ``backlogged`` communities into singletons.

    Nodes whose id is already used as a label are skipped. No matter how many leave together, each saves
    at least half of its penalty, which exceeds the weight it loses.
    """
    moves = semi_join(proposals.filter("is_adrift"), backlogged, ["label"]).withColumn(
        "target", F.col("node")
    )
    return anti_join(moves, labels.selectExpr("label AS target"), ["target"])


def _find_active_nodes(
    arcs: DataFrame,
    labels: DataFrame,
    proposals: DataFrame,
    moves: DataFrame,
    shrinking_members: DataFrame,
) -> DataFrame:
    """Return each ``node`` that must be re-evaluated after the ``moves``.

    A node is active if it proposed a move, its community grows, or it has a neighbour in a shrinking community.
    """
    growing_members = labels.join(
        moves.selectExpr("target AS label"), "label", "left_semi"
    ).select("node")
    affected_neighbours = arcs.join(
        shrinking_members.toDF("src"), "src", "left_semi"
    ).selectExpr("dst AS node")
    return union_all(
        [proposals.select("node"), growing_members, affected_neighbours]
    ).distinct()
