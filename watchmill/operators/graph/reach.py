"""Count the arcs within two hops of each node without enumerating them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchmill.operators.frames import union_all
from watchmill.operators.graph.triangles import find_triangles
from watchmill.sources.scratch import materialize


def count_two_hop_arcs(arcs: DataFrame) -> DataFrame:
    """Return the arc counts ``outs``, ``ins``, ``loops`` and ``beyond`` for each ``node`` that has arcs.

    ``beyond`` counts second-hop arcs: those that leave a successor or enter a predecessor of the node.
    It is a sum of degrees, minus the arcs that do both. Such an arc closes a directed cycle of length
    at most three through the node, so it is a self-loop, part of a reciprocal pair, or an edge of a
    triangle. Duplicate arcs are counted individually.
    """
    pair_counts = materialize(_count_per_pair(arcs))
    edges = pair_counts.filter("src != dst")
    symmetric_edges = edges.unionByName(edges.toDF("dst", "src", "back", "forth"))
    degrees = materialize(
        symmetric_edges.unionByName(pair_counts.filter("src = dst"))
        .groupBy(F.col("src").alias("node"))
        .agg(
            F.sum("forth").alias("outs"),
            F.sum("back").alias("ins"),
            F.expr("sum(if(src = dst, forth, 0)) AS loops"),
        )
    )
    partial_counts = [
        _count_two_hop_via_self(degrees),
        _count_two_hop_via_neighbours(symmetric_edges, degrees),
        _triangle_overcount_correction(edges, symmetric_edges),
    ]
    totals = [F.sum(name).alias(name) for name in ("outs", "ins", "loops", "beyond")]
    return union_all(partial_counts).groupBy("node").agg(*totals)


def _count_per_pair(arcs: DataFrame) -> DataFrame:
    """Count forward (``forth``) and reverse (``back``) arcs per pair ``src`` <= ``dst``. Self-loops count as both."""
    pairs = arcs.groupBy(
        F.least("src", "dst").alias("low"), F.greatest("src", "dst").alias("high")
    )
    pair_counts = pairs.agg(
        F.expr("count_if(src <= dst)"), F.expr("count_if(src >= dst)")
    )
    return pair_counts.toDF("src", "dst", "forth", "back")


def _count_two_hop_via_self(degrees: DataFrame) -> DataFrame:
    """Count a node's own arcs, which recur at the second hop if it has both incoming and outgoing arcs."""
    return degrees.withColumn(
        "beyond", F.expr("if(outs > 0 AND ins > 0, outs + ins, 0) - loops")
    )


def _count_two_hop_via_neighbours(
    symmetric_edges: DataFrame, degrees: DataFrame
) -> DataFrame:
    second_hop_count = "if(forth > 0, outs, 0) + if(back > 0, ins, 0)"
    double_counted = "if(forth > 0 AND back > 0, forth + back + loops, 0)"
    neighbours = symmetric_edges.join(degrees.withColumnRenamed("node", "dst"), "dst")
    return neighbours.selectExpr(
        "src AS node", f"{second_hop_count} - {double_counted} AS beyond"
    )


def _triangle_overcount_correction(
    edges: DataFrame, symmetric_edges: DataFrame
) -> DataFrame:
    """For each triangle vertex, return the negated count of opposite arcs from a successor to a predecessor."""
    triangles = find_triangles(edges)
    # Column "ab" holds the number of arcs from vertex a to vertex b.
    for src, dst in ("ab", "bc", "ca"):
        triangles = triangles.join(
            symmetric_edges.toDF(src, dst, src + dst, dst + src), [src, dst]
        )

    def closing_arcs_expr(vertex: str, target: str, source: str) -> str:
        return f"if({vertex}{target} > 0 AND {source}{vertex} > 0, {target}{source}, 0)"

    corrections = [
        f"{x}, -{closing_arcs_expr(x, y, z)} - {closing_arcs_expr(x, z, y)}"
        for x, y, z in ("abc", "bca", "cab")
    ]
    return triangles.selectExpr(f"stack(3, {', '.join(corrections)}) AS (node, beyond)")
