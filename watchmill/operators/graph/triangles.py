"""Triangle enumeration, starting from each triangle's lowest-degree vertex (Suri and Vassilvitskii, 2011)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchmill.operators.graph.edges import join_endpoint_attributes, compute_degrees
from watchmill.operators.joins import skew_aware_join
from watchmill.sources.scratch import materialize


def find_triangles(edges: DataFrame) -> DataFrame:
    """Return each triangle of a simple graph once, as vertices ``a``, ``b`` and ``c``.

    Edges are oriented from lower to higher degree. With m edges, an adjacency list then has at most sqrt(2m)
    entries, and almost none for a hub. Intersecting the lists of an edge's endpoints gives its triangles.
    """
    edges_with_degrees = join_endpoint_attributes(
        edges.select("src", "dst"), compute_degrees(edges)
    )
    src_ranks_lower = "src_degree < dst_degree OR src_degree = dst_degree AND src < dst"
    oriented_edges = edges_with_degrees.selectExpr(
        f"if({src_ranks_lower}, src, dst) AS a", f"if({src_ranks_lower}, dst, src) AS b"
    )
    adjacency = materialize(
        oriented_edges.groupBy("a").agg(F.collect_list("b").alias("above_a"))
    )
    edge_neighbours = skew_aware_join(
        adjacency.withColumn("b", F.explode("above_a")),
        adjacency.toDF("b", "above_b"),
        ["b"],
        "inner",
    )
    return edge_neighbours.select(
        "a", "b", F.explode(F.array_intersect("above_a", "above_b")).alias("c")
    )
