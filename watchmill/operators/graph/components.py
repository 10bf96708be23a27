"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchmill.operators.graph.edges import join_endpoint_attributes, to_simple_edges
from watchmill.operators.joins import skew_aware_join, disable_broadcast
from watchmill.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return every ``node`` that has an edge, with its ``component`` (smallest node id) and the component's ``size``.

    Each iteration merges every node into the node with the lowest hash among itself and its neighbours.
    This removes a constant fraction of the nodes regardless of topology, so a chain of n edges takes
    about log n iterations. Broadcast joins are disabled because every table may have a row per node.
    """
    edges = edges.select("src", "dst")
    endpoints = F.array("src", "dst")
    contractions = []
    while True:
        candidates = edges.withColumn("node", F.explode(endpoints)).withColumn(
            "other", F.explode(endpoints)
        )
        # Use a string seed so all iterations reuse the same generated code. Codegen would inline a numeric literal.
        min_hash_node = F.min_by(
            "other", F.xxhash64("other", F.lit(str(len(contractions))))
        )
        contractions.append(
            materialize(candidates.groupBy("node").agg(min_hash_node.alias("leader")))
        )
        with_leaders = join_endpoint_attributes(
            edges, disable_broadcast(contractions[-1])
        )
        edges = materialize(
            to_simple_edges(
                with_leaders.selectExpr("src_leader AS src", "dst_leader AS dst")
            )
        )
        if edges.isEmpty():
            break

    members = contractions.pop()
    for contraction in reversed(contractions):
        joined = skew_aware_join(
            disable_broadcast(contraction), members.toDF("leader", "later"), ["leader"]
        )
        members = joined.select("node", F.coalesce("later", "leader").alias("leader"))
    return canonicalize_components(materialize(members))


def canonicalize_components(members: DataFrame) -> DataFrame:
    """Replace each node's arbitrary ``leader`` with its group's ``component`` (smallest node id) and ``size``."""
    components = members.groupBy("leader").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return skew_aware_join(
        disable_broadcast(members), components, ["leader"], "inner"
    ).drop("leader")
