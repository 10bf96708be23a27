"""Shortest paths of any length."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchmill.operators.graph.edges import reverse_arcs
from watchmill.operators.graph.flooding import propagate_labels
from watchmill.operators.joins import with_match_flag
from watchmill.sources.scratch import materialize


def nearest_origins(arcs: DataFrame, origins: DataFrame) -> DataFrame:
    """Return each ``node`` reachable from ``origins``, with its nearest ``origin`` and the distance in ``hops``.

    Uses a multi-source breadth-first search. Ties are broken by the smallest origin.
    """
    seeds = materialize(origins.selectExpr("node", "node AS label", "0 AS hops"))
    reachable = propagate_labels(
        arcs.selectExpr("src", "dst", "1 AS hops"), seeds, breadth_first=True
    )
    return reachable.withColumnRenamed("label", "origin")


def find_reachable_sinks(arcs: DataFrame) -> DataFrame:
    """Return each ``src`` with every reachable sink ``dst`` and the minimum ``hops``. A sink has no outgoing arcs.

    Sink ids are propagated as labels along the reversed arcs.
    """
    reversed_arcs = (
        reverse_arcs(arcs.filter("src != dst")).distinct().withColumn("hops", F.lit(1))
    )
    reversed_arcs = materialize(
        with_match_flag(
            reversed_arcs,
            reversed_arcs.selectExpr("dst AS src").distinct(),
            ["src"],
            "is_inner",
        )
    )
    seeds = reversed_arcs.filter("NOT is_inner").selectExpr(
        "dst AS node", "src AS label", "hops"
    )
    return propagate_labels(
        reversed_arcs.filter("is_inner").drop("is_inner"), seeds, every_label=True
    ).toDF("src", "dst", "hops")
