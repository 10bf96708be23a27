"""Utilities for transforming edge lists and joining node attributes to them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchmill.operators.joins import skew_aware_join


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Expand every edge into an arc in each direction, preserving its other columns."""
    attribute_columns = [name for name in edges.columns if name not in ("src", "dst")]
    exploded = edges.withColumn("_is_reversed", F.explode(F.lit([False, True])))
    return exploded.selectExpr(
        "if(_is_reversed, dst, src) AS src",
        "if(_is_reversed, src, dst) AS dst",
        *attribute_columns,
    )


def reverse_arcs(arcs: DataFrame) -> DataFrame:
    """Reverse the direction of every arc."""
    return arcs.selectExpr("dst AS src", "src AS dst")


def to_simple_edges(arcs: DataFrame) -> DataFrame:
    """Return deduplicated undirected edges without self-loops, with the smaller node id as ``src``."""
    return (
        arcs.filter("src != dst")
        .selectExpr("least(src, dst) AS src", "greatest(src, dst) AS dst")
        .distinct()
    )


def compute_degrees(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``degree``."""
    return (
        symmetrize_edges(edges)
        .groupBy(F.col("src").alias("node"))
        .agg(F.count("*").alias("degree"))
    )


def join_endpoint_attributes(arcs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Inner join ``nodes`` to both endpoints, adding each node attribute as ``src_<name>`` and ``dst_<name>``."""
    for endpoint in ("src", "dst"):
        attributes = nodes.toDF(
            *[
                endpoint if name == "node" else f"{endpoint}_{name}"
                for name in nodes.columns
            ]
        )
        arcs = skew_aware_join(arcs, attributes, [endpoint], "inner")
    return arcs
