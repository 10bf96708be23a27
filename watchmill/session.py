"""Spark session setup and the configuration that the jobs are tuned for."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SPARK_CONFIG = {
    # Avoid case-insensitive field lookups in each XML record. This does not affect results.
    "spark.sql.caseSensitive": "true",
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use a shuffled hash join when partitions are this small at runtime, to avoid sorting both sides.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # One load generates more classes than the default codegen cache holds, so every batch would recompile them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing call sites doubles the time it takes to build the wide feed expressions.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # No job adds JARs to its session, and per-session class loaders make generated code much slower to compile.
    "spark.sql.artifact.isolation.enabled": "false",
    # Adaptive query execution regenerates the full plan description after every stage.
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, config_overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Omit ``master`` when running under spark-submit."""
    builder = SparkSession.builder.appName("watchmill").config(
        map={**SPARK_CONFIG, **(config_overrides or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
