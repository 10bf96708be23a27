"""Find pairs of nodes by weighted feature overlap."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from watchmill.operators.frames import union_all
from watchmill.operators.joins import skew_aware_join, salted_join
from watchmill.sources.scratch import materialize

# Weights are scaled to integers so that their sums do not depend on row order.
_WEIGHT_SCALE = 10**9
_FEATURE_KEY = ["kind", "clue"]
_PAIR_KEY = ["src", "dst"]


def find_overlapping_pairs(features: DataFrame, min_score: float) -> DataFrame:
    """Find pairs ``src`` < ``dst`` whose shared feature weights sum to at least ``min_score``.

    ``features`` has distinct rows of ``node``, ``kind`` and ``clue`` (the feature value). A feature shared by n
    nodes has weight 1 / (n - 1), the probability of picking a given one of the other nodes. Returns one row
    per pair and ``kind``, with the pair's total ``score`` and the number of ``shared`` features of that kind.

    Pairs are never enumerated for very frequent features. A node's *weak* features are its most frequent
    ones, whose cumulative weight stays below ``min_score``. They cannot reach the threshold alone, so only
    the remaining *strong* features generate candidates. Weak features are then added to get the exact score.
    """
    if min_score <= 0:
        raise ValueError(f"min_score must be positive, got {min_score}")
    min_weight = int(min_score * _WEIGHT_SCALE)
    weighted_features = materialize(_weight_features(features, min_weight))
    candidates = materialize(_generate_candidates(weighted_features, min_weight))
    return (
        union_all(
            df.select(*_PAIR_KEY, "kind", "weight", "shared")
            for df in (
                candidates,
                _find_shared_weak_features(candidates, weighted_features),
            )
        )
        .groupBy(*_PAIR_KEY, "kind")
        .agg(F.sum("weight").alias("weight"), F.sum("shared").alias("shared"))
        .withColumn("weight", F.sum("weight").over(Window.partitionBy(*_PAIR_KEY)))
        .filter(F.col("weight") >= min_weight)
        .select(
            *_PAIR_KEY,
            "kind",
            "shared",
            (F.col("weight") / _WEIGHT_SCALE).alias("score"),
        )
    )


def _weight_features(features: DataFrame, min_weight: int) -> DataFrame:
    """Return shared features with ``weight`` and ``is_strong``, plus their node's ``strong_from`` and ``weak_total``."""
    feature_counts = features.groupBy(*_FEATURE_KEY).count().filter("count > 1")
    weighted = skew_aware_join(features, feature_counts, _FEATURE_KEY, "inner")
    weighted = materialize(
        weighted.select(
            "node",
            *_FEATURE_KEY,
            F.ceil(_WEIGHT_SCALE / (F.col("count") - 1)).alias("weight"),
        )
    )
    # Pre-aggregate equal weights to bound the window size: m rows have at most sqrt(2m) distinct frequencies.
    weight_totals = weighted.groupBy("node", "weight").agg(
        F.sum("weight").alias("total")
    )
    is_strong = F.col("so_far") >= min_weight
    node_thresholds = (
        weight_totals.withColumn(
            "so_far", F.sum("total").over(Window.partitionBy("node").orderBy("weight"))
        )
        .groupBy("node")
        .agg(
            F.min(F.when(is_strong, F.col("weight"))).alias("strong_from"),
            F.max(F.when(is_strong, 0).otherwise(F.col("so_far"))).alias("weak_total"),
        )
    )
    return skew_aware_join(
        weighted, node_thresholds.dropna(), ["node"], "inner"
    ).withColumn("is_strong", F.expr("weight >= strong_from"))


def _generate_candidates(weighted_features: DataFrame, min_weight: int) -> DataFrame:
    """Aggregate features strong for both nodes by pair and kind, pruning pairs that cannot reach ``min_weight``.

    All other shared features are weak for the node with the higher ``strong_from`` threshold,
    which is returned as ``node``.
    """
    node_info = F.struct("strong_from", "weak_total", "node")
    strong_features = weighted_features.filter("is_strong").select(
        *_FEATURE_KEY, "weight", node_info.alias("one")
    )
    other_features = strong_features.drop("weight").withColumnRenamed("one", "other")
    return (
        salted_join(strong_features, other_features, _FEATURE_KEY)
        .filter("one.node < other.node")
        .selectExpr(
            "one.node AS src",
            "other.node AS dst",
            "kind",
            "weight",
            "greatest(one, other) AS weaker",
        )
        .groupBy(
            *_PAIR_KEY,
            "kind",
            F.col("weaker.node").alias("node"),
            F.col("weaker.weak_total").alias("weak_total"),
        )
        .agg(F.sum("weight").alias("weight"), F.count("*").alias("shared"))
        .withColumn(
            "at_most",
            F.sum("weight").over(Window.partitionBy(*_PAIR_KEY)) + F.col("weak_total"),
        )
        .filter(F.col("at_most") >= min_weight)
    )


def _find_shared_weak_features(
    candidates: DataFrame, weighted_features: DataFrame
) -> DataFrame:
    """Return the weak features of each pair's ``node`` that the other node also has."""
    weak_features = salted_join(
        candidates.select(*_PAIR_KEY, "node").distinct(),
        weighted_features.filter("NOT is_strong"),
        ["node"],
    )
    keyed_by_other_node = weak_features.selectExpr(
        *_PAIR_KEY,
        *_FEATURE_KEY,
        "weight",
        "if(node = src, dst, src) AS node",
        "1L AS shared",
    )
    return keyed_by_other_node.join(
        weighted_features, ["node", *_FEATURE_KEY], "left_semi"
    )
