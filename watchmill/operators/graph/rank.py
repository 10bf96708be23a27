"""PageRank."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchmill.operators.joins import skew_aware_join
from watchmill.sources.scratch import materialize, new_scratch_path, write_and_reopen

# Approximate maximum number of targets per adjacency list row. High-degree nodes span multiple rows.
_TARGETS_PER_ROW = 1000


def page_rank(
    nodes: DataFrame, arcs: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return each ``node`` with its PageRank ``score`` after a fixed number of iterations. Scores sum to 1.

    Duplicate arcs count once. Dangling nodes distribute their score evenly across all nodes.

    Each iteration adds the same amount to every node, which then propagates along the arcs.
    A score is therefore a weighted sum of the mass reaching a node after 0, 1, 2, ... steps, starting
    from a mass of 1 per node. Each step takes one join and one aggregation, with no global sum.
    The weights are computed afterwards from the total mass at each step.
    """
    spark = nodes.sparkSession
    adjacency = materialize(_build_adjacency_lists(arcs))
    scratch_path = new_scratch_path(spark)
    mass = write_and_reopen(
        nodes.select("node", F.lit(1.0).alias("mass")), f"{scratch_path}/step=0"
    )
    for step in range(1, iterations + 1):
        contributions = adjacency.join(mass, "node").selectExpr(
            "explode(targets) AS node", "mass / degree AS mass"
        )
        mass = write_and_reopen(
            contributions.groupBy("node").agg(F.sum("mass").alias("mass")),
            f"{scratch_path}/step={step}",
        )

    mass_by_step = spark.read.schema("node bigint, mass double, step int").parquet(
        scratch_path
    )
    totals = dict(mass_by_step.groupBy("step").sum("mass").take(iterations + 1))
    weights = _compute_step_weights(
        [totals.get(step, 0.0) for step in range(iterations + 1)], damping
    )
    return mass_by_step.groupBy("node").agg(
        F.sum(F.col("mass") * F.get(F.lit(weights), "step")).alias("score")
    )


def _build_adjacency_lists(arcs: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``degree`` and distinct ``targets``, which may span multiple rows."""
    arcs = arcs.selectExpr("src AS node", "dst").distinct()
    arcs = skew_aware_join(
        arcs, arcs.groupBy("node").agg(F.count("*").alias("degree")), ["node"]
    )
    bucket = F.pmod(F.xxhash64("dst"), F.ceil(F.col("degree") / _TARGETS_PER_ROW))
    return (
        arcs.groupBy("node", "degree", bucket.alias("row"))
        .agg(F.collect_list("dst").alias("targets"))
        .drop("row")
    )


def _compute_step_weights(totals: list[float], damping: float) -> list[float]:
    """Compute each step's weight in the final scores from the total mass per step."""
    node_count = totals[0] or 1.0
    weights = [1 / node_count]
    for _ in totals[1:]:
        damped_weights = [damping * weight for weight in weights]
        residual_mass = 1 - sum(
            weight * total for weight, total in zip(damped_weights, totals[1:])
        )
        weights = [residual_mass / node_count, *damped_weights]
    return weights
