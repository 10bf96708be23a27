"""Classifiers whose results do not depend on how the rows are partitioned."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchmill.operators.joins import skew_aware_join
from watchmill.sources.scratch import materialize

# Scale weights to integers so that identical examples get identical sums in any row order.
_SCALE = 1_000_000
# Round coefficients to this many decimals so that floating-point summation order does not affect scores.
_DECIMALS = 6


def classify(
    training: DataFrame,
    samples: DataFrame,
    tokens: DataFrame,
    key: str,
    smoothing: float = 10.0,
) -> DataFrame:
    """Return ``samples`` with a ``predicted`` label, which is null only if ``training`` is empty.

    Implements naive Bayes with joins and counts, so the vocabulary need not fit on one machine.
    ``training`` has ``key`` and ``label``, and ``tokens`` has one row per key and distinct ``token``.
    Each token gets ``smoothing`` pseudo-counts, distributed according to the class priors, so rare
    tokens carry little weight. Samples with no known token get the most frequent label.
    """
    total = training.agg(F.count("*")).scalar()
    priors = (
        training.groupBy("label")
        .count()
        .select("label", (F.col("count") / total).alias("prior"))
    )
    majority_class = priors.agg(F.max(F.struct("prior", "label"))).scalar()

    token_counts = tokens.join(training, key).groupBy("token", "label").count()
    weight = (F.log1p(F.col("count") / (smoothing * F.col("prior"))) * _SCALE).cast(
        "bigint"
    )
    model = skew_aware_join(token_counts, priors, ["label"], "inner").select(
        "token", "label", "prior", weight.alias("weight")
    )

    token_weights = skew_aware_join(
        tokens.join(samples, key, "left_semi"), model, ["token"], "inner"
    ).drop("token")
    fallback = samples.select(key, majority_class.alias("best")).select(
        key, "best.*", F.lit(0).alias("weight")
    )
    scores = (
        token_weights.unionByName(fallback)
        .groupBy(key, "label", "prior")
        .agg(F.sum("weight").alias("weight"))
    )
    score = F.log("prior") + F.col("weight") / _SCALE
    predictions = scores.groupBy(key).agg(
        F.max(F.struct(score, "label"))["label"].alias("predicted")
    )
    return samples.join(predictions, key)


def fit_logistic(training: DataFrame, features: Sequence[str]) -> Column:
    """Fit a logistic regression and return P(``label`` = 1) as an expression over the feature columns.

    Falls back to the smoothed positive rate unless ``training`` contains both labels.
    """
    # Aggregate duplicate examples into one weighted row to reduce the data read per iteration.
    weighted_examples = materialize(training.groupBy("label", *features).count())
    label_counts = dict(weighted_examples.groupBy("label").sum("count").take(2))
    if len(label_counts) < 2:
        return F.lit((label_counts.get(1.0, 0) + 1) / (sum(label_counts.values()) + 2))
    vectors = VectorAssembler(inputCols=list(features), outputCol="features").transform(
        weighted_examples
    )
    # The regularized loss is strictly convex, so the convergence tolerance is the only stopping criterion needed.
    model = LogisticRegression(
        weightCol="count", regParam=0.01, maxIter=2**31 - 1
    ).fit(vectors)
    intercept, *weights = [
        round(float(weight), _DECIMALS)
        for weight in (model.intercept, *model.coefficients)
    ]
    log_odds = sum(
        (F.col(name) * weight for name, weight in zip(features, weights)),
        F.lit(intercept),
    )
    return 1 / (1 + F.exp(-log_odds))
