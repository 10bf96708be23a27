"""Train and apply models using the labels already in the store.

Labelled rows whose id is divisible by ``HOLDOUT_MODULUS`` form the holdout set and are excluded from
training. Each job scores the holdout and unlabelled rows and logs a metric for the holdout set.
"""

import logging

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from watchmill.functions.names import full_name
from watchmill.functions.sounds import consonant_key, transliterate
from watchmill.functions.text import char_ngrams, has_text, bag_of_words_key, words
from watchmill.operators.classify import classify, fit_logistic
from watchmill.operators.frames import repartition_evenly, union_all
from watchmill.operators.joins import semi_join, with_match_flag
from watchmill.schema import BIRTH_DATE_TYPE, ENTITY, SUBJECT_KEY
from watchmill.sources.scratch import materialize
from watchmill.sources.store import Tables, open_tables
from watchmill.views import (
    facts,
    get_numeric_code_entries,
    filter_by_subject_type,
    get_subject_countries,
)

log = logging.getLogger(__name__)

HOLDOUT_MODULUS = 5


def _is_training(id_column: str) -> Column:
    return F.col("label").isNotNull() & (F.col(id_column) % HOLDOUT_MODULUS != 0)


def _predict_labels(
    examples: DataFrame, tokens: DataFrame, id_column: str
) -> DataFrame:
    """Return ``is_held_out`` and the ``predicted`` label for every example outside the training set."""
    training = examples.filter(_is_training(id_column))
    to_predict = examples.filter(~_is_training(id_column))
    predictions = materialize(
        classify(training, to_predict, materialize(tokens), id_column)
    )
    holdout_count, accuracy = predictions.agg(
        F.count("label"), F.avg(F.expr("int(label = predicted)"))
    ).first()
    log.info("Accuracy on %d held-out labels: %s", holdout_count, accuracy)
    return predictions.select(
        id_column, F.col("label").isNotNull().alias("is_held_out"), "predicted"
    )


def learn_occupation_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the occupation code of role facts from their title tokens."""
    tables = open_tables(spark, data_dir)
    occupations = get_numeric_code_entries(
        tables["code_lists"], "occupation", "occupation_code"
    )
    roles_with_title = facts(tables, "role").filter(has_text(F.col("title")))
    roles = with_match_flag(
        roles_with_title, occupations, ["occupation_code"], "is_known"
    )
    roles = materialize(
        roles.selectExpr(
            "fact_id", "if(is_known, occupation_code, NULL) AS label", "title"
        )
    )
    tokens = roles.select(
        "fact_id", F.explode(F.array_distinct(words(F.col("title")))).alias("token")
    )
    return _predict_labels(roles.drop("title"), tokens, "fact_id").withColumnRenamed(
        "predicted", "predicted_code"
    )


def learn_entity_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict entity types from names, mainly for entities whose type is null or the default 'ORGANIZATION'."""
    tables = open_tables(spark, data_dir)
    examples = tables["entities"].selectExpr(
        "entity_id", "nullif(entity_type, 'ORGANIZATION') AS label"
    )
    name = F.concat_ws(" ", "entity_name", "suffix")
    tokens = filter_by_subject_type(tables["subject_names"], ENTITY).select(
        F.col("subject_id").alias("entity_id"), F.explode(words(name)).alias("token")
    )
    return _predict_labels(examples, tokens.distinct(), "entity_id").withColumnRenamed(
        "predicted", "predicted_type"
    )


def learn_match_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each search request's candidate is a true match.

    Trains a logistic regression on analyst labels. The features measure how closely the candidate
    matches the requested name, birth year and country.
    """
    examples = materialize(_compute_match_features(open_tables(spark, data_dir)))
    feature_columns = examples.drop("request_id", *SUBJECT_KEY, "label").columns
    score = fit_logistic(examples.filter(_is_training("request_id")), feature_columns)
    scored = examples.filter(~_is_training("request_id")).withColumn(
        "match_score", score
    )
    holdout = scored.filter("label IS NOT NULL")
    if not holdout.isEmpty():
        auc = BinaryClassificationEvaluator(rawPredictionCol="match_score").evaluate(
            holdout
        )
        log.info("Area under the ROC curve on held-out verdicts: %.3f", auc)
    return scored.select(
        "request_id",
        "subject_type",
        F.col("subject_id").alias("candidate_id"),
        "match_score",
    )


def _compute_match_features(tables: Tables) -> DataFrame:
    """For each request and feature, compute the fraction of requested values that the candidate matches.

    Values are matched with an equi-join, so the cost scales with the sum, rather than the product,
    of a candidate's name count and request count.
    """
    request_columns = ["request_id", *SUBJECT_KEY, "label"]
    requests = tables["search_requests"].filter("candidate_id IS NOT NULL")
    requests = requests.withColumns(
        {"subject_id": F.col("candidate_id"), "label": F.col("is_match").cast("double")}
    )
    features = (
        _name_features(F.col("name_text"))
        | _birth_year_features(F.col("birth_year"), tolerance=0)
        | _country_features()
    )
    request_features = _explode_features(
        repartition_evenly(requests.distinct()), request_columns, features
    )

    def filter_to_candidates(df: DataFrame) -> DataFrame:
        return semi_join(df, requests, SUBJECT_KEY)

    name_variants = F.explode(F.array(full_name(), "original_script_name"))
    names = (
        filter_to_candidates(tables["subject_names"])
        .select(*SUBJECT_KEY, name_variants.alias("text"))
        .dropna()
        .distinct()
    )
    birth_dates = filter_to_candidates(
        facts(tables, "date").filter(F.col("date_type_id") == BIRTH_DATE_TYPE)
    )
    candidate_features = [
        _explode_features(
            repartition_evenly(names), SUBJECT_KEY, _name_features(F.col("text"))
        ),
        _explode_features(
            birth_dates,
            SUBJECT_KEY,
            _birth_year_features(F.col("date_year"), tolerance=1),
        ),
        _explode_features(
            filter_to_candidates(get_subject_countries(tables)),
            SUBJECT_KEY,
            _country_features(),
        ),
    ]
    flagged = with_match_flag(
        request_features,
        union_all(candidate_features).distinct(),
        [*SUBJECT_KEY, "trait", "value"],
        "is_borne",
    )
    match_ratios = [
        F.expr(f"round(avg(if(trait = '{name}', int(is_borne), NULL)), 2) AS {name}")
        for name in features
    ]
    return flagged.groupBy(*request_columns).agg(*match_ratios)


def _explode_features(
    df: DataFrame, id_columns: list[str], features: dict[str, Column]
) -> DataFrame:
    """Explode feature arrays into rows of ``trait`` (feature name) and ``value`` (a string, null if missing or empty)."""
    arrays = {name: values.cast("array<string>") for name, values in features.items()}
    unpivoted = df.withColumns(arrays).unpivot(
        id_columns, list(features), "trait", "values"
    )
    values = unpivoted.select(
        *id_columns, "trait", F.explode_outer("values").alias("value")
    )
    return values.withColumn("value", F.nullif("value", F.lit("")))


def _name_features(text: Column) -> dict[str, Column]:
    padded_words = F.concat(
        F.lit(" "), F.array_join(words(transliterate(text)), "  "), F.lit(" ")
    )
    return {
        "trigram": char_ngrams(padded_words, 3),
        "word": words(text),
        "whole_name": F.array(bag_of_words_key(text)),
        "consonants": F.array(consonant_key(text)),
    }


def _birth_year_features(year: Column, tolerance: int) -> dict[str, Column]:
    year_range = F.sequence(
        year.cast("bigint") - tolerance, year.cast("bigint") + tolerance
    )
    return {
        "year": F.array(year),
        "near_year": year_range,
        "any_year": _presence_feature(year),
    }


def _country_features() -> dict[str, Column]:
    return {
        "country": F.array("country_code"),
        "any_country": _presence_feature(F.col("country_code")),
    }


def _presence_feature(value: Column) -> Column:
    """Build a feature that matches when both sides are non-null, so the model can tell mismatches from missing values."""
    return F.array(F.when(value.isNotNull(), "given"))
