"""Batch name matching over the search request log or all stored names.

Names are *normalized* before comparison: lowercased, with whitespace collapsed and accents preserved.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from watchmill.functions.names import first_and_surname, full_name
from watchmill.functions.sounds import MATCH_LEVELS, match_keys
from watchmill.functions.text import normalize_name, words
from watchmill.operators.frames import repartition_evenly, repartition_if_small
from watchmill.operators.joins import (
    semi_join,
    anti_join,
    skew_aware_join,
    disable_broadcast,
)
from watchmill.operators.similarity import (
    containment_join,
    edit_distance_join,
    trigram_self_join,
)
from watchmill.schema import ENTITY, PERSON, SUBJECT_KEY
from watchmill.sources.scratch import materialize
from watchmill.sources.store import Tables, open_tables
from watchmill.views import (
    DEFAULT_REPORT_DATE,
    get_sanctioned_names,
    filter_by_subject_type,
    subjects,
)

# A near match allows at most one edit per this many letters of the request's phonetic key.
_LETTERS_PER_EDIT = 8


def _get_distinct_requests(tables: Tables, text: Column) -> DataFrame:
    return (
        tables["search_requests"].select("request_id", "subject_type", text).distinct()
    )


def _get_stored_names(tables: Tables) -> DataFrame:
    return repartition_if_small(tables["subject_names"]).join(
        subjects(tables), SUBJECT_KEY, "left_semi"
    )


def batch_name_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each request, return the count and lowest ID of stored subjects with a name containing the search text."""
    tables = open_tables(spark, data_dir)
    term_key = ["subject_type", "term"]
    requests = _get_distinct_requests(
        tables, normalize_name(F.col("name_text")).alias("term")
    )
    person_variants = F.array(first_and_surname(), "single_string_name")
    entity_variants = F.array("entity_name")
    name_variants = F.when(F.col("subject_type") == PERSON, person_variants).otherwise(
        entity_variants
    )
    names = _get_stored_names(tables).select(
        *SUBJECT_KEY, F.explode(name_variants).alias("entry")
    )
    names = materialize(
        _deduplicate_names(
            names.withColumn("entry", normalize_name(F.col("entry")))
            .dropna()
            .distinct()
        )
    )
    names = names.withColumnRenamed("entry", "text")
    hits = (
        skew_aware_join(
            names,
            containment_join(requests, names, ["subject_type"]),
            ["subject_type", "text"],
            "inner",
        )
        .dropDuplicates([*term_key, "subject_id", "stands_for"])
        .groupBy(*term_key)
        .agg(
            F.sum("stands_for").alias("hit_count"),
            F.min("subject_id").alias("first_subject_id"),
        )
    )
    return (
        skew_aware_join(requests, hits, term_key)
        .select("request_id", "hit_count", "first_subject_id")
        .fillna({"hit_count": 0})
    )


def screen_names_fuzzy(
    spark: SparkSession, data_dir: str, *, as_of: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Return requests within edit distance 2 of a sanctioned subject's name, with the closest matching subject."""
    tables = open_tables(spark, data_dir)
    probe_key = ["subject_type", "probe"]
    entry_key = ["subject_type", "entry"]
    requests = _get_distinct_requests(
        tables, normalize_name(F.col("name_text")).alias("probe")
    )
    names = materialize(
        get_sanctioned_names(tables, as_of)
        .select(*SUBJECT_KEY, F.lower(full_name()).alias("entry"))
        .distinct()
    )
    matches = materialize(edit_distance_join(requests, names, ["subject_type"]))
    candidates = _deduplicate_names(
        semi_join(disable_broadcast(names), matches, entry_key)
    )
    best_matches = (
        skew_aware_join(disable_broadcast(candidates), matches, entry_key, "inner")
        .groupBy(*probe_key, "subject_id", "stands_for")
        .agg(F.min("distance").alias("distance"))
        .groupBy(*probe_key)
        .agg(
            F.min(F.struct("distance", "subject_id")).alias("closest"),
            F.sum("stands_for").alias("candidate_count"),
        )
    )
    return skew_aware_join(
        disable_broadcast(requests), best_matches, probe_key, "inner"
    ).select("request_id", "closest.subject_id", "closest.distance", "candidate_count")


def _deduplicate_names(names: DataFrame) -> DataFrame:
    """Collapse single-name subjects that share an ``entry`` to the lowest ID, with their count in ``stands_for``.

    This avoids join fan-out, where each request matching a common name is paired with every subject of that name.
    """
    name_counts = names.groupBy(*SUBJECT_KEY).agg(
        F.count("*").alias("entries"), F.min("entry").alias("entry")
    )
    single_name_rows = name_counts.filter("entries = 1").groupBy(
        "subject_type", "entry"
    )
    single_name_rows = single_name_rows.agg(
        F.min("subject_id").alias("subject_id"), F.count("*").alias("stands_for")
    )
    multi_name_rows = skew_aware_join(
        disable_broadcast(names),
        name_counts.filter("entries > 1"),
        SUBJECT_KEY,
        "left_semi",
    )
    return single_name_rows.unionByName(
        multi_name_rows.withColumn("stands_for", F.lit(1))
    )


def match_names_across_scripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match requests to stored subjects by name, allowing for other scripts and phonetic spellings.

    Returns one row per matched request. ``match_level`` is the strictest of ``MATCH_LEVELS`` at which
    any stored name or its original-script form matches. ``candidate_count`` is the number of subjects
    matching at that level; ``subject_id`` is their lowest ID and ``name_id`` that subject's matching name.
    """
    tables = open_tables(spark, data_dir)
    join_key = ["subject_type", "level", "key"]

    def explode_match_keys(df: DataFrame, is_request: bool) -> DataFrame:
        keys = F.inline(match_keys(F.col("text"), is_request))
        return materialize(
            repartition_evenly(df).select(*df.drop("text").columns, keys)
        )

    requests = explode_match_keys(
        _get_distinct_requests(tables, F.col("name_text").alias("text")),
        is_request=True,
    )
    name_variants = F.explode(F.array(full_name(), "original_script_name"))
    names = explode_match_keys(
        _get_stored_names(tables)
        .select(*SUBJECT_KEY, "name_id", name_variants.alias("text"))
        .dropna(),
        is_request=False,
    )
    near_requests, near_names = _build_near_match_keys(requests, names)
    requests = requests.unionByName(near_requests)
    names = names.unionByName(near_names)
    candidates = (
        semi_join(names, requests, join_key)
        .groupBy(*join_key, "subject_id")
        .agg(F.min("name_id").alias("name_id"))
        .groupBy(*join_key)
        .agg(
            F.min("subject_id").alias("subject_id"),
            F.min_by("name_id", "subject_id").alias("name_id"),
            F.count("*").alias("candidate_count"),
        )
    )
    strictest_match = F.min(
        F.struct("level", "subject_id", "name_id", "candidate_count")
    ).alias("match")
    return (
        skew_aware_join(requests, candidates, join_key, "inner")
        .groupBy("request_id", "subject_type")
        .agg(strictest_match)
        .select(
            "request_id",
            "subject_type",
            "match.subject_id",
            "match.name_id",
            F.get(F.lit(MATCH_LEVELS), "match.level").alias("match_level"),
            "match.candidate_count",
        )
    )


def _build_near_match_keys(
    requests: DataFrame, names: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Build "near" level join keys by assigning each unmatched request's phonetic key to similar-sounding names."""
    request_keys, name_keys = (
        df.filter(F.col("level") == MATCH_LEVELS.index("sound"))
        for df in (requests, names)
    )
    request_keys = materialize(
        anti_join(request_keys, name_keys, ["subject_type", "key"])
    )
    name_keys = name_keys.withColumnRenamed("key", "entry")
    near_matches = edit_distance_join(
        request_keys.withColumnRenamed("key", "probe"), name_keys, ["subject_type"]
    )
    near_matches = near_matches.filter(
        F.col("distance") * _LETTERS_PER_EDIT <= F.length("probe")
    ).withColumnRenamed("probe", "key")
    matched_names = skew_aware_join(
        name_keys, near_matches, ["subject_type", "entry"], "inner"
    ).select(*names.columns)
    return tuple(
        df.withColumn("level", F.lit(MATCH_LEVELS.index("near")))
        for df in (request_keys, matched_names)
    )


def similar_entity_names(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.8
) -> DataFrame:
    """Return all pairs of distinct normalized entity names with a trigram similarity of at least ``threshold``."""
    names = filter_by_subject_type(
        open_tables(spark, data_dir)["subject_names"], ENTITY
    )
    pairs = trigram_self_join(
        names.select(normalize_name(F.col("entity_name")).alias("text")), threshold
    )
    return pairs.toDF("name_a", "name_b", "similarity")


def frequent_name_words(
    spark: SparkSession, data_dir: str, *, min_share: float = 0.005
) -> DataFrame:
    """Return words found in at least ``min_share`` of a subject type's names, which yield too many search hits.

    Partial aggregation makes exact counts as cheap as a sketch, so ``count_estimate`` is exact.
    """
    names = open_tables(spark, data_dir)["subject_names"]
    text = F.concat_ws(
        " ", "first_name", "surname", "single_string_name", "entity_name"
    )
    word_counts = names.select(
        "subject_type", F.explode(F.array_distinct(words(text))).alias("word")
    )
    word_counts = word_counts.groupBy("subject_type", "word").agg(
        F.count("*").alias("count_estimate")
    )
    counts_with_totals = word_counts.join(
        names.groupBy("subject_type").count(), "subject_type"
    )
    return counts_with_totals.filter(
        F.col("count_estimate") / F.col("count") >= min_share
    ).drop("count")
