"""Reports on the information sources cited by subjects."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watchmill.operators.joins import semi_join, skew_aware_join
from watchmill.operators.ordering import with_group_row_number
from watchmill.schema import SUBJECT_KEY
from watchmill.sources.store import Tables, open_tables
from watchmill.views import facts, build_subject_keys

# A HyperLogLog sketch with 2 ** 14 buckets has a relative error of about 1%.
_HLL_PRECISION = 14


def get_cited_sources(
    tables: Tables, subject_keys: DataFrame | None = None
) -> DataFrame:
    """Return stored sources cited by the given subjects (default: all). ``row_no`` orders them by name per subject."""
    sources = tables["information_sources"].drop("created_at")
    citations = facts(tables, "source").filter("subject_id IS NOT NULL")
    if subject_keys is not None:
        citations = semi_join(citations, subject_keys, SUBJECT_KEY)
    cited_sources = skew_aware_join(citations, sources, ["info_source_id"], "inner")
    return with_group_row_number(
        cited_sources, SUBJECT_KEY, ["source_name", "fact_id"]
    ).select("fact_id", *SUBJECT_KEY, F.col("row_no").cast("int"), *sources.columns)


def sources_of_subjects(
    spark: SparkSession,
    data_dir: str,
    *,
    person_ids: Sequence[int] = (),
    entity_ids: Sequence[int] = ()
) -> DataFrame:
    """Return stored sources cited by the given subjects (default: all), numbered per subject in name order."""
    tables = open_tables(spark, data_dir)
    return get_cited_sources(
        tables,
        (
            build_subject_keys(tables, person_ids, entity_ids)
            if person_ids or entity_ids
            else None
        ),
    )


def approx_source_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the citation count and approximate distinct subject count for each information source.

    The sketch has a fixed size for widely cited sources and stays sparse for rarely cited ones.
    """
    citations = facts(open_tables(spark, data_dir), "source").dropna(
        subset=["subject_id", "info_source_id"]
    )
    subject_estimate = F.hll_sketch_estimate(
        F.hll_sketch_agg(F.xxhash64(*SUBJECT_KEY), _HLL_PRECISION)
    )
    return citations.groupBy("info_source_id").agg(
        F.count("*").alias("citation_count"), subject_estimate.alias("subject_estimate")
    )
