"""Look up subject profiles as flat rows, a format that scales to subjects of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from watchmill.functions.columns import any_of, is_true
from watchmill.operators.frames import union_all
from watchmill.operators.joins import skew_aware_join
from watchmill.operators.ordering import with_group_row_number
from watchmill.schema import (
    CODED_COLUMNS,
    DESCRIPTION_LISTS,
    FACT_FIELDS,
    ROOT_TABLES,
    SUBJECT_KEY,
    get_fact_kinds,
)
from watchmill.sources.scratch import materialize
from watchmill.sources.store import Tables, open_tables
from watchmill.views import fact_field, get_root_rows_for_subjects, build_subject_keys

# Coded fields used to label a fact, mapped to the fact kinds that have them. The first non-null one is used.
_LABEL_FIELDS = {
    "occupation_code": ["role"],
    "reference_code": ["sanction"],
    "country_code": ["address", "birth_place"],
    **{f"{level}_id": ["description"] for level in reversed(DESCRIPTION_LISTS)},
}
_SUMMARY_COLUMNS = [*SUBJECT_KEY, "section", "row_no", "row_id", "label"]


def get_profile_rows(tables: Tables, asked: DataFrame) -> DataFrame:
    """Return one row per root record, name and fact for the subjects in ``asked`` that exist in the store.

    ``section`` is 'root', 'name' or the fact kind, and the struct column of that name holds all the
    row's fields. ``row_no`` orders each section by id, with primary names and images first and sources
    sorted by name. ``label`` is a fact's decoded value or source name. In an organized store, only the
    key ranges containing these subjects and their sources are read.
    """
    roots = materialize(get_root_rows_for_subjects(tables, asked))
    names, facts = (
        tables.fetch(table, roots.select(*SUBJECT_KEY))
        for table in ("subject_names", "subject_facts")
    )
    sections = [
        _build_section(roots, "root", "subject_id", F.lit(True)),
        _build_section(names, "name", "name_id", F.col("is_primary")),
        _build_fact_sections(facts, tables),
    ]
    numbered = with_group_row_number(
        union_all(sections),
        [*SUBJECT_KEY, "section"],
        ["is_secondary", "source.source_name", "row_id"],
    )
    return numbered.withColumn("row_no", F.col("row_no").cast("int")).select(
        *_SUMMARY_COLUMNS, "root", "name", *FACT_FIELDS, "source"
    )


def _build_section(
    df: DataFrame, section: str, id_column: str, is_primary: Column
) -> DataFrame:
    return df.select(
        *SUBJECT_KEY,
        F.lit(section).alias("section"),
        F.col(id_column).alias("row_id"),
        (~is_true(is_primary)).alias("is_secondary"),
        F.struct(*df.drop(*SUBJECT_KEY).columns).alias(section),
    )


def _build_fact_sections(facts: DataFrame, tables: Tables) -> DataFrame:
    kind = F.col("fact_kind")
    applicable_facts = facts.filter(
        any_of(
            (F.col("subject_type") == subject_type)
            & kind.isin(get_fact_kinds(subject_type))
            for subject_type in ROOT_TABLES
        )
    )

    def build_lookup_key(field: str, kinds: list[str]) -> Column:
        code = fact_field(field, *kinds).cast("string")
        return F.when(
            code.isNotNull(),
            F.struct(
                F.lit(CODED_COLUMNS[field]).alias("list_name"), code.alias("code")
            ),
        )

    code_lookup = tables["code_lists"].select(
        F.struct("list_name", "code").alias("entry"), "entry_name"
    )
    lookup_key = F.coalesce(
        *[build_lookup_key(field, kinds) for field, kinds in _LABEL_FIELDS.items()]
    )
    decoded = (
        applicable_facts.filter(kind != "source")
        .withColumn("entry", lookup_key)
        .join(code_lookup, "entry", "left")
    )
    sources = tables.near(
        "information_sources",
        applicable_facts.filter(kind == "source").select("info_source_id"),
    )
    sources = sources.select("info_source_id", F.struct("*").alias("source"))
    citations = skew_aware_join(
        applicable_facts.filter(kind == "source"), sources, ["info_source_id"], "inner"
    )
    return union_all([decoded, citations]).select(
        *SUBJECT_KEY,
        kind.alias("section"),
        F.col("fact_id").alias("row_id"),
        (~is_true(fact_field("is_primary", "image"))).alias("is_secondary"),
        F.coalesce("source.source_name", "entry_name").alias("label"),
        *[
            F.when(kind == name, F.col(f"{name}_fact")).alias(name)
            for name in FACT_FIELDS
        ],
        "source",
    )


def lookup_subjects(
    spark: SparkSession,
    data_dir: str,
    *,
    person_ids: Sequence[int] = (),
    entity_ids: Sequence[int] = (),
    all_fields: bool = False,
) -> DataFrame:
    """Look up the profiles and sources of the given subjects, defaulting to all search request candidates.

    Returns the summary columns or, with ``all_fields``, every column from ``get_profile_rows``.
    """
    tables = open_tables(spark, data_dir)
    if person_ids or entity_ids:
        subject_keys = build_subject_keys(tables, person_ids, entity_ids)
    else:
        subject_keys = tables["search_requests"].selectExpr(
            "subject_type", "candidate_id AS subject_id"
        )
    profile_rows = get_profile_rows(tables, subject_keys)
    return profile_rows if all_fields else profile_rows.select(*_SUMMARY_COLUMNS)
