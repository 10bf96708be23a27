"""Jobs for dated links: copies of associations that include a date range, stored in one table per owner type."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watchmill.functions.columns import any_of, first_matching_label, is_true, labels
from watchmill.operators.constraints import find_duplicate_keys
from watchmill.operators.frames import union_labelled
from watchmill.operators.joins import skew_aware_join, with_match_flag, salted_join
from watchmill.operators.periods import merge_periods
from watchmill.plans.search import PAGE_SIZE, Criteria, find
from watchmill.schema import (
    DATED_LINK_OWNER_TYPES,
    ENTITY,
    NATURAL_KEYS,
    PERSON,
    ROOT_TABLES,
    SOURCE_KEY,
    SUBJECT_KEY,
    TARGET_KEY,
    MAX_TEXT_LENGTHS,
)
from watchmill.sources.scratch import materialize
from watchmill.sources.store import Tables, open_tables
from watchmill.views import (
    OWNED_BY_CODE,
    DEFAULT_REPORT_DATE,
    rename_subject_key,
    union_dated_links,
    facts,
    get_numeric_code_entries,
    get_min_subject_id,
    subjects,
)

_LINK_KEY = NATURAL_KEYS["associations"]


def search_dated_links(
    tables: Tables,
    table: str,
    criteria: Criteria,
    limit: int = PAGE_SIZE,
    offset: int = 0,
) -> DataFrame:
    """Return one page of a dated link table using ``find``. An id or code of 0 is ignored, but ``False`` still filters."""
    if table not in DATED_LINK_OWNER_TYPES:
        raise ValueError(
            f"table must be one of {', '.join(DATED_LINK_OWNER_TYPES)}, got {table!r}"
        )
    active_criteria = {
        column: value
        for column, value in criteria.items()
        if value is False or value != 0
    }
    return find(
        tables[table].drop("created_at"), active_criteria, limit=limit, offset=offset
    ).drop("row_no")


def find_dated_links(
    spark: SparkSession, data_dir: str, *, searches: Mapping[str, Mapping] | None = None
) -> DataFrame:
    """Return a page of dated links for each named search, specified as ``search_dated_links`` keyword arguments.

    The default searches return the links of the person and the entity with the lowest ids, current links
    from persons to that entity (offset 20), and entities owned by a person.
    """
    tables = open_tables(spark, data_dir)
    pages = {
        name: search_dated_links(tables, **search_kwargs)
        for name, search_kwargs in (searches or _build_default_searches(tables)).items()
    }
    return union_labelled("search_name", pages)


def _build_default_searches(tables: Tables) -> dict[str, dict]:
    person_link_table, entity_link_table = DATED_LINK_OWNER_TYPES
    person_id = get_min_subject_id(tables, PERSON)
    entity_id = get_min_subject_id(tables, ENTITY)
    to_entity_criteria = {
        "associate_id": entity_id,
        "associate_type": "entity",
        "is_former": False,
    }
    return {
        "of_person": {
            "table": person_link_table,
            "criteria": {"owner_id": person_id, "relationship_code": 0},
        },
        "to_entity": {
            "table": person_link_table,
            "criteria": to_entity_criteria,
            "offset": 20,
        },
        "of_entity": {"table": entity_link_table, "criteria": {"owner_id": entity_id}},
        "to_person": {
            "table": entity_link_table,
            "criteria": {
                "associate_type": "person",
                "relationship_code": OWNED_BY_CODE,
            },
        },
    }


def audit_dated_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per dated link and violated rule. For a duplicate key, ``first_id`` is its lowest link id."""
    tables = open_tables(spark, data_dir)
    links = union_dated_links(tables)
    key = ["table_name", *_LINK_KEY]
    links = skew_aware_join(
        links, find_duplicate_keys(links, key, "link_id").select(*key, "first_id"), key
    )
    for endpoint, join_keys in (("source", SOURCE_KEY), ("target", TARGET_KEY)):
        links = with_match_flag(
            links,
            rename_subject_key(subjects(tables), endpoint),
            join_keys,
            f"has_{endpoint}",
        )
    relationships = get_numeric_code_entries(
        tables["code_lists"], "relationship", "relationship_code"
    )
    links = with_match_flag(links, relationships, ["relationship_code"], "has_code")

    is_subject_type = F.col("target_type").isin(*ROOT_TABLES)
    rules = {
        "bad_type": ~is_subject_type,
        "unknown_owner": F.isnotnull("source_id") & ~F.col("has_source"),
        "unknown_associate": is_subject_type & ~F.col("has_target"),
        "unknown_code": F.isnotnull("relationship_code") & ~F.col("has_code"),
        "too_long": any_of(
            F.length(name) > MAX_TEXT_LENGTHS[name]
            for name in ("start_month", "end_month")
        ),
        "repeated_key": F.col("link_id") > F.col("first_id"),
    }
    violations = links.withColumn("rule_name", F.explode(labels(rules)))
    first_id = F.when(F.col("rule_name") == "repeated_key", F.col("first_id"))
    return violations.select(
        "table_name", "link_id", "rule_name", first_id.alias("first_id")
    )


def reconcile_link_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return links whose total or ``is_former`` row counts differ between ``associations`` and the dated tables.

    Id and code comparisons are null-safe. Both sides are counted in a single aggregation to avoid a join.
    """
    tables = open_tables(spark, data_dir)
    sides = {"association": tables["associations"], "dated": union_dated_links(tables)}
    all_links = union_labelled(
        "side",
        {side: links.select(*_LINK_KEY, "is_former") for side, links in sides.items()},
    )
    count_exprs = [
        F.count_if(F.col("side") == side).alias(f"{side}_count") for side in sides
    ]
    count_exprs += [
        F.count_if((F.col("side") == side) & F.col("is_former")).alias(f"{side}_former")
        for side in sides
    ]
    link_counts = all_links.groupBy(*_LINK_KEY).agg(*count_exprs)
    finding = first_matching_label(
        {
            "only_association": F.col("dated_count") == 0,
            "only_dated": F.col("association_count") == 0,
            "count_differs": F.col("association_count") != F.col("dated_count"),
            "former_differs": F.col("association_former") != F.col("dated_former"),
        }
    )
    comparison = link_counts.select(
        *_LINK_KEY, finding.alias("finding"), *link_counts.drop(*_LINK_KEY).columns
    )
    return comparison.filter("finding IS NOT NULL")


def links_during_sanctions(
    spark: SparkSession, data_dir: str, *, as_of: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """For each dated link between two stored subjects, count each endpoint's sanctioned days up to ``as_of``.

    Links without a start date are excluded. Each subject's sanctions are first merged into contiguous
    periods, so each day is counted once without exploding periods into daily rows.
    """
    tables = open_tables(spark, data_dir)
    sanctions = facts(tables, "sanction").filter(
        ~is_true(F.col("end_date") < F.col("start_date"))
    )
    periods = materialize(
        merge_periods(sanctions, SUBJECT_KEY).select(
            *SUBJECT_KEY, "start_date", "end_date"
        )
    )

    links = union_dated_links(tables).filter(
        "source_id != target_id OR source_type != target_type"
    )
    links = links.withColumn("end_date", F.least("end_date", F.lit(as_of))).filter(
        "start_date <= end_date"
    )
    for endpoint, join_keys in (("source", SOURCE_KEY), ("target", TARGET_KEY)):
        links = skew_aware_join(
            links,
            rename_subject_key(subjects(tables), endpoint),
            join_keys,
            "left_semi",
        )
    unpivot_expr = (
        "stack(2, 'owner', source_type, source_id, 'associate', target_type, target_id)"
    )
    endpoints = links.selectExpr(
        "table_name",
        "link_id",
        f"{unpivot_expr} AS (link_end, subject_type, subject_id)",
        "start_date AS runs_from",
        "end_date AS runs_to",
    )
    endpoints = materialize(endpoints.join(periods, SUBJECT_KEY, "left_semi"))

    overlap_start = F.greatest("runs_from", "start_date")
    overlap_end = F.least("runs_to", "end_date")
    return (
        salted_join(endpoints, periods, SUBJECT_KEY)
        .filter(overlap_start <= overlap_end)
        .groupBy("table_name", "link_id", "link_end", *SUBJECT_KEY)
        .agg(
            F.min(overlap_start).alias("first_day"),
            F.max(overlap_end).alias("last_day"),
            F.sum(F.date_diff(overlap_end, overlap_start) + 1).alias("day_count"),
        )
    )
