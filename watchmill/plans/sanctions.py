"""Sanctions reports: sanctioned subjects, sanction periods, and exposure to sanctioned subjects.

A stored subject is *listed* on a date if one of its sanction facts covers that date. ``as_of`` is
the report date.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from watchmill.functions.columns import is_true
from watchmill.functions.dates import covers_date, date_from_parts, date_part_columns
from watchmill.functions.names import full_name
from watchmill.functions.text import normalize_name, strip
from watchmill.operators.frames import union_all, with_columns_computed_once
from watchmill.operators.joins import skew_aware_join, with_match_flag
from watchmill.operators.periods import merge_periods
from watchmill.schema import ENTITY, PERSON, SOURCE_KEY, SUBJECT_KEY, TARGET_KEY
from watchmill.sources.store import Tables, open_tables
from watchmill.views import (
    ADDRESS_COLUMNS,
    DEFAULT_REPORT_DATE,
    addresses,
    rename_subject_key,
    decode,
    facts,
    get_sanctioned_subjects,
    with_sanctioned_flag,
    get_numeric_code_entries,
    filter_by_subject_type,
    get_active_sanctions,
    get_subject_countries,
    subjects,
)

_SANCTION_KEY = [*SUBJECT_KEY, "reference_code"]


def sanctions_in_force(
    spark: SparkSession, data_dir: str, *, as_of: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Build the consolidated screening list: each listed subject with its primary name and sanctions lists."""
    tables = open_tables(spark, data_dir)
    current_lists = tables["code_lists"].filter("list_status = 'Current'")
    current_lists = get_numeric_code_entries(
        current_lists, "sanctions_reference", "reference_code"
    )
    listings = (
        get_active_sanctions(tables, as_of)
        .groupBy(*_SANCTION_KEY)
        .agg(F.min("start_date").alias("since"))
    )
    listed_subjects = (
        with_match_flag(listings, current_lists, ["reference_code"], "is_current")
        .groupBy(*SUBJECT_KEY)
        .agg(
            F.sort_array(F.collect_list("reference_code")).alias("reference_codes"),
            F.count_if("is_current").alias("current_lists"),
            F.min("since").alias("listed_since"),
        )
    )
    primary_names = skew_aware_join(
        tables["subject_names"].filter("is_primary"),
        listed_subjects,
        SUBJECT_KEY,
        "left_semi",
    )
    display_names = primary_names.groupBy(*SUBJECT_KEY).agg(
        F.min_by(full_name(), "name_id").alias("display_name")
    )
    return (
        listed_subjects.join(subjects(tables), SUBJECT_KEY)
        .join(display_names, SUBJECT_KEY, "left")
        .select(
            *SUBJECT_KEY,
            "display_name",
            "reference_codes",
            "current_lists",
            "listed_since"
        )
    )


def _get_valid_sanction_periods(tables: Tables) -> DataFrame:
    sanctions = facts(tables, "sanction").dropna(subset=_SANCTION_KEY)
    return sanctions.filter(~is_true(F.col("end_date") < F.col("start_date")))


def sanction_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the continuous listing periods per subject and sanctions list. Null bounds are open-ended."""
    periods = merge_periods(
        _get_valid_sanction_periods(open_tables(spark, data_dir)), _SANCTION_KEY
    )
    return periods.withColumnRenamed("row_count", "fact_count")


def sanctions_monthly(
    spark: SparkSession, data_dir: str, *, as_of: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Count subjects whose sanctions started, ended, or were in force at month end, per list and month.

    Each list is reported from its earliest start date to the last full month before ``as_of``. The
    in-force count is a running total over merged periods, which avoids exploding facts into monthly rows.
    """
    sanctions = _get_valid_sanction_periods(open_tables(spark, data_dir))
    month_key = ["reference_code", "month_start"]

    def unpivot_events(df: DataFrame, **event_months: Column) -> DataFrame:
        return df.withColumns(event_months).unpivot(
            _SANCTION_KEY, list(event_months), "event", "month_start"
        )

    def trunc_to_month(date_col: Column) -> Column:
        return F.trunc(date_col, "month")

    start = F.col("start_date")
    end = F.col("end_date")
    fact_events = (
        unpivot_events(
            sanctions, started=trunc_to_month(start), ended=trunc_to_month(end)
        )
        .dropna()
        .distinct()
    )
    # A period stops counting in the month containing end_date + 1 day; an open-ended start has a null month.
    period_events = unpivot_events(
        merge_periods(sanctions, _SANCTION_KEY),
        entered=trunc_to_month(start),
        left=trunc_to_month(F.date_add(end, 1)),
    )
    period_events = period_events.filter("event = 'entered' OR month_start IS NOT NULL")
    report_months = _generate_report_months(sanctions, as_of).withColumn(
        "event", F.lit("reported")
    )

    event_types = ("reported", "started", "ended", "entered", "left")
    counts = union_all([fact_events, period_events, report_months]).groupBy(*month_key)
    counts = counts.agg(
        *[
            F.count_if(F.col("event") == event_type).alias(event_type)
            for event_type in event_types
        ]
    )
    cumulative_window = Window.partitionBy("reference_code").orderBy(
        F.asc_nulls_first("month_start")
    )
    return (
        counts.withColumn(
            "in_force", F.sum(F.col("entered") - F.col("left")).over(cumulative_window)
        )
        .filter("reported > 0")
        .select(*month_key, "started", "ended", "in_force")
    )


def _generate_report_months(sanctions: DataFrame, as_of: date) -> DataFrame:
    first_month = F.col("first_month")
    last_month = F.add_months(F.trunc(F.lit(as_of), "month"), -1)
    months = F.when(
        first_month <= last_month,
        F.sequence(first_month, last_month, F.expr("INTERVAL 1 MONTH")),
    )
    list_starts = sanctions.groupBy("reference_code").agg(
        F.trunc(F.min("start_date"), "month").alias("first_month")
    )
    return list_starts.select("reference_code", F.explode(months).alias("month_start"))


def sanctioned_associates(
    spark: SparkSession, data_dir: str, *, as_of: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Return unlisted subjects linked to listed ones, with current and former associate counts and relationship names."""
    tables = open_tables(spark, data_dir)
    other_key = ["other_type", "other_id"]
    links = tables["associations"].withColumn(
        "is_current", ~is_true(F.col("is_former"))
    )
    edge_columns = ["relationship_code", "is_current"]
    directions = [(*SOURCE_KEY, *TARGET_KEY), (*TARGET_KEY, *SOURCE_KEY)]
    edges = union_all(
        links.select(*endpoints, *edge_columns).toDF(
            *SUBJECT_KEY, *other_key, *edge_columns
        )
        for endpoints in directions
    )
    edges = skew_aware_join(
        edges,
        rename_subject_key(get_sanctioned_subjects(tables, as_of), "other"),
        other_key,
        "inner",
    )
    edges = decode(edges, tables["code_lists"], relationship_name="relationship_code")
    # collect_set is bounded by the number of relationship types, regardless of how many edges a subject has.
    associates = edges.groupBy(*SUBJECT_KEY, *other_key).agg(
        F.bool_or("is_current").alias("is_current"),
        F.collect_set("relationship_name").alias("names"),
    )
    # Exploding yields one row per relationship name, so count only the first row for each associate.
    is_first_row = F.zeroifnull("place") == 0
    exposure = (
        associates.select(
            *SUBJECT_KEY,
            "is_current",
            F.posexplode_outer("names").alias("place", "name")
        )
        .groupBy(*SUBJECT_KEY)
        .agg(
            F.count_if(is_first_row & F.col("is_current")).alias("current_count"),
            F.count_if(is_first_row & ~F.col("is_current")).alias("former_count"),
            F.sort_array(F.collect_set("name")).alias("relationship_names"),
        )
    )
    unlisted_subjects = (
        with_sanctioned_flag(subjects(tables), tables, as_of)
        .filter("NOT is_listed")
        .select(*SUBJECT_KEY)
    )
    return exposure.join(unlisted_subjects, SUBJECT_KEY)


def office_holders(
    spark: SparkSession, data_dir: str, *, as_of: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Return the offices held by living persons on ``as_of``, flagging listed holders.

    Year-only start dates default to January 1 and year-only end dates to December 31.
    """
    tables = open_tables(spark, data_dir)

    def build_boundary_date(
        prefix: str, default_month: int, default_day: int
    ) -> Column:
        day, month, year = date_part_columns(prefix)
        default_date = F.make_date(year, F.lit(default_month), F.lit(default_day))
        return F.when(month.isNull() & year.between(100, 9999), default_date).otherwise(
            date_from_parts(day, month, year)
        )

    living_persons = (
        tables["persons"]
        .filter("deceased IS NOT TRUE")
        .select(F.col("person_id").alias("subject_id"))
    )
    roles = filter_by_subject_type(facts(tables, "role"), PERSON).join(
        living_persons, "subject_id", "left_semi"
    )
    roles = roles.withColumns(
        {name: strip(F.col(name)) for name in ("start_month", "end_month")}
    )
    dated_roles = with_columns_computed_once(
        roles,
        build_boundary_date("start", 1, 1).alias("start_date"),
        build_boundary_date("end", 12, 31).alias("end_date"),
    )
    offices = with_sanctioned_flag(
        dated_roles.filter(covers_date(as_of)), tables, as_of
    ).withColumnRenamed("subject_id", "person_id")
    return decode(
        offices, tables["code_lists"], occupation_name="occupation_code"
    ).select(
        "fact_id",
        "person_id",
        "title",
        "occupation_name",
        "start_date",
        "end_date",
        "is_listed",
    )


def _filter_to_stored_subjects(df: DataFrame, tables: Tables, as_of: date) -> DataFrame:
    """Keep rows whose subject exists in the store and add the ``is_listed`` flag."""
    return skew_aware_join(
        df, with_sanctioned_flag(subjects(tables), tables, as_of), SUBJECT_KEY, "inner"
    )


def country_exposure(
    spark: SparkSession, data_dir: str, *, as_of: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Count total and listed subjects per country of address or birth, by subject type with an 'ALL' subtotal."""
    tables = open_tables(spark, data_dir)
    counts = (
        _filter_to_stored_subjects(get_subject_countries(tables), tables, as_of)
        .groupingSets(
            [["country_code", "subject_type"], ["country_code"]],
            "country_code",
            "subject_type",
        )
        .agg(
            F.count("*").alias("subject_count"),
            F.count_if("is_listed").alias("listed_count"),
        )
    )
    return decode(counts, tables["code_lists"], country_name="country_code").select(
        "country_code",
        F.coalesce("subject_type", F.lit("ALL")).alias("subject_type"),
        "country_name",
        "subject_count",
        "listed_count",
        (F.col("listed_count") / F.col("subject_count")).alias("listed_share"),
    )


def shared_addresses(
    spark: SparkSession, data_dir: str, *, as_of: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Return addresses shared by multiple stored subjects, such as letterbox offices, with listed subject counts."""
    tables = open_tables(spark, data_dir)
    return (
        _filter_to_stored_subjects(addresses(tables), tables, as_of)
        .groupBy(*ADDRESS_COLUMNS)
        .agg(
            F.count_if(F.col("subject_type") == PERSON).alias("person_count"),
            F.count_if(F.col("subject_type") == ENTITY).alias("entity_count"),
            F.count_if("is_listed").alias("listed_count"),
        )
        .filter("person_count + entity_count > 1")
    )


def vessel_owner_exposure(
    spark: SparkSession, data_dir: str, *, as_of: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Match each vessel to stored entities by owner name, flagging listed vessels and listed owners."""
    tables = open_tables(spark, data_dir)
    names = filter_by_subject_type(tables["subject_names"], ENTITY).select(
        *SUBJECT_KEY, normalize_name(F.col("entity_name")).alias("owner")
    )
    owners = (
        _filter_to_stored_subjects(names.distinct(), tables, as_of)
        .groupBy("owner")
        .agg(
            F.count("*").alias("owners"),
            F.min("subject_id").alias("owner_id"),
            F.bool_or("is_listed").alias("any_listed"),
        )
    )
    vessels = filter_by_subject_type(facts(tables, "vessel"), ENTITY).withColumn(
        "owner", normalize_name(F.col("vessel_owner"))
    )
    return skew_aware_join(
        _filter_to_stored_subjects(vessels, tables, as_of), owners, ["owner"]
    ).select(
        "fact_id",
        F.col("subject_id").alias("entity_id"),
        F.zeroifnull("owners").alias("owner_count"),
        "owner_id",
        is_true(F.col("any_listed")).alias("owner_listed"),
        F.col("is_listed").alias("vessel_listed"),
    )
