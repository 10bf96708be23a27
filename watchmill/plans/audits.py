"""Data quality checks for stored tables: referential integrity, uniqueness, validity and completeness."""

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from watchmill.functions.codes import list_code
from watchmill.functions.columns import first_matching_label, labels, map_value
from watchmill.functions.dates import month_name, month_number, lenient_date
from watchmill.operators.constraints import (
    find_rule_violations,
    find_orphan_rows,
    find_duplicate_keys,
)
from watchmill.operators.frames import union_all, union_labelled
from watchmill.operators.joins import skew_aware_join
from watchmill.references import FOREIGN_KEYS
from watchmill.schema import (
    CODED_COLUMNS,
    CONFIDENCE_RANGE,
    DATED_LINK_OWNER_TYPES,
    FACT_FIELDS,
    NATURAL_KEYS,
    PARENT_LISTS,
    ROOT_TABLES,
    SUBJECT_KEY,
    TABLES,
    MAX_TEXT_LENGTHS,
    row_id,
)
from watchmill.sources.store import Tables, open_tables
from watchmill.views import decode, fact_field, facts, subjects

# Fields required to identify a subject. Missing fields are reported in this order.
REQUIRED_PROFILE_FIELDS = ("primary_name", "description", "date", "country", "source")

_CODE_KEY = ["list_name", "code"]
_CODED_TABLES = ("subject_names", "subject_facts", "associations")

# Yields (table name, foreign key column, subset of the table's rows).
_ReferenceIterator = Iterator[tuple[str, str, DataFrame]]


def audit_foreign_keys(
    spark: SparkSession,
    data_dir: str,
    *,
    skipped_tables: Sequence[str] = tuple(DATED_LINK_OWNER_TYPES),
) -> DataFrame:
    """Return stored codes and ids that reference a missing row. Subjects are matched on both type and id.

    ``skipped_tables`` defaults to the dated link tables, which ``audit_dated_links`` covers.
    """
    tables = open_tables(spark, data_dir)

    def format_violations(table: str, df: DataFrame) -> DataFrame:
        row_key = (
            "list_name || ':' || code"
            if table == "code_lists"
            else f"string({row_id(table)})"
        )
        return df.selectExpr(
            f"'{table}' AS table_name",
            f"{row_key} AS row_key",
            "column_name",
            "value AS bad_value",
        )

    valid_codes = tables["code_lists"].select(*_CODE_KEY)
    violations = [
        format_violations(
            table,
            find_orphan_rows(
                _explode_code_references(tables, table), _CODE_KEY, valid_codes
            ),
        )
        for table in _CODED_TABLES
    ]
    for table, column, df in _find_orphaned_ids(tables, skipped_tables):
        violations.append(
            format_violations(
                table,
                df.selectExpr(
                    "*", f"'{column}' AS column_name", f"string({column}) AS value"
                ),
            )
        )
    return union_all(violations)


def _explode_code_references(tables: Tables, table: str) -> DataFrame:
    """Explode a table into one row per code reference in a single scan.

    ``column_name`` and ``value`` give the stored code; ``list_name`` and ``code`` identify the referenced entry.
    """
    df = tables[table]
    code_columns = {
        column: F.col(column) for column in df.columns if column in CODED_COLUMNS
    }
    if table == "subject_facts":
        kinds_by_column = {
            name: [kind for kind in FACT_FIELDS if name in FACT_FIELDS[kind].names]
            for name in CODED_COLUMNS
        }
        code_columns = {
            column: fact_field(column, *kinds)
            for column, kinds in kinds_by_column.items()
            if kinds
        }
        df = df.filter(
            F.col("fact_kind").isin(
                sorted({kind for kinds in kinds_by_column.values() for kind in kinds})
            )
        )

    def build_reference(column: str, value: Column) -> Column:
        list_name = CODED_COLUMNS[column]
        fields = (
            F.lit(column),
            value.cast("string"),
            F.lit(list_name),
            list_code(list_name, value),
        )
        return F.struct(
            *[
                field.alias(name)
                for field, name in zip(fields, ("column_name", "value", *_CODE_KEY))
            ]
        )

    references = [
        F.when(value.isNotNull(), build_reference(column, value))
        for column, value in code_columns.items()
    ]
    return df.select(row_id(table), F.inline(F.array_compact(F.array(*references))))


def _find_orphaned_ids(
    tables: Tables, skipped_tables: Sequence[str]
) -> _ReferenceIterator:
    code_lists = tables["code_lists"]
    parent_key = [
        map_value(F.col("list_name"), PARENT_LISTS),
        F.col("parent_code").cast("string"),
    ]
    yield "code_lists", "parent_code", find_orphan_rows(
        code_lists, parent_key, code_lists.select(*_CODE_KEY)
    )
    for fk in FOREIGN_KEYS:
        if fk.table not in skipped_tables:
            yield fk.table, fk.column, fk.orphans(tables).dropna(subset=fk.column)


def code_list_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored names, facts and links that reference each code list entry, to find unused entries."""
    tables = open_tables(spark, data_dir)
    references = union_all(
        _explode_code_references(tables, table).select(*_CODE_KEY)
        for table in _CODED_TABLES
    )
    usage_counts = references.groupBy(*_CODE_KEY).agg(F.count("*").alias("use_count"))
    return (
        tables["code_lists"]
        .select(*_CODE_KEY, "entry_name")
        .join(usage_counts, _CODE_KEY, "left")
        .fillna({"use_count": 0})
    )


def audit_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each duplicate natural key with the id range of the rows that share it."""
    tables = open_tables(spark, data_dir)

    def find_table_duplicates(table: str, key: list[str]) -> DataFrame:
        df = facts(tables, "source") if table == "subject_facts" else tables[table]
        return find_duplicate_keys(df, key, row_id(table)).drop(*key)

    return union_labelled(
        "table_name",
        {
            table: find_table_duplicates(table, key)
            for table, key in NATURAL_KEYS.items()
        },
    )


def audit_column_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report stored values that are too long, missing, out of range or not a valid subject type."""
    tables = open_tables(spark, data_dir)
    violations = {
        table: find_rule_violations(tables[table], rules).selectExpr(
            f"{row_id(table)} AS row_id", "column_name", "rule_name"
        )
        for table, rules in _build_column_rules().items()
    }
    return union_labelled("table_name", violations)


def _build_column_rules() -> dict[str, dict[tuple[str, str], Column]]:
    """Build the violation conditions, keyed by table and then by (column, rule name)."""
    rules = {}
    for table in (
        "persons",
        "entities",
        "subject_names",
        "information_sources",
        "association_details",
    ):
        length_limited_columns = [
            name for name in TABLES[table].names if name in MAX_TEXT_LENGTHS
        ]
        rules[table] = {
            (name, "too_long"): F.length(name) > MAX_TEXT_LENGTHS[name]
            for name in length_limited_columns
        }
    out_of_range = ~F.col("confidence_level").between(*CONFIDENCE_RANGE)
    rules["association_details"]["confidence_level", "out_of_range"] = out_of_range
    rules["associations"] = {
        (name, "bad_type"): ~F.col(name).isin(*ROOT_TABLES)
        for name in ("source_type", "target_type")
    }
    rules["subject_facts"] = {
        (name, "required"): (F.col("fact_kind") == kind)
        & F.isnull(f"{kind}_fact.{name}")
        for kind, name in (("sanction", "reference_code"), ("image", "url"))
    }
    return rules


def profile_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored subjects with incomplete profiles, listing the missing required fields in ``gaps``."""
    tables = open_tables(spark, data_dir)
    profile_field = first_matching_label(
        {
            "description": F.col("fact_kind") == "description",
            "date": fact_field("date_year", "date").isNotNull(),
            "country": fact_field("country_code", "address", "birth_place").isNotNull(),
        }
    )
    valid_citations = skew_aware_join(
        facts(tables, "source"),
        tables["information_sources"],
        ["info_source_id"],
        "left_semi",
    )
    present_fields = [
        subjects(tables).withColumn("has", F.lit("root")),
        tables["subject_names"]
        .filter("is_primary")
        .select(*SUBJECT_KEY, F.lit("primary_name").alias("has")),
        tables["subject_facts"]
        .select(*SUBJECT_KEY, profile_field.alias("has"))
        .filter("has IS NOT NULL"),
        valid_citations.select(*SUBJECT_KEY, F.lit("source").alias("has")),
    ]
    presence_flags = [
        F.bool_or(F.col("has") == field).alias(field)
        for field in ("root", *REQUIRED_PROFILE_FIELDS)
    ]
    profiles = (
        union_all(present_fields)
        .groupBy(*SUBJECT_KEY)
        .agg(*presence_flags)
        .filter("root")
    )
    missing_fields = labels({field: ~F.col(field) for field in REQUIRED_PROFILE_FIELDS})
    return profiles.select(*SUBJECT_KEY, missing_fields.alias("gaps")).filter(
        F.size("gaps") > 0
    )


def decode_type_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the stored type label of each name, date and role with its code list label."""
    tables = open_tables(spark, data_dir)

    def compare_labels(df: DataFrame, id_column: str, list_name: str) -> DataFrame:
        return decode(df, tables["code_lists"], list_label=f"{list_name}_id").select(
            F.lit(list_name).alias("list_name"),
            F.col(id_column).alias("row_id"),
            F.col(f"{list_name}_id").alias("type_id"),
            F.col(list_name).alias("stored_label"),
            "list_label",
            (F.col(list_name) == F.col("list_label")).alias("agrees"),
        )

    return union_all(
        [
            compare_labels(tables["subject_names"], "name_id", "name_type"),
            compare_labels(facts(tables, "date"), "fact_id", "date_type"),
            compare_labels(facts(tables, "role"), "fact_id", "role_type"),
        ]
    )


def normalize_partial_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each date fact's month number, month name and ISO date. An unknown month yields a null date."""
    dates = facts(open_tables(spark, data_dir), "date").withColumn(
        "month_number", month_number(F.col("date_month"))
    )
    month = F.col("month_number")
    return dates.withColumn(
        "day", lenient_date(F.col("date_day"), month, F.col("date_year"))
    ).select(
        "fact_id",
        month,
        month_name(month).alias("month_name"),
        month_name(month, short=True).alias("month_short"),
        F.col("day").cast("string").alias("iso_date"),
        F.year("day").alias("out_year"),
        F.month("day").alias("out_month"),
        F.dayofmonth("day").alias("out_day"),
    )
