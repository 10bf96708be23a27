"""Expose the store as a relational SQL schema for reports and tools that expect one.

The schema has one table per code list, and one per subject type and child record type, such as
``person_addresses``. All of them are simple projections of the store's tables.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchmill.functions.dates import (
    date_from_complete_parts,
    period_dates,
    date_part_columns,
)
from watchmill.functions.text import parse_strict_int, strip
from watchmill.schema import (
    DESCRIPTION_LISTS,
    FACT_LISTS,
    NAME_PARTS,
    ROOT_TABLES,
    TYPED_LISTS,
    get_fact_kinds,
    row_id,
)
from watchmill.sources.store import Tables
from watchmill.views import facts, filter_by_subject_type

# Maps store column names to relational column names. A table's own id column is always "id".
_COLUMN_RENAMES = {
    "record_action": "action",
    "record_date": "date",
    "date_day": "day",
    "date_month": "month",
    "date_year": "year",
    "vessel_owner": "owner",
    "vessel_flag": "flag",
    "info_source_id": "source_id",
    "source_name": "name",
    "source_description": "description",
    "source_url": "url",
    "source_text": "source",
    "entry_name": "name",
    "list_status": "status",
}


def build_relational_tables(tables: Tables) -> dict[str, DataFrame]:
    """Return all tables in the relational schema, keyed by name."""
    relational_tables = _build_code_list_tables(
        tables["code_lists"]
    ) | _build_link_tables(tables)
    relational_tables["information_sources"] = _rename_id_column(
        tables, "information_sources"
    )
    for subject_type in ROOT_TABLES:
        relational_tables |= _build_subject_tables(tables, subject_type)
    return {
        name: df.withColumnsRenamed(_COLUMN_RENAMES)
        for name, df in sorted(relational_tables.items())
    }


def create_views(tables: Tables) -> None:
    """Register the relational tables as temporary views for ``spark.sql``."""
    for name, df in build_relational_tables(tables).items():
        df.createOrReplaceTempView(name)


def _rename_id_column(tables: Tables, table: str) -> DataFrame:
    return tables[table].withColumnRenamed(row_id(table), "id")


def _with_derived_dates(df: DataFrame, date_columns: dict[str, Column]) -> DataFrame:
    """Trim the month columns, which may be padded, and add dates derived from date parts."""
    trimmed_months = {
        name: strip(F.col(name)) for name in df.columns if name.endswith("_month")
    }
    return df.withColumns(trimmed_months).withColumns(date_columns)


def _build_subject_tables(tables: Tables, subject_type: str) -> dict[str, DataFrame]:
    root_table, id_column = ROOT_TABLES[subject_type]
    child_tables = {
        FACT_LISTS[kind]: filter_by_subject_type(facts(tables, kind), subject_type)
        for kind in get_fact_kinds(subject_type)
    }
    child_tables["names"] = filter_by_subject_type(
        tables["subject_names"], subject_type
    ).select(
        "name_id",
        "subject_id",
        "name_type",
        "name_type_id",
        *NAME_PARTS[subject_type],
        "is_primary",
    )
    level_columns = {
        f"{name}_level": F.lit(level) for level, name in enumerate(DESCRIPTION_LISTS, 1)
    }
    child_tables["descriptions"] = child_tables["descriptions"].withColumns(
        level_columns
    )
    child_tables["dates"] = _with_derived_dates(
        child_tables["dates"],
        {"date": date_from_complete_parts(*date_part_columns("date"))},
    )
    if "roles" in child_tables:
        child_tables["roles"] = _with_derived_dates(
            child_tables["roles"], period_dates()
        )

    id_renames = {"name_id": "id", "fact_id": "id", "subject_id": id_column}
    prefixed_tables = {
        f"{subject_type.lower()}_{name}": df.drop("subject_type").withColumnsRenamed(
            id_renames
        )
        for name, df in child_tables.items()
    }
    return prefixed_tables | {root_table: _rename_id_column(tables, root_table)}


def _build_link_tables(tables: Tables) -> dict[str, DataFrame]:
    detail_dates = {
        name: F.coalesce(derived_date, name)
        for name, derived_date in period_dates().items()
    }
    link_tables = {
        "associations": _rename_id_column(tables, "associations"),
        "association_details": _with_derived_dates(
            _rename_id_column(tables, "association_details"), detail_dates
        ),
    }
    for owner in ("public_figure", "special_entity"):
        dated_links_df = _rename_id_column(tables, f"{owner}_links")
        link_tables[f"{owner}_associations"] = dated_links_df.withColumnRenamed(
            "owner_id", f"{owner}_id"
        )
    return link_tables


def _build_code_list_tables(code_lists_df: DataFrame) -> dict[str, DataFrame]:
    def get_entries(*list_names: str) -> DataFrame:
        return code_lists_df.filter(F.col("list_name").isin(*list_names))

    # Name and date type codes have a record type prefix, as in "Person:3".
    numeric_code = parse_strict_int(F.substring_index("code", ":", -1))
    parent_code = F.col("parent_code")
    level = F.array_position(F.lit(DESCRIPTION_LISTS), F.col("list_name")).cast("int")
    lookup_tables = {
        "countries": get_entries("country").select(
            "code", "entry_name", "is_territory", "profile_url"
        ),
        "occupations": get_entries("occupation").select(
            numeric_code.alias("code"), "entry_name"
        ),
        "relationships": get_entries("relationship").select(
            numeric_code.alias("code"), "entry_name"
        ),
        "role_types": get_entries("role_type").select(
            numeric_code.alias("role_type_id"), "entry_name"
        ),
        "sanctions_references": get_entries("sanctions_reference").select(
            numeric_code.alias("code"),
            "entry_name",
            "list_status",
            F.when(parent_code.isNotNull(), 2).alias("description2_level"),
            parent_code.alias("description2_id"),
        ),
        "description_types": get_entries(*DESCRIPTION_LISTS).select(
            level.alias("level"),
            numeric_code.alias("id"),
            F.col("entry_name").alias("description"),
            parent_code.alias("parent_id"),
            F.when(parent_code.isNotNull(), level - 1).alias("parent_level"),
            "record_type",
        ),
    }
    record_type = F.substring_index("code", ":", 1).alias("record_type")
    for name in TYPED_LISTS:
        lookup_tables[f"{name}s"] = get_entries(name).select(
            numeric_code.alias(f"{name}_id"), "entry_name", record_type
        )
    return lookup_tables
