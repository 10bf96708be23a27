"""Views over the stored tables, shared across jobs."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchmill.functions.codes import list_code
from watchmill.functions.dates import covers_date
from watchmill.functions.text import normalize_name, parse_strict_int
from watchmill.operators.frames import values_to_df, union_labelled
from watchmill.operators.joins import (
    semi_join,
    skew_aware_join,
    with_match_flag,
    disable_broadcast,
)
from watchmill.schema import (
    CODED_COLUMNS,
    DATED_LINK_OWNER_TYPES,
    ROOT_TABLES,
    SUBJECT_KEY,
)
from watchmill.sources.store import Tables

# Default as-of date for reporting sanctions and offices.
DEFAULT_REPORT_DATE = date(2025, 3, 1)
# Relationship code meaning "the source is owned by the target".
OWNED_BY_CODE = 20

ADDRESS_COLUMNS = ["country_code", "city", "address_line"]


def get_root_rows(tables: Tables, near: DataFrame | None = None) -> DataFrame:
    """Return all stored persons and entities, keyed by type and id. Columns specific to one type are null for the other.

    If ``near`` is given, the scan is pruned to the key ranges covering its ``subject_id`` and optional ``subject_type``.
    """

    def scan_root_table(kind: str, table: str, id_column: str) -> DataFrame:
        if near is None:
            return tables[table]
        keys_df = (
            filter_by_subject_type(near, kind)
            if "subject_type" in near.columns
            else near
        )
        return tables.near(
            table, keys_df.select(F.col("subject_id").alias(id_column)).dropna()
        )

    dfs_by_type = {
        kind: scan_root_table(kind, *spec).withColumnRenamed(spec[1], "subject_id")
        for kind, spec in ROOT_TABLES.items()
    }
    return union_labelled("subject_type", dfs_by_type)


def subjects(tables: Tables, near: DataFrame | None = None) -> DataFrame:
    """Return the type and id of every stored person and entity. See ``get_root_rows`` for ``near``."""
    return get_root_rows(tables, near).select(*SUBJECT_KEY)


def get_root_rows_for_subjects(tables: Tables, asked: DataFrame) -> DataFrame:
    """Return one ``get_root_rows`` row for each stored subject in ``asked``."""
    return semi_join(get_root_rows(tables, near=asked), asked, SUBJECT_KEY)


def build_subject_keys(
    tables: Tables, person_ids: Sequence[int] = (), entity_ids: Sequence[int] = ()
) -> DataFrame:
    """Build a DataFrame of type and id for the given persons and entities, whether or not they are stored."""
    ids_by_type = {
        kind: values_to_df(tables.spark, "id", ids)
        for kind, ids in zip(ROOT_TABLES, (person_ids, entity_ids))
    }
    return union_labelled("subject_type", ids_by_type).selectExpr(
        "subject_type", "bigint(id) AS subject_id"
    )


def union_dated_links(tables: Tables) -> DataFrame:
    """Union both dated link tables, labelled by ``table_name``, renaming owner and associate to source and target."""
    renames = {
        "owner_id": "source_id",
        "associate_id": "target_id",
        "associate_type": "target_type",
    }
    link_dfs = {
        table: tables[table].withColumn("source_type", F.lit(kind))
        for table, kind in DATED_LINK_OWNER_TYPES.items()
    }
    return union_labelled("table_name", link_dfs).withColumnsRenamed(renames)


def get_min_subject_id(tables: Tables, subject_type: str) -> int | None:
    """Return the lowest stored id for the subject type, or None if its table is empty."""
    table, id_column = ROOT_TABLES[subject_type]
    first_row = tables[table].select(id_column).orderBy(id_column).first()
    return first_row[id_column] if first_row else None


def filter_by_subject_type(rows: DataFrame, subject_type: str) -> DataFrame:
    """Filter rows to one subject type, person or entity."""
    return rows.filter(F.col("subject_type") == subject_type)


def rename_subject_key(rows: DataFrame, prefix: str) -> DataFrame:
    """Rename the subject key columns to ``<prefix>_type`` and ``<prefix>_id`` for joining to a link endpoint."""
    return rows.withColumnsRenamed(
        {"subject_type": f"{prefix}_type", "subject_id": f"{prefix}_id"}
    )


def facts(tables: Tables, kind: str, near: DataFrame | None = None) -> DataFrame:
    """Return facts of one kind with their fields flattened into columns. See ``get_root_rows`` for ``near``."""
    fields = "info_source_id" if kind == "source" else f"{kind}_fact.*"
    facts_df = (
        tables["subject_facts"]
        if near is None
        else tables.near("subject_facts", near.select("subject_id"))
    )
    return facts_df.filter(F.col("fact_kind") == kind).select(
        "fact_id", *SUBJECT_KEY, fields
    )


def fact_field(field: str, *kinds: str) -> Column:
    """Extract a nested field from a ``subject_facts`` row, or null if its kind is not in ``kinds``."""
    return F.coalesce(
        *[
            F.when(F.col("fact_kind") == kind, F.col(f"{kind}_fact.{field}"))
            for kind in kinds
        ]
    )


def addresses(tables: Tables) -> DataFrame:
    """Return each subject's distinct complete addresses, with city and address line normalized."""
    normalized_df = facts(tables, "address").withColumns(
        {name: normalize_name(F.col(name)) for name in ("city", "address_line")}
    )
    return normalized_df.select(*ADDRESS_COLUMNS, *SUBJECT_KEY).dropna().distinct()


def get_subject_countries(tables: Tables) -> DataFrame:
    """Return the distinct ``country_code`` values from each subject's addresses and birth places."""
    kinds = ("address", "birth_place")
    places_df = tables["subject_facts"].filter(F.col("fact_kind").isin(*kinds))
    return (
        places_df.select(
            *SUBJECT_KEY, fact_field("country_code", *kinds).alias("country_code")
        )
        .dropna()
        .distinct()
    )


def get_active_sanctions(tables: Tables, as_of: date) -> DataFrame:
    """Return the sanction facts in effect on ``as_of``."""
    return facts(tables, "sanction").filter(covers_date(as_of))


def get_sanctioned_subjects(tables: Tables, as_of: date) -> DataFrame:
    """Return the stored subjects that are *listed*, meaning they have an active sanction on ``as_of``."""
    return semi_join(
        disable_broadcast(subjects(tables)),
        get_active_sanctions(tables, as_of),
        SUBJECT_KEY,
    )


def get_sanctioned_names(tables: Tables, as_of: date) -> DataFrame:
    """Return the ``subject_names`` rows for subjects with an active sanction on ``as_of``."""
    return skew_aware_join(
        disable_broadcast(tables["subject_names"]),
        get_sanctioned_subjects(tables, as_of),
        SUBJECT_KEY,
        "left_semi",
    )


def with_sanctioned_flag(
    rows: DataFrame, tables: Tables, as_of: date, flag_column: str = "is_listed"
) -> DataFrame:
    """Flag whether each row's subject has an active sanction on ``as_of``. Rows must refer to stored subjects."""
    return with_match_flag(
        rows,
        get_active_sanctions(tables, as_of).select(*SUBJECT_KEY).distinct(),
        SUBJECT_KEY,
        flag_column,
    )


def get_numeric_code_entries(
    code_lists: DataFrame, list_name: str, output_column: str
) -> DataFrame:
    """Return one list's codes as integers in ``output_column``, for joining to the rows that reference them."""
    return code_lists.filter(F.col("list_name") == list_name).select(
        parse_strict_int(F.col("code")).alias(output_column)
    )


def decode(rows: DataFrame, code_lists: DataFrame, **column_mapping: str) -> DataFrame:
    """Look up entry names for coded columns, e.g. ``decode(rows, code_lists, country_name="country_code")``.

    Rows with a null or unknown code are kept and get a null name.
    """
    for output_column, code_column in column_mapping.items():
        list_name = CODED_COLUMNS[code_column]
        lookup_df = (
            code_lists.filter(F.col("list_name") == list_name)
            .select("code", "entry_name")
            .toDF("_code", output_column)
        )
        rows = rows.join(
            lookup_df,
            list_code(list_name, F.col(code_column)) == F.col("_code"),
            "left",
        ).drop("_code")
    return rows
