"""Case files: all stored data for a subject and its direct associates, fetched by key."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watchmill.operators.frames import run_in_parallel, union_all, union_labelled
from watchmill.operators.joins import salted_join
from watchmill.references import FOREIGN_KEYS, ForeignKey
from watchmill.schema import DATED_LINK_OWNER_TYPES, ROOT_TABLES, SUBJECT_KEY, row_id
from watchmill.sources.layouts import LINK_INDEXES
from watchmill.sources.scratch import materialize, new_scratch_path, write_and_reopen
from watchmill.sources.store import Tables, open_inputs_and_store
from watchmill.views import (
    filter_by_subject_type,
    get_root_rows_for_subjects,
    build_subject_keys,
)

CASE_KEY = ["case_type", "case_id"]

_LINK_TABLES = ("associations", *DATED_LINK_OWNER_TYPES)


def build_case_files(tables: Tables, asked: DataFrame) -> dict[str, DataFrame]:
    """Return case file rows by table for each stored subject in ``asked``, prefixed with ``case_type`` and ``case_id``.

    A case file contains the subject's root row, names, facts and cited sources, its incoming and outgoing
    links with their details, and the root row, names and sanctions of each stored associate. Each row
    appears once per case, even if it is reachable through multiple paths. No row limit is applied.

    In an organized store only the matching key ranges are read; incoming links require ``LINK_INDEXES``.
    """
    cases = materialize(get_root_rows_for_subjects(tables, asked).select(*SUBJECT_KEY))
    link_dfs = run_in_parallel(
        tables.spark, *[partial(_links, tables, table, cases) for table in _LINK_TABLES]
    )
    links = dict(zip(_LINK_TABLES, link_dfs))
    case_key_columns = dict(zip(CASE_KEY, map(F.col, SUBJECT_KEY)))

    endpoints = [
        links[table].select(*CASE_KEY, *fk.pointer).toDF(*CASE_KEY, *SUBJECT_KEY)
        for table in links
        for fk in _get_foreign_keys(table)
    ]
    members = materialize(
        union_all([cases.withColumns(case_key_columns), *endpoints]).distinct()
    )
    root_rows = materialize(get_root_rows_for_subjects(tables, members))
    members = materialize(members.join(root_rows, SUBJECT_KEY, "left_semi"))
    associates = members.filter("case_type != subject_type OR case_id != subject_id")

    case_facts = tables.fetch("subject_facts", cases).withColumns(case_key_columns)
    sanctions = tables.fetch("subject_facts", associates.select(*SUBJECT_KEY)).filter(
        "fact_kind = 'sanction'"
    )
    info_source_ids = (
        case_facts.filter("fact_kind = 'source'")
        .select(*CASE_KEY, "info_source_id")
        .distinct()
    )
    association_ids = links["associations"].select(*CASE_KEY, "association_id")

    def fetch_case_rows(table: str, keys_by_case: DataFrame) -> DataFrame:
        lookup_keys = keys_by_case.drop(*CASE_KEY)
        return keys_by_case.join(tables.near(table, lookup_keys), lookup_keys.columns)

    # A high-degree subject belongs to many cases and may have many names, so these joins are many-to-many.
    case_tables = {
        "subject_names": salted_join(
            members,
            tables.fetch("subject_names", members.select(*SUBJECT_KEY)),
            SUBJECT_KEY,
        ),
        "subject_facts": case_facts.unionByName(
            salted_join(associates, sanctions, SUBJECT_KEY)
        ),
        "information_sources": fetch_case_rows("information_sources", info_source_ids),
        "association_details": fetch_case_rows("association_details", association_ids),
        **links,
    }
    for subject_type, (table, id_column) in ROOT_TABLES.items():
        case_tables[table] = (
            filter_by_subject_type(members, subject_type)
            .join(root_rows, SUBJECT_KEY)
            .withColumnRenamed("subject_id", id_column)
        )
    return {
        table: df.select(*CASE_KEY, *tables.catalog[table].schema.names)
        for table, df in case_tables.items()
    }


def _get_foreign_keys(table: str) -> list[ForeignKey]:
    return [fk for fk in FOREIGN_KEYS if fk.table == table]


def _links(tables: Tables, table: str, cases: DataFrame) -> DataFrame:
    """Return each case's incoming and outgoing links in ``table``. Self-loops appear once."""
    link_dfs = [
        fk.children(tables, cases).withColumns(dict(zip(CASE_KEY, fk.pointer)))
        for fk in _get_foreign_keys(table)
    ]
    return materialize(union_all(link_dfs).distinct())


def extract_case_files(
    spark: SparkSession,
    data_dir: str,
    *,
    person_ids: Sequence[int] = (),
    entity_ids: Sequence[int] = (),
    store_dir: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Write case files for the given subjects (default: all confirmed matches) and return an index of their rows.

    Reads from the store at ``store_dir``, organizing it first if needed, and writes to
    ``<out_dir>/<table>.parquet``. Without ``out_dir``, this is a dry run that writes to the scratch directory.
    """
    tables, store = open_inputs_and_store(spark, data_dir, store_dir)
    store.organize(indexes=LINK_INDEXES)
    if person_ids or entity_ids:
        subject_keys = build_subject_keys(tables, person_ids, entity_ids)
    else:
        subject_keys = (
            tables["search_requests"]
            .filter("is_match")
            .selectExpr("subject_type", "candidate_id AS subject_id")
        )
    case_tables, out_dir = build_case_files(
        store, subject_keys
    ), out_dir or new_scratch_path(spark)

    def write_case_table(table: str) -> DataFrame:
        written = write_and_reopen(case_tables[table], f"{out_dir}/{table}.parquet")
        return written.select(*CASE_KEY, row_id(table)).toDF(*SUBJECT_KEY, "row_id")

    index = dict(
        zip(
            case_tables,
            run_in_parallel(
                spark, *[partial(write_case_table, table) for table in case_tables]
            ),
        )
    )
    return union_labelled("table_name", index).select(
        *SUBJECT_KEY, "table_name", "row_id"
    )
