"""Paginated search of stored rows by criteria or name substring.

``find``, ``batch_lookup``, ``search_names`` and ``search_entries`` are the general-purpose search functions.
The jobs below them run default searches, which can be overridden with keyword arguments.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from watchmill.functions.columns import all_of, any_of, labels
from watchmill.functions.names import first_and_surname
from watchmill.functions.text import contains_term
from watchmill.name_index import TERM, candidate_texts
from watchmill.operators.frames import values_to_df, union_all, union_labelled
from watchmill.operators.ordering import (
    Cursor,
    Cursors,
    page,
    get_page_cursors,
    page_per_group,
)
from watchmill.schema import DESCRIPTION_LISTS, ENTITY, PERSON, ROOT_TABLES
from watchmill.sources.layouts import NAME_INDEX
from watchmill.sources.scratch import materialize
from watchmill.sources.store import Tables, open_inputs_and_store, open_tables
from watchmill.views import OWNED_BY_CODE, filter_by_subject_type, get_min_subject_id

PAGE_SIZE = 100
Criteria = Mapping[str, object]

_TYPE_COLUMNS = ("subject_type", "source_type", "target_type", "associate_type")
# Subject and name columns included in name search results.
_HIT_COLUMNS = {
    PERSON: [
        "gender",
        "active_status",
        "deceased",
        "first_name",
        "middle_name",
        "surname",
        "single_string_name",
    ],
    ENTITY: ["active_status", "entity_type", "entity_name"],
}


def find(
    df: DataFrame,
    criteria: Criteria,
    *,
    order_by: str | None = None,
    limit: int = PAGE_SIZE,
    offset: int = 0,
    after: Cursor | None = None,
) -> DataFrame:
    """Return one page of rows matching all equality criteria, ordered by ``order_by`` and then the first column.

    Empty strings, such as blank form fields, are ignored; None matches nothing. Subject types are
    case-insensitive. ``after`` is a keyset cursor holding the sort column values from the last row
    of the previous page.
    """
    matches, sort_columns = _apply_criteria(df, criteria, order_by)
    return page(matches, sort_columns, limit, offset, after).select(
        "row_no", *df.columns
    )


def _apply_criteria(
    df: DataFrame, criteria: Criteria, order_by: str | None
) -> tuple[DataFrame, list[str]]:
    matches = df.filter(
        all_of(
            _equality_filter(column, value)
            for column, value in criteria.items()
            if value != ""
        )
    )
    return matches, list(dict.fromkeys([order_by or df.columns[0], df.columns[0]]))


def _equality_filter(column: str, value: object) -> Column:
    return F.col(column) == (
        value.upper() if isinstance(value, str) and column in _TYPE_COLUMNS else value
    )


def batch_lookup(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Left join ``keys`` to ``df`` on all columns of ``keys``, returning nulls for unmatched keys."""
    return keys.join(df, keys.columns, "left")


def find_name_matches(
    tables: Tables, subject_type: str, terms: Sequence[str]
) -> DataFrame:
    """Return one row per stored name and ``search_term`` it contains, joined to the subject's root row.

    Matching is case-insensitive; ``%`` matches any sequence of characters and ``_`` a single one. With a name
    index, only the terms' postings and the matching rows are read. Otherwise all terms share one scan of the names.
    """
    root_table, id_column = ROOT_TABLES[subject_type]
    if NAME_INDEX in tables:
        terms_df = (
            values_to_df(tables.spark, "term", terms)
            .select(F.lit(subject_type), F.lower("term"))
            .toDF(*TERM)
        )
        matched_texts = candidate_texts(tables, terms_df).filter(
            any_of(contains_term(F.col("text"), term) for term in terms)
        )
        subject_ids = materialize(matched_texts.select("subject_id"))
        names = tables.near("subject_names", subject_ids)
        root_rows = tables.near(root_table, subject_ids.toDF(id_column))
    else:
        names = tables["subject_names"]
        root_rows = tables[root_table]
    # Searching the concatenated first name and surname also covers matches in either column alone.
    name_variants = (
        [first_and_surname(), F.col("single_string_name")]
        if subject_type == PERSON
        else [F.col("entity_name")]
    )
    conditions = {
        term: any_of(contains_term(variant, term) for variant in name_variants)
        for term in terms
    }
    hits = filter_by_subject_type(names, subject_type).withColumn(
        "search_term", F.explode(labels(conditions))
    )
    return hits.withColumnRenamed("subject_id", id_column).join(root_rows, id_column)


def search_names(
    tables: Tables,
    subject_type: str,
    terms: Sequence[str],
    *,
    limit: int = PAGE_SIZE,
    offset: int = 0,
    after: Cursors | None = None,
) -> DataFrame:
    """Return one page of ``find_name_matches`` per term. ``after`` holds each term's (subject ID, name ID) cursor."""
    (_, id_column), hits = ROOT_TABLES[subject_type], find_name_matches(
        tables, subject_type, terms
    )
    pages = page_per_group(
        hits, ["search_term"], [id_column, "name_id"], limit, offset, after
    )
    return pages.select(
        "search_term", "row_no", id_column, "name_id", *_HIT_COLUMNS[subject_type]
    )


@dataclass(frozen=True)
class EntrySearch:
    """Search criteria for one or more code lists. The list name "source" selects the information sources."""

    lists: Sequence[str]
    name_contains: str | None = None
    equals: Criteria = field(default_factory=dict)
    by_code: bool = False

    def condition(self) -> Column:
        predicates = [
            F.col("list_name").isin(*self.lists),
            *[_equality_filter(*criterion) for criterion in self.equals.items()],
        ]
        if self.name_contains is not None:
            predicates.append(contains_term(F.col("entry_name"), self.name_contains))
        return all_of(predicates)


def search_entries(
    tables: Tables,
    searches: Mapping[str, EntrySearch],
    *,
    limit: int = PAGE_SIZE,
    offset: int = 0,
) -> DataFrame:
    """Return one page per named search, ordered by entry name, or by list and numeric code if ``by_code`` is set."""
    sources = tables["information_sources"].selectExpr(
        "'source' AS list_name",
        "string(info_source_id) AS code",
        "source_name AS entry_name",
    )
    conditions = {name: search.condition() for name, search in searches.items()}
    hits = union_all([tables["code_lists"], sources]).withColumn(
        "search_name", F.explode(labels(conditions))
    )
    sort_by_code = F.col("search_name").isin(
        [name for name, search in searches.items() if search.by_code]
    )
    first_sort_column = F.when(sort_by_code, F.col("list_name")).otherwise(
        F.col("entry_name")
    )
    sort_columns = [
        first_sort_column,
        F.when(sort_by_code, F.length("code")),
        "code",
        "list_name",
    ]
    return page_per_group(hits, ["search_name"], sort_columns, limit, offset)


def find_persons(
    spark: SparkSession,
    data_dir: str,
    *,
    criteria: Criteria | None = None,
    limit: int = PAGE_SIZE,
    offset: int | None = None,
    after: Cursor | None = None,
) -> DataFrame:
    """Return a page of persons ordered by ID. The default search selects living, active women at offset 20."""
    if offset is None:
        offset = 20 if criteria is None and after is None else 0
    if criteria is None:
        criteria = {
            "gender": "Female",
            "active_status": "ACTIVE",
            "deceased": False,
            "record_action": "",
        }
    persons = open_tables(spark, data_dir)["persons"].drop("last_updated")
    return find(persons, criteria, limit=limit, offset=offset, after=after).drop(
        "row_no"
    )


def find_entities(
    spark: SparkSession,
    data_dir: str,
    *,
    criteria: Criteria | None = None,
    order_columns: Sequence[str] = ("entity_id", "record_date"),
    limit: int = PAGE_SIZE,
    offset: int = 0,
) -> DataFrame:
    """Return a page of entities for each sort column. The default search selects changed, active companies."""
    default_criteria = {
        "active_status": "ACTIVE",
        "entity_type": "COMPANY",
        "record_action": "chg",
    }
    entities = open_tables(spark, data_dir)["entities"].drop("last_updated")
    pages = {
        column: find(
            entities,
            default_criteria if criteria is None else criteria,
            order_by=column,
            limit=limit,
            offset=offset,
        )
        for column in order_columns
    }
    return union_labelled("order_column", pages)


def find_associations(
    spark: SparkSession,
    data_dir: str,
    *,
    searches: Mapping[str, Criteria] | None = None,
    limit: int = PAGE_SIZE,
    offset: int = 0,
) -> DataFrame:
    """Return a page of associations for each named search.

    The default searches select current links to the lowest-ID entity, links from the lowest-ID person,
    and entities owned by a person.
    """
    tables = open_tables(spark, data_dir)
    searches = searches or {
        "all": {
            "target_type": "entity",
            "target_id": get_min_subject_id(tables, ENTITY),
            "is_former": False,
        },
        "public_figure": {
            "source_type": "person",
            "source_id": get_min_subject_id(tables, PERSON),
        },
        "special_entity": {
            "source_type": "entity",
            "target_type": "person",
            "relationship_code": OWNED_BY_CODE,
        },
    }
    links = tables["associations"].drop("last_updated")
    pages = {
        name: find(links, criteria, limit=limit, offset=offset)
        for name, criteria in searches.items()
    }
    return union_labelled("search_name", pages).drop("row_no")


def association_pages(
    spark: SparkSession,
    data_dir: str,
    *,
    criteria: Criteria | None = None,
    order_by: str = "start_date",
    limit: int = PAGE_SIZE,
) -> DataFrame:
    """Return the end cursor of each page of associations, so ``find`` can fetch any page directly."""
    return get_page_cursors(
        *_apply_criteria(
            open_tables(spark, data_dir)["associations"], criteria or {}, order_by
        ),
        limit,
    )


def search_person_names(
    spark: SparkSession,
    data_dir: str,
    *,
    terms: Sequence[str] = ("MAR", "n d", "k_l%sen"),
    limit: int = PAGE_SIZE,
    offset: int = 0,
    after: Cursors | None = None,
) -> DataFrame:
    """Return persons whose first name and surname, or single-string name, contain a term, one row per matching name."""
    return search_names(
        open_tables(spark, data_dir),
        PERSON,
        terms,
        limit=limit,
        offset=offset,
        after=after,
    )


def search_entity_names(
    spark: SparkSession,
    data_dir: str,
    *,
    terms: Sequence[str] = ("TRADING", "É", "tis%m_n"),
    limit: int = PAGE_SIZE,
    offset: int = 0,
    after: Cursors | None = None,
) -> DataFrame:
    """Return entities whose name contains a term, one row per matching name."""
    return search_names(
        open_tables(spark, data_dir),
        ENTITY,
        terms,
        limit=limit,
        offset=offset,
        after=after,
    )


def search_indexed_names(
    spark: SparkSession,
    data_dir: str,
    *,
    terms: Sequence[str] = (
        "dorsen",
        "TRADING",
        "É",
        "n d",
        "k_l%sen",
        "q",
        "100%",
        "a\\",
    ),
    store_dir: str | None = None,
) -> DataFrame:
    """Return all person and entity names that contain a term, using the store's name index.

    Builds the index first if the store at ``store_dir`` does not have one.
    """
    _, store = open_inputs_and_store(spark, data_dir, store_dir)
    store.organize(
        ["subject_names", *[table for table, _ in ROOT_TABLES.values()]], [NAME_INDEX]
    )
    return union_all(
        find_name_matches(store, subject_type, terms).selectExpr(
            "search_term", "subject_type", f"{id_column} AS subject_id", "name_id"
        )
        for subject_type, (_, id_column) in ROOT_TABLES.items()
    )


DEFAULT_ENTRY_SEARCHES = {
    "country": EntrySearch(["country"], "isles", {"is_territory": True}),
    "relationship": EntrySearch(["relationship"], "by"),
    "occupation": EntrySearch(["occupation"], "service"),
    "role_type": EntrySearch(["role_type"], "post"),
    "sanctions_reference": EntrySearch(["sanctions_reference"], "freeze"),
    "suspended": EntrySearch(
        ["sanctions_reference"], equals={"list_status": "Suspended"}
    ),
    "source": EntrySearch(["source"], "court"),
    "description": EntrySearch(DESCRIPTION_LISTS, "class", by_code=True),
    "name_type": EntrySearch(
        ["name_type"], equals={"record_type": "Person"}, by_code=True
    ),
    "date_type": EntrySearch(
        ["date_type"], equals={"record_type": "Person"}, by_code=True
    ),
}


def search_reference_lists(
    spark: SparkSession,
    data_dir: str,
    *,
    searches: Mapping[str, EntrySearch] = DEFAULT_ENTRY_SEARCHES,
    limit: int = PAGE_SIZE,
    offset: int = 0,
) -> DataFrame:
    """Search code list entries and information sources by name, status or record type."""
    hits = search_entries(
        open_tables(spark, data_dir), searches, limit=limit, offset=offset
    )
    return hits.select("search_name", "row_no", "list_name", "code", "entry_name")
