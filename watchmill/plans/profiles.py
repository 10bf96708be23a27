"""Build full subject profiles, with names and facts as nested arrays and all codes decoded."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from watchmill.functions.columns import is_true
from watchmill.operators.frames import values_to_df, union_all
from watchmill.operators.joins import semi_join, skew_aware_join
from watchmill.operators.ordering import with_group_row_number
from watchmill.schema import (
    DESCRIPTION_LISTS,
    ENTITY,
    FACT_FIELDS,
    FACT_LISTS,
    NAME_PARTS,
    PERSON,
    ROOT_TABLES,
    get_fact_kinds,
)
from watchmill.sources.scratch import materialize
from watchmill.sources.store import Tables, open_tables
from watchmill.views import decode, fact_field, facts, filter_by_subject_type

ITEMS_PER_PART = 10_000
_ID_RANGE_BITS = 16

# The stored fields included in a profile, by fact kind.
_OUTPUT_FIELDS = {kind: fields.names for kind, fields in FACT_FIELDS.items()}
_OUTPUT_FIELDS["sanction"] = ["reference_code", "start_date", "end_date"]
# For each fact kind, maps the decoded fields added to a profile to their source code fields.
_DECODED_FIELDS = {
    "description": {f"{level}_text": f"{level}_id" for level in DESCRIPTION_LISTS},
    "role": {"occupation_name": "occupation_code"},
    "birth_place": {"country_name": "country_code"},
    "sanction": {"sanction_name": "reference_code"},
    "address": {"country_name": "country_code"},
}


def build_profiles(
    tables: Tables,
    subject_type: str,
    *,
    ids: DataFrame | None = None,
    items_per_part: int | None = None,
) -> DataFrame:
    """Build profiles for all subjects of one type, or only those in the single-column DataFrame ``ids``.

    Lists are ordered by id, with primary names and images first, and are never null. By default each
    subject produces one row. If a profile may be too large for one row, set ``items_per_part`` to
    split its lists across multiple rows, numbered from 1 in ``part_no``.
    """
    root_table, key = ROOT_TABLES[subject_type]
    roots = tables[root_table].drop("last_updated")
    items = union_all(
        build_items(tables, subject_type)
        for build_items in (
            _build_name_items,
            _build_source_items,
            _build_other_fact_items,
        )
    )
    items = items.withColumnRenamed("subject_id", key)
    if ids is not None:
        roots = semi_join(roots, ids.toDF(key), [key])
    items = items.join(roots, key, "left_semi")

    list_names = ["names", *[FACT_LISTS[kind] for kind in get_fact_kinds(subject_type)]]
    columns = [F.coalesce(name, F.array()).alias(name) for name in list_names]
    if items_per_part:
        columns = [F.coalesce("part_no", F.lit(1)).alias("part_no"), *columns]
        aggregated = (
            _assign_part_numbers(items, key, items_per_part)
            .groupBy(key, "part_no")
            .agg(*map(_collect_sorted, list_names))
        )
    else:
        # Sort each id range separately, so the task handling a skewed subject only concatenates the partial lists.
        id_range = F.struct(
            "rank.is_secondary", F.shiftright("rank.row_id", _ID_RANGE_BITS)
        ).alias("id_range")
        partial_lists = items.groupBy(key, id_range).agg(
            *map(_collect_sorted, list_names)
        )
        aggregated = partial_lists.groupBy(key).agg(
            *map(_concat_partial_lists, list_names)
        )
    return roots.join(aggregated, key, "left").select(*roots.columns, *columns)


def _item(kind: Column, id_column: str, is_primary: Column) -> list[Column]:
    """Return the columns common to all items: ``subject_id``, ``kind`` and ``rank``, the sort key within a list."""
    sort_key = F.struct(
        (~is_true(is_primary)).alias("is_secondary"), F.col(id_column).alias("row_id")
    )
    return [F.col("subject_id"), kind.alias("kind"), sort_key.alias("rank")]


def _build_name_items(tables: Tables, subject_type: str) -> DataFrame:
    element = F.struct(
        "name_id", "name_type", "name_type_id", *NAME_PARTS[subject_type], "is_primary"
    )
    names = filter_by_subject_type(tables["subject_names"], subject_type)
    # An empty kind sorts first, so a multi-part profile begins with its names.
    return names.select(
        *_item(F.lit(""), "name_id", F.col("is_primary")), element.alias("names")
    )


def _build_source_items(tables: Tables, subject_type: str) -> DataFrame:
    element = F.struct("fact_id", "info_source_id", "source_name")
    citations = filter_by_subject_type(facts(tables, "source"), subject_type)
    enriched_citations = skew_aware_join(
        citations, tables["information_sources"], ["info_source_id"], "inner"
    )
    return enriched_citations.select(
        *_item(F.lit("source"), "fact_id", F.lit(False)), element.alias("sources")
    )


def _build_other_fact_items(tables: Tables, subject_type: str) -> DataFrame:
    """Build items for all non-source facts in a single scan, with each element in the column named after its list."""
    kinds = [kind for kind in get_fact_kinds(subject_type) if kind != "source"]
    decode_mapping = {
        name: code
        for kind in kinds
        for name, code in _DECODED_FIELDS.get(kind, {}).items()
    }
    code_columns = {
        code: fact_field(
            code, *[kind for kind in kinds if code in _OUTPUT_FIELDS[kind]]
        )
        for code in decode_mapping.values()
    }

    def build_element(kind: str) -> Column:
        fields = F.struct(
            "fact_id",
            *[f"{kind}_fact.{name}" for name in _OUTPUT_FIELDS[kind]],
            *_DECODED_FIELDS.get(kind, ()),
        )
        return F.when(F.col("fact_kind") == kind, fields).alias(FACT_LISTS[kind])

    fact_rows = filter_by_subject_type(tables["subject_facts"], subject_type).filter(
        F.col("fact_kind").isin(kinds)
    )
    decoded = decode(
        fact_rows.withColumns(code_columns), tables["code_lists"], **decode_mapping
    )
    item_columns = _item(
        F.col("fact_kind"), "fact_id", fact_field("is_primary", "image")
    )
    return decoded.select(*item_columns, *map(build_element, kinds))


def _assign_part_numbers(items: DataFrame, key: str, items_per_part: int) -> DataFrame:
    """Add ``part_no``, sorting and numbering items only for the few subjects that exceed ``items_per_part``."""
    oversized_subjects = materialize(
        items.groupBy(key).count().filter(F.col("count") > items_per_part)
    )
    item_key = ["kind", "rank"]
    numbered = with_group_row_number(
        items.select(key, *item_key).join(oversized_subjects, key, "left_semi"),
        [key],
        item_key,
    )
    part_numbers = numbered.select(
        *item_key, F.ceil(F.col("row_no") / items_per_part).cast("int").alias("part_no")
    )
    return items.join(materialize(part_numbers), item_key, "left").fillna(
        {"part_no": 1}
    )


def _collect_sorted(name: str) -> Column:
    ranked_element = F.when(F.col(name).isNotNull(), F.struct("rank", name))
    return F.sort_array(F.collect_list(ranked_element))[name].alias(name)


def _concat_partial_lists(name: str) -> Column:
    return F.flatten(
        F.sort_array(F.collect_list(F.struct("id_range", name)))[name]
    ).alias(name)


def _ids_to_dataframe(
    spark: SparkSession, ids: Sequence[int] | None
) -> DataFrame | None:
    return (
        None if ids is None else values_to_df(spark, "id", ids).selectExpr("bigint(id)")
    )


def entity_profiles(
    spark: SparkSession,
    data_dir: str,
    *,
    ids: Sequence[int] | None = None,
    items_per_part: int | None = None,
) -> DataFrame:
    """Return full entity profiles, optionally filtered by ``ids``. Each is one row unless ``items_per_part`` is set."""
    return build_profiles(
        open_tables(spark, data_dir),
        ENTITY,
        ids=_ids_to_dataframe(spark, ids),
        items_per_part=items_per_part,
    )


def person_profiles(
    spark: SparkSession,
    data_dir: str,
    *,
    ids: Sequence[int] | None = None,
    items_per_part: int | None = ITEMS_PER_PART,
) -> DataFrame:
    """Return full person profiles, optionally filtered by ``ids``. Oversized profiles are split across multiple rows."""
    return build_profiles(
        open_tables(spark, data_dir),
        PERSON,
        ids=_ids_to_dataframe(spark, ids),
        items_per_part=items_per_part,
    )
