"""The three-level category hierarchy referenced by description facts. Ids are not unique across levels."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watchmill.functions.columns import all_of, labels
from watchmill.functions.text import parse_strict_int
from watchmill.operators.frames import union_all
from watchmill.operators.joins import skew_aware_join
from watchmill.operators.ordering import page_per_group
from watchmill.schema import DESCRIPTION_LISTS, SUBJECT_KEY
from watchmill.sources.store import open_tables
from watchmill.views import facts, subjects

TREE_PAGE_SIZE = 1000
DEFAULT_ROOT_FILTERS = {"all": {}, "Person": {"record_type": "Person"}}


def _get_category_entries(code_lists: DataFrame) -> DataFrame:
    return code_lists.filter(F.col("list_name").isin(DESCRIPTION_LISTS)).withColumns(
        {
            "tree_level": F.array_position(
                F.lit(DESCRIPTION_LISTS), F.col("list_name")
            ).cast("int"),
            "description_id": parse_strict_int(F.col("code")),
        }
    )


def build_category_closure(code_lists: DataFrame) -> DataFrame:
    """Build a closure table pairing each entry with itself and each ancestor (``root``), connected by ``id_path``."""
    entries = _get_category_entries(code_lists)
    levels = [
        entries.withColumns(
            {"root": F.struct("*"), "id_path": F.array("description_id")}
        )
    ]
    for _ in DESCRIPTION_LISTS[1:]:
        parents = levels[-1].selectExpr(
            "root",
            "id_path",
            "tree_level + 1 AS tree_level",
            "description_id AS parent_code",
        )
        children = entries.join(parents, ["tree_level", "parent_code"])
        levels.append(
            children.withColumn(
                "id_path", F.array_append("id_path", F.col("description_id"))
            )
        )
    return union_all(levels).filter("description_id IS NOT NULL")


def description_hierarchy(
    spark: SparkSession,
    data_dir: str,
    *,
    root_filters: Mapping[str, Mapping[str, object]] = DEFAULT_ROOT_FILTERS,
    limit: int = TREE_PAGE_SIZE,
) -> DataFrame:
    """Return the subtrees whose roots match each named filter, ordered by id path.

    A filter specifies values for ``tree_level``, ``parent_code`` or ``record_type``. By default,
    one filter selects every entry as a root and another selects the entries that describe persons.
    """
    conditions = {
        name: all_of(
            F.col("root")[column] == value for column, value in criteria.items()
        )
        for name, criteria in root_filters.items()
    }
    closure = build_category_closure(open_tables(spark, data_dir)["code_lists"])
    closure = closure.withColumn("root_filter", F.explode(labels(conditions)))
    return page_per_group(
        closure, ["root_filter"], ["id_path", "tree_level"], limit
    ).select(
        "root_filter",
        "row_no",
        "tree_level",
        "description_id",
        "entry_name",
        "parent_code",
        "record_type",
        "id_path",
    )


def description_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored subjects in each category, both directly and including its descendants."""
    tables = open_tables(spark, data_dir)
    code_key = ["list_name", "code"]
    descriptions = facts(tables, "description").join(
        subjects(tables), SUBJECT_KEY, "left_semi"
    )
    subject_categories = descriptions.select(
        *SUBJECT_KEY,
        *[F.col(f"{level}_id").alias(level) for level in DESCRIPTION_LISTS],
    ).unpivot(SUBJECT_KEY, DESCRIPTION_LISTS, "list_name", "description_id")
    closure = build_category_closure(tables["code_lists"]).select(
        "list_name", "description_id", "root", "id_path"
    )
    counts = (
        skew_aware_join(
            subject_categories, closure, ["list_name", "description_id"], "inner"
        )
        .groupBy(*[F.col("root")[name].alias(name) for name in code_key], *SUBJECT_KEY)
        .agg(F.bool_or(F.size("id_path") == 1).alias("is_direct"))
        .groupBy(*code_key)
        .agg(
            F.count_if("is_direct").alias("direct_subjects"),
            F.count("*").alias("total_subjects"),
        )
    )
    return (
        _get_category_entries(tables["code_lists"])
        .select(*code_key, "entry_name")
        .join(counts, code_key, "left")
        .fillna(0)
    )
