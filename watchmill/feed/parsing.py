"""Build the ``from_xml`` schema, parsed columns and validation checks for a ``Layout``.

Column expressions are cached because building them for a full subject takes thousands of JVM calls.
"""

import functools
from collections import defaultdict
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from watchmill.feed.layout import ArrayGroup, Layout, PathStep, XmlField
from watchmill.feed.rules import ValidationRule
from watchmill.functions.columns import any_of, labels
from watchmill.functions.xml import (
    TEXT_FIELD,
    is_sound,
    concat_text_fragments,
    parse_xml,
)
from watchmill.operators.frames import with_columns_computed_once

# Temporary column that holds the parsed root element while its fields are extracted.
_ROOT_COLUMN = "_root"
# XML comments and unknown child elements split an element's text into fragments.
_TEXT_FRAGMENTS_TYPE = ArrayType(StringType())
_TEXT_ELEMENTS_TYPE = ArrayType(
    StructType([StructField(TEXT_FIELD, _TEXT_FRAGMENTS_TYPE)])
)


def parse_records(
    records: DataFrame,
    layout: Layout,
    columns: Collection[str] | None = None,
    rules: Sequence[ValidationRule] = (),
) -> DataFrame:
    """Parse records matching the layout's tags, adding ``is_sound`` and ``columns`` (all by default).

    If ``rules`` are given, the ``reasons`` array lists those violated by any field of the record. The
    parser skips fields that are neither selected nor validated. Does not shuffle or deduplicate.
    """
    selected_layout = layout if columns is None else layout.narrowed(*columns)
    layouts_by_rule = {rule: layout.filtered(rule.applies_to) for rule in rules}
    output_columns = [
        _well_formed_flag(),
        *_extract_root_fields(selected_layout.values),
        *map(_extract_group_items, selected_layout.groups),
    ]
    if rules:
        output_columns.append(
            labels(
                {
                    rule.reason: _violates_rule(rule, rule_layout)
                    for rule, rule_layout in layouts_by_rule.items()
                }
            ).alias("reasons")
        )
    case_sensitive = (
        records.sparkSession.conf.get("spark.sql.caseSensitive").lower() == "true"
    )
    root = parse_xml(
        F.col("raw_xml"),
        build_xml_schema(selected_layout, *layouts_by_rule.values()),
        case_sensitive,
    )
    matching_records = records.filter(F.col("record_tag").isin(*layout.tags))
    return with_columns_computed_once(
        matching_records.withColumn(_ROOT_COLUMN, root), *output_columns
    ).drop(_ROOT_COLUMN)


def build_xml_schema(*layouts: Layout) -> StructType:
    """Build a ``from_xml`` schema covering all layouts. Every child element is an array, since any may repeat."""
    fields = [field for layout in layouts for field in layout.values]
    return _build_element_schema(
        fields, [group.path for layout in layouts for group in layout.groups]
    )


def _build_element_schema(
    fields: Sequence[XmlField], paths: Sequence[Sequence[PathStep]]
) -> StructType:
    field_types = {}
    for field in fields:
        text_type = (
            _TEXT_FRAGMENTS_TYPE if field.source == TEXT_FIELD else _TEXT_ELEMENTS_TYPE
        )
        field_types[field.source] = StringType() if field.is_attribute else text_type
    for child_tag in dict.fromkeys(path[0].element for path in paths):
        child_paths = [path for path in paths if path[0].element == child_tag]
        child_fields = [field for path in child_paths for field in path[0].values]
        field_types[child_tag] = ArrayType(
            _build_element_schema(
                child_fields, [path[1:] for path in child_paths if path[1:]]
            )
        )
    return StructType(
        [StructField(name, data_type) for name, data_type in field_types.items()]
    )


@functools.cache
def _well_formed_flag() -> Column:
    return is_sound(F.col("raw_xml"), F.col(_ROOT_COLUMN)).alias("is_sound")


@functools.cache
def _has_tag(tag: str) -> Column:
    return F.col("record_tag") == tag


def _null_unless_tag(tag: str | None, column: Column) -> Column:
    return F.when(_has_tag(tag), column) if tag else column


def _text(element: Column, field: XmlField) -> Column:
    """Return the field's raw text from the XML element."""
    node = element[field.source]
    if field.is_attribute:
        return node
    return concat_text_fragments(
        node if field.source == TEXT_FIELD else F.get(node, 0)[TEXT_FIELD]
    )


def _decode(element: Column, fields: Sequence[XmlField]) -> list[Column]:
    """Return one column per field name, coalescing fields whose XML source differs by tag."""
    columns_by_name = defaultdict(list)
    for field in fields:
        column = field.read(_text(element, field))
        if field.default:
            column = F.coalesce(column, F.lit(field.default))
        columns_by_name[field.name].append(_null_unless_tag(field.only_in, column))
    return [
        (F.coalesce(*candidates) if len(candidates) > 1 else candidates[0]).alias(name)
        for name, candidates in columns_by_name.items()
    ]


@functools.cache
def _extract_root_fields(fields: tuple[XmlField, ...]) -> list[Column]:
    return _decode(F.col(_ROOT_COLUMN), fields)


@functools.cache
def _extract_group_items(group: ArrayGroup) -> Column:
    items = _null_unless_tag(
        group.only_in, _extract_nested_items(F.col(_ROOT_COLUMN), group.path, [])
    )
    return F.coalesce(items, F.array()).alias(group.name)


def _extract_nested_items(
    element: Column, path: Sequence[PathStep], parent_columns: list[Column]
) -> Column:
    """Return an array of the structs along ``path``, each starting with ``parent_columns``; null if there are none."""
    step, *remaining_path = path
    if not step.repeats:
        return _extract_nested_items(
            F.get(element[step.element], 0), remaining_path, parent_columns
        )

    def extract_child(child: Column) -> Column:
        columns = parent_columns + _decode(child, step.values)
        return (
            F.coalesce(_extract_nested_items(child, remaining_path, columns), F.array())
            if remaining_path
            else F.struct(*columns)
        )

    items = F.transform(element[step.element], extract_child)
    return F.flatten(items) if remaining_path else items


@functools.lru_cache(maxsize=16)
def _violates_rule(rule: ValidationRule, layout: Layout) -> Column:
    """Return whether any field in the layout violates the rule. A null result means no violation."""
    root = F.col(_ROOT_COLUMN)
    group_checks = [
        _null_unless_tag(group.only_in, _nested_violates_rule(rule, root, group.path))
        for group in layout.groups
    ]
    return any_of(_build_rule_checks(rule, root, layout.values) + group_checks)


def _build_rule_checks(
    rule: ValidationRule, element: Column, fields: Sequence[XmlField]
) -> list[Column]:
    return [
        _null_unless_tag(field.only_in, rule.is_broken(field, _text(element, field)))
        for field in fields
    ]


def _nested_violates_rule(
    rule: ValidationRule, element: Column, path: Sequence[PathStep]
) -> Column:
    step, *remaining_path = path
    if not step.repeats:
        return _nested_violates_rule(
            rule, F.get(element[step.element], 0), remaining_path
        )

    def child_violates_rule(child: Column) -> Column:
        checks = _build_rule_checks(rule, child, step.values)
        if any(nested_step.values for nested_step in remaining_path):
            checks.append(_nested_violates_rule(rule, child, remaining_path))
        # An element missing its nested element produces no item, so violations in its own fields are ignored.
        return (
            child[remaining_path[0].element].isNotNull() & any_of(checks)
            if remaining_path
            else any_of(checks)
        )

    return F.exists(element[step.element], child_violates_rule)
