"""Parse and validate Person and Entity records. Each is accepted or rejected as a whole, with its names and facts."""

from collections.abc import Collection, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchmill.feed.layout import SUBJECT_LAYOUT
from watchmill.feed.parsing import parse_records
from watchmill.feed.records import effective_from_file_id
from watchmill.feed.rules import (
    MISSING_VALUE,
    TOO_LONG,
    ValidationRule,
    with_validation_result,
)
from watchmill.functions.codes import list_code
from watchmill.functions.columns import is_true, eval_once, map_value
from watchmill.functions.text import parse_leading_long
from watchmill.functions.xml import extract_attribute
from watchmill.operators.frames import with_columns_computed_once
from watchmill.operators.joins import with_match_flag
from watchmill.operators.merge import deduplicate_by_key
from watchmill.schema import CODED_COLUMNS, ENTITY, FEED_ORDER, PERSON, SUBJECT_KEY
from watchmill.sources.scratch import materialize
from watchmill.sources.store import Tables
from watchmill.views import subjects

SUBJECT_TAGS = {PERSON: "Person", ENTITY: "Entity"}
# Subject columns other than the ID: the root row's columns, plus the name and fact arrays.
ROOT_COLUMNS = [
    field.name for field in SUBJECT_LAYOUT.values if field.name != "subject_id"
]
ALL_COLUMNS = [*ROOT_COLUMNS, *[group.name for group in SUBJECT_LAYOUT.groups]]
# Copies of the groups with only their coded fields, so codes are validated even if a group is not selected.
_CODE_GROUPS = tuple(
    replace(group, name=f"_codes_of_{group.name}")
    for group in SUBJECT_LAYOUT.filtered(
        lambda field: field.name in CODED_COLUMNS
    ).groups
)


def _with_subject_type(records: DataFrame) -> DataFrame:
    types_by_tag = {tag: subject_type for subject_type, tag in SUBJECT_TAGS.items()}
    return records.withColumn(
        "subject_type", map_value(F.col("record_tag"), types_by_tag)
    )


def parse_subjects(
    records: DataFrame, columns: Collection[str] = ALL_COLUMNS
) -> DataFrame:
    """Parse the subject key and ``columns`` from Person and Entity records, without validation."""
    return parse_records(
        _with_subject_type(records), SUBJECT_LAYOUT, ["subject_id", *columns]
    )


def exclude_stored_subjects(records: DataFrame, stored: Tables) -> DataFrame:
    """Return the Person and Entity records whose start tag does not identify a ``stored`` subject.

    Intended for jobs that only need new subjects, since most records refer to existing ones. The anti
    join uses only IDs, and the XML is then selected with a semi join on the few remaining keys.
    """
    subject_records = _with_subject_type(
        records.filter(F.col("record_tag").isin(*SUBJECT_LAYOUT.tags))
    )
    keyed_records = with_columns_computed_once(
        subject_records,
        parse_leading_long(extract_attribute(F.col("raw_xml"), "id")).alias(
            "subject_id"
        ),
    )
    new_record_keys = materialize(
        keyed_records.join(
            subjects(stored, near=keyed_records), SUBJECT_KEY, "left_anti"
        ).select(*FEED_ORDER)
    )
    return records.join(new_record_keys, FEED_ORDER, "left_semi")


def parse_with_codes(
    records: DataFrame,
    columns: Collection[str] = (),
    rules: Sequence[ValidationRule] = (),
) -> DataFrame:
    """Like ``parse_subjects``, adding the whole record's distinct ``cited_codes`` as (``list_name``, ``code``) structs."""

    def extract_codes(group_name: str, field_name: str) -> Column:
        list_name = CODED_COLUMNS[field_name]
        return F.transform(
            F.array_compact(F.array_distinct(f"{group_name}.{field_name}")),
            lambda code: F.struct(
                F.lit(list_name).alias("list_name"),
                list_code(list_name, code).alias("code"),
            ),
        )

    layout = replace(SUBJECT_LAYOUT, groups=SUBJECT_LAYOUT.groups + _CODE_GROUPS)
    code_group_names = [group.name for group in _CODE_GROUPS]
    parsed = parse_records(
        _with_subject_type(records),
        layout,
        ["subject_id", *columns, *code_group_names],
        rules,
    )
    cited_codes = F.concat(
        *[
            extract_codes(group.name, field.name)
            for group in _CODE_GROUPS
            for field in group.values
        ]
    )
    return parsed.withColumn("cited_codes", cited_codes).drop(*code_group_names)


def validate_subjects(
    records: DataFrame,
    code_lists: DataFrame,
    columns: Collection[str] = (),
    *,
    one_name_per_type: bool = False,
    keep_xml: bool = False,
) -> DataFrame:
    """Validate Person and Entity records, returning the subject key, ``columns``, ``reasons`` and ``is_accepted``.

    The whole record is validated regardless of the selected columns. Possible reasons are malformed,
    missing_id, missing_value, too_long, unknown_code and, with ``one_name_per_type``,
    repeated_name_type. With ``keep_xml``, rejected records retain their ``raw_xml`` for quarantine.

    Records are parsed and materialized once, so the result is cheap to reuse. Duplicate records are
    retained and distinguished by ``row_key``.
    """
    parsed = read_subjects(
        records, [*columns, "names"] if one_name_per_type else columns, keep_xml
    )
    return judge_subjects(parsed, code_lists, one_name_per_type)


def read_subjects(
    records: DataFrame, columns: Collection[str], keep_xml: bool = False
) -> DataFrame:
    """Parse, check and materialize records. This first step of ``validate_subjects`` needs no code lists."""
    parsed = parse_with_codes(records, columns, [MISSING_VALUE, TOO_LONG])
    extra_columns = {
        "raw_xml": F.when(F.lit(keep_xml), F.col("raw_xml")),
        "row_key": F.monotonically_increasing_id(),
    }
    return materialize(parsed.withColumns(extra_columns))


def judge_subjects(
    parsed: DataFrame, code_lists: DataFrame, one_name_per_type: bool
) -> DataFrame:
    """Run the second step of ``validate_subjects``. Codes are looked up with a join, so lists can be any size."""
    error_conditions = {"missing_id": F.col("subject_id").isNull()}
    if one_name_per_type:
        error_conditions["repeated_name_type"] = F.array_contains(
            repeats_type(F.col("names")), True
        )
    invalid_row_keys = materialize(
        find_unknown_codes(parsed, code_lists, "row_key").select("row_key").distinct()
    )

    reasons = F.when(
        F.col("cites_unknown"), F.array_append("reasons", "unknown_code")
    ).otherwise(F.col("reasons"))
    flagged = with_match_flag(
        parsed, invalid_row_keys, ["row_key"], "cites_unknown"
    ).withColumn("reasons", reasons)
    validated = with_validation_result(
        flagged.drop("cites_unknown", "cited_codes"), error_conditions
    )
    return validated.withColumn(
        "subject_id", F.when(F.col("is_sound"), F.col("subject_id"))
    )


def find_unknown_codes(
    parsed: DataFrame, code_lists: DataFrame, *keep_columns: str
) -> DataFrame:
    """Return the ``cited_codes`` missing from the lists as of their ``file_id``, with that ID and ``keep_columns``."""
    known_codes = code_lists.select(
        "list_name", "code", effective_from_file_id(code_lists)
    ).toDF("_list", "_code", "_since")
    join_condition = F.expr("list_name = _list AND code = _code AND file_id >= _since")
    return parsed.select("file_id", *keep_columns, F.inline("cited_codes")).join(
        known_codes, join_condition, "left_anti"
    )


def repeats_type(names: Column) -> Column:
    """Return a boolean array flagging each name that has the same non-null type as an earlier one."""
    return eval_once(
        names["name_type"],
        lambda types: F.transform(
            types,
            lambda name_type, index: is_true(
                F.array_position(types, name_type) <= index
            ),
        ),
    )


def deduplicate_names_by_type(names: Column) -> Column:
    """Deduplicate a record's names by non-null type, keeping the first of each."""
    return eval_once(
        repeats_type(names),
        lambda is_duplicate: F.filter(names, lambda _, index: ~is_duplicate[index]),
    )


def get_latest_records(validated: DataFrame, columns: Collection[str]) -> DataFrame:
    """Return each subject's latest accepted record in feed order, with the given ``columns``."""
    accepted_records = validated.filter("is_accepted").select(
        *SUBJECT_KEY, *FEED_ORDER, *columns
    )
    return deduplicate_by_key(
        accepted_records, SUBJECT_KEY, FEED_ORDER, nulls_match=True
    )
