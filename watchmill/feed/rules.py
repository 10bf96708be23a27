"""Field-level validation rules and record-level validation results."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchmill.feed.layout import XmlField
from watchmill.functions.columns import labels
from watchmill.schema import MAX_TEXT_LENGTHS


@dataclass(frozen=True)
class ValidationRule:
    """A check on the raw XML text of each field selected by ``applies_to``.

    Nearly all values pass, so a check should decode the text only when it could fail.
    """

    reason: str
    applies_to: Callable[[XmlField], bool]
    is_broken: Callable[[XmlField, Column], Column]


def _is_too_long(value: XmlField, text: Column) -> Column:
    max_length = MAX_TEXT_LENGTHS[value.name]
    return F.when(
        F.octet_length(text) > max_length, F.length(value.read(text)) > max_length
    )


MISSING_VALUE = ValidationRule(
    "missing_value",
    lambda value: value.required,
    lambda value, text: value.read(text).isNull(),
)
TOO_LONG = ValidationRule(
    "too_long", lambda value: value.name in MAX_TEXT_LENGTHS, _is_too_long
)


def with_validation_result(
    parsed: DataFrame, error_conditions: Mapping[str, Column] | None = None
) -> DataFrame:
    """Set ``reasons`` and ``is_accepted`` on parsed records, keeping ``raw_xml`` only for rejected ones.

    ``reasons`` lists the ``error_conditions`` that are true, followed by the rules violated during parsing.
    A record that is not well-formed has "malformed" as its only reason.
    """
    violations = (
        F.concat(labels(error_conditions), "reasons")
        if error_conditions
        else F.col("reasons")
    )
    reasons = F.when(F.col("is_sound"), violations).otherwise(
        F.array(F.lit("malformed"))
    )
    is_accepted = F.size("reasons") == 0
    result_columns = {
        "is_accepted": is_accepted,
        "raw_xml": F.when(~is_accepted, F.col("raw_xml")),
    }
    return parsed.withColumn("reasons", reasons).withColumns(result_columns)
