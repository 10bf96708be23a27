"""Format coded values as ``code_lists`` lookup keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from watchmill.schema import PERSON, TYPED_LISTS


def list_code(list_name: str, value: Column) -> Column:
    """Return the lookup code for ``value``. Name and date types get a prefix based on the row's ``subject_type``."""
    code = value.cast("string")
    if list_name not in TYPED_LISTS:
        return code
    return F.concat(
        F.when(F.col("subject_type") == PERSON, "Person:").otherwise("Entity:"), code
    )
