"""Helpers for combining column expressions."""

import operator
from collections.abc import Callable, Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_true(condition: Column) -> Column:
    """Return the condition with null treated as false."""
    return condition.eqNullSafe(True)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR; false if there are none."""
    return reduce(operator.or_, list(conditions) or [F.lit(False)])


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND; true if there are none."""
    return reduce(operator.and_, list(conditions) or [F.lit(True)])


def labels(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the labels whose conditions are true, in the given order."""
    return F.array_compact(
        F.array(*[F.when(condition, label) for label, condition in conditions.items()])
    )


def first_matching_label(conditions: Mapping[str, Column]) -> Column:
    """Return the label of the first true condition, or null if there is none."""
    return F.coalesce(
        *[F.when(condition, label) for label, condition in conditions.items()]
    )


def map_value(key: Column, mapping: Mapping[str, str]) -> Column:
    """Look up ``key`` in ``mapping``, returning null if it is missing."""
    return F.try_element_at(
        F.create_map(*[F.lit(item) for pair in mapping.items() for item in pair]), key
    )


def eval_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once per row.

    Inside filters and CASE branches, Spark re-evaluates an expression every time it is referenced.
    """
    return F.transform(F.array(value), func)[0]
