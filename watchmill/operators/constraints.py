"""Checks for integrity constraints that a database would enforce but Parquet cannot."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchmill.functions.columns import any_of


def find_orphan_rows(
    df: DataFrame, foreign_key: Sequence[Column | str], parent_keys: DataFrame
) -> DataFrame:
    """Return rows whose ``foreign_key`` is not in ``parent_keys``, matched by position. Keys with a null are skipped."""
    join_keys = [f"_key{i}" for i in range(len(foreign_key))]
    key_columns = [
        (F.col(column) if isinstance(column, str) else column).alias(name)
        for column, name in zip(foreign_key, join_keys)
    ]
    return (
        df.select("*", *key_columns)
        .dropna(subset=join_keys)
        .join(parent_keys.toDF(*join_keys), join_keys, "left_anti")
        .drop(*join_keys)
    )


def find_duplicate_keys(df: DataFrame, key: Sequence[str], row_id: str) -> DataFrame:
    """Return each duplicate key with ``first_id``, ``last_id`` and ``row_count``. Keys with a null are skipped."""
    return (
        df.dropna(subset=key)
        .groupBy(*key)
        .agg(
            F.min(row_id).alias("first_id"),
            F.max(row_id).alias("last_id"),
            F.count("*").alias("row_count"),
        )
        .filter("row_count > 1")
    )


def find_rule_violations(
    df: DataFrame, rules: Mapping[tuple[str, str], Column]
) -> DataFrame:
    """Return each row once per violated rule. ``rules`` maps ``(column_name, rule_name)`` to the violation condition."""
    violations = [
        F.when(
            is_violated,
            F.struct(
                F.lit(column).alias("column_name"), F.lit(rule).alias("rule_name")
            ),
        )
        for (column, rule), is_violated in rules.items()
    ]
    return df.filter(any_of(rules.values())).select(
        "*", F.inline(F.array_compact(F.array(*violations)))
    )
