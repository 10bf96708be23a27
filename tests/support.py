"""Test helpers for reading and writing small tables without Spark and for comparing results."""

import re
from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from watchmill.schema import CORE_TABLES, INPUT_TABLES

FOLDER_TABLES = INPUT_TABLES | CORE_TABLES


class AttrDict(dict):
    """A row dict with attribute access. Missing fields return None."""

    __getattr__ = dict.get


def write_tables(folder: Path, **rows: list[dict]) -> str:
    """Write Parquet tables to the folder and return its path. Omitted tables are empty and omitted fields are null."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in FOLDER_TABLES.items():
        pq.write_table(
            pa.Table.from_pylist(rows.get(name, []), to_arrow_schema(schema)),
            folder / f"{name}.parquet",
        )
    return str(folder)


def create_feed_df(spark: SparkSession, *files: list[str]) -> DataFrame:
    """Create a DataFrame of raw feed records from one list of XML elements per file."""
    rows = [
        dict(
            file_id=file_id,
            record_id=record_id,
            record_tag=re.match(r"<(\w+)", xml)[1],
            raw_xml=xml,
        )
        for file_id, elements in enumerate(files, 1)
        for record_id, xml in enumerate(elements, 1)
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows))


def read_table(folder: str, name: str) -> list[AttrDict]:
    return [
        AttrDict(row) for row in pq.read_table(f"{folder}/{name}.parquet").to_pylist()
    ]


def collect_rows(df: DataFrame) -> list[AttrDict]:
    return [AttrDict(row) for row in df.toArrow().to_pylist()]


def _normalize_value(value):
    if isinstance(value, dict):
        return tuple(
            (name, _normalize_value(field))
            for name, field in sorted(value.items())
            if field is not None
        )
    if isinstance(value, list | tuple):
        return tuple(map(_normalize_value, value))
    return f"{value:.9g}" if isinstance(value, float) else value


def assert_rows_equal(df: DataFrame, expected: Iterable[dict | tuple]) -> None:
    """Assert that df has exactly the expected rows, in any order. Dict keys that are not columns of df are ignored."""
    columns = df.columns

    def count_rows(rows: Iterable[dict | tuple]) -> Counter:
        return Counter(
            _normalize_value(
                [row.get(name) for name in columns] if isinstance(row, dict) else row
            )
            for row in rows
        )

    actual_counts = count_rows(collect_rows(df))
    expected_counts = count_rows(expected)
    extra = list((actual_counts - expected_counts).elements())
    missing = list((expected_counts - actual_counts).elements())
    assert not (extra or missing), (
        f"{columns}\n{len(extra)} too many, such as {sorted(extra, key=str)[:3]}"
        f"\n{len(missing)} missing, such as {sorted(missing, key=str)[:3]}"
    )
