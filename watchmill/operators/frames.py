"""Utilities for reshaping, combining and repartitioning DataFrames, and for running actions concurrently."""

import contextvars
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# A scan with this many splits per core keeps all cores evenly loaded without repartitioning.
_SPLITS_PER_CORE = 2


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_labelled(label_column: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Apply ``union_all`` with a leading ``label_column`` that holds each DataFrame's key in ``dfs``."""
    return union_all(
        df.select(F.lit(key).alias(label_column), "*") for key, df in dfs.items()
    )


def count_rows_per_frame(dfs: Mapping[str, DataFrame], *keys: str) -> DataFrame:
    """Count each DataFrame's rows grouped by ``keys``, in a column named after its entry in ``dfs``."""
    combined = union_labelled(
        "_frame", {name: df.select(*keys) for name, df in dfs.items()}
    )
    return combined.groupBy(*keys).agg(
        *[F.count_if(F.col("_frame") == name).alias(name) for name in dfs]
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast the schema's columns, filling missing ones with null. Extra columns are kept at the end."""
    existing_columns = df.columns
    cast_exprs = [
        f"CAST({field.name if field.name in existing_columns else 'NULL'} AS {field.dataType.simpleString()}) AS {field.name}"
        for field in schema
    ]
    return df.selectExpr(
        *cast_exprs, *[name for name in existing_columns if name not in schema.names]
    )


def empty(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins with it are optimized away."""
    return conform_to_schema(spark.range(0).select(), schema).limit(0)


def values_to_df(spark: SparkSession, column: str, values: Iterable) -> DataFrame:
    """Create a single-column DataFrame from a few values, such as placeholders that keep empty groups in a count."""
    return spark.range(0, 1, 1, 1).select(F.explode(F.lit(list(values))).alias(column))


def with_columns_computed_once(df: DataFrame, *columns: Column) -> DataFrame:
    """Add named columns that are computed once per row, at this point in the query plan.

    Spark inlines a projection into every later filter on it and pushes that filter down towards the scan.
    Using a generator prevents both.
    """
    return df.select("*", F.inline(F.array(F.struct(*columns))))


def get_shuffle_parallelism(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before AQE coalescing, with a minimum of one per core."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def repartition_evenly(df: DataFrame) -> DataFrame:
    """Repartition round-robin before work that is expensive for its input size, which Spark would give too few tasks."""
    return df.repartition(get_shuffle_parallelism(df.sparkSession))


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small scan across all cores. A large scan has enough splits and is not shuffled."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = df.rdd.getNumPartitions()
    return (
        df.repartition(num_cores)
        if num_partitions < _SPLITS_PER_CORE * num_cores
        else df
    )


def run_in_parallel(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(
                contextvars.copy_context().run, inheritable_thread_target(spark)(action)
            )
            for action in actions
        ]
        return [future.result() for future in futures]
