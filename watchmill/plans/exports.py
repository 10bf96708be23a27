"""Export the store to downstream systems."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from watchmill.operators.frames import (
    count_rows_per_frame,
    run_in_parallel,
    values_to_df,
    union_labelled,
)
from watchmill.relational import build_relational_tables
from watchmill.sources.scratch import new_scratch_path, write_and_reopen
from watchmill.sources.store import open_tables


def export_relational_tables(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Write each relational table to ``<out_dir>/<name>.parquet`` and return the row counts.

    Existing output is never overwritten. Without ``out_dir``, this is a dry run that writes to the scratch directory.
    """
    relational_tables, out_dir = build_relational_tables(
        open_tables(spark, data_dir)
    ), out_dir or new_scratch_path(spark)
    write_tasks = [
        partial(write_and_reopen, df, f"{out_dir}/{name}.parquet")
        for name, df in relational_tables.items()
    ]
    written = {
        name: df.select()
        for name, df in zip(relational_tables, run_in_parallel(spark, *write_tasks))
    }
    dfs_to_count = {
        "row_count": union_labelled("table_name", written),
        "reported": values_to_df(spark, "table_name", relational_tables),
    }
    return count_rows_per_frame(dfs_to_count, "table_name").drop("reported")
