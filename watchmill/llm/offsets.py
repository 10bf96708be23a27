"""Running totals over groups of any size."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def add_shuffled_offsets(
    df: DataFrame,
    group_cols: Sequence[str],
    size: Column,
    key_cols: Sequence[str],
    output_col: str,
    seed: int = 0,
) -> DataFrame:
    """Add ``output_col``: the total ``size`` of the group's preceding rows, in a deterministic pseudorandom order.

    ``df`` should be materialized, and its group keys must not be null. Each group is hashed on ``key_cols``
    into sqrt(n) buckets. One window runs within each bucket and another over the bucket totals, so no window
    partition holds more than about sqrt(n) of the n rows, regardless of group skew or cluster size.
    """
    bucket_cols = [*group_cols, "_lane"]
    num_buckets = math.isqrt(df.count()) + 1
    bucketed = df.withColumn(
        "_lane", F.pmod(F.xxhash64(*key_cols, F.lit(seed)), F.lit(num_buckets))
    )
    totals = bucketed.groupBy(*bucket_cols).agg(F.sum(size).alias("_total"))
    bucket_start = F.sum("_total").over(
        Window.partitionBy(*group_cols).orderBy("_lane")
    ) - F.col("_total")
    bucket_offsets = totals.select(*bucket_cols, bucket_start.alias("_before_lane"))

    window = (
        Window.partitionBy(*bucket_cols)
        .orderBy(*key_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    offset = F.col("_before_lane") + F.sum(size).over(window) - size
    return bucketed.join(bucket_offsets, bucket_cols).select(
        *df.columns, offset.alias(output_col)
    )
