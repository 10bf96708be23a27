"""Merge overlapping and adjacent date ranges."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Sentinel day numbers outside the valid date range, used for open-ended ranges.
_SINCE_EVER, _FOR_EVER = -(2**40), 2**40


def merge_periods(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge overlapping or adjacent ranges (``start_date`` to ``end_date``, inclusive) for each key.

    A null date means unbounded, and a range must not end before it starts. Returns the keys, ``period_no``,
    both dates and ``row_count``.

    Ranges are first aggregated into daily start and end counts, so each key's window holds at most
    one row per calendar day, regardless of how many input rows the key has.
    """
    start_day = F.coalesce(F.unix_date("start_date"), F.lit(_SINCE_EVER))
    end_day_exclusive = F.coalesce(F.unix_date("end_date"), F.lit(_FOR_EVER)) + 1
    daily_changes = (
        df.select(
            *keys,
            F.posexplode(F.array(end_day_exclusive, start_day)).alias("opens", "day")
        )
        .groupBy(*keys, "day")
        .agg(
            F.sum("opens").alias("opened"),
            F.sum(F.col("opens") * 2 - 1).alias("change"),
        )
    )
    running_window = (
        Window.partitionBy(*keys)
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    is_period_start = F.sum("change").over(running_window) == F.col("change")
    numbered = daily_changes.withColumn("begins", is_period_start).withColumn(
        "period_no", F.count_if("begins").over(running_window)
    )
    return numbered.groupBy(
        *keys, F.col("period_no").cast("int").alias("period_no")
    ).agg(
        F.date_from_unix_date(
            F.nullif(F.min("day"), F.lit(_SINCE_EVER)).cast("int")
        ).alias("start_date"),
        F.date_from_unix_date(
            F.nullif(F.max("day") - 1, F.lit(_FOR_EVER)).cast("int")
        ).alias("end_date"),
        F.sum("opened").alias("row_count"),
    )
