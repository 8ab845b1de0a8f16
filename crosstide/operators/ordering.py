"""Sorting and window operations that avoid sending a long series to a single task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import coalesce, col, lag, lead, row_number

from crosstide.functions.times import DAY_MS, bar_start
from crosstide.model import SeriesSpec


def sort_by_series_and_time(df: DataFrame, series: SeriesSpec) -> DataFrame:
    """Sort by series, then time. Spark range-partitions the sort, so a long series is spread across many tasks."""
    return df.orderBy(*series.row_key)


def head(df: DataFrame, series: SeriesSpec, limit: int = 5) -> DataFrame:
    """Return the first ``limit`` rows of each series, numbered from 1 in ``position``.

    Spark applies the limit in every task before the shuffle, up to ``spark.sql.optimizer.windowGroupLimitThreshold``.
    """
    position = row_number().over(
        Window.partitionBy(*series.keys).orderBy(*series.order)
    )
    return df.withColumn("position", position).filter(col("position") <= limit)


def with_previous_time(
    df: DataFrame, series: SeriesSpec, output_col: str, block_ms: Column | int = DAY_MS
) -> DataFrame:
    """Add the time of the series' previous row as ``output_col``, which is null on its first row.

    Series that are not calendar-bound are partitioned into time blocks to avoid skew. Only the first and last row of
    each block go through the series-wide window, which fills in the lag across block boundaries.
    """
    series_window = Window.partitionBy(*series.keys).orderBy(*series.order)
    if series.calendar_bound:
        return df.withColumn(output_col, lag(series.time).over(series_window))

    block_window = Window.partitionBy("_block", *series.keys).orderBy(*series.order)
    lagged_df = df.withColumn("_block", bar_start(series.time, block_ms)).withColumns(
        {
            output_col: lag(series.time).over(block_window),
            "_next": lead(series.time).over(block_window),
        }
    )
    is_boundary = col(output_col).isNull() | col("_next").isNull()
    boundary_df = lagged_df.filter(is_boundary).withColumn(
        output_col, coalesce(output_col, lag(series.time).over(series_window))
    )
    return (
        lagged_df.filter(~is_boundary).unionByName(boundary_df).drop("_block", "_next")
    )
