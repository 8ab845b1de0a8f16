"""Window specs over each symbol's daily rows. Partition size is bounded by the number of calendar days."""

from __future__ import annotations

from pyspark.sql import Window, WindowSpec


def date_window(*partition_cols: str) -> WindowSpec:
    """Return a window partitioned by symbol and any additional columns, ordered by date."""
    return Window.partitionBy("symbol", *partition_cols).orderBy("date")


def cumulative_window(*partition_cols: str) -> WindowSpec:
    """Return a :func:`date_window` covering all rows up to and including the current row."""
    return date_window(*partition_cols).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )


def trailing_window(num_rows: int) -> WindowSpec:
    """Return a :func:`date_window` covering the last ``num_rows`` rows, including the current row."""
    return date_window().rowsBetween(1 - num_rows, Window.currentRow)
