"""Date range filters that support predicate pushdown."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, unix_millis
from pyspark.sql.types import DataType, DateType, LongType, TimestampType

from crosstide.functions.times import as_timestamp
from crosstide.model import LOOKBACK_DAYS


def filter_date_range(
    df: DataFrame, time_col: str, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Keep rows from ``start`` (inclusive) to ``end`` (exclusive), both at UTC midnight. Either bound is optional.

    ``time_col`` holds dates, timestamps or epoch milliseconds. The bounds are cast to the column's type, never the
    reverse, so the filter is pushed down and Parquet can skip row groups.
    """
    data_type = df.schema[time_col].dataType
    if start is not None:
        df = df.filter(col(time_col) >= _date_bound(start, data_type))
    if end is not None:
        df = df.filter(col(time_col) < _date_bound(end, data_type))
    return df


def filter_lookback(
    df: DataFrame, time_col: str, as_of: date, days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Keep rows from the ``days`` days before ``as_of``.

    Applying this before computing EMAs determines where they are seeded. To filter rows without changing any EMA
    values, apply :func:`filter_date_range` afterwards instead.
    """
    if days < 1:
        raise ValueError(f"the lookback must be at least one day, got {days}")
    return filter_date_range(df, time_col, as_of - timedelta(days=days), as_of)


def filter_fetched_as_of(df: DataFrame, as_of: date) -> DataFrame:
    """Keep rows whose ``fetched_at`` falls on or before the given UTC day."""
    return filter_date_range(df, "fetched_at", end=as_of + timedelta(days=1))


def _date_bound(day: date, data_type: DataType) -> Column:
    literal = lit(day.isoformat()).cast("date")
    if data_type == DateType():
        return literal
    if data_type == TimestampType():
        return as_timestamp(literal)
    if data_type == LongType():
        return unix_millis(as_timestamp(literal))
    raise TypeError(
        f"expected a date, a timestamp or epoch milliseconds, got {data_type.simpleString()}"
    )
