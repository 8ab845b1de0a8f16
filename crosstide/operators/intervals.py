"""Intervals between crossovers of the same category, with summary statistics and histograms."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count_if,
    datediff,
    explode,
    lit,
    map_from_entries,
    median,
    sequence,
    sqrt,
    struct,
    try_divide,
    try_element_at,
    unix_millis,
)
from pyspark.sql.types import DateType

from crosstide.functions.bins import DEFAULT_BINS, Bins
from crosstide.functions.numbers import floor_div, round_stat
from crosstide.functions.text import sanitize_name
from crosstide.functions.times import MINUTE_MS, as_date
from crosstide.model import CATEGORIES, Category, SeriesSpec
from crosstide.operators.ordering import with_previous_time


def with_previous_event(events: DataFrame, series: SeriesSpec) -> DataFrame:
    """Add the time of the previous event in the same series and category, and the time elapsed since.

    Events timed by ``date`` get ``previous_date`` and ``days_between``. Events timed by ``ts`` get ``previous_ts``,
    ``days_between`` as the difference of the UTC dates, and whole ``minutes_between``. All are null on a first event.
    """
    time_col = series.time
    previous_col = f"previous_{series.time}"
    lagged_df = with_previous_time(
        events, replace(series, keys=(*series.keys, "category_num")), previous_col
    )
    if events.schema[time_col].dataType == DateType():
        return lagged_df.withColumn("days_between", datediff(time_col, previous_col))
    return lagged_df.withColumns(
        {
            "days_between": datediff(as_date(time_col), as_date(previous_col)),
            "minutes_between": floor_div(
                unix_millis(time_col) - unix_millis(previous_col), MINUTE_MS
            ),
        }
    )


def to_intervals(events: DataFrame, series: SeriesSpec) -> DataFrame:
    """Return the events that have a previous event in their series and category, so n events give n - 1 intervals."""
    return with_previous_event(events, series).filter(col("days_between").isNotNull())


def compute_interval_stats(
    intervals: DataFrame, keys: Sequence[str], unit: str = "days"
) -> DataFrame:
    """Compute the unrounded count, mean, exact median, min, max and sample stddev of ``<unit>_between`` per key."""
    return intervals.groupBy(*keys).agg(*interval_aggregates(unit))


def interval_aggregates(unit: str = "days") -> list[Column]:
    """Return the aggregate expressions used by :func:`compute_interval_stats`.

    The median keeps one counter per distinct interval length, so the lookback bounds its memory for any group size.
    The standard deviation is computed from exact integer sums, so halfway values round the same way in any row order.
    """
    duration = col(f"{unit}_between")
    count = F.count(duration).cast("decimal(18, 0)")
    total = F.sum(duration).cast("decimal(18, 0)")
    sum_squares = F.sum(duration.cast("long") * duration).cast("decimal(19, 0)")
    variance = try_divide(
        (count * sum_squares - total * total).cast("double"),
        (count * (count - 1)).cast("double"),
    )
    return [
        F.count(duration).alias("interval_count"),
        avg(duration).alias(f"mean_{unit}"),
        median(duration).alias(f"median_{unit}"),
        F.min(duration).alias(f"min_{unit}"),
        F.max(duration).alias(f"max_{unit}"),
        sqrt(variance).alias(f"std_dev_{unit}"),
    ]


def summarize_intervals(
    intervals: DataFrame, keys: Sequence[str] = ("symbol",), unit: str = "days"
) -> DataFrame:
    """Summarize intervals per series and category in ``days`` or ``minutes``; round mean and stddev to one decimal."""
    return compute_interval_stats(intervals, [*keys, "category"], unit).select(
        *keys,
        "category",
        round_stat(col(f"mean_{unit}")).alias(f"avg_{unit}_between"),
        *(
            col(f"{stat}_{unit}").alias(f"{stat}_{unit}_between")
            for stat in ("median", "min", "max")
        ),
        round_stat(col(f"std_dev_{unit}")).alias(f"std_dev_{unit}"),
        "interval_count",
    )


def count_name(category: Category) -> str:
    """Return the histogram column name for a category, such as ``golden_cross_50_200``."""
    return sanitize_name(category.label).lower()


def compute_interval_distribution(
    intervals: DataFrame,
    keys: Sequence[str] = ("symbol",),
    bins: Bins = DEFAULT_BINS,
    categories: Sequence[Category] = CATEGORIES,
) -> DataFrame:
    """Build a zero-filled histogram for each series with an interval: one row per bin, one column per category."""
    category_codes = {count_name(category): category.code for category in categories}
    counts_df = intervals.groupBy(
        *keys, bins.index(col("days_between")).alias("bin_index")
    ).agg(
        *(
            count_if(col("category_num") == code).alias(name)
            for name, code in category_codes.items()
        )
    )
    # Collect each series' non-empty bins into a small map, so the empty bins can be filled in without a join.
    bin_maps_df = counts_df.groupBy(*keys).agg(
        map_from_entries(
            collect_list(struct("bin_index", struct(*category_codes)))
        ).alias("_filled")
    )
    bin_index = col("bin_index")
    bin_counts = try_element_at("_filled", bin_index)
    return bin_maps_df.withColumn(
        "bin_index", explode(sequence(lit(0), lit(bins.count - 1)))
    ).select(
        *keys,
        bin_index,
        bins.label(bin_index).alias("days_between_range"),
        *(coalesce(bin_counts[name], lit(0)).alias(name) for name in category_codes),
    )
