"""Daily signal job: build the four crossover and interval tables from the daily feed."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from crosstide.functions.bins import DEFAULT_BINS, Bins
from crosstide.model import DAILY, DEFAULT_SPANS, LOOKBACK_DAYS, build_categories
from crosstide.operators.candles import daily_bars
from crosstide.operators.crossovers import detect_crossovers
from crosstide.operators.intervals import (
    count_name,
    compute_interval_distribution,
    summarize_intervals,
    to_intervals,
)
from crosstide.operators.ranges import filter_lookback
from crosstide.operators.selection import FilterValues, filter_by_values
from crosstide.scratch import checkpoint
from crosstide.sinks.datasets import Dataset, Outcome, try_write_tables, publish


def get_recent_bars(
    quotes: DataFrame, as_of: date, days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Return the latest version of each daily bar in the lookback window, priced at its adjusted close."""
    return daily_bars(filter_lookback(quotes, "quote_date", as_of, days))


def daily_events(
    quotes: DataFrame,
    as_of: date,
    days: int = LOOKBACK_DAYS,
    spans: Sequence[int] = DEFAULT_SPANS,
) -> DataFrame:
    """Detect all crossovers in the daily feed within the lookback window."""
    return detect_crossovers(
        get_recent_bars(quotes, as_of, days), DAILY, build_categories(spans)
    )


def summary_table(events: DataFrame) -> DataFrame:
    """Return one row per crossover, sorted by symbol and descending date within each output file."""
    return events.sortWithinPartitions("symbol", desc("date"), "category_num")


def intervals_table(events: DataFrame) -> DataFrame:
    """Return one row per pair of consecutive crossovers with the same symbol and category."""
    return to_intervals(events, DAILY).select(
        "symbol",
        "category_num",
        col("date").alias("cross_date"),
        "category",
        "previous_date",
        "days_between",
    )


def interval_summary_table(events: DataFrame) -> DataFrame:
    """Compute six summary statistics of the intervals per symbol and category."""
    return summarize_intervals(to_intervals(_repartition_by_symbol(events), DAILY))


def interval_distribution_table(
    events: DataFrame, spans: Sequence[int] = DEFAULT_SPANS, bins: Bins = DEFAULT_BINS
) -> DataFrame:
    """Compute a histogram of intervals for each symbol."""
    return compute_interval_distribution(
        to_intervals(_repartition_by_symbol(events), DAILY),
        bins=bins,
        categories=build_categories(spans),
    )


SIGNAL_TABLES = {
    "crossover_summary": summary_table,
    "crossover_intervals": intervals_table,
    "crossover_interval_summary": interval_summary_table,
    "crossover_interval_distribution": interval_distribution_table,
}


def get_signal_schemas(spans: Sequence[int] = DEFAULT_SPANS) -> dict[str, str]:
    """Return the DDL schemas of the four signal tables, for file formats that don't store a schema."""
    count_fields = ", ".join(
        f"{count_name(category)} bigint" for category in build_categories(spans)
    )
    return {
        "crossover_summary": "symbol string, date date, category_num int, category string, price double",
        "crossover_intervals": """
            symbol string, category_num int, cross_date date, category string, previous_date date, days_between int""",
        "crossover_interval_summary": """
            symbol string, category string, avg_days_between double, median_days_between double, min_days_between int,
            max_days_between int, std_dev_days double, interval_count bigint""",
        "crossover_interval_distribution": f"symbol string, bin_index int, days_between_range string, {count_fields}",
    }


def publish_signals(
    quotes: DataFrame,
    target: Dataset,
    as_of: date,
    days: int = LOOKBACK_DAYS,
    symbols: FilterValues = None,
    spans: Sequence[int] = DEFAULT_SPANS,
    bins: Bins = DEFAULT_BINS,
    skip_empty: bool = True,
) -> list[Outcome]:
    """Detect crossovers for the selected symbols (all by default) and overwrite the four signal tables.

    EMAs are computed once for all four tables. Write failures are returned in the results rather than raised.
    """

    def write_tables() -> list[Outcome]:
        events = checkpoint(
            daily_events(filter_by_values(quotes, symbol=symbols), as_of, days, spans)
        )
        build_histogram = partial(interval_distribution_table, spans=spans, bins=bins)
        builders = {**SIGNAL_TABLES, "crossover_interval_distribution": build_histogram}
        return publish(
            {name: build(events) for name, build in builders.items()},
            target,
            skip_empty,
        )

    return try_write_tables(list(SIGNAL_TABLES), write_tables)


def _repartition_by_symbol(events: DataFrame) -> DataFrame:
    """Repartition by symbol so the interval window and all downstream aggregations share one shuffle."""
    return events.repartition("symbol")
