"""Queries for the dashboard's chart, cards and tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from crosstide.analytics import dashboard
from crosstide.model import DAILY, GOLDEN, Category
from crosstide.operators.crossovers import sort_newest_first
from crosstide.operators.intervals import with_previous_event
from crosstide.operators.selection import filter_by_values
from crosstide.plans.exchange_emas import compute_loaded_emas
from crosstide.plans.refresh import read_published, refresh
from crosstide.plans.visuals import (
    ViewerFilters,
    refresh_visuals,
    compute_totals_by_symbol,
    build_visuals,
)
from crosstide.queries.common import (
    AS_OF,
    load_feed_events,
    load_feed_flags,
    create_scratch_dataset,
)
from crosstide.sources.tables import read_table


def dashboard_refresh(
    spark: SparkSession,
    sf_dir: str,
    as_of: date = AS_OF,
    chart_from: date | None = date(2023, 1, 1),
    chart_until: date | None = date(2025, 6, 30),
    years: Sequence[int] | None = (2023, 2025),
) -> DataFrame:
    """Publish the five tables, refresh the visuals, and return row count, date range and sum per visual and symbol."""
    source = create_scratch_dataset(spark)
    target = create_scratch_dataset(spark)
    filters = ViewerFilters(chart_from, chart_until, years)
    refresh(
        read_table(spark, sf_dir, "daily_quotes"),
        read_table(spark, sf_dir, "candle_pages"),
        source,
        as_of,
    )
    refresh_visuals(spark, source, target, as_of, filters)
    visual_dfs = build_visuals(read_published(spark, source), as_of, filters)
    return compute_totals_by_symbol(
        {name: target.read(spark, name, df.schema) for name, df in visual_dfs.items()}
    )


def price_and_emas_chart(
    spark: SparkSession,
    sf_dir: str,
    as_of: date = AS_OF,
    chart_from: date | None = date(2024, 7, 1),
    chart_until: date | None = None,
) -> DataFrame:
    """Return each exchange's daily close and three EMAs. Bars before ``chart_from`` still contribute to the EMAs."""
    daily_candles_df = filter_by_values(
        read_table(spark, sf_dir, "exchange_candles"), timeframe=["1d"]
    )
    return dashboard.price_chart(
        compute_loaded_emas(daily_candles_df, as_of), chart_from, chart_until
    )


def signal_cards(spark: SparkSession, sf_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Return each symbol's two signal cards: the latest crossover category and the days since that crossover."""
    return dashboard.latest_signal_cards(load_feed_events(spark, sf_dir, as_of), as_of)


def signal_cards_history(
    spark: SparkSession, sf_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the point-in-time values of the two signal cards at each past daily close."""
    return dashboard.signal_card_history(load_feed_flags(spark, sf_dir, as_of))


def crosses_by_year(
    spark: SparkSession,
    sf_dir: str,
    as_of: date = AS_OF,
    years: Sequence[int] | None = None,
) -> DataFrame:
    """Return crossover counts and dates per symbol, year and category."""
    return dashboard.yearly_crossovers(load_feed_events(spark, sf_dir, as_of), years)


def crosses_in_years(
    spark: SparkSession,
    sf_dir: str,
    as_of: date = AS_OF,
    years: Sequence[int] | None = None,
) -> DataFrame:
    """Return the yearly table's drill-down, newest first: each crossover with its price and preceding interval.

    ``years`` selects the years to include, all by default. An interval may start in an excluded year.
    """
    events_df = dashboard.filter_by_years(
        with_previous_event(load_feed_events(spark, sf_dir, as_of), DAILY), years
    )
    details_df = events_df.select(
        "symbol", "year", "date", "category_num", "category", "price", "days_between"
    )
    return sort_newest_first(details_df, DAILY)


def year_to_date_comparison(
    spark: SparkSession, sf_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compare year-to-date crossover counts per category with the same months of prior years."""
    return dashboard.year_to_date_counts(load_feed_flags(spark, sf_dir, as_of), as_of)


def category_interval_table(
    spark: SparkSession, sf_dir: str, as_of: date = AS_OF, category: Category = GOLDEN
) -> DataFrame:
    """Return the interval table for one of the four crossover categories, with dates formatted as strings."""
    return dashboard.interval_table(load_feed_events(spark, sf_dir, as_of), category)


def event_report_lines(
    spark: SparkSession, sf_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Format each symbol's crossovers as human-readable report lines, newest first."""
    return dashboard.format_report_lines(load_feed_events(spark, sf_dir, as_of))


def category_inventory(
    spark: SparkSession, sf_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Count crossovers per symbol and category, and flag the categories that recur."""
    return dashboard.category_counts(load_feed_events(spark, sf_dir, as_of))
