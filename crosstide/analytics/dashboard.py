"""Queries for the dashboard's chart, cards, tables and report."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    dayofmonth,
    desc,
    inline,
    last,
    lit,
    max_by,
    month,
    row_number,
    sort_array,
    struct,
    try_divide,
    when,
)

from crosstide.functions.text import format_event_line, sanitize_name, whole_dollars
from crosstide.functions.times import format_date
from crosstide.functions.windows import date_window, cumulative_window
from crosstide.model import CATEGORIES, DAILY, Category
from crosstide.operators.crossovers import filter_by_category, has_event, lowest_code
from crosstide.operators.ema import ema_column_names
from crosstide.operators.intervals import to_intervals
from crosstide.operators.ranges import filter_date_range

# Maps column names in the published tables to their dashboard display names.
DISPLAY_NAMES = {
    "date": "Date",
    "category": "Category",
    "price": "Price",
    "category_num": "Category_Num",
    "previous_date": "Previous Date",
    "cross_date": "Current Date",
    "days_between": "Days Between",
    "avg_days_between": "Avg Days Between",
    "median_days_between": "Median Days Between",
    "min_days_between": "Min Days Between",
    "max_days_between": "Max Days Between",
    "std_dev_days": "Std Dev Days",
    "interval_count": "Interval Count",
    "days_between_range": "Days Between Range",
    **{name: name.upper() for name in ema_column_names()},
    **{
        sanitize_name(category.label).lower(): sanitize_name(category.label)
        for category in CATEGORIES
    },
}


def with_display_names(df: DataFrame) -> DataFrame:
    """Rename the columns listed in :data:`DISPLAY_NAMES`."""
    return df.withColumnsRenamed(DISPLAY_NAMES)


def price_chart(
    enriched_candles: DataFrame, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Select the close and EMAs of enriched exchange candles. The date range filters rows without affecting the EMAs."""
    candles_in_range = filter_date_range(enriched_candles, "ts", start, end)
    return candles_in_range.select(
        "exchange_id", "symbol", "ts", "date", "close", *ema_column_names()
    )


def latest_signal_cards(events: DataFrame, as_of: date) -> DataFrame:
    """Return each symbol's latest crossover up to ``as_of`` and its age in days. Ties go to the lower category code."""
    card = struct(
        "category_num", "category", col("date").alias("last_cross_date"), "price"
    )
    return (
        events.filter(col("date") <= lit(as_of))
        .groupBy("symbol")
        .agg(max_by(card, struct("date", -col("category_num"))).alias("card"))
        .select("symbol", "card.*")
        .withColumn("days_since_last_cross", datediff(lit(as_of), "last_cross_date"))
    )


def signal_card_history(flagged_bars: DataFrame) -> DataFrame:
    """Return the :func:`latest_signal_cards` signal as of each bar's close, with nulls before a symbol's first event."""
    event_codes = flagged_bars.select("symbol", "date", lowest_code().alias("_code"))
    return event_codes.select(
        "symbol",
        "date",
        F.max(when(col("_code").isNotNull(), col("date")))
        .over(cumulative_window())
        .alias("last_cross_date"),
        last("_code", ignorenulls=True).over(cumulative_window()).alias("category_num"),
    ).withColumn("days_since_last_cross", datediff("date", "last_cross_date"))


def filter_by_years(events: DataFrame, years: Sequence[int] | None = None) -> DataFrame:
    """Add a ``year`` column and, if ``years`` is given, keep only the events in those years."""
    events_with_year = events.withColumn("year", F.year("date"))
    return (
        events_with_year
        if years is None
        else events_with_year.filter(col("year").isin(list(years)))
    )


def yearly_crossovers(
    events: DataFrame, years: Sequence[int] | None = None
) -> DataFrame:
    """Count crossovers and list their dates per symbol, year and category."""
    dates = array_join(sort_array(collect_list(format_date("date"))), ",")
    by_year = filter_by_years(events, years).groupBy(
        "symbol", "year", "category_num", "category"
    )
    return by_year.agg(count("*").alias("crosses"), dates.alias("cross_dates"))


def year_to_date_counts(flagged_bars: DataFrame, as_of: date) -> DataFrame:
    """Compare year-to-date crossover counts with the same period of earlier years, per category and symbol with events.

    ``earlier_years`` counts the years in which the symbol has a bar in that period; ``earlier_avg`` averages over them.
    """
    year = col("year")
    in_ytd_period = (
        month("date") * 100 + dayofmonth("date") < as_of.month * 100 + as_of.day
    )
    yearly_counts = flagged_bars.groupBy(
        "symbol", when(in_ytd_period, F.year("date")).alias("year")
    ).agg(
        bool_or(has_event()).alias("signalled"),
        *(count_if(c.name).alias(c.name) for c in CATEGORIES),
    )
    counts = array(
        *(
            struct(lit(c.code).alias("category_num"), col(c.name).alias("n"))
            for c in CATEGORIES
        )
    )
    year_filters = {
        "this_year": year == as_of.year,
        "last_year": year == as_of.year - 1,
        "earlier": year < as_of.year,
    }
    totals = (
        yearly_counts.select("symbol", year, "signalled", inline(counts))
        .groupBy("symbol", "category_num")
        .agg(
            *(
                F.sum(when(condition, col("n")).otherwise(0)).alias(name)
                for name, condition in year_filters.items()
            ),
            count_if(year_filters["earlier"]).cast("int").alias("earlier_years"),
            bool_or("signalled").alias("signalled"),
        )
    )
    return totals.filter("signalled").select(
        "symbol",
        "category_num",
        "this_year",
        "last_year",
        (col("this_year") - col("last_year")).alias("change"),
        "earlier_years",
        try_divide("earlier", "earlier_years").alias("earlier_avg"),
    )


def interval_table(events: DataFrame, category: Category) -> DataFrame:
    """Format one category's intervals for display, numbered oldest first per symbol, with dates as strings."""
    return to_intervals(filter_by_category(events, category), DAILY).select(
        "symbol",
        row_number().over(date_window("category_num")).alias("position"),
        "category",
        format_date("previous_date").alias("previous_date"),
        format_date("date").alias("cross_date"),
        "days_between",
    )


def format_report_lines(events: DataFrame) -> DataFrame:
    """Format each crossover as a report line, numbered newest first per symbol."""
    recency_window = Window.partitionBy("symbol").orderBy(desc("date"), "category_num")
    return events.select(
        "symbol",
        row_number().over(recency_window).alias("position"),
        "category",
        format_event_line(col("date"), col("category"), col("price")).alias("line"),
        whole_dollars(col("price")).alias("whole_dollars"),
    )


def category_counts(events: DataFrame) -> DataFrame:
    """Count events per symbol and category. Only ``recurring`` categories (two or more events) have intervals."""
    return events.groupBy("symbol", "category_num", "category").agg(
        count("*").alias("event_count"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        (count("*") > 1).alias("recurring"),
    )
