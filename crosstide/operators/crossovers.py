"""Derive crossover flags and events from EMAs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_list,
    desc,
    explode,
    expr,
    inline,
    struct,
    when,
)

from crosstide.functions.categories import category_label
from crosstide.functions.numbers import quoted
from crosstide.functions.spreads import is_crossover, previous_spread, spread
from crosstide.model import CATEGORIES, DAILY, Category, SeriesSpec, distinct_spans
from crosstide.operators.ema import track_emas


def flag_crossovers(
    bars: DataFrame, series: SeriesSpec, categories: Sequence[Category] = CATEGORIES
) -> DataFrame:
    """Return the complete bars with their EMAs, spreads and crossover flags.

    ``bars`` must have ``close`` and ``complete`` columns. Every close contributes to the EMAs. Incomplete bars are
    dropped afterwards, so a crossover compares two consecutive complete bars.
    """
    spans = distinct_spans(category.pair for category in categories)
    return with_crossover_flags(track_emas(bars, series, spans), categories).filter(
        "complete"
    )


def with_crossover_flags(
    ema_df: DataFrame, categories: Sequence[Category] = CATEGORIES
) -> DataFrame:
    """Add ``spread_<fast>_<slow>`` and ``previous_<fast>_<slow>`` per pair, and a flag named after each category.

    Flags are never null, and are false on any row that is not a complete bar.
    """
    pairs = sorted({category.pair for category in categories})
    is_complete = col("complete").eqNullSafe(True)
    return ema_df.withColumns(
        {
            **{f"spread_{pair.suffix}": spread(pair) for pair in pairs},
            **{f"previous_{pair.suffix}": previous_spread(pair) for pair in pairs},
            **{
                category.name: is_complete & is_crossover(category)
                for category in categories
            },
        }
    )


def has_event(categories: Sequence[Category] = CATEGORIES) -> Column:
    """Return a predicate that is true when any of the categories' crossover flags is set."""
    return expr(" OR ".join(quoted(category.name) for category in categories))


def lowest_code(categories: Sequence[Category] = CATEGORIES) -> Column:
    """Return the lowest category code among a bar's crossovers, or null if it has none."""
    return array_min(_flagged_category_codes(categories))


def to_events(
    flagged_df: DataFrame,
    series: SeriesSpec,
    categories: Sequence[Category] = CATEGORIES,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Explode flagged bars into one event per EMA pair that crossed on the bar.

    Each event has the row key, ``category_num``, ``category``, the bar's close as ``price``, and the ``keep`` columns.
    """
    return (
        flagged_df.filter(has_event(categories))
        .withColumn("category_num", explode(_flagged_category_codes(categories)))
        .filter("category_num IS NOT NULL")
        .select(
            *series.row_key,
            "category_num",
            category_label("category_num", categories).alias("category"),
            col("close").alias("price"),
            *keep,
        )
    )


def detect_crossovers(
    bars: DataFrame, series: SeriesSpec, categories: Sequence[Category] = CATEGORIES
) -> DataFrame:
    """Return all crossover events. See :func:`flag_crossovers` for the input and :func:`to_events` for the output."""
    projected_df = bars.select(*series.row_key, "close", "complete")
    return to_events(
        flag_crossovers(projected_df, series, categories), series, categories
    )


def events_with_last_bar(flagged_df: DataFrame) -> DataFrame:
    """Return the events of flagged daily bars, each with its symbol's latest bar date as ``last_bar_date``.

    A single aggregation produces both, so the EMAs are computed once and only bars with an event are shuffled.
    """
    bar_struct = struct("date", "close", *(category.name for category in CATEGORIES))
    symbols_df = flagged_df.groupBy("symbol").agg(
        F.max("date").alias("last_bar_date"),
        collect_list(when(has_event(), bar_struct)).alias("_bars"),
    )
    return to_events(
        symbols_df.select("symbol", "last_bar_date", inline("_bars")),
        DAILY,
        keep=["last_bar_date"],
    )


def filter_by_category(df: DataFrame, category: Category) -> DataFrame:
    """Filter events or intervals to a single category."""
    return df.filter(col("category_num") == category.code)


def sort_newest_first(events: DataFrame, series: SeriesSpec) -> DataFrame:
    """Sort events by series, then by descending time, breaking ties by category code."""
    return events.orderBy(*series.keys, desc(series.time), "category_num")


def _flagged_category_codes(categories: Sequence[Category]) -> Column:
    """Return an array with one element per category: its code if its flag is set, otherwise null."""
    return expr(
        f"array({', '.join(f'if({quoted(cat.name)}, {cat.code}, NULL)' for cat in categories)})"
    )
