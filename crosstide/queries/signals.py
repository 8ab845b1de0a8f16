"""EMA, crossover and interval queries on the daily feed, and the jobs that publish and update their tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from crosstide.functions.bins import Bins
from crosstide.model import CATEGORIES, DAILY, DEFAULT_SPANS, LOOKBACK_DAYS
from crosstide.operators.crossovers import detect_crossovers
from crosstide.operators.ema import with_emas
from crosstide.operators.ranges import filter_date_range
from crosstide.operators.resampling import weekly_bars
from crosstide.operators.selection import filter_by_values, union_all
from crosstide.plans.daily_signals import SIGNAL_TABLES, daily_events, publish_signals
from crosstide.plans.incremental import IncrementalSignalStore
from crosstide.plans.refresh import read_published, refresh, compute_totals_by_label
from crosstide.plans.restatements import get_event_store, restate_events
from crosstide.queries.common import (
    AS_OF,
    load_feed_bars,
    load_feed_events,
    load_feed_flags,
    create_scratch_dataset,
    create_report_df,
)
from crosstide.scratch import new_scratch_path
from crosstide.session import run_concurrently
from crosstide.sinks.datasets import Dataset
from crosstide.sources.tables import read_table

MONTHLY_RUNS = tuple(date(AS_OF.year, month, 1) for month in range(1, AS_OF.month + 1))


def publish_crossover_tables(
    spark: SparkSession, sf_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Run the signal job and report the write status and row count of each of its four tables."""
    outcomes = publish_signals(
        read_table(spark, sf_dir, "daily_quotes"), create_scratch_dataset(spark), as_of
    )
    report_rows = [
        (outcome.table, outcome.status, outcome.row_count) for outcome in outcomes
    ]
    return create_report_df(
        spark, report_rows, "table_name string, status string, row_count bigint"
    )


def daily_refresh(spark: SparkSession, sf_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Refresh one dataset for the day before ``as_of``, then for ``as_of``, and report row counts per run and table."""
    quotes = read_table(spark, sf_dir, "daily_quotes")
    pages = read_table(spark, sf_dir, "candle_pages")
    target = create_scratch_dataset(spark)
    report_rows = [
        (run_date, outcome.table, outcome.row_count)
        for run_date in (as_of - timedelta(days=1), as_of)
        for outcome in refresh(quotes, pages, target, run_date)
    ]
    return create_report_df(
        spark, report_rows, "as_of date, table_name string, row_count bigint"
    )


def configured_refresh(
    spark: SparkSession, sf_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Publish the five tables under two configurations and report row counts and totals by label.

    ``tuned`` uses shorter EMA spans and coarser bins, and is written as JSON. ``coins`` is limited to coin quotes and
    daily candles from two exchanges, and is written as CSV.
    """
    quotes = read_table(spark, sf_dir, "daily_quotes")
    pages = read_table(spark, sf_dir, "candle_pages")
    coins = filter_by_values(
        read_table(spark, sf_dir, "instruments"), asset_class=["coin"]
    )

    def refresh_and_summarize(
        name: str,
        target: Dataset,
        spans: Sequence[int] = DEFAULT_SPANS,
        **options: object,
    ) -> DataFrame:
        refresh(quotes, pages, target, as_of, spans=spans, **options)
        return compute_totals_by_label(
            read_published(spark, target, spans), spans
        ).select(lit(name).alias("dataset"), "*")

    json_dataset = replace(create_scratch_dataset(spark), format="json")
    csv_dataset = replace(
        create_scratch_dataset(spark), format="csv", options={"sep": ";"}
    )
    jobs = [
        lambda: refresh_and_summarize(
            "tuned", json_dataset, spans=(10, 30, 100), bins=Bins((0, 30, 90, 365))
        ),
        lambda: refresh_and_summarize(
            "coins",
            csv_dataset,
            symbols=coins,
            exchanges=["korvelix", "thulmara"],
            timeframes=["1d"],
        ),
    ]
    return union_all(run_concurrently(spark, jobs))


def daily_emas(spark: SparkSession, sf_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Compute the 20, 50 and 200-day EMAs of each symbol's adjusted close, including on bars with a missing price."""
    return with_emas(load_feed_bars(spark, sf_dir, as_of).drop("complete"), DAILY)


def crossover_flags(spark: SparkSession, sf_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Return both EMA spreads, their previous values and the four crossover flags for each complete daily bar."""
    spread_columns = [
        "spread_20_50",
        "spread_50_200",
        "previous_20_50",
        "previous_50_200",
    ]
    return load_feed_flags(spark, sf_dir, as_of).select(
        *DAILY.row_key, *spread_columns, *(category.name for category in CATEGORIES)
    )


def crossover_summary(
    spark: SparkSession, sf_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Publish and return every bullish, bearish, golden and death cross, with its date and price."""
    return _publish_signal_table(spark, sf_dir, as_of, "crossover_summary")


def crossover_intervals(
    spark: SparkSession, sf_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Publish and return the days between consecutive crossovers per symbol and category."""
    return _publish_signal_table(spark, sf_dir, as_of, "crossover_intervals")


def crossover_interval_summary(
    spark: SparkSession, sf_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Publish and return six summary statistics of the crossover intervals per symbol and category."""
    return _publish_signal_table(spark, sf_dir, as_of, "crossover_interval_summary")


def crossover_interval_distribution(
    spark: SparkSession, sf_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Publish and return a 21-bin histogram of crossover intervals per symbol, with one column per category."""
    return _publish_signal_table(
        spark, sf_dir, as_of, "crossover_interval_distribution"
    )


def weekly_crossovers(
    spark: SparkSession, sf_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Detect crossovers on weekly closes for a longer-term view of the trend."""
    events = detect_crossovers(weekly_bars(load_feed_bars(spark, sf_dir, as_of)), DAILY)
    return events.select(
        "symbol", col("date").alias("week_start"), "category_num", "price"
    )


def incremental_signal_update(
    spark: SparkSession, sf_dir: str, run_ends: Sequence[date] = MONTHLY_RUNS
) -> DataFrame:
    """Compute crossovers and their intervals incrementally. Each run reads only its new bars and the saved state."""
    quotes = read_table(spark, sf_dir, "daily_quotes")
    store = IncrementalSignalStore(
        spark,
        new_scratch_path(spark, "signal-log"),
        start=run_ends[-1] - timedelta(days=LOOKBACK_DAYS),
    )
    for end in run_ends:
        store.update(quotes, end)
    return store.events().select(
        "symbol",
        "date",
        "category_num",
        "price",
        "run_no",
        "previous_date",
        "days_between",
    )


def signal_restatements(
    spark: SparkSession,
    sf_dir: str,
    as_of: date = AS_OF,
    published_on: date = date(2025, 6, 1),
) -> DataFrame:
    """Store crossovers from quotes fetched before ``published_on``, restate from all quotes, and return the changes."""
    quotes = read_table(spark, sf_dir, "daily_quotes")
    store = get_event_store(spark, f"{new_scratch_path(spark, 'restatements')}/events")
    store.replace(
        daily_events(filter_date_range(quotes, "fetched_at", end=published_on), as_of)
    )
    return restate_events(store, daily_events(quotes, as_of))


def _publish_signal_table(
    spark: SparkSession, folder: str, as_of: date, table: str
) -> DataFrame:
    return create_scratch_dataset(spark).write(
        table, SIGNAL_TABLES[table](load_feed_events(spark, folder, as_of))
    )
