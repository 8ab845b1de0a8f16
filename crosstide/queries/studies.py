"""Analytical queries on the daily signals: cycles, reliability, market-wide statistics and projections."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from crosstide.analytics import (
    backtest,
    cycles,
    market,
    outlook,
    reliability,
    span_pairs,
)
from crosstide.model import DAILY, DEFAULT_FETCH_DAYS
from crosstide.operators.ema import with_emas
from crosstide.plans.daily_signals import daily_events
from crosstide.queries.common import (
    AS_OF,
    load_feed_bars,
    load_feed_events,
    load_feed_flags,
    load_feed_intervals,
    create_scratch_dataset,
)
from crosstide.sources.tables import read_table

BENCHMARK_SYMBOL = "VRYXO-USD"


def intervals_with_category_stats(
    spark: SparkSession, sf_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return each crossover interval with the statistics for its symbol and category."""
    return cycles.with_interval_stats(load_feed_intervals(spark, sf_dir, as_of))


def overdue_signals(spark: SparkSession, sf_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Flag overdue signals by comparing the latest signal's age with past intervals, per symbol and category."""
    return cycles.compute_signal_ages(load_feed_events(spark, sf_dir, as_of), as_of)


def trend_phases(spark: SparkSession, sf_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Return each symbol's uptrend and downtrend phases between crossovers, with their duration and price range."""
    return cycles.build_trend_phases(load_feed_flags(spark, sf_dir, as_of), as_of)


def pooled_interval_stats(
    spark: SparkSession, sf_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute interval statistics per asset class and market-wide, as a baseline for symbols with short histories."""
    return cycles.pooled_stats(
        load_feed_intervals(spark, sf_dir, as_of),
        read_table(spark, sf_dir, "instruments"),
    )


def approx_interval_quantiles(
    spark: SparkSession, sf_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute approximate market-wide quantiles of the days between crossovers, per category."""
    return cycles.interval_quantiles(load_feed_intervals(spark, sf_dir, as_of))


def interval_survival(
    spark: SparkSession, sf_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Estimate the probability that a signal has not recurred after N days, treating open intervals as censored."""
    return cycles.survival_curve(load_feed_flags(spark, sf_dir, as_of))


def confirmed_signals(
    spark: SparkSession, sf_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Flag whether each short-term crossover is confirmed by the prevailing golden or death cross."""
    return reliability.confirm_crossovers(load_feed_flags(spark, sf_dir, as_of))


def returns_after_cross(
    spark: SparkSession, sf_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Summarize forward returns 7, 30 and 90 bars after a crossover, per category across all symbols."""
    return reliability.forward_returns(load_feed_flags(spark, sf_dir, as_of))


def crossover_backtest(
    spark: SparkSession, sf_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Backtest holding each symbol from an upward cross to the next downward cross, and compare with buy-and-hold."""
    curves = create_scratch_dataset(spark).write(
        "equity_curves", backtest.equity_curves(load_feed_flags(spark, sf_dir, as_of))
    )
    return backtest.backtest_summary(curves)


def whipsaw_rates(spark: SparkSession, sf_dir: str, as_of: date = AS_OF) -> DataFrame:
    """How often each symbol's signals are reversed within ten days."""
    return reliability.whipsaws(load_feed_flags(spark, sf_dir, as_of))


def warmup_signals(spark: SparkSession, sf_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Count crossovers in each symbol's first 199 prices, while the 200-day EMA is still biased by its seed value."""
    return reliability.count_warmup_events(load_feed_bars(spark, sf_dir, as_of))


def lookback_sensitivity(
    spark: SparkSession, sf_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compare the crossovers detected in the last three years under a ten-year and a three-year lookback."""
    return reliability.compare_lookbacks(
        load_feed_bars(spark, sf_dir, as_of), as_of, DEFAULT_FETCH_DAYS
    )


def span_pair_sweep(spark: SparkSession, sf_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Count crossovers per symbol for each of fifteen EMA span pairs."""
    return span_pairs.sweep_span_pairs(load_feed_bars(spark, sf_dir, as_of))


def best_span_pair(
    spark: SparkSession, sf_dir: str, as_of: date = AS_OF, test_days: int = 365
) -> DataFrame:
    """Select each symbol's best span pair at predicting the next move, holding out the last ``test_days`` to test it."""
    return span_pairs.select_best_pairs(
        load_feed_bars(spark, sf_dir, as_of), as_of - timedelta(days=test_days)
    )


def market_breadth(spark: SparkSession, sf_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Count symbols in an uptrend and symbols with a crossover, per day and asset class."""
    return market.breadth(
        load_feed_flags(spark, sf_dir, as_of), read_table(spark, sf_dir, "instruments")
    )


def benchmark_lead_lag(
    spark: SparkSession,
    sf_dir: str,
    as_of: date = AS_OF,
    benchmark: str = BENCHMARK_SYMBOL,
) -> DataFrame:
    """Measure whether each symbol's crossovers tend to lead or lag the benchmark's."""
    quotes = read_table(spark, sf_dir, "daily_quotes")
    is_benchmark = col("symbol") == benchmark
    other_events, benchmark_events = (
        daily_events(quotes.filter(predicate), as_of)
        for predicate in (~is_benchmark, is_benchmark)
    )
    return market.lead_lag(other_events, benchmark_events)


def approx_signalling_symbols(
    spark: SparkSession, sf_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Estimate the distinct count of symbols with a signal in each category, per month, per year and overall."""
    return market.approx_symbols_with_signals(load_feed_events(spark, sf_dir, as_of))


def signal_twin_groups(
    spark: SparkSession, sf_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Group symbols that emit the same signals on the same days, so their alerts can be deduplicated."""
    return market.group_symbols_by_shared_events(load_feed_events(spark, sf_dir, as_of))


def near_cross_screener(
    spark: SparkSession, sf_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the ten symbols per EMA pair that need the smallest next-bar price move to trigger a crossover."""
    return outlook.rank_nearest_crossovers(
        _load_feed_emas(spark, sf_dir, as_of), as_of - timedelta(days=1)
    )


def projected_bars_to_cross(
    spark: SparkSession, sf_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Project the number of bars until the next crossover per symbol and EMA pair, assuming a constant price."""
    return outlook.bars_to_cross(_load_feed_emas(spark, sf_dir, as_of))


def _load_feed_emas(spark: SparkSession, folder: str, as_of: date) -> DataFrame:
    return with_emas(load_feed_bars(spark, folder, as_of).drop("complete"), DAILY)
