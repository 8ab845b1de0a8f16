"""Queries for EMAs and crossovers on exchange candles, and for comparing them with the daily feed."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from crosstide.analytics import feeds
from crosstide.functions.times import as_date
from crosstide.model import DAILY, EXCHANGE, LOOKBACK_DAYS, OHLCV
from crosstide.operators.crossovers import detect_crossovers, flag_crossovers
from crosstide.operators.ema import ema_column_names
from crosstide.operators.intervals import summarize_intervals, to_intervals
from crosstide.operators.selection import create_empty_df, filter_by_values
from crosstide.plans.exchange_emas import (
    CANDLE_TABLE,
    get_candle_schema,
    exchange_events,
    preview_emas,
    publish_candles,
    compute_requested_emas,
)
from crosstide.queries.common import (
    AS_OF,
    load_feed_bars,
    load_feed_events,
    create_scratch_dataset,
)
from crosstide.sinks.datasets import raise_on_failure
from crosstide.sources.tables import read_table


def raw_ohlcv_emas(spark: SparkSession, sf_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Run the exchange job on the raw API pages and return the published table of candles with EMAs."""
    target = create_scratch_dataset(spark)
    candles_result, bad_pages_result = publish_candles(
        read_table(spark, sf_dir, "candle_pages"), target, as_of, LOOKBACK_DAYS
    )
    raise_on_failure([candles_result, bad_pages_result])
    if candles_result.status == "skipped":
        return create_empty_df(spark, get_candle_schema())
    return target.read(spark, CANDLE_TABLE, get_candle_schema())


def requested_ohlcv_emas(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the loaded candles for each fetch request, with EMAs seeded from that request's first bar."""
    return compute_requested_emas(
        read_table(spark, sf_dir, "fetch_requests"),
        _read_exchange_candles(spark, sf_dir),
    )


def exchange_crossovers(
    spark: SparkSession, sf_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Detect crossovers in each exchange series at its native timeframe, from daily down to minute bars."""
    events_df = exchange_events(_read_exchange_candles(spark, sf_dir), as_of)
    return events_df.select(
        *EXCHANGE.row_key,
        "category_num",
        as_date("ts").alias("date"),
        "category",
        "price",
    )


def intraday_intervals(
    spark: SparkSession, sf_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute the days and minutes between same-category crossovers in the hourly and minute series."""
    intervals_df = to_intervals(
        exchange_events(_read_exchange_candles(spark, sf_dir, "1h", "1m"), as_of),
        EXCHANGE,
    )
    return intervals_df.select(
        *EXCHANGE.keys,
        "category_num",
        "ts",
        "previous_ts",
        "days_between",
        "minutes_between",
    )


def exchange_interval_summary(
    spark: SparkSession, sf_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute summary statistics of the minutes between same-category crossovers for each exchange series."""
    intervals_df = to_intervals(
        exchange_events(_read_exchange_candles(spark, sf_dir), as_of), EXCHANGE
    )
    return summarize_intervals(intervals_df, EXCHANGE.keys, unit="minutes")


def series_head(
    spark: SparkSession, sf_dir: str, as_of: date = AS_OF, count: int = 5
) -> DataFrame:
    """Return the first ``count`` complete candles of each exchange series, with their EMAs."""
    preview_df = preview_emas(_read_exchange_candles(spark, sf_dir), as_of, count)
    return preview_df.select(
        *EXCHANGE.keys, "position", "ts", *OHLCV, *ema_column_names()
    )


def events_with_candle_context(
    spark: SparkSession, sf_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Enrich each daily feed crossover with the exchange candle and EMAs for the same date."""
    markets_df = read_table(spark, sf_dir, "markets")
    return feeds.with_candle_context(
        load_feed_events(spark, sf_dir, as_of),
        _read_exchange_candles(spark, sf_dir),
        markets_df,
        as_of,
    )


def feed_signal_agreement(
    spark: SparkSession, sf_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Match each crossover on an exchange's daily candles to a daily feed crossover within three days, if any."""
    candles_df = _read_exchange_candles(spark, sf_dir, "1d")
    markets_df = read_table(spark, sf_dir, "markets")
    feed_bars_df = feeds.filter_to_traded_tickers(
        load_feed_bars(spark, sf_dir, as_of), candles_df, markets_df
    )
    return feeds.signal_agreement(
        exchange_events(candles_df, as_of),
        detect_crossovers(feed_bars_df, DAILY),
        markets_df,
    )


def feed_close_divergence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the monthly divergence between each USD pair's daily closes and those of the daily feed."""
    quotes_df = read_table(spark, sf_dir, "daily_quotes")
    markets_df = read_table(spark, sf_dir, "markets")
    return feeds.close_divergence(
        _read_exchange_candles(spark, sf_dir), quotes_df, markets_df
    )


def multi_timeframe_alignment(
    spark: SparkSession, sf_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Flag whether each hourly crossover aligns with the long-term daily trend as of the previous day."""
    candles_df = _read_exchange_candles(spark, sf_dir, "1h")
    markets_df = read_table(spark, sf_dir, "markets")
    feed_bars_df = feeds.filter_to_traded_tickers(
        load_feed_bars(spark, sf_dir, as_of), candles_df, markets_df
    )
    return feeds.trend_alignment(
        exchange_events(candles_df, as_of),
        flag_crossovers(feed_bars_df, DAILY),
        markets_df,
        as_of,
    )


def _read_exchange_candles(
    spark: SparkSession, folder: str, *timeframes: str
) -> DataFrame:
    return filter_by_values(
        read_table(spark, folder, "exchange_candles"), timeframe=timeframes or None
    )
