"""Candle, EMA and signal queries on individual trades."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crosstide.analytics.trading import (
    activity_near_signals,
    arrival_delays,
    latest_emas,
)
from crosstide.model import TRADES
from crosstide.operators.ema import with_emas
from crosstide.operators.resampling import (
    deduplicate_trades,
    to_multi_timeframe_candles,
)
from crosstide.plans.trade_signals import publish_trade_signals
from crosstide.queries.common import create_scratch_dataset
from crosstide.sources.tables import read_table


def ticks_to_candles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate each symbol's trades across all exchanges into hourly and daily candles."""
    return to_multi_timeframe_candles(_read_trades(spark, sf_dir), ["1h", "1d"])


def tick_emas(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the three EMAs after each trade. Symbols with too many trades for one task are split across tasks."""
    return with_emas(_read_trades(spark, sf_dir).drop("size"), TRADES, price="price")


def ticks_to_signals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish hourly trade candles and their crossovers, and return the crossovers."""
    return publish_trade_signals(
        read_table(spark, sf_dir, "ticks"), create_scratch_dataset(spark)
    )


def trading_around_signals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the trade count and volume in the six hours before and after each hourly crossover."""
    return activity_near_signals(_read_trades(spark, sf_dir))


def approx_latest_emas(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each symbol's latest tick-level EMAs. All trades are included, so there is no approximation error."""
    return latest_emas(_read_trades(spark, sf_dir))


def approx_tick_delays(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate trade arrival delays per exchange and day, to help choose the allowed lateness for streaming candles."""
    return arrival_delays(read_table(spark, sf_dir, "ticks"))


def _read_trades(spark: SparkSession, folder: str) -> DataFrame:
    return deduplicate_trades(read_table(spark, folder, "ticks"))
