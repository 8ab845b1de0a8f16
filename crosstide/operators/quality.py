"""Data quality checks for loaded exchange candles: validation, gap detection and profiling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    greatest,
    least,
    pmod,
    unix_millis,
    when,
)

from crosstide.functions.numbers import all_finite, finite_or_null, floor_div, floor_to
from crosstide.functions.times import EXCHANGE_TIMEFRAMES, from_epoch_ms, timeframe_ms
from crosstide.model import EXCHANGE, OHLCV, PRICE_COLUMNS
from crosstide.operators.ordering import with_previous_time

_BARS_PER_BLOCK = 1024


def with_failure_reason(candles: DataFrame) -> DataFrame:
    """Add a ``reason`` column with the first check that a candle fails, or null if it passes them all."""
    outside_range = (greatest("open", "close") > col("high")) | (
        least("open", "close") < col("low")
    )
    reason = (
        when(~all_finite(OHLCV), "missing_value")
        .when(least(*PRICE_COLUMNS) <= 0, "bad_price")
        .when(outside_range, "bad_range")
        .when(col("volume") < 0, "bad_volume")
        .when(pmod("ts_ms", timeframe_ms("timeframe")) != 0, "off_grid")
    )
    return candles.withColumn("reason", reason)


def find_gaps(bars: DataFrame) -> DataFrame:
    """Find runs of consecutive minutes, hours or days with no close price within each exchange series.

    ``gap_start`` is the first missing period and ``gap_end`` is the next period with a close. A bar that is not
    aligned to its timeframe counts toward the period in which it starts.
    """
    step_ms = timeframe_ms("timeframe")
    priced_df = bars.filter(
        col("timeframe").isin(*EXCHANGE_TIMEFRAMES) & col("close").isNotNull()
    )
    lagged_df = with_previous_time(
        priced_df.select(*EXCHANGE.row_key),
        EXCHANGE,
        "previous_ts",
        step_ms * _BARS_PER_BLOCK,
    )
    start_ms = floor_to(unix_millis("previous_ts"), step_ms) + step_ms
    end_ms = floor_to(unix_millis("ts"), step_ms)
    gaps_df = lagged_df.select(
        *EXCHANGE.keys,
        from_epoch_ms(start_ms).alias("gap_start"),
        from_epoch_ms(end_ms).alias("gap_end"),
        floor_div(end_ms - start_ms, step_ms).alias("missing_bars"),
    )
    return gaps_df.filter(col("missing_bars") > 0)


def profile(candles: DataFrame) -> DataFrame:
    """Profile each exchange series: raw row count, distinct bar count, time range and finite value count per column."""
    return candles.groupBy(*EXCHANGE.keys).agg(
        count("*").alias("row_count"),
        count_distinct("ts_ms").alias("bar_count"),
        from_epoch_ms(F.min("ts_ms")).alias("first_ts"),
        from_epoch_ms(F.max("ts_ms")).alias("last_ts"),
        *(count(finite_or_null(name)).alias(f"{name}_count") for name in OHLCV),
    )
