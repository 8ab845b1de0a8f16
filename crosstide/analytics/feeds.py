"""Join and reconcile the daily feed with exchange candles, using each market's ticker as the join key."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    date_add,
    datediff,
    explode,
    lead,
    lit,
    min_by,
    sequence,
    signum,
    struct,
    trunc,
    when,
)

from crosstide.functions.categories import is_upward
from crosstide.functions.spreads import spread
from crosstide.functions.times import as_date
from crosstide.functions.windows import date_window
from crosstide.model import LONG_TERM, LOOKBACK_DAYS, OHLCV
from crosstide.operators.candles import (
    get_latest_candles,
    get_latest_quotes,
    enrich_candles,
)
from crosstide.operators.ema import ema_column_names
from crosstide.operators.joins import join_lookup, build_nearest_date_lookup
from crosstide.operators.markets import MARKET_KEY, deduplicate_markets
from crosstide.operators.ranges import filter_lookback
from crosstide.operators.selection import filter_by_values
from crosstide.scratch import checkpoint


def with_candle_context(
    events: DataFrame,
    raw_candles: DataFrame,
    markets: DataFrame,
    as_of: date,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Left-join each daily-feed event to the exchange candle and EMAs for the same date.

    Each symbol uses the market with the lowest id that has daily candles. EMAs are computed for those markets only.
    """
    daily_candles = filter_by_values(raw_candles, timeframe=["1d"])
    eligible_markets = markets.filter(col("ticker").isNotNull()).join(
        daily_candles.select(*MARKET_KEY).distinct(), list(MARKET_KEY)
    )
    first_market = F.min(struct("market_id", *MARKET_KEY))
    selected_markets = checkpoint(
        eligible_markets.groupBy("ticker")
        .agg(first_market.alias("market"))
        .select("ticker", "market.*")
    )

    value_cols = [*OHLCV, *ema_column_names()]
    recent_candles = get_latest_candles(
        filter_lookback(daily_candles, "ts_ms", as_of, lookback_days)
    )
    candles = join_lookup(
        recent_candles,
        selected_markets.select(*MARKET_KEY).distinct(),
        MARKET_KEY,
        "inner",
    )
    earliest_values = (min_by(name, "ts").alias(name) for name in value_cols)
    candle_context = (
        enrich_candles(candles).groupBy(*MARKET_KEY, "date").agg(*earliest_values)
    )
    return (
        events.withColumnRenamed("symbol", "ticker")
        .join(selected_markets, "ticker", "left")
        .join(candle_context, [*MARKET_KEY, "date"], "left")
        .select(
            col("ticker").alias("symbol"),
            "date",
            "category_num",
            "market_id",
            *value_cols,
        )
    )


def signal_agreement(
    exchange_events: DataFrame,
    feed_events: DataFrame,
    markets: DataFrame,
    max_days: int = 3,
) -> DataFrame:
    """Match each exchange event that has a ticker to the nearest same-category feed event within ``max_days``."""
    feed_lookup = build_nearest_date_lookup(
        feed_events.withColumnRenamed("symbol", "ticker"),
        ["ticker", "category_num"],
        max_days,
        "feed_date",
    )
    return (
        _with_ticker(exchange_events, markets)
        .filter(col("ticker").isNotNull())
        .join(feed_lookup, ["ticker", "category_num", "date"], "left")
        .withColumn("lag_days", datediff("date", "feed_date"))
        .select(*MARKET_KEY, "ts", "category_num", "ticker", "feed_date", "lag_days")
    )


def close_divergence(
    raw_candles: DataFrame, quotes: DataFrame, markets: DataFrame, currency: str = "USD"
) -> DataFrame:
    """Summarize the absolute difference between exchange and feed closes, relative to the feed, per market and month.

    Only markets quoted in the feed's ``currency`` are compared, on days when both unadjusted closes are positive.
    """
    feed_closes = get_latest_quotes(quotes).select(
        col("symbol").alias("ticker"),
        col("quote_date").alias("date"),
        col("close").alias("_feed"),
    )
    matched_closes = (
        _with_ticker(
            get_latest_candles(filter_by_values(raw_candles, timeframe=["1d"])), markets
        )
        .filter((col("quote_asset") == currency) & (col("close") > 0))
        .join(feed_closes.filter(col("_feed") > 0), ["ticker", "date"])
        .withColumn("_difference", F.abs(col("close") - col("_feed")) / col("_feed"))
    )
    return matched_closes.groupBy(
        *MARKET_KEY, trunc("date", "month").alias("month_start"), "ticker"
    ).agg(
        count("*").alias("compared"),
        avg("_difference").alias("mean_difference"),
        F.max("_difference").alias("max_difference"),
        min_by("date", struct(-col("_difference"), "date")).alias("worst_date"),
    )


def trend_alignment(
    exchange_events: DataFrame, flagged_bars: DataFrame, markets: DataFrame, as_of: date
) -> DataFrame:
    """Flag whether each exchange event before ``as_of`` matches its ticker's long-term trend as of the previous day.

    Each daily bar is forward-filled until the next one. This turns the as-of join into an equi-join and avoids
    the skew of processing all of a ticker's markets in one task.
    """
    next_bar_date = lead("date").over(date_window())
    trends = flagged_bars.select(
        col("symbol").alias("ticker"),
        col("date").alias("daily_date"),
        signum(spread(LONG_TERM)).cast("int").alias("daily_trend"),
        coalesce(next_bar_date, lit(as_of)).alias("_until"),
    )
    filled_trends = trends.withColumn(
        "date", explode(sequence(date_add("daily_date", 1), "_until"))
    )
    direction = when(is_upward(col("category_num")), 1).otherwise(-1)
    return (
        _with_ticker(exchange_events, markets)
        .join(filled_trends, ["ticker", "date"], "left")
        .withColumn("aligned", direction.eqNullSafe(col("daily_trend")))
        .select(
            *MARKET_KEY, "ts", "category_num", "daily_date", "daily_trend", "aligned"
        )
    )


def filter_to_traded_tickers(
    bars: DataFrame, raw_candles: DataFrame, markets: DataFrame
) -> DataFrame:
    """Keep the daily bars of tickers that have exchange candles, to avoid computing EMAs for tickers that can't match."""
    traded_markets = markets.join(
        raw_candles.select(*MARKET_KEY).distinct(), list(MARKET_KEY)
    )
    return join_lookup(
        bars,
        traded_markets.select(col("ticker").alias("symbol")).distinct(),
        ["symbol"],
        "inner",
    )


def _with_ticker(df: DataFrame, markets: DataFrame) -> DataFrame:
    return join_lookup(df, deduplicate_markets(markets), MARKET_KEY).withColumn(
        "date", as_date("ts")
    )
