"""Normalize and deduplicate raw feed rows into one candle per bar."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    lit,
    make_date,
    max_by,
    trunc,
    try_divide,
    when,
    year,
)

from crosstide.functions.numbers import all_finite, finite_or_null
from crosstide.functions.times import as_date, as_timestamp, from_epoch_ms
from crosstide.model import DAILY, DEFAULT_SPANS, EXCHANGE, OHLCV, QUOTE_NUMERIC_COLUMNS
from crosstide.operators.ema import ema_column_names, with_emas
from crosstide.operators.joins import join_lookup
from crosstide.operators.markets import MARKET_KEY, deduplicate_markets
from crosstide.operators.versions import get_latest_versions

QUOTE_KEY = ("symbol", "quote_date")
LOADED_CANDLE_KEY = (*EXCHANGE.keys, "ts_ms")


def normalize_candles(
    df: DataFrame, numeric_columns: Sequence[str] = OHLCV
) -> DataFrame:
    """Lowercase the numeric column names and cast the columns to double, replacing non-finite values with null."""
    renames = {
        name: name.lower()
        for name in df.columns
        if name.lower() in numeric_columns and name not in numeric_columns
    }
    return df.withColumnsRenamed(renames).withColumns(
        {name: finite_or_null(name) for name in numeric_columns}
    )


def mark_complete(
    candles: DataFrame, numeric_columns: Sequence[str] = OHLCV
) -> DataFrame:
    """Add a ``complete`` flag that is true when all numeric columns are non-null and finite."""
    return candles.withColumn("complete", all_finite(numeric_columns))


def drop_incomplete(
    candles: DataFrame, numeric_columns: Sequence[str] = OHLCV
) -> DataFrame:
    """Drop candles with a null or non-finite value. Call after computing EMAs so that their closes still count."""
    return candles.filter(all_finite(numeric_columns))


def get_latest_quotes(quotes: DataFrame) -> DataFrame:
    """Return the latest version of each daily quote per symbol and date, normalized."""
    return normalize_candles(
        get_latest_versions(quotes, QUOTE_KEY), QUOTE_NUMERIC_COLUMNS
    )


def get_latest_candles(raw_candles: DataFrame) -> DataFrame:
    """Return the latest version of each exchange bar, normalized, with its start time ``ts`` derived from ``ts_ms``."""
    return normalize_candles(
        get_latest_versions(raw_candles, LOADED_CANDLE_KEY)
    ).withColumn("ts", from_epoch_ms("ts_ms"))


def select_quote_prices(quotes: DataFrame) -> DataFrame:
    """Select the quote columns needed for signals, with the adjusted price as ``close`` and a ``complete`` flag."""
    return quotes.select(
        "symbol",
        col("quote_date").alias("date"),
        finite_or_null("adj_close").alias("close"),
        all_finite(QUOTE_NUMERIC_COLUMNS).alias("complete"),
        "fetched_at",
    )


def daily_bars(quotes: DataFrame) -> DataFrame:
    """Return the latest ``close`` and ``complete`` flag for each symbol and ``date``."""
    return get_latest_versions(select_quote_prices(quotes), DAILY.row_key).drop(
        "fetched_at"
    )


def select_exchange_prices(raw_candles: DataFrame) -> DataFrame:
    """Select the exchange candle columns needed for signals, including ``ts``, ``close`` and a ``complete`` flag."""
    return raw_candles.select(
        *EXCHANGE.keys,
        from_epoch_ms("ts_ms").alias("ts"),
        finite_or_null("close").alias("close"),
        all_finite(OHLCV).alias("complete"),
        "fetched_at",
    )


def exchange_bars(raw_candles: DataFrame) -> DataFrame:
    """Return the latest ``close`` and ``complete`` flag for each exchange series and ``ts``."""
    return get_latest_versions(
        select_exchange_prices(raw_candles), EXCHANGE.row_key
    ).drop("fetched_at")


def enrich_candles(
    candles: DataFrame,
    spans: Sequence[int] = DEFAULT_SPANS,
    lengths: DataFrame | None = None,
) -> DataFrame:
    """Add ``date`` and EMAs to deduplicated exchange candles, then drop incomplete rows. The EMAs use all closes."""
    enriched = with_emas(
        candles.select(*EXCHANGE.row_key, *OHLCV), EXCHANGE, spans, lengths=lengths
    )
    return drop_incomplete(enriched).select(
        *EXCHANGE.row_key, as_date("ts").alias("date"), *OHLCV, *ema_column_names(spans)
    )


def adjust_prices(quotes: DataFrame) -> DataFrame:
    """Adjust open, high and low for splits and dividends, and replace ``close`` with ``adj_close``.

    The adjustment factor is undefined for a raw close of zero, so those bars keep their other prices. Volume is not
    adjusted.
    """
    adj_close = col("adj_close")
    raw_close = col("close")
    factor = when((raw_close == 0) & adj_close.isNotNull(), 1.0).otherwise(
        try_divide(adj_close, raw_close)
    )
    scaled = {name: col(name) * factor for name in ("open", "high", "low")}
    return quotes.withColumns({**scaled, "close": adj_close}).drop("adj_close")


def compact_candles(raw_candles: DataFrame) -> DataFrame:
    """Return the latest row for each exchange bar, with its ``date`` and its count of distinct ``versions``."""
    versions = raw_candles.dropDuplicates([*LOADED_CANDLE_KEY, "fetched_at"])
    latest = versions.groupBy(*LOADED_CANDLE_KEY).agg(
        *(max_by(name, "fetched_at").alias(name) for name in OHLCV),
        F.max("fetched_at").alias("fetched_at"),
        count("*").cast("int").alias("versions"),
    )
    ts = from_epoch_ms("ts_ms")
    return normalize_candles(latest).select(
        *EXCHANGE.keys,
        ts.alias("ts"),
        as_date(ts).alias("date"),
        *OHLCV,
        "fetched_at",
        "versions",
    )


def candle_partition_date(ts: Column | str) -> Column:
    """Return a candle's partition date: the first of its month, or the year end for the far fewer daily candles.

    Daily candles never share a partition with other timeframes, so merging one doesn't scan a month of minute bars.
    """
    day = as_date(ts)
    year_end = make_date(year(day), lit(12), lit(31))
    return when(col("timeframe") == "1d", year_end).otherwise(trunc(day, "month"))


def unify_feeds(
    quotes: DataFrame, raw_candles: DataFrame, markets: DataFrame
) -> DataFrame:
    """Union the latest unadjusted bars of both feeds. ``source`` identifies the feed and ``ticker`` is the join key."""
    daily = get_latest_quotes(quotes).withColumns(
        {
            "source": lit("daily"),
            "timeframe": lit("1d"),
            "ts": as_timestamp("quote_date"),
            "ticker": col("symbol"),
        }
    )
    tickers = deduplicate_markets(markets).select(*MARKET_KEY, "ticker")
    exchange = join_lookup(
        get_latest_candles(raw_candles), tickers, MARKET_KEY
    ).withColumn("source", concat(lit("exchange:"), "exchange_id"))
    columns = ["source", "symbol", "timeframe", "ts", "ticker", *OHLCV]
    return daily.select(columns).unionByName(exchange.select(columns))
