"""Building candles from trades, and coarser candles from finer ones.

All of these are aggregates with a fixed-size buffer, so a busy symbol or hour shrinks before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from types import MappingProxyType

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    map_from_arrays,
    max_by,
    min_by,
    struct,
    trunc,
    try_element_at,
)

from crosstide.functions.numbers import finite_or_null
from crosstide.functions.times import bar_length_ms, bar_start, timeframe_ms

NEXT_TIMEFRAME = MappingProxyType({"1m": "1h", "1h": "1d"})


def filter_priced_ticks(ticks: DataFrame) -> DataFrame:
    """The ticks that have a usable price, with a missing size as zero. Replayed ticks are still among them."""
    return ticks.filter(finite_or_null("price").isNotNull()).withColumn(
        "size", coalesce(finite_or_null("size"), lit(0.0))
    )


def deduplicate_trades(ticks: DataFrame) -> DataFrame:
    """Each priced trade once, all exchanges pooled: ``seq``, ``symbol``, ``ts``, ``price`` and ``size``."""
    trades = filter_priced_ticks(ticks).select("seq", "symbol", "ts", "price", "size")
    # Rows with one seq are copies. Naming symbol and ts as well lets filters on them pass below the aggregate.
    return trades.dropDuplicates(["seq", "symbol", "ts"])


def trade_aggregates(time: Column) -> list[Column]:
    """The aggregates that make a candle of trades, which are ordered by ``time`` and then by ``seq``."""
    order = struct(time, "seq")
    return [
        min_by("price", order).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        max_by("price", order).alias("close"),
        F.sum("size").alias("volume"),
        count("*").alias("trades"),
    ]


def to_candles(
    trades: DataFrame, timeframe: str = "1d", extra: Sequence[Column] = ()
) -> DataFrame:
    """One candle per symbol and UTC bar that holds a trade, with any ``extra`` aggregates of its trades."""
    start = bar_start("ts", bar_length_ms(timeframe))
    candles = trades.groupBy(start.alias("ts"), "symbol").agg(
        *trade_aggregates(col("ts")), *extra
    )
    return candles.select("symbol", *candles.drop("symbol").columns)


def to_multi_timeframe_candles(
    trades: DataFrame, timeframes: Sequence[str]
) -> DataFrame:
    """Candles of several timeframes. The trades are read once, for the finest; the others are rolled up from it."""
    finest = min(timeframes, key=bar_length_ms)
    _validate_timeframe_nesting((finest, timeframe) for timeframe in timeframes)
    candles = to_candles(trades, finest).withColumn(
        "timeframe", explode(lit(list(timeframes)))
    )
    return _roll_up(candles, ["symbol"], timeframes, F.sum("trades").alias("trades"))


def resample(
    candles: DataFrame, coarser: Mapping[str, str] = NEXT_TIMEFRAME
) -> DataFrame:
    """Roll complete exchange candles up into the timeframe that ``coarser`` names for theirs, counting the ``bars``."""
    _validate_timeframe_nesting(coarser.items())
    target = try_element_at(
        map_from_arrays(lit(list(coarser)), lit(list(coarser.values()))), "timeframe"
    )
    relabelled = candles.filter(col("timeframe").isin(*coarser)).withColumn(
        "timeframe", target
    )
    return _roll_up(
        relabelled,
        ["exchange_id", "symbol"],
        coarser.values(),
        count("*").cast("int").alias("bars"),
    )


def weekly_bars(daily: DataFrame) -> DataFrame:
    """The last price of each Monday-to-Sunday week that has one, dated by its Monday."""
    weeks = daily.filter(col("close").isNotNull()).groupBy(
        "symbol", trunc("date", "week").alias("date")
    )
    return weeks.agg(
        max_by("close", "date").alias("close"), lit(True).alias("complete")
    )


def _validate_timeframe_nesting(steps: Iterable[tuple[str, str]]) -> None:
    for fine, coarse in steps:
        if bar_length_ms(coarse) % bar_length_ms(fine):
            raise ValueError(f"a bar of {coarse} is not made of whole bars of {fine}")


def _roll_up(
    candles: DataFrame, keys: Sequence[str], timeframes: Iterable[str], tally: Column
) -> DataFrame:
    """Merge candles into the bars of the timeframe that each is labelled with."""
    start = bar_start("ts", timeframe_ms("timeframe", timeframes))
    return candles.groupBy(*keys, "timeframe", start.alias("ts")).agg(
        min_by("open", "ts").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        max_by("close", "ts").alias("close"),
        F.sum("volume").alias("volume"),
        tally,
    )
