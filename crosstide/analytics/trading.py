"""Trade-level analytics: activity around signals, latest EMAs and arrival latency."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    map_from_arrays,
    percentile_approx,
    try_divide,
    unix_micros,
    unix_millis,
)

from crosstide.functions.numbers import floor_div
from crosstide.functions.times import HOUR_MS, as_date
from crosstide.model import DEFAULT_SPANS, HOURLY, TRADES
from crosstide.operators.crossovers import flag_crossovers, to_events
from crosstide.operators.ema import ema_column_names, with_emas
from crosstide.operators.resampling import to_candles
from crosstide.operators.versions import get_latest_versions


def activity_near_signals(trades: DataFrame, hours: int = 6) -> DataFrame:
    """Summarize trading activity in the ``hours`` before and after each hourly crossover bar closes.

    The windows cover whole hours, so they sum hourly aggregates and avoid joining events to individual trades.
    """
    size = greatest("size", lit(0.0))
    agg_exprs = [F.sum(size).alias("_size"), F.sum(size * col("price")).alias("_value")]
    bars = to_candles(trades, "1h", agg_exprs).select(
        *HOURLY.row_key,
        "close",
        "trades",
        "_size",
        "_value",
        lit(True).alias("complete"),
    )
    hour_window = Window.partitionBy("symbol").orderBy("_hour")
    before_window = hour_window.rangeBetween(1 - hours, 0)
    after_window = hour_window.rangeBetween(1, hours)
    activity_cols = {
        "trades_before": F.sum("trades").over(before_window),
        "trades_after": coalesce(F.sum("trades").over(after_window), lit(0)),
        "volume_before": F.sum("_size").over(before_window),
        "volume_after": coalesce(F.sum("_size").over(after_window), lit(0.0)),
        "vwap_after": try_divide(
            F.sum("_value").over(after_window), F.sum("_size").over(after_window)
        ),
    }
    flagged_bars = flag_crossovers(bars, HOURLY).withColumn(
        "_hour", floor_div(unix_millis("ts"), HOUR_MS)
    )
    return to_events(
        flagged_bars.withColumns(activity_cols), HOURLY, keep=list(activity_cols)
    ).drop("category", "price")


def latest_emas(trades: DataFrame, spans: Sequence[int] = DEFAULT_SPANS) -> DataFrame:
    """Return each symbol's latest trade with its trade-level EMAs, computed over the full history."""
    ema_trades = with_emas(
        trades.select(*TRADES.row_key, "price"), TRADES, spans, price="price"
    )
    latest_trades = get_latest_versions(ema_trades, TRADES.keys, TRADES.order)
    return latest_trades.select(
        "symbol",
        col("ts").alias("last_ts"),
        col("price").alias("last_price"),
        *ema_column_names(spans),
    )


def arrival_delays(
    ticks: DataFrame, per_milles: Sequence[int] = (500, 900, 990, 999)
) -> DataFrame:
    """Compute approximate trade arrival latency quantiles per exchange and day, with a rank error of at most 0.01%."""
    delay_ms = floor_div(unix_micros("received_at") - unix_micros("ts"), 1000)
    trades = ticks.select(
        "seq", "exchange_id", as_date("ts").alias("date"), delay_ms.alias("_delay")
    ).distinct()
    quantiles = percentile_approx(
        "_delay", [per_mille / 1000 for per_mille in per_milles], 10_000
    )
    daily_quantiles = trades.groupBy("exchange_id", "date").agg(
        count("*").alias("trades"), quantiles.alias("_delays")
    )
    exploded_quantiles = explode(
        map_from_arrays(lit(list(per_milles)), "_delays")
    ).alias("per_mille", "delay_ms")
    return daily_quantiles.select("*", exploded_quantiles).select(
        "exchange_id", "date", "per_mille", "trades", "delay_ms"
    )
