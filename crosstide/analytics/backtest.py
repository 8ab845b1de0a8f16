"""Backtest the crossover strategy against buy-and-hold, ignoring transaction costs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    inline,
    lag,
    last,
    lit,
    max_by,
    product,
    struct,
    when,
)

from crosstide.functions.windows import date_window, cumulative_window
from crosstide.model import OPPOSITE_CATEGORIES, Category


def equity_curves(flagged_bars: DataFrame) -> DataFrame:
    """Compute ``long``, ``equity`` and ``hold_equity`` per symbol, ``pair`` and day with a positive price.

    The position is long if the pair's latest crossover on or before that day was upward. Equity starts at 1 and
    compounds the return from each long day to the next day.
    """

    def build_position(up: Category, down: Category) -> Column:
        signal = when(col(up.name), True).when(col(down.name), False)
        is_long = (
            last(signal, ignorenulls=True).over(cumulative_window()).eqNullSafe(True)
        )
        return struct(lit(up.pair.label).alias("pair"), is_long.alias("long"))

    positions = flagged_bars.withColumn(
        "positions", array(*(build_position(*pair) for pair in OPPOSITE_CATEGORIES))
    )
    daily_positions = positions.filter(col("close") > 0).select(
        "symbol", "date", "close", inline("positions")
    )
    price_ratio = col("close") / lag("close").over(date_window("pair"))
    growth_factors = {
        "equity": when(lag("long").over(date_window("pair")), price_ratio),
        "hold_equity": price_ratio,
    }
    daily_growth = daily_positions.withColumns(
        {name: coalesce(factor, lit(1.0)) for name, factor in growth_factors.items()}
    )
    return daily_growth.withColumns(
        {name: product(name).over(cumulative_window("pair")) for name in growth_factors}
    )


def backtest_summary(curves: DataFrame) -> DataFrame:
    """Summarize entries, days long, and each curve's final equity and lowest ratio to its peak, per symbol and pair."""
    is_entry = col("long") & ~lag("long").over(date_window("pair")).eqNullSafe(True)
    peak_ratios = {
        f"{prefix}ratio": col(f"{prefix}equity")
        / F.max(f"{prefix}equity").over(cumulative_window("pair"))
        for prefix in ("", "hold_")
    }
    agg_exprs = []
    for prefix in ("", "hold_"):
        agg_exprs.append(
            max_by(f"{prefix}equity", "date").alias(f"{prefix}final_equity")
        )
        agg_exprs.append(F.min(f"{prefix}ratio").alias(f"{prefix}worst_ratio"))
    by_pair = curves.withColumns({"entered": is_entry, **peak_ratios}).groupBy(
        "symbol", "pair"
    )
    return by_pair.agg(
        count_if("entered").alias("entries"),
        count_if("long").alias("long_days"),
        *agg_exprs,
    )
