"""Estimate how close each symbol is to its next crossover. Both public functions take daily bars with EMAs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    get,
    inline,
    lit,
    row_number,
    sequence,
    signum,
    struct,
    when,
)

from crosstide.functions.spreads import ema, spread
from crosstide.model import OPPOSITE_CATEGORIES
from crosstide.operators.ema import ema_column_names
from crosstide.operators.versions import get_latest_versions


def rank_nearest_crossovers(ema_bars: DataFrame, day: date, top: int = 10) -> DataFrame:
    """Return the ``top`` symbols per pair that need the smallest relative price move after ``day`` to cross.

    ``trigger_price`` is the next close that would make the EMAs equal, and ``category_num`` the resulting crossover.
    """
    priced_bars = ema_bars.filter((col("date") == lit(day)) & (col("close") > 0))
    ema_pairs = priced_bars.select(
        "symbol", col("close").alias("price"), _explode_pairs()
    )
    fast, slow, fast_alpha, slow_alpha = map(
        col, ("fast", "slow", "fast_step", "slow_step")
    )
    trigger_price = ((1 - slow_alpha) * slow - (1 - fast_alpha) * fast) / (
        fast_alpha - slow_alpha
    )
    # Spark applies the top-N limit in each task before the shuffle, so the two window partitions stay small.
    rank = row_number().over(
        Window.partitionBy("ema_pair").orderBy("distance", "symbol")
    )
    return (
        ema_pairs.filter(fast != slow)
        .withColumns(
            {
                "trigger_price": trigger_price,
                "distance": F.abs(trigger_price / col("price") - 1),
            }
        )
        .withColumn("position", rank)
        .filter(col("position") <= top)
        .select(
            "ema_pair",
            "position",
            "symbol",
            "category_num",
            "price",
            "trigger_price",
            "distance",
        )
    )


def bars_to_cross(ema_bars: DataFrame, horizon: int = 200) -> DataFrame:
    """Count the bars until a crossover if the last price holds, per symbol and pair. Null beyond ``horizon``."""
    priced_bars = ema_bars.filter(col("close").isNotNull()).select(
        "symbol", "date", "close", *ema_column_names()
    )
    ema_pairs = get_latest_versions(priced_bars, ["symbol"], ["date"]).select(
        "symbol",
        col("date").alias("last_date"),
        col("close").alias("price"),
        _explode_pairs(),
    )
    price = col("price")

    def has_crossed_after(num_bars: Column) -> Column:
        """Check whether the EMAs have crossed after ``num_bars``. Each converges geometrically to a constant price."""
        fast_gap, slow_gap = (
            (col(name) - price) * F.pow(1 - col(f"{name}_step"), num_bars)
            for name in ("fast", "slow")
        )
        return (fast_gap - slow_gap) * signum(col("fast") - col("slow")) < 0

    first_cross_bar = get(
        F.filter(sequence(lit(1), lit(horizon)), has_crossed_after), 0
    )
    return ema_pairs.withColumn("bars_to_cross", first_cross_bar).select(
        "symbol",
        "ema_pair",
        "last_date",
        price,
        "bars_to_cross",
        when(col("bars_to_cross").isNotNull(), col("category_num")).alias(
            "category_num"
        ),
    )


def _explode_pairs() -> Column:
    """Explode a bar into one row per pair, with its EMAs, smoothing factors and next crossover's category code."""
    return inline(
        array(
            *(
                struct(
                    lit(up.pair.label).alias("ema_pair"),
                    ema(up.pair.fast).alias("fast"),
                    ema(up.pair.slow).alias("slow"),
                    lit(2 / (up.pair.fast + 1)).alias("fast_step"),
                    lit(2 / (up.pair.slow + 1)).alias("slow_step"),
                    when(spread(up.pair) < 0, up.code)
                    .otherwise(down.code)
                    .alias("category_num"),
                )
                for up, down in OPPOSITE_CATEGORIES
            )
        )
    )
