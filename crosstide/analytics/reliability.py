"""Signal reliability: confirmation, forward returns, whipsaws, and sensitivity to warm-up and lookback."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    avg,
    bool_or,
    col,
    collect_set,
    count,
    count_if,
    datediff,
    explode,
    last,
    lead,
    lit,
    map_from_arrays,
    unix_date,
    when,
)

from crosstide.functions.categories import is_upward, opposite_code
from crosstide.functions.windows import date_window, cumulative_window
from crosstide.model import (
    BEARISH,
    BULLISH,
    DAILY,
    DEATH,
    DEFAULT_SPANS,
    GOLDEN,
    SeriesSpec,
)
from crosstide.operators.crossovers import (
    detect_crossovers,
    events_with_last_bar,
    has_event,
    lowest_code,
    to_events,
    with_crossover_flags,
)
from crosstide.operators.ema import track_emas
from crosstide.operators.medians import compute_exact_median
from crosstide.operators.ranges import filter_lookback
from crosstide.scratch import checkpoint

WHIPSAW_DAYS = 10


def confirm_crossovers(flagged_bars: DataFrame) -> DataFrame:
    """Match each short-term crossover to the latest long-term one as of that day; ``confirmed`` if directions agree."""
    long_term_categories = (GOLDEN, DEATH)
    regime_cols = {
        "regime_num": last(lowest_code(long_term_categories), ignorenulls=True).over(
            cumulative_window()
        ),
        "regime_date": F.max(when(has_event(long_term_categories), col("date"))).over(
            cumulative_window()
        ),
    }
    events = to_events(
        flagged_bars.filter(has_event()).withColumns(regime_cols),
        DAILY,
        (BULLISH, BEARISH),
        keep=list(regime_cols),
    )
    is_confirmed = is_upward(col("category_num")).eqNullSafe(
        is_upward(col("regime_num"))
    )
    return events.drop("category").withColumn("confirmed", is_confirmed)


def forward_returns(
    flagged_bars: DataFrame, horizons: Sequence[int] = (7, 30, 90)
) -> DataFrame:
    """Summarize the ratio of forward price to event price across all symbols, per category and horizon in bars."""
    forward_prices = {
        f"_after_{horizon}": lead("close", horizon).over(date_window())
        for horizon in horizons
    }
    exploded_prices = explode(
        map_from_arrays(lit(list(horizons)), array(*forward_prices))
    ).alias("horizon_bars", "_later")
    ratios = checkpoint(
        to_events(
            flagged_bars.withColumns(forward_prices), DAILY, keep=list(forward_prices)
        )
        .select("category_num", "price", exploded_prices)
        .filter((col("price") > 0) & (col("_later") > 0))
        .select(
            "category_num",
            "horizon_bars",
            (col("_later") / col("price")).alias("ratio"),
        )
    )
    keys = ["category_num", "horizon_bars"]
    stats = ratios.groupBy(keys).agg(
        count("*").alias("event_count"),
        avg("ratio").alias("mean_ratio"),
        (count_if(col("ratio") > 1) / count("*")).alias("share_up"),
    )
    medians = compute_exact_median(ratios, keys, "ratio", "median_ratio")
    return stats.join(medians, keys).select(
        *keys, "event_count", "mean_ratio", "median_ratio", "share_up"
    )


def is_reversed(days: int = WHIPSAW_DAYS) -> Column:
    """Return whether an event row is followed by the opposite event for the same symbol 1 to ``days`` days later."""
    code = col("category_num")
    lookahead_window = (
        Window.partitionBy("symbol").orderBy(unix_date("date")).rangeBetween(1, days)
    )
    return array_contains(collect_set(code).over(lookahead_window), opposite_code(code))


def whipsaws(flagged_bars: DataFrame, days: int = WHIPSAW_DAYS) -> DataFrame:
    """Count events reversed within ``days`` per symbol and category, excluding those too recent to evaluate."""
    events = events_with_last_bar(flagged_bars).withColumn(
        "_reversed", is_reversed(days)
    )
    return (
        events.filter(datediff("last_bar_date", "date") >= days)
        .groupBy("symbol", "category_num")
        .agg(count("*").alias("judged"), count_if("_reversed").alias("whipsaws"))
        .withColumn("whipsaw_rate", col("whipsaws") / col("judged"))
    )


def count_warmup_events(
    bars: DataFrame, warmup_prices: int = max(DEFAULT_SPANS) - 1
) -> DataFrame:
    """Count events per symbol and category during and after warm-up, when the initial prices still bias the slow EMA."""
    numbered_bars = with_crossover_flags(track_emas(bars, DAILY)).withColumn(
        "_prices", count("close").over(cumulative_window())
    )
    in_warmup = col("_prices") <= warmup_prices
    return (
        to_events(numbered_bars, DAILY, keep=["_prices"])
        .groupBy("symbol", "category_num")
        .agg(
            count_if(in_warmup).alias("early_events"),
            count_if(~in_warmup).alias("settled_events"),
            F.min(when(~in_warmup, col("date"))).alias("first_settled_date"),
        )
    )


def compare_lookbacks(bars: DataFrame, as_of: date, short_days: int) -> DataFrame:
    """Flag whether each crossover in the last ``short_days`` occurs with the full history, the short lookback or both.

    EMAs are computed for two series per symbol in a single pass, one of which restarts at the short lookback.
    """
    is_short = col("_short")
    in_short_range = col("date") >= lit(as_of - timedelta(days=short_days))
    lookback_bars = bars.withColumn("_short", explode(lit([False, True]))).filter(
        ~is_short | in_short_range
    )
    events = detect_crossovers(
        lookback_bars,
        SeriesSpec(("symbol", "_short"), DAILY.order, calendar_bound=True),
    )
    return (
        filter_lookback(events, "date", as_of, short_days)
        .groupBy("symbol", "date", "category_num")
        .agg(bool_or(~is_short).alias("in_long"), bool_or(is_short).alias("in_short"))
    )
