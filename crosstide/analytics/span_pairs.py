"""Parameter sweeps over EMA span pairs, with all EMAs computed in a single pass."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    datediff,
    inline,
    lit,
    min_by,
    signum,
    struct,
    try_divide,
    when,
)

from crosstide.functions.numbers import any_of
from crosstide.functions.spreads import (
    crosses_above,
    crosses_below,
    previous_ema,
    previous_spread,
    spread,
)
from crosstide.model import DAILY, SpanPair, all_pairs, distinct_spans
from crosstide.operators.ema import track_emas

SWEEP_PAIRS = all_pairs((5, 10, 20, 50, 100, 200))
_PAIR_KEY = ("symbol", "fast_span", "slow_span")


def sweep_span_pairs(
    bars: DataFrame, pairs: Sequence[SpanPair] = SWEEP_PAIRS
) -> DataFrame:
    """Compute crossover counts, the last crossover date and mean days between upward crosses, per symbol and pair."""
    # Filter before exploding by pair: only a symbol's first bar and bars where a spread changes sign are needed.
    has_sign_change = any_of(
        ~signum(spread(pair)).eqNullSafe(signum(previous_spread(pair)))
        for pair in pairs
    )
    ema_bars = track_emas(bars, DAILY, distinct_spans(pairs))
    spreads = ema_bars.filter(col("complete") & has_sign_change).select(
        "symbol", "date", _explode_pair_spreads(pairs)
    )
    crossed_up, crossed_down = (
        predicate(col("previous"), col("current"))
        for predicate in (crosses_above, crosses_below)
    )
    up_date = when(crossed_up, col("date"))
    return spreads.groupBy(*_PAIR_KEY).agg(
        count_if(crossed_up).alias("up_crosses"),
        count_if(crossed_down).alias("down_crosses"),
        F.max(when(crossed_up | crossed_down, col("date"))).alias("last_cross_date"),
        try_divide(
            datediff(F.max(up_date), F.min(up_date)), count_if(crossed_up) - 1
        ).alias("avg_days_between_up"),
    )


def select_best_pairs(
    bars: DataFrame, test_from: date, pairs: Sequence[SpanPair] = SWEEP_PAIRS
) -> DataFrame:
    """Select the pair per symbol whose spread most often predicted the next move's direction before ``test_from``.

    Hits from that date onward measure out-of-sample performance. Ties go to the smaller spans.
    """
    # A span-1 EMA equals the price, so tracking it gives the previous complete close without a window function.
    ema_bars = track_emas(bars, DAILY, sorted({1, *distinct_spans(pairs)}))
    trials = ema_bars.filter(col("complete") & previous_ema(1).isNotNull()).select(
        "symbol",
        (col("date") < lit(test_from)).alias("_train"),
        signum(col("close") - previous_ema(1)).alias("_move"),
        _explode_pair_spreads(pairs),
    )
    is_train = col("_train")
    is_hit = col("previous") * col("_move") > 0
    count_conditions = {
        "train_trials": is_train,
        "train_hits": is_train & is_hit,
        "test_trials": ~is_train,
        "test_hits": ~is_train & is_hit,
    }
    scores = trials.groupBy(*_PAIR_KEY).agg(
        *(
            count_if(condition).alias(name)
            for name, condition in count_conditions.items()
        )
    )
    sort_key = struct(-col("train_hits"), "fast_span", "slow_span")
    best_pair = min_by(struct("fast_span", "slow_span", *count_conditions), sort_key)
    return (
        scores.filter(col("train_trials") > 0)
        .groupBy("symbol")
        .agg(best_pair.alias("best"))
        .select("symbol", "best.*")
    )


def _explode_pair_spreads(pairs: Sequence[SpanPair]) -> Column:
    """Explode a bar into one row per pair, with its spans and its ``previous`` and ``current`` spread."""
    return inline(
        array(
            *(
                struct(
                    lit(pair.fast).alias("fast_span"),
                    lit(pair.slow).alias("slow_span"),
                    previous_spread(pair).alias("previous"),
                    spread(pair).alias("current"),
                )
                for pair in pairs
            )
        )
    )
