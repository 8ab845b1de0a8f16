"""Score new short-term crossovers by their whipsaw risk: the probability of reversing within a few days."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    avg,
    coalesce,
    col,
    datediff,
    exp,
    greatest,
    lag,
    least,
    lit,
    log,
    nanvl,
    signum,
    sqrt,
    try_divide,
    when,
)

from crosstide.analytics.reliability import WHIPSAW_DAYS, is_reversed
from crosstide.functions.spreads import ema, spread
from crosstide.functions.windows import date_window, trailing_window
from crosstide.model import BEARISH, BULLISH, DAILY, LONG_TERM, SHORT_TERM
from crosstide.operators.crossovers import has_event, to_events
from crosstide.scratch import checkpoint

FEATURES = ("lead", "depth", "trend", "last_move", "restlessness", "recent_crosses")
_SHORT_TERM_CATEGORIES = (BULLISH, BEARISH)
_RECENT_BARS, _USUAL_BARS = 10, 40


def whipsaw_examples(
    flagged_bars: DataFrame, train_before: date, horizon_days: int = WHIPSAW_DAYS
) -> DataFrame:
    """Return short-term events with a known outcome, with the ``whipsaw`` label, :data:`FEATURES` and ``trainable``.

    Features have no look-ahead. Price distances are signed by the crossover direction and normalized by the
    symbol's trailing volatility, so that all symbols can share one model. An event is trainable if its outcome was
    already known before ``train_before``.
    """
    symbol_window = Window.partitionBy("symbol")
    move = col("_move")
    recent_vol, baseline_vol = (
        sqrt(avg(move * move).over(trailing_window(n)))
        for n in (_RECENT_BARS, _USUAL_BARS)
    )
    bars = flagged_bars.withColumn(
        "_move", col("close") - lag("close").over(date_window())
    ).withColumns(
        {
            "_recent": recent_vol,
            "_usual": baseline_vol,
            "_crosses": F.sum(has_event(_SHORT_TERM_CATEGORIES).cast("int")).over(
                trailing_window(_USUAL_BARS)
            ),
            "_last_bar": F.max("date").over(symbol_window),
            "_last_known": F.max(
                when(col("date") < lit(train_before), col("date"))
            ).over(symbol_window),
        }
    )

    def normalize(distance: Column) -> Column:
        ratio = nanvl(try_divide(distance, col("_usual")), lit(0.0))
        return asinh(
            least(greatest(coalesce(ratio, lit(0.0)), lit(-100.0)), lit(100.0))
        )

    direction = signum(spread(SHORT_TERM))
    features = {
        "lead": normalize(direction * (col("close") - ema(SHORT_TERM.slow))),
        "depth": normalize(direction * spread(SHORT_TERM)),
        "trend": normalize(direction * spread(LONG_TERM)),
        "last_move": normalize(direction * move),
        "restlessness": normalize(col("_recent")),
        "recent_crosses": log("_crosses"),
    }
    events = to_events(
        bars.withColumns(features),
        DAILY,
        _SHORT_TERM_CATEGORIES,
        [*FEATURES, "_last_bar", "_last_known"],
    )
    is_trainable = (datediff("_last_known", "date") >= horizon_days).eqNullSafe(True)
    return (
        events.withColumns(
            {"whipsaw": is_reversed(horizon_days), "trainable": is_trainable}
        )
        .filter(datediff("_last_bar", "date") >= horizon_days)
        .select("symbol", "date", "category_num", "whipsaw", "trainable", *FEATURES)
    )


def fit_whipsaw_scorer(train_examples: DataFrame) -> Column:
    """Fit a logistic regression and return its whipsaw probability as a column expression over the features.

    Returns a constant 0.5 unless the training data contains both classes.
    """
    if train_examples.select("whipsaw").distinct().count() < 2:
        return lit(0.5)
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(
        train_examples
    )
    model = LogisticRegression(regParam=0.001).fit(
        vectors.withColumn("label", col("whipsaw").cast("double"))
    )
    # Round the coefficients for reproducible scores: their last digits depend on task completion order.
    terms = (
        col(name) * round(float(weight), 5)
        for name, weight in zip(FEATURES, model.coefficients)
    )
    return 1 / (1 + exp(-sum(terms, lit(round(model.intercept, 5)))))


def score_whipsaws(
    flagged_bars: DataFrame, train_before: date, horizon_days: int = WHIPSAW_DAYS
) -> DataFrame:
    """Train on data before ``train_before``, and return the ``score`` and outcome of each event from that date on."""
    examples = checkpoint(whipsaw_examples(flagged_bars, train_before, horizon_days))
    score = fit_whipsaw_scorer(examples.filter("trainable"))
    holdout = examples.filter(col("date") >= lit(train_before))
    return holdout.select(
        "symbol", "date", "category_num", "whipsaw", score.alias("score")
    )
