"""Market regime detection with a Gaussian hidden Markov model over the daily bars of all symbols.

The daily features are volatility, moving average spreads and recent crossover rate. Volatility and spreads are
normalized by the symbol's mean absolute return, so that one model fits both funds and cryptocurrencies. The model
learns how persistent regimes are, which keeps labels more stable from day to day than plain clustering would.

Unconstrained, the three hidden states converge to whatever fits the data best, which may not match their names. The
parameters are therefore tied: trending and consolidating share a volatility distribution and differ only in spreads
and crossover rate, while volatile is a mixture of the two on those features and differs only in higher volatility.

Training uses expectation-maximization (EM). In each iteration, tasks run the forward-backward algorithm on their
sequences and return a few dozen sufficient statistics for the parameter update. A day's label also depends on later
days, so it has look-ahead bias and must not be used as a forecast.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    get,
    lag,
    least,
    lit,
    log,
    log1p,
    try_divide,
    when,
    year,
)

from crosstide.functions.spreads import ema, spread
from crosstide.functions.windows import date_window, cumulative_window, trailing_window
from crosstide.model import LONG_TERM, SHORT_TERM, SpanPair
from crosstide.operators.crossovers import has_event
from crosstide.scratch import cached, checkpoint

REGIMES = ("trending", "consolidating", "volatile")
FEATURES = ("volatility", "short_spread", "long_spread", "cross_rate")

_VOLATILITY_BARS, _CROSS_BARS = 10, 60
# Bounds task memory: each day in a chunk, padding included, takes a few hundred bytes.
_MAX_DAYS_PER_CHUNK = 100_000

# Variance floors keep a regime from collapsing onto one frequent value, such as zero crossovers.
_MIN_VARIANCES = np.array([0.01, 0.05, 0.05, 0.2])
_MIN_EXTRA_VOLATILITY = 0.25

_Chunk = tuple[pa.Table, np.ndarray, np.ndarray]


class RegimeModel(NamedTuple):
    """HMM parameters, one row per regime: share of days, transition probabilities, feature means and variances."""

    shares: np.ndarray
    transitions: np.ndarray
    means: np.ndarray
    variances: np.ndarray


# Initial parameters for EM, based on the expected characteristics of each regime.
_INITIAL_MODEL = RegimeModel(
    shares=np.full(3, 1 / 3),
    transitions=np.full((3, 3), 0.02) + 0.94 * np.eye(3),
    means=np.array([[0.6, 1.4, 2.0, 0.3], [0.6, 0.6, 1.0, 1.0], [1.0, 1.0, 1.5, 0.6]]),
    variances=np.tile([0.04, 0.25, 0.6, 0.25], (3, 1)),
)


def regime_features(flagged_bars: DataFrame) -> DataFrame:
    """Compute the :data:`FEATURES` for every complete bar. All are zero for a constant price."""
    abs_return = F.abs(log(try_divide("close", lag("close").over(date_window()))))
    bars = flagged_bars.withColumns(
        {
            "_change": when(abs_return < float("inf"), abs_return),
            "_crosses": F.sum(has_event().cast("int")).over(cumulative_window()),
        }
    )
    mean_abs_return = avg("_change").over(Window.partitionBy("symbol"))

    def normalize(value: Column) -> Column:
        return log1p(
            least(coalesce(try_divide(value, mean_abs_return), lit(0.0)), lit(100.0))
        )

    def relative_spread(pair: SpanPair) -> Column:
        return F.abs(try_divide(spread(pair), ema(pair.slow)))

    return bars.select(
        "symbol",
        "date",
        normalize(avg("_change").over(trailing_window(_VOLATILITY_BARS))).alias(
            "volatility"
        ),
        normalize(relative_spread(SHORT_TERM)).alias("short_spread"),
        normalize(relative_spread(LONG_TERM)).alias("long_spread"),
        log1p(
            col("_crosses") - lag("_crosses", _CROSS_BARS, 0).over(date_window())
        ).alias("cross_rate"),
    )


def fit_regimes(
    features: DataFrame, max_passes: int = 500, tolerance: float = 1e-3
) -> RegimeModel:
    """Fit the model by EM, stopping when the mean log-likelihood per day improves by less than ``tolerance``.

    Each (symbol, year) is one training sequence, which keeps sequences short and similar in length.

    Raises:
        ArithmeticError: if the model has not converged after ``max_passes`` iterations.
    """
    model = _INITIAL_MODEL
    prev_log_likelihood = -np.inf
    with cached(
        _build_sequences(features, year("date")).select("length", *FEATURES)
    ) as sequences:
        for _ in range(max_passes):
            partition_stats = sequences.mapInArrow(
                partial(_expectation_step, model), "sums array<double>"
            ).collect()
            if not partition_stats:
                return model
            model, log_likelihood = _maximization_step(
                np.sum([row.sums for row in partition_stats], axis=0)
            )
            if log_likelihood - prev_log_likelihood < tolerance:
                return model
            prev_log_likelihood = log_likelihood
    raise ArithmeticError(f"the regime model did not converge in {max_passes} passes")


def predict_regimes(features: DataFrame, model: RegimeModel) -> DataFrame:
    """Return the most probable ``regime`` and its ``probability`` for each symbol and day."""
    schema = "symbol string, date date, regime_no int, probability double"
    predictions = _build_sequences(features).mapInArrow(
        partial(_predict_batches, model), schema
    )
    return predictions.select(
        "symbol",
        "date",
        get(lit(list(REGIMES)), "regime_no").alias("regime"),
        "probability",
    )


def market_regimes(flagged_bars: DataFrame) -> DataFrame:
    """Fit the regime model on daily bars with crossover flags, and label those same bars."""
    features = checkpoint(regime_features(flagged_bars))
    return predict_regimes(features, fit_regimes(features))


def _build_sequences(features: DataFrame, *extra_keys: Column) -> DataFrame:
    """Sort rows into contiguous, date-ordered sequences and add the sequence ``length``, bounded by the lookback.

    One row per day keeps Arrow batches small regardless of sequence length. Sorting by length first groups
    sequences of similar length, which minimizes padding.
    """
    length = count("*").over(Window.partitionBy("symbol", *extra_keys))
    days = features.select(length.alias("length"), "symbol", "date", *FEATURES)
    return days.sortWithinPartitions(*days.columns)


def _iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[_Chunk]:
    """Yield chunks of whole sequences: as many as fit in ``_MAX_DAYS_PER_CHUNK`` after padding, and at least one."""
    slices = []
    lengths = []
    max_length = 0
    seq_start = 0
    for batch in batches:
        length_by_row = batch["length"].to_numpy()
        slice_start = 0
        while seq_start < len(batch):
            length = int(length_by_row[seq_start])
            max_length = max(max_length, length)
            if lengths and (len(lengths) + 1) * max_length > _MAX_DAYS_PER_CHUNK:
                yield _concat_chunk([*slices, batch[slice_start:seq_start]], lengths)
                slices = []
                lengths = []
                max_length = length
                slice_start = seq_start
            lengths.append(length)
            seq_start += length
        slices.append(batch[slice_start:])
        seq_start -= len(batch)
    if lengths:
        yield _concat_chunk(slices, lengths)


def _concat_chunk(slices: list[pa.RecordBatch], lengths: list[int]) -> _Chunk:
    """Concatenate batch slices into a chunk of (table, feature matrix, sequence lengths)."""
    table = pa.Table.from_batches(slices)
    observations = np.column_stack(
        [table[name].combine_chunks().to_numpy() for name in FEATURES]
    )
    return table, observations, np.array(lengths)


def _log_densities(model: RegimeModel, observations: np.ndarray) -> np.ndarray:
    """Return the emission log-density of each day's features under each regime."""
    squared_z = (observations[:, None, :] - model.means) ** 2 / model.variances
    per_feature = -0.5 * (squared_z + np.log(2 * np.pi * model.variances))
    volatility = per_feature[:, :, 0]
    other_features = per_feature[:, :2, 1:].sum(axis=2)
    mixture = np.logaddexp(other_features[:, 0], other_features[:, 1]) - np.log(2)
    return volatility + np.column_stack([other_features, mixture])


def _forward_backward(
    model: RegimeModel, observations: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return each day's posterior regime probabilities, the expected transition counts and the log-likelihood."""
    log_density = _log_densities(model, observations)
    max_log_density = log_density.max(axis=1, keepdims=True)

    # Vectorize across sequences. Shorter ones are padded with uniform densities, which don't affect the result.
    mask = np.arange(lengths.max()) < lengths[:, None]
    density = np.ones((*mask.shape, len(REGIMES)))
    density[mask] = np.exp(log_density - max_log_density)
    forward = np.empty_like(density)
    backward = np.ones_like(density)
    scale = np.empty((*mask.shape, 1))
    prior = model.shares
    for day in range(mask.shape[1]):
        joint = prior * density[:, day]
        scale[:, day] = joint.sum(axis=1, keepdims=True)
        forward[:, day] = joint / scale[:, day]
        prior = forward[:, day] @ model.transitions
    evidence = density / scale
    for day in range(mask.shape[1] - 1, 0, -1):
        evidence[:, day] *= backward[:, day]
        backward[:, day - 1] = evidence[:, day] @ model.transitions.T

    transition_mask = mask[:, 1:]
    transition_counts = model.transitions * (
        forward[:, :-1][transition_mask].T @ evidence[:, 1:][transition_mask]
    )
    return (
        (forward * backward)[mask],
        transition_counts,
        np.log(scale[mask]).sum() + max_log_density.sum(),
    )


def _expectation_step(
    model: RegimeModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one row of sufficient statistics per non-empty partition.

    The row holds the log-likelihood, then each regime's day count, transition counts, feature sums and sums of squares.
    """
    stats = None
    for _, observations, lengths in _iter_chunks(batches):
        posteriors, transition_counts, log_likelihood = _forward_backward(
            model, observations, lengths
        )
        sums = np.column_stack(
            [
                posteriors.sum(axis=0),
                transition_counts,
                posteriors.T @ observations,
                posteriors.T @ observations**2,
            ]
        )
        stats = np.append(log_likelihood, sums) + (0 if stats is None else stats)
    if stats is not None:
        yield pa.record_batch({"sums": [stats]})


def _maximization_step(stats: np.ndarray) -> tuple[RegimeModel, float]:
    """Return the parameters fitted to the sufficient statistics, and the previous model's log-likelihood per day.

    One pseudo-observation per regime, taken from the initial model, keeps an unobserved regime from vanishing.
    """
    day_counts, transitions, sums, sum_squares = np.hsplit(
        stats[1:].reshape(len(REGIMES), -1), np.cumsum([1, len(REGIMES), len(FEATURES)])
    )
    log_likelihood = stats[0] / day_counts.sum()
    prior = _INITIAL_MODEL
    day_counts = day_counts + 1
    transitions = transitions + prior.transitions
    means = (sums + prior.means) / day_counts
    variances = np.maximum(
        (sum_squares + prior.variances + prior.means**2) / day_counts - means**2,
        _MIN_VARIANCES,
    )
    # A higher mean with a tied variance makes the volatile regime's likelihood ratio increase with volatility.
    base_volatility = np.average(means[:2, 0], weights=day_counts[:2, 0])
    means[:, 0] = (
        base_volatility,
        base_volatility,
        max(means[2, 0], base_volatility + _MIN_EXTRA_VOLATILITY),
    )
    variances[:, 0] = np.average(variances[:, 0], weights=day_counts[:, 0])
    transitions /= transitions.sum(axis=1, keepdims=True)
    return (
        RegimeModel(day_counts[:, 0] / day_counts.sum(), transitions, means, variances),
        log_likelihood,
    )


def _predict_batches(
    model: RegimeModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for table, observations, lengths in _iter_chunks(batches):
        posteriors, _, _ = _forward_backward(model, observations, lengths)
        yield pa.record_batch(
            {
                "symbol": table["symbol"].combine_chunks(),
                "date": table["date"].combine_chunks(),
                "regime_no": posteriors.argmax(axis=1).astype(np.int32),
                "probability": posteriors.max(axis=1).round(6),
            }
        )
