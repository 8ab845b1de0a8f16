"""Models of the waiting time between crossovers of the same category."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    exp,
    lead,
    log,
    regr_intercept,
    regr_slope,
    when,
)

from crosstide.functions.windows import date_window
from crosstide.scratch import checkpoint

_WEIBULL_SCHEMA = (
    "category_num int, interval_count bigint, shape double, scale_days double"
)


def fit_weibull(intervals: DataFrame) -> DataFrame:
    """Fit a Weibull distribution by maximum likelihood to each category with at least two distinct interval lengths.

    A ``shape`` above 1 means an increasing hazard rate: a signal becomes more likely the longer it has been absent.
    The likelihood needs only the count of each length, so group size is bounded by the number of days in the lookback.
    """
    length_counts = (
        intervals.where(col("days_between") > 0)
        .groupBy("category_num", "days_between")
        .count()
    )
    return length_counts.groupBy("category_num").applyInPandas(
        _fit_weibull_group, _WEIBULL_SCHEMA
    )


def forecast_intervals(intervals: DataFrame) -> DataFrame:
    """Predict the next interval for each symbol and category from its latest interval.

    Fits a log-log regression of each interval on the previous one, pooled across symbols. If a category's previous
    intervals have zero variance, the slope is undefined and ``predicted_days`` is null.
    """
    next_interval = lead("days_between").over(date_window("category_num"))
    pairs = checkpoint(
        intervals.select(
            "symbol",
            "category_num",
            "date",
            "days_between",
            next_interval.alias("_next"),
        )
    )
    log_current = log("days_between")
    log_next = log("_next")
    coefficients = (
        pairs.where(col("_next").isNotNull())
        .groupBy("category_num")
        .agg(
            regr_intercept(log_next, log_current).alias("_intercept"),
            when(
                F.min("days_between") < F.max("days_between"),
                regr_slope(log_next, log_current),
            ).alias("_slope"),
        )
    )
    # There is one regression per category, so at most four rows are broadcast.
    latest = pairs.where(col("_next").isNull()).join(
        broadcast(coefficients), "category_num", "left"
    )
    return latest.select(
        "symbol",
        "category_num",
        col("date").alias("last_date"),
        col("days_between").alias("last_gap"),
        exp(col("_intercept") + col("_slope") * log_current).alias("predicted_days"),
    )


def _fit_weibull_group(lengths: pd.DataFrame) -> pd.DataFrame:
    if len(lengths) < 2:
        return pd.DataFrame()
    lengths = lengths.sort_values("days_between")
    counts = lengths["count"].to_numpy()
    max_length = lengths["days_between"].iloc[-1]
    # Normalize by the maximum length so that exponentiation cannot overflow.
    log_lengths = np.log(lengths["days_between"].to_numpy() / max_length)

    # The gradient of the profile log-likelihood decreases monotonically in the shape, so bisection finds its root.
    low, high = 1e-6, 1e18
    for _ in range(64):
        shape = np.sqrt(low * high)
        weights = counts * np.exp(shape * log_lengths)
        gradient = (
            1 / shape
            + np.average(log_lengths, weights=counts)
            - np.average(log_lengths, weights=weights)
        )
        low, high = (shape, high) if gradient > 0 else (low, shape)
    scale = max_length * (weights.sum() / counts.sum()) ** (1 / shape)
    return (
        lengths[["category_num"]]
        .head(1)
        .assign(interval_count=counts.sum(), shape=shape, scale_days=scale)
    )
