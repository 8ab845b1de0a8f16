"""Queries that fit statistical and machine learning models to the daily signals of all symbols."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from crosstide.models.regimes import market_regimes
from crosstide.models.rhythms import cluster_profiles, interval_profiles
from crosstide.models.waiting_times import fit_weibull, forecast_intervals
from crosstide.models.whipsaws import score_whipsaws
from crosstide.queries.common import AS_OF, load_feed_flags, load_feed_intervals


def interval_weibull_fit(
    spark: SparkSession, sf_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Fit a Weibull distribution to each category's intervals to show whether the hazard rate rises over time."""
    return fit_weibull(load_feed_intervals(spark, sf_dir, as_of))


def next_interval_forecast(
    spark: SparkSession, sf_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Forecast the next interval per symbol and crossover category from the most recent one."""
    return forecast_intervals(load_feed_intervals(spark, sf_dir, as_of))


def whipsaw_classifier(
    spark: SparkSession,
    sf_dir: str,
    as_of: date = AS_OF,
    train_before: date = date(2024, 1, 1),
) -> DataFrame:
    """Score the short-term crossovers on or after ``train_before`` by their risk of reversing within ten days."""
    return score_whipsaws(load_feed_flags(spark, sf_dir, as_of), train_before)


def symbol_rhythm_clusters(
    spark: SparkSession, sf_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Group symbols into four clusters by interval histogram shape, ordered from shortest to longest intervals."""
    return cluster_profiles(
        interval_profiles(load_feed_intervals(spark, sf_dir, as_of))
    ).drop("profile")


def market_regime_model(
    spark: SparkSession, sf_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Label each symbol's days as trending, consolidating or volatile using a hidden Markov model."""
    return market_regimes(load_feed_flags(spark, sf_dir, as_of))
