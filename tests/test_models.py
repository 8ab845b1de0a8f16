"""Tests for the models: fitting on data with known ground truth and performance on held-out data."""

import math
import random
import tracemalloc
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, explode, lit, pmod, sequence

from crosstide.model import DAILY
from crosstide.models import regimes
from crosstide.models.regimes import (
    FEATURES,
    REGIMES,
    fit_regimes,
    predict_regimes,
    regime_features,
)
from crosstide.models.rhythms import cluster_profiles, interval_profiles
from crosstide.models.waiting_times import fit_weibull, forecast_intervals
from crosstide.models.whipsaws import score_whipsaws
from crosstide.operators.crossovers import flag_crossovers
from crosstide.queries import learning, signals_sql
from crosstide.queries.common import AS_OF, load_feed_flags
from crosstide.scratch import checkpoint
from tests.builders import ZIGZAG_PRICES, bars, day, random_walk, table
from tests.compare import assert_same_rows, collect_sorted_rows, run_duckdb_query


def make_intervals(spark, rows):
    """Build an intervals DataFrame from (symbol, category, days) tuples, assigning consecutive dates."""
    dated_rows = [(*row, day(i)) for i, row in enumerate(rows)]
    return table(
        spark,
        dated_rows,
        "symbol string, category_num int, days_between int, date date",
    )


def random_features(spark, days_by_symbol):
    """Generate pseudo-random regime features between 0 and 2 for the given number of days per symbol."""
    symbols_df = table(spark, list(days_by_symbol.items()), "symbol string, days int")
    days_df = symbols_df.select(
        "symbol", explode(sequence(lit(1), "days")).alias("number")
    )
    feature_cols = (
        (pmod(F.hash("symbol", "number", lit(name)), 200) / 100).alias(name)
        for name in FEATURES
    )
    return days_df.select(
        "symbol", date_add(lit(day(0)), "number").alias("date"), *feature_cols
    )


def test_weibull_fit_recovers_distribution_parameters(spark):
    rng = random.Random(1)
    samples = [
        ("A", 1, max(1, round(rng.weibullvariate(300, 1.7)))) for _ in range(20_000)
    ]
    nearly_equal = [("A", 3, 3000)] * 50 + [("A", 3, 3001)]
    all_equal = [("A", 2, 9)] * 3
    fits = {
        row[0]: row[1:]
        for row in collect_sorted_rows(
            fit_weibull(make_intervals(spark, samples + all_equal + nearly_equal))
        )
    }
    assert fits[1] == pytest.approx((20_000, 1.7, 300), rel=0.02)
    assert 2 not in fits
    assert fits[3][1] > 1000 and 3000 < fits[3][2] < 3001


def test_forecast_extrapolates_exact_linear_fit_and_is_null_without_a_fit(spark):
    rows = [
        ("A", 1, 2),
        ("A", 1, 4),
        ("A", 1, 8),
        ("B", 1, 50),
        ("A", 2, 7),
        ("A", 2, 7),
        ("A", 2, 9),
    ]
    forecast_df = forecast_intervals(make_intervals(spark, rows)).select(
        "symbol", "category_num", "predicted_days"
    )
    assert_same_rows(forecast_df, [("A", 1, 16.0), ("B", 1, 100.0), ("A", 2, None)])


def test_whipsaw_classifier_separates_classes_on_held_out_dates(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scored_pdf = learning.whipsaw_classifier(spark, data_dir).toPandas()
    positives = scored_pdf["whipsaw"].sum()
    negatives = (~scored_pdf["whipsaw"]).sum()
    roc_auc = (
        scored_pdf["score"].rank()[scored_pdf["whipsaw"]].mean() - (positives + 1) / 2
    ) / negatives
    assert (
        min(positives, negatives) >= 100
        and roc_auc >= 0.7
        and scored_pdf["score"].between(0, 1).all()
    )

    labels_sql = f"""
        WITH flags AS MATERIALIZED ({signals_sql.CROSSOVER_FLAGS}), crosses AS (FROM flags WHERE bullish OR bearish)
        SELECT symbol, date, 2 - bullish::INT, EXISTS (
            FROM crosses o WHERE o.symbol = e.symbol AND o.bullish <> e.bullish AND o.date - e.date BETWEEN 1 AND 10)
        FROM crosses e
        WHERE year(date) >= 2024 AND date + 10 <= (SELECT max(date) FROM flags WHERE symbol = e.symbol)"""
    assert_same_rows(
        list(scored_pdf.drop(columns="score").itertuples(index=False)),
        run_duckdb_query(labels_sql, data_dir)[1],
    )


def test_whipsaw_scores_have_no_lookahead_bias(spark, folders):
    flags_df = load_feed_flags(spark, folders["awkward"], AS_OF)
    all_scores = collect_sorted_rows(score_whipsaws(flags_df, date(2024, 1, 1)))
    earlier_scores = collect_sorted_rows(
        score_whipsaws(flags_df.where(col("date") < date(2024, 6, 1)), date(2024, 1, 1))
    )
    assert earlier_scores and set(earlier_scores) < set(all_scores)


def test_whipsaw_score_is_one_half_without_training_data(spark):
    scored_df = score_whipsaws(
        flag_crossovers(bars(spark, Z=ZIGZAG_PRICES * 3), DAILY), train_before=day(0)
    )
    assert collect_sorted_rows(scored_df.select("score").distinct()) == [(0.5,)]


def test_rhythm_clusters_converge_and_are_independent_of_partitioning(
    spark, data_root, settings
):
    data_dir = str(data_root / "sf0.1")
    assignments = collect_sorted_rows(learning.symbol_rhythm_clusters(spark, data_dir))
    bin_counts = {symbol: np.zeros(21) for symbol, *_ in assignments}
    for symbol, *_, days in run_duckdb_query(signals_sql.CROSSOVER_INTERVALS, data_dir)[
        1
    ]:
        bin_counts[symbol][min(days // 50, 20)] += 1
    profiles = {symbol: counts / counts.sum() for symbol, counts in bin_counts.items()}
    centroids = [
        np.mean([profiles[row[0]] for row in assignments if row[2] == cluster], axis=0)
        for cluster in range(4)
    ]

    assert {row[2] for row in assignments} == {0, 1, 2, 3}
    assert (np.diff(np.array(centroids) @ np.arange(21)) > 0).all()
    for symbol, interval_count, cluster, distance in assignments:
        distances = [math.dist(profiles[symbol], centroid) for centroid in centroids]
        assert interval_count == bin_counts[symbol].sum()
        assert (
            distance == pytest.approx(distances[cluster], abs=1e-9)
            and distance <= min(distances) + 1e-4
        )

    settings(
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    assert (
        collect_sorted_rows(learning.symbol_rhythm_clusters(spark, data_dir))
        == assignments
    )


def test_cluster_count_does_not_exceed_distinct_profiles(spark):
    same_profile_rows = [
        (symbol, 1, days) for symbol in "ABC" for days in [10] * 19 + [60, 110]
    ]
    clusters_df = cluster_profiles(
        interval_profiles(make_intervals(spark, [*same_profile_rows, ("D", 1, 2000)]))
    )
    expected = [("A", 0, 0.0), ("B", 0, 0.0), ("C", 0, 0.0), ("D", 1, 0.0)]
    assert_same_rows(clusters_df.select("symbol", "cluster_no", "distance"), expected)


def test_regime_model_generalizes_to_held_out_symbols(spark):
    rng = random.Random(3)
    prices = {}
    true_regimes = {}
    for i in range(16):
        symbol, log_price, scale = f"S{i:02}", 0.0, rng.uniform(0.003, 0.02)
        prices[symbol] = []
        for regime in rng.sample(REGIMES * 2, 6):
            mean_level = log_price
            drift = rng.choice([-0.7, 0.7]) * (regime == "trending")
            for _ in range(200):
                mean_reversion = (
                    0.0 if regime == "trending" else 0.2 * (mean_level - log_price)
                )
                log_price += mean_reversion + scale * rng.gauss(
                    drift, 4.0 if regime == "volatile" else 1.0
                )
                true_regimes[symbol, day(len(prices[symbol]))] = regime
                prices[symbol].append(100 * math.exp(log_price))

    features_df = checkpoint(
        regime_features(flag_crossovers(bars(spark, **prices), DAILY))
    )
    is_held_out = col("symbol") >= "S10"
    predictions = collect_sorted_rows(
        predict_regimes(
            features_df.where(is_held_out), fit_regimes(features_df.where(~is_held_out))
        )
    )
    assert len(predictions) == 6 * 1200
    assert (
        np.mean(
            [
                regime == true_regimes[symbol, date]
                for symbol, date, regime, _ in predictions
            ]
        )
        > 0.8
    )


def test_fit_regimes_raises_when_not_converged(spark):
    features_df = checkpoint(
        regime_features(flag_crossovers(bars(spark, A=random_walk(300, 1)), DAILY))
    )
    with pytest.raises(ArithmeticError, match="2 passes"):
        fit_regimes(features_df, max_passes=2)


@pytest.mark.parametrize(
    "lengths", [[3650] * 150, [3650] + [2] * 500], ids=["all long", "one long"]
)
def test_regime_prediction_uses_bounded_memory_per_task(spark, lengths):
    features_df = random_features(
        spark, {f"S{i}": length for i, length in enumerate(lengths)}
    )
    batches = (
        regimes._build_sequences(features_df)
        .toArrow()
        .combine_chunks()
        .to_batches(10_000)
    )
    tracemalloc.start()
    try:
        prediction_count = sum(
            map(len, regimes._predict_batches(regimes._INITIAL_MODEL, batches))
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert prediction_count == sum(lengths) and peak_bytes < 50e6


def test_regimes_are_independent_of_arrow_batch_size(spark, settings):
    features_df = checkpoint(
        random_features(spark, {None: 400, "A": 400, "B": 7, "C": 1, "D": 900})
    )
    expected = collect_sorted_rows(
        predict_regimes(features_df, fit_regimes(features_df))
    )
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    assert len(expected) == 1708
    assert_same_rows(predict_regimes(features_df, fit_regimes(features_df)), expected)


def test_regime_labels_are_consistent_with_feature_means_on_typical_data(
    spark, folders
):
    features_df = checkpoint(
        regime_features(load_feed_flags(spark, folders["typical"], AS_OF))
    )
    labelled_df = predict_regimes(features_df, fit_regimes(features_df)).join(
        features_df, ["symbol", "date"]
    )
    means = labelled_df.drop("symbol", "date").toPandas().groupby("regime").mean()
    trending, consolidating, volatile = (means.loc[regime] for regime in REGIMES)
    assert volatile["volatility"] > 1.25 * max(
        trending["volatility"], consolidating["volatility"]
    )
    assert trending["short_spread"] > 1.25 * consolidating["short_spread"]
    assert consolidating["cross_rate"] > 1.25 * trending["cross_rate"]


def test_every_complete_day_is_labelled_and_flat_price_is_consolidating(spark, folders):
    labels_pdf = learning.market_regime_model(spark, folders["awkward"]).toPandas()
    expected_keys = [
        row[:2]
        for row in run_duckdb_query(signals_sql.CROSSOVER_FLAGS, folders["awkward"])[1]
    ]
    assert_same_rows(list(zip(labels_pdf["symbol"], labels_pdf["date"])), expected_keys)
    assert (
        set(labels_pdf["regime"]) == set(REGIMES)
        and labels_pdf["probability"].between(1 / 3, 1).all()
    )
    assert set(labels_pdf[labels_pdf["symbol"] == "FLAT"]["regime"]) == {
        "consolidating"
    }
