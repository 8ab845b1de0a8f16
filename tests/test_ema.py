"""Tests for the Spark EMA operator, with and without series splitting."""

from decimal import Decimal

import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, sin, spark_partition_id, when

from crosstide.model import DAILY, SeriesSpec
from crosstide.operators.crossovers import detect_crossovers
from crosstide.operators.ema import (
    SPLIT_SERIES_CONF,
    next_state_columns,
    track_emas,
    with_emas,
)
from crosstide.operators.sizing import build_long_series_predicate
from tests import brute_force
from tests.builders import INF, NAN, bars, day, random_walk, table
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.faults import drop_shuffle_and_cache_blocks

SERIES_BY_ID = SeriesSpec(("key",), ("id",))


@pytest.fixture(params=["never", "always"])
def either_way(request, settings):
    """Run with both split strategies, using partitions and Arrow batches small enough to hit every boundary case."""
    settings(
        {
            SPLIT_SERIES_CONF: request.param,
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
        }
    )


def make_skewed_df(spark, num_rows):
    """Return a DataFrame with half of its rows in series 0 and the rest spread over 100 short series."""
    key = when(col("id") % 2 == 0, 0).otherwise(col("id") % 200)
    return spark.range(num_rows).select(
        "id", key.alias("key"), (sin(col("id") / 500) + 2).alias("close")
    )


def test_emas_are_seeded_with_first_price(spark, either_way):
    result_df = with_emas(bars(spark, A=[100.0, 90.0, 120.0]), DAILY).select(
        "date", "ema_20", "ema_50", "ema_200"
    )
    expected = [
        (day(0), 100.0, 100.0, 100.0),
        (day(1), 99.047619, 99.607843, 99.900498),
        (day(2), 101.043084, 100.407536, 100.100493),
    ]
    assert_same_rows(result_df, expected, tolerance=1e-8)


def test_missing_price_forward_fills_ema_and_decays_its_weight(spark, either_way):
    prices = {
        name: [missing, 10.0, missing, 20.0, 30.0]
        for name, missing in (("null", None), ("nan", NAN), ("inf", INF))
    }
    result_df = with_emas(bars(spark, **prices), DAILY, spans=[7]).select(
        "symbol", "date", "ema_7"
    )
    expected_emas = [None, 10.0, 10.0, 170 / 13, 225 / 13]
    assert_same_rows(
        result_df,
        [
            (name, day(index), value)
            for name in prices
            for index, value in enumerate(expected_emas)
        ],
    )


def test_ema_of_constant_price_is_exact(spark, either_way):
    result_df = with_emas(bars(spark, A=[0.1, 0.1, None] * 100), DAILY)
    assert collect_sorted_rows(
        result_df.select("ema_20", "ema_50", "ema_200").distinct()
    ) == [(0.1, 0.1, 0.1)]


def test_ema_state_carries_across_gaps_longer_than_a_partition(spark, either_way):
    prices = {
        "A": [None] * 60 + random_walk(30, 1) + [None] * 130 + random_walk(40, 2),
        "B": [7.0],
        "C": [None] * 9,
    }
    expected = [
        (symbol, day(index), value)
        for symbol, closes in prices.items()
        for index, value in enumerate(brute_force.emas(closes, 200))
    ]
    assert_same_rows(
        with_emas(bars(spark, **prices), DAILY).select("symbol", "date", "ema_200"),
        expected,
        1e-13,
    )


def test_null_keys_form_a_series_and_decimals_are_cast_to_double(spark, either_way):
    rows = [
        (None, 1, Decimal("1.00")),
        (None, 2, Decimal("3.00")),
        ("", 3, Decimal("9.00")),
    ]
    result_df = with_emas(
        table(spark, rows, "key string, id int, close decimal(5, 2)"),
        SERIES_BY_ID,
        spans=[3],
    )
    assert_same_rows(result_df.select("id", "ema_3"), [(1, 1.0), (2, 2.0), (3, 9.0)])


def test_resuming_from_saved_state_matches_full_recompute(spark, either_way):
    bars_df = bars(
        spark,
        A=random_walk(40, 1) + [None] * 20 + random_walk(40, 2),
        B=[None] * 70 + [1.0, 2.0],
    )
    full_df = track_emas(bars_df, DAILY)
    state_df = (
        full_df.where(col("date") == day(49))
        .withColumns(next_state_columns())
        .drop("close", "complete")
    )
    incremental_df = track_emas(
        bars_df.where(col("date") > day(49)), DAILY, state=state_df
    )
    assert_same_rows(
        incremental_df.where(col("complete").isNotNull()),
        full_df.where(col("date") > day(49)),
        0,
    )


def test_splits_only_long_series_across_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = make_skewed_df(spark, 300_000)
    assert collect_sorted_rows(
        df.where(build_long_series_predicate(df, SERIES_BY_ID)).select("key").distinct()
    ) == [(0,)]
    assert build_long_series_predicate(df.where("key > 0"), SERIES_BY_ID) is None

    result_pdf = (
        with_emas(df, SERIES_BY_ID, spans=[200])
        .withColumn("task", spark_partition_id())
        .toPandas()
    )
    result_pdf = result_pdf.sort_values(["key", "id"], ignore_index=True)
    expected = (
        result_pdf.groupby("key")["close"]
        .ewm(span=200, adjust=False)
        .mean()
        .reset_index(drop=True)
    )
    pd.testing.assert_series_equal(
        result_pdf["ema_200"], expected, check_names=False, rtol=1e-12
    )
    assert (
        len(result_pdf) == 300_000 and result_pdf["task"].value_counts().max() < 50_000
    )


@pytest.mark.parametrize("flat_bars", [1500, 12_000])
def test_crossovers_after_flat_runs_are_independent_of_partitioning(
    spark, settings, flat_bars
):
    prices = [100.0]
    while len(prices) < 150_000:
        prices += random_walk(3000, len(prices), prices[-1], step=0.002)
        prices += prices[-1:] * flat_bars
    pdf = pd.DataFrame(
        {"key": 0, "id": range(len(prices)), "close": prices, "complete": True}
    )
    emas = {
        span: pdf["close"].ewm(span=span, adjust=False).mean() for span in (20, 50, 200)
    }
    short_spread = emas[20] - emas[50]
    long_spread = emas[50] - emas[200]
    expected = []
    for code, spread in enumerate(
        [short_spread, -short_spread, long_spread, -long_spread], start=1
    ):
        expected += [
            (bar_id, code) for bar_id in pdf["id"][(spread.shift() < 0) & (spread > 0)]
        ]

    df = spark.createDataFrame(pa.table(pdf))
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    for strategy, num_partitions in [
        ("never", 8),
        ("auto", 8),
        ("auto", 16),
        ("always", 8),
        ("always", 16),
        ("always", 40),
    ]:
        settings(
            {
                SPLIT_SERIES_CONF: strategy,
                "spark.sql.shuffle.partitions": num_partitions,
            }
        )
        assert_same_rows(
            detect_crossovers(df, SERIES_BY_ID).select("id", "category_num"), expected
        )


def test_split_emas_recover_from_lost_shuffle_and_cache_blocks(spark, settings):
    df = make_skewed_df(spark, 5000)
    expected = collect_sorted_rows(with_emas(df, SERIES_BY_ID))
    settings(
        {
            SPLIT_SERIES_CONF: "always",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    result_df = with_emas(df, SERIES_BY_ID)
    drop_shuffle_and_cache_blocks(spark)
    assert_same_rows(result_df, expected, 0)


def test_series_stay_colocated_after_skew_join_on_series_key(
    spark, settings, skew_joins
):
    settings({SPLIT_SERIES_CONF: "never"})
    df = make_skewed_df(spark, 20_000)
    joined_df = df.join(spark.range(200).select(col("id").alias("key")), "key")
    assert_same_rows(
        *(
            with_emas(input_df, SERIES_BY_ID).select("id", "ema_20")
            for input_df in (joined_df, df)
        )
    )


@pytest.mark.parametrize("spans", [[], [0], [20, 20]])
def test_rejects_invalid_spans(spark, spans):
    with pytest.raises(ValueError, match="spans"):
        with_emas(bars(spark, A=[1.0]), DAILY, spans)


def test_rejects_unknown_split_strategy(spark, settings):
    settings({SPLIT_SERIES_CONF: "sometimes"})
    with pytest.raises(ValueError, match="sometimes"):
        with_emas(bars(spark, A=[1.0]), DAILY)
