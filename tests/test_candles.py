"""Tests for candle aggregation, price adjustment and gap detection."""

from datetime import datetime

import pytest

from crosstide.operators.candles import adjust_prices, exchange_bars
from crosstide.operators.quality import find_gaps
from crosstide.operators.resampling import (
    deduplicate_trades,
    resample,
    to_candles,
    to_multi_timeframe_candles,
)
from tests.builders import HOUR_MS, NAN, make_candle, table, tick
from tests.compare import assert_same_rows, collect_sorted_rows


@pytest.fixture
def trades(spark):
    ticks = [
        tick(2, "00:00:00", 5.0),
        tick(1, "00:00:00", 4.0, exchange="south", size=None),
        *[tick(3, "00:14:59.999999", 9.0)] * 2,
        tick(4, "00:15:00", 2.0),
        tick(5, "00:16:00", NAN),
        tick(6, "04:00:00", 7.0),
    ]
    return deduplicate_trades(table(spark, ticks, "ticks"))


def test_aggregates_trades_into_multi_timeframe_candles(trades):
    assert_same_rows(
        to_multi_timeframe_candles(trades, ["4h", "15m"]).drop("symbol"),
        [
            ("15m", datetime(2020, 1, 1, 0, 0), 4.0, 9.0, 4.0, 9.0, 2.0, 3),
            ("15m", datetime(2020, 1, 1, 0, 15), 2.0, 2.0, 2.0, 2.0, 1.0, 1),
            ("15m", datetime(2020, 1, 1, 4, 0), 7.0, 7.0, 7.0, 7.0, 1.0, 1),
            ("4h", datetime(2020, 1, 1, 0, 0), 4.0, 9.0, 2.0, 2.0, 3.0, 4),
            ("4h", datetime(2020, 1, 1, 4, 0), 7.0, 7.0, 7.0, 7.0, 1.0, 1),
        ],
    )


def test_rejects_unparseable_or_non_divisible_timeframes(trades):
    with pytest.raises(ValueError, match="m, h or d"):
        to_candles(trades, "1M")
    with pytest.raises(ValueError, match="whole bars"):
        to_multi_timeframe_candles(trades, ["2h", "3h"])


def test_resamples_candles_to_target_timeframe(spark):
    hourly_df = table(
        spark,
        [make_candle(hour * HOUR_MS, float(hour)) for hour in range(1, 7)],
        "exchange_candles",
    )
    resampled_df = resample(
        hourly_df.selectExpr("*", "timestamp_millis(ts_ms) AS ts"), {"1h": "6h"}
    )
    assert collect_sorted_rows(
        resampled_df.select("timeframe", "bars", "open", "close")
    ) == [("6h", 1, 6.0, 6.0), ("6h", 5, 1.0, 5.0)]


def test_scales_prices_by_close_adjustment_factor(spark):
    rows = [
        (8.0, 12.0, None, 10.0, 5.0),
        (8.0, 12.0, 6.0, 0.0, 5.0),
        (8.0, 12.0, 6.0, 0.0, None),
    ]
    adjusted_df = adjust_prices(
        table(
            spark,
            rows,
            "open double, high double, low double, close double, adj_close double",
        )
    )
    assert_same_rows(
        adjusted_df,
        [(4.0, 6.0, None, 5.0), (8.0, 12.0, 6.0, 5.0), (None, None, None, None)],
    )


def test_finds_gaps_within_and_across_blocks(spark):
    rows = [
        make_candle(ms, 1.0)
        for ms in (0, 1, 2 * HOUR_MS + 5, 3 * HOUR_MS, 5000 * HOUR_MS)
    ]
    rows += [
        make_candle(HOUR_MS, 1.0, "2020-01-01"),
        make_candle(HOUR_MS, None),
        make_candle(6000 * HOUR_MS, NAN),
    ]
    gaps_df = find_gaps(exchange_bars(table(spark, rows, "exchange_candles")))
    expected = [(datetime(1970, 1, 1, 1), 1), (datetime(1970, 1, 1, 4), 4996)]
    assert collect_sorted_rows(gaps_df.select("gap_start", "missing_bars")) == expected
