"""Tests that approximate queries stay within their documented error bounds."""

import bisect
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, expr, lit

from crosstide.analytics.cycles import interval_quantiles
from crosstide.analytics.market import approx_symbols_with_signals
from crosstide.analytics.trading import latest_emas
from crosstide.model import TRADES
from crosstide.operators.ema import with_emas
from crosstide.queries import signals_sql, studies, trades, trades_sql
from tests import brute_force
from tests.builders import at, table
from tests.compare import collect_sorted_rows, run_duckdb_query

parametrize_datasets = pytest.mark.parametrize("tables", ["typical", "awkward"])


def group_by_key(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return {key: sorted(values) for key, values in groups.items()}


def assert_rank_within_tolerance(sorted_values, estimate, quantile, tolerance):
    lower_rank = bisect.bisect_left(sorted_values, estimate)
    upper_rank = bisect.bisect_right(sorted_values, estimate)
    assert (
        lower_rank < upper_rank
        and lower_rank <= (quantile + tolerance) * len(sorted_values)
        and upper_rank >= (quantile - tolerance) * len(sorted_values)
    )


@parametrize_datasets
def test_interval_quantile_rank_error_is_within_one_percent(spark, folders, tables):
    intervals_by_code = group_by_key(
        (row[1], row[-1])
        for row in run_duckdb_query(signals_sql.CROSSOVER_INTERVALS, folders[tables])[1]
    )
    result = collect_sorted_rows(
        studies.approx_interval_quantiles(spark, folders[tables])
    )
    assert len(result) == 6 * len(intervals_by_code)
    for code, percentile, count, days in result:
        assert count == len(intervals_by_code[code])
        assert_rank_within_tolerance(
            intervals_by_code[code], days, percentile / 100, 0.01
        )


def test_interval_quantiles_stay_accurate_after_sketch_compression(spark):
    intervals_df = spark.range(365_000).selectExpr(
        "1 AS category_num", "int(id * 7919 % 3650) AS days_between"
    )
    for _, percentile, _, days in collect_sorted_rows(interval_quantiles(intervals_df)):
        assert abs(days / 3650 - percentile / 100) < 0.01


@parametrize_datasets
def test_tick_delay_rank_error_is_within_one_per_mille(spark, folders, tables):
    query = """
        SELECT DISTINCT seq, exchange_id, make_timestamp(epoch_us(ts))::DATE, epoch_us(received_at) - epoch_us(ts)
        FROM ticks"""
    delays = group_by_key(
        (row[1:3], row[3] // 1000)
        for row in run_duckdb_query(query, folders[tables])[1]
    )
    result = collect_sorted_rows(trades.approx_tick_delays(spark, folders[tables]))
    assert len(result) == 4 * len(delays)
    for exchange, date, per_mille, count, delay in result:
        assert count == len(delays[exchange, date])
        assert_rank_within_tolerance(
            delays[exchange, date], delay, per_mille / 1000, 0.001
        )


@parametrize_datasets
def test_latest_emas_are_within_error_bound(spark, folders, tables):
    exact_rows = run_duckdb_query(trades_sql.TICK_EMAS, folders[tables])[1]
    trades_by_symbol = group_by_key(
        (symbol, (ts, seq, *values)) for seq, symbol, ts, *values in exact_rows
    )
    result = collect_sorted_rows(trades.approx_latest_emas(spark, folders[tables]))
    assert len(result) == len(trades_by_symbol)
    for symbol, last_ts, last_price, *approx_emas in result:
        ts, _, price, *exact_emas = trades_by_symbol[symbol][-1]
        prices = [trade[2] for trade in trades_by_symbol[symbol]]
        assert (last_ts, last_price) == (ts, price)
        assert approx_emas == pytest.approx(
            exact_emas, rel=1e-9, abs=1e-5 * (max(prices) - min(prices))
        )


def test_latest_emas_account_for_old_outlier_trade(spark):
    prices = [1e12] + [1.0] * 3000
    rows = [("A", at("2020-01-01"), seq, price) for seq, price in enumerate(prices)]
    result_df = latest_emas(
        table(spark, rows, "symbol string, ts timestamp, seq long, price double")
    )
    assert result_df.first().ema_200 == pytest.approx(
        brute_force.emas(prices, 200)[-1], rel=1e-12
    )


def test_latest_emas_of_hot_symbol_match_emas_at_last_trade(spark):
    skewed_df = spark.range(200_001).selectExpr(
        "if(id < 200000, 'busy', 'quiet') AS symbol",
        "timestamp_seconds(0) AS ts",
        "id AS seq",
        "double(id % 997) AS price",
    )
    last_trades_df = (
        with_emas(skewed_df, TRADES, price="price").filter("seq >= 199999").drop("seq")
    )
    assert collect_sorted_rows(latest_emas(skewed_df)) == collect_sorted_rows(
        last_trades_df
    )
    exact_ema = brute_force.emas([float(seq % 997) for seq in range(200_000)], 200)[-1]
    assert [row[-1] for row in collect_sorted_rows(last_trades_df)] == pytest.approx(
        [exact_ema, 200_000 % 997], rel=1e-12
    )


@parametrize_datasets
def test_counts_distinct_signalling_symbols_per_period(spark, folders, tables):
    events = run_duckdb_query(signals_sql.CROSSOVER_SUMMARY, folders[tables])[1]
    period_formats = ("%Y-%m", "%Y", "all")
    symbols_by_key = group_by_key(
        ((date.strftime(fmt), code), symbol)
        for symbol, date, code, *_ in events
        for fmt in period_formats
    )
    result = collect_sorted_rows(
        studies.approx_signalling_symbols(spark, folders[tables])
    )
    assert sorted(result) == sorted(
        (*key, len(symbols), len(set(symbols)))
        for key, symbols in symbols_by_key.items()
    )


def test_distinct_symbol_count_is_within_five_percent_at_high_cardinality(spark):
    events_df = spark.range(400_000).select(
        (col("id") % 200_001).cast("string").alias("symbol"),
        expr("add_months(DATE '2020-01-01', int(id % 2)) AS date"),
        lit(1).alias("category_num"),
    )
    counts_by_period = dict(
        collect_sorted_rows(
            approx_symbols_with_signals(events_df).select("period", "symbols")
        )
    )
    assert counts_by_period == pytest.approx(
        dict.fromkeys(["2020-01", "2020-02", "2020", "all"], 200_000), rel=0.05
    )
