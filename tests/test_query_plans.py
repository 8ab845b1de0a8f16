"""Tests for the physical plan properties that the queries rely on to scale."""

import re

import pytest
from pyspark.sql.functions import col, greatest, lit, rand

from crosstide.model import SeriesSpec
from crosstide.operators.ema import with_emas
from crosstide.operators.joins import join_lookup
from crosstide.plans.backfill import read_file_candles
from crosstide.plans.exchange_emas import decode_pages, publish_candles
from crosstide.queries import dashboard, exchange, signals, storage, studies, trades
from crosstide.queries.common import AS_OF
from crosstide.sinks.datasets import Dataset
from crosstide.sources.pages import page_candles, parse_pages
from crosstide.sources.tables import read_table


def get_executed_plan(df):
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


@pytest.fixture
def plan_of(spark, data_root, settings):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    return lambda query: get_executed_plan(query(spark, str(data_root / "sf0.001")))


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (signals.crossover_flags, 2),
        (exchange.exchange_crossovers, 2),
        (trades.tick_emas, 2),
        (dashboard.signal_cards, 3),
        (dashboard.signal_cards_history, 3),
        (studies.trend_phases, 3),
        (studies.whipsaw_rates, 3),
        (studies.span_pair_sweep, 3),
        (studies.lookback_sensitivity, 3),
        (studies.intervals_with_category_stats, 3),
        (exchange.intraday_intervals, 4),
    ],
)
def test_emas_are_computed_once_and_shuffle_count_is_bounded(plan_of, query, shuffles):
    plan = plan_of(query)
    assert plan.count("MapInArrow") == 1
    assert plan.count("- Exchange ") <= shuffles
    assert not re.search(
        "SinglePartition|BatchEvalPython|CartesianProduct|NestedLoopJoin", plan
    )


def test_lookback_and_timeframe_filters_are_pushed_down(plan_of):
    assert (
        "GreaterThanOrEqual(quote_date,2015-07-04), LessThan(quote_date,2025-07-01)"
        in plan_of(signals.daily_emas)
    )
    chart_plan = plan_of(dashboard.price_and_emas_chart)
    assert (
        "EqualTo(timeframe,1d)" in chart_plan
        and "GreaterThanOrEqual(ts_ms,1435968000000)" in chart_plan
    )


def test_scans_prune_unused_columns(plan_of):
    assert (
        "struct<symbol:string,quote_date:date,adj_close:double,fetched_at:timestamp>"
        in plan_of(signals.daily_emas)
    )
    assert "ts_ms:bigint,close:double,fetched_at:timestamp>" in plan_of(
        storage.candle_gaps
    )


def count_input_scans(df, job):
    """Return how many times the job evaluates its input across all of its actions."""
    row_counter = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_counter.add(len(batch))
            yield batch

    job(df.mapInArrow(count_rows, df.schema))
    return row_counter.value / df.count()


@pytest.mark.parametrize(
    ("name", "job"),
    [
        (
            "candle_pages",
            lambda pages_df, target: decode_pages(pages_df, target).count(),
        ),
        (
            "candle_pages",
            lambda pages_df, target: publish_candles(pages_df, target, AS_OF),
        ),
        (
            "quote_files",
            lambda files_df, target: read_file_candles(files_df, target).count(),
        ),
    ],
    ids=["decode", "publish", "files"],
)
def test_raw_input_is_read_and_parsed_once(spark, data_root, tmp_path, name, job):
    raw_df = read_table(spark, str(data_root / "sf0.001"), name)
    assert count_input_scans(raw_df, lambda df: job(df, Dataset(str(tmp_path)))) == 1


def test_json_payload_is_parsed_once(plan_of):
    plan = plan_of(
        lambda spark, data_dir: page_candles(
            parse_pages(read_table(spark, data_dir, "candle_pages"))
        )
    )
    assert plan.count("from_json") == 1


def test_with_emas_scans_long_series_once_when_lengths_are_provided(spark):
    bars_df = spark.range(1000).selectExpr("id", "id % 2 AS key", "1d AS close")
    series = SeriesSpec(("key",), ("id",))
    lengths_df = spark.range(2).selectExpr("id AS key", "id * 1000000 AS count")
    assert (
        count_input_scans(
            bars_df, lambda df: with_emas(df, series, lengths=lengths_df).count()
        )
        == 1
    )


@pytest.mark.parametrize("query", [exchange.series_head, studies.near_cross_screener])
def test_top_n_limit_is_applied_before_shuffle(plan_of, query):
    assert re.search(r"WindowGroupLimit .*Partial", plan_of(query))


def test_join_lookup_uses_skew_join_for_hot_key(spark, skew_joins):
    skewed_df = spark.range(50_000).select(
        greatest(col("id") % 300, lit(150)).alias("key"), rand(1).alias("value")
    )
    lookup_df = spark.range(3000).groupBy((col("id") % 300).alias("key")).count()
    assert "skew=true" in get_executed_plan(join_lookup(skewed_df, lookup_df, ["key"]))
