"""Tests that compare each catalog query with its DuckDB reference SQL."""

import importlib
from functools import partial

import pytest

from crosstide.operators.ema import SPLIT_SERIES_CONF
from crosstide.queries.catalog import all_queries
from crosstide.session import run_concurrently
from tests.compare import assert_same_rows, run_duckdb_query

QUERIES = all_queries()
SQL_STATEMENTS = {
    name: getattr(
        importlib.import_module(f"{query.__module__}_sql"), name.upper(), None
    )
    for name, query in QUERIES.items()
}
# Approximate queries and models have no exact result. Their own test modules check error bounds and accuracy.
QUERIES_WITHOUT_SQL = {
    "approx_interval_quantiles",
    "approx_latest_emas",
    "approx_signalling_symbols",
    "approx_tick_delays",
    "market_regime_model",
    "symbol_rhythm_clusters",
    "whipsaw_classifier",
}


def check(spark, name, folder):
    result_df = QUERIES[name](spark, folder)
    expected_columns, expected_rows = run_duckdb_query(SQL_STATEMENTS[name], folder)
    assert result_df.columns == expected_columns
    assert_same_rows(result_df, expected_rows)
    return expected_rows


@pytest.mark.parametrize("name", sorted(set(QUERIES) - QUERIES_WITHOUT_SQL))
def test_query_matches_reference_sql(spark, folders, name):
    checks = (
        partial(check, spark, name, folders[dataset])
        for dataset in ("typical", "awkward", "empty")
    )
    typical_rows, edge_case_rows, _ = run_concurrently(spark, checks)
    assert typical_rows and edge_case_rows


@pytest.mark.parametrize("name", sorted(QUERIES_WITHOUT_SQL))
def test_approximate_and_model_queries_return_no_rows_for_empty_input(
    spark, folders, name
):
    assert QUERIES[name](spark, folders["empty"]).collect() == []


@pytest.mark.parametrize(
    "name",
    ["tick_emas", "exchange_crossovers", "requested_ohlcv_emas", "stream_signals"],
)
def test_result_is_unchanged_when_every_series_is_split(spark, folders, settings, name):
    settings(
        {
            SPLIT_SERIES_CONF: "always",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "61",
        }
    )
    check(spark, name, folders["awkward"])


@pytest.mark.parametrize(
    "name",
    [
        "decode_candle_pages",
        "read_quote_files",
        "fetch_windows",
        "replay_paging_cursor",
    ],
)
def test_parsing_is_unchanged_with_ansi_mode_disabled(spark, folders, settings, name):
    settings({"spark.sql.ansi.enabled": "false"})
    check(spark, name, folders["awkward"])
