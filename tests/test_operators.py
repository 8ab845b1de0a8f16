"""Tests for the generic operators: deduplication, range filters, sorting, joins, medians and connected components."""

import random
import statistics
from datetime import timedelta

import pytest

from crosstide.model import DAILY
from crosstide.operators.candles import normalize_candles
from crosstide.operators.components import connected_components, build_edges_by_key
from crosstide.operators.joins import build_nearest_date_lookup
from crosstide.operators.markets import deduplicate_markets
from crosstide.operators.medians import compute_exact_median
from crosstide.operators.ordering import sort_by_series_and_time, head
from crosstide.operators.ranges import filter_lookback
from crosstide.operators.selection import filter_by_values
from crosstide.operators.versions import get_latest_versions
from tests.builders import bars, day, epoch_ms, utc_midnight, table
from tests.compare import assert_same_rows, collect_sorted_rows


@pytest.mark.parametrize("newest_by", [["version"], ["version", "note"]])
def test_get_latest_versions_keeps_entire_latest_row(spark, newest_by):
    rows = [
        (1, 1, 5.0, "old"),
        (1, 2, None, "new"),
        (1, 2, None, "new"),
        (2, 1, 7.0, "only"),
    ]
    versions_df = table(spark, rows, "key int, version int, `a.b` double, note string")
    assert_same_rows(get_latest_versions(versions_df, ["key"], newest_by), rows[2:])


def test_normalize_candles_lowercases_and_casts_value_columns(spark):
    feed_df = table(spark, [("A", "1.5", 7)], "Symbol string, Close string, Volume int")
    normalized_df = normalize_candles(feed_df, ["close", "volume"])
    assert normalized_df.dtypes == [
        ("Symbol", "string"),
        ("close", "double"),
        ("volume", "double"),
    ]
    assert collect_sorted_rows(normalized_df) == [("A", 1.5, 7.0)]


@pytest.mark.parametrize("column", ["date", "ts", "ms"])
def test_lookback_includes_start_and_excludes_end(spark, column):
    timestamps = [
        utc_midnight(day(n)) + timedelta(milliseconds=offset_ms)
        for n in (3, 10)
        for offset_ms in (-1, 0)
    ]
    rows = [(i, ts.date(), ts, epoch_ms(ts)) for i, ts in enumerate(timestamps)]
    df = table(spark, rows, "n int, date date, ts timestamp, ms long")
    assert collect_sorted_rows(filter_lookback(df, column, day(10), 7).select("n")) == [
        (1,),
        (2,),
    ]


def test_lookback_requires_positive_days_and_time_column(spark):
    with pytest.raises(ValueError, match="at least one day"):
        filter_lookback(bars(spark, A=[1.0]), "date", day(1), 0)
    with pytest.raises(TypeError, match="string"):
        filter_lookback(bars(spark, A=[1.0]), "symbol", day(1))


def test_sorts_series_and_returns_first_rows_per_series(spark):
    bars_df = bars(spark, B=[4.0], A=[1.0, 2.0, 3.0])
    assert [row.close for row in sort_by_series_and_time(bars_df, DAILY).collect()] == [
        1.0,
        2.0,
        3.0,
        4.0,
    ]
    head_df = head(bars_df, DAILY, 2).select("symbol", "position", "close")
    assert_same_rows(head_df, [("A", 1, 1.0), ("A", 2, 2.0), ("B", 1, 4.0)])


def test_filter_by_values_accepts_list_string_dataframe_or_none(spark):
    bars_df = bars(spark, AB=[1.0], A=[2.0], a=[3.0])
    filters = [["A"], "AB", bars(spark, a=[1.0, 1.0]), [], None]
    matched_symbols = [
        sorted(row.symbol for row in filter_by_values(bars_df, symbol=values).collect())
        for values in filters
    ]
    assert matched_symbols == [["A"], ["AB"], ["a"], [], ["A", "AB", "a"]]


def test_deduplicate_markets_keeps_one_row_per_pair(spark):
    rows = [
        (market_id, "north", "AAA/USD", "AAA", "USD", ticker, True)
        for market_id, ticker in ((2, "later"), (1, None))
    ]
    assert collect_sorted_rows(deduplicate_markets(table(spark, rows, "markets"))) == [
        ("north", "AAA/USD", None, "USD")
    ]


def test_nearest_date_lookup_breaks_ties_with_earlier_date(spark):
    events_df = table(
        spark, [("A", day(10)), ("A", day(14))], "symbol string, date date"
    )
    expected = [("A", day(n), day(10 if n <= 12 else 14)) for n in range(7, 18)]
    assert_same_rows(
        build_nearest_date_lookup(events_df, ["symbol"], 3, "nearest"), expected
    )


def test_exact_median_matches_statistics_median(spark):
    rng = random.Random(5)
    groups = [
        [3.0],
        [1e-300, 1e300],
        [1.0] * 50 + [2.0] * 50,
        [1.0] * 51 + [2.0] * 50,
        [1 + step * 2.0**-52 for step in range(200)],
        [0.5] * 20 + [1 + step * 1e-7 for step in range(101)],
        *(
            [rng.lognormvariate(0, 0.1) for _ in range(size)]
            for size in (2, 3, 4, 999, 1000)
        ),
    ]
    rows = [(key, value) for key, values in enumerate(groups) for value in values]
    df = table(spark, rows, "key int, value double")
    expected = [(key, statistics.median(values)) for key, values in enumerate(groups)]
    assert_same_rows(compute_exact_median(df, ["key"], "value"), expected, tolerance=0)


def test_long_chain_and_large_clique_each_form_one_component(spark):
    chain = random.Random(2).sample(range(100), 100)
    members = [
        (node, link) for link, pair in enumerate(zip(chain, chain[1:])) for node in pair
    ]
    members += [(node, -1) for node in range(1000, 3000)] + [(5000, -2)]
    edges_df = build_edges_by_key(
        table(spark, members, "member int, link int"), "member", ["link"]
    )
    assert edges_df.count() == 99 + 1999
    expected = [(node, 0) for node in range(1, 100)] + [
        (node, 1000) for node in range(1001, 3000)
    ]
    assert_same_rows(connected_components(edges_df), expected)
