"""Tests for serving, profiling and reconciling the daily and exchange feeds, using hand-computed expected results."""

from datetime import date, datetime

import pytest

from crosstide.analytics import feeds
from crosstide.operators.candles import unify_feeds
from crosstide.operators.fetches import validate_requests
from crosstide.operators.quality import profile
from crosstide.operators.resampling import weekly_bars
from crosstide.plans.exchange_emas import preview_emas, compute_requested_emas
from crosstide.sources.pages import compute_page_health, parse_pages
from crosstide.sources.quote_files import normalize_header_names
from tests.builders import (
    HOUR_MS,
    INF,
    NAN,
    at,
    bars,
    make_candle,
    day,
    epoch_ms,
    events,
    utc_midnight,
    page,
    quotes,
    table,
)
from tests.compare import assert_same_rows

NORTH = ("north", "AAA/USD", "1d")
SOUTH = ("south", "AAA/EUR", "1d")
EXCHANGE_EVENTS_SCHEMA = "exchange_id string, symbol string, timeframe string, ts timestamp, category_num int"


def ms(day_offset):
    return epoch_ms(utc_midnight(day(day_offset)))


def daily_candles(series, prices):
    return [make_candle(ms(n), price, series=series) for n, price in enumerate(prices)]


@pytest.fixture
def markets(spark):
    rows = [
        (1, "idle", "AAA/USD", "AAA", "USD", "AAA", True),
        (2, "north", "AAA/USD", "AAA", "USD", "AAA", True),
        (3, "south", "AAA/EUR", "AAA", "EUR", "AAA", True),
        (4, "north", "BBB/USD", "BBB", "USD", None, True),
    ]
    return table(spark, rows, "markets")


def test_joins_events_to_first_market_with_candles(spark, markets):
    candles_df = table(
        spark,
        daily_candles(NORTH, [10.0, 31.0]) + daily_candles(SOUTH, [7.0] * 3),
        "exchange_candles",
    )
    events_df = events(spark, [("AAA", 1, 1), ("AAA", 2, 2), ("ZZZ", 1, 3)])
    enriched_df = feeds.with_candle_context(events_df, candles_df, markets, day(9))
    assert_same_rows(
        enriched_df.select("category_num", "market_id", "close", "ema_20"),
        [(1, 2, 31.0, 12.0), (2, 2, None, None), (3, None, None, None)],
    )


def test_signal_agreement_matches_within_three_days_and_prefers_earlier_on_ties(
    spark, markets
):
    rows = [(*NORTH, utc_midnight(day(n)), 1) for n in (2, 7, 8)] + [
        ("north", "BBB/USD", "1d", utc_midnight(day(0)), 1)
    ]
    daily_events_df = events(spark, [("AAA", 0, 1), ("AAA", 4, 1), ("AAA", 8, 2)])
    agreement_df = feeds.signal_agreement(
        table(spark, rows, EXCHANGE_EVENTS_SCHEMA), daily_events_df, markets
    )
    assert_same_rows(
        agreement_df.select("feed_date", "lag_days"),
        [(day(0), 2), (day(4), 3), (None, None)],
    )


def test_close_divergence_compares_positive_usd_closes_and_reports_earliest_max_date(
    spark, markets
):
    candles_df = table(
        spark,
        daily_candles(NORTH, [4.0, 6.0, 2.0, 0.0]) + daily_candles(SOUTH, [9.0]),
        "exchange_candles",
    )
    divergence_df = feeds.close_divergence(
        candles_df, table(spark, quotes("AAA", [4.0] * 4), "daily_quotes"), markets
    )
    assert_same_rows(
        divergence_df, [("north", "AAA/USD", day(0), "AAA", 3, 1 / 3, 0.5, day(1))]
    )


def test_trend_alignment_uses_latest_daily_bar_before_event_date(spark, markets):
    schema = "symbol string, date date, ema_50 double, ema_200 double"
    trends_df = table(
        spark, [("AAA", day(0), 2.0, 1.0), ("AAA", day(3), 1.0, 1.0)], schema
    )
    exchange_events_df = table(
        spark,
        [(*NORTH, utc_midnight(day(n)), 1) for n in (0, 3, 4)],
        EXCHANGE_EVENTS_SCHEMA,
    )
    assert_same_rows(
        feeds.trend_alignment(exchange_events_df, trends_df, markets, day(9)).select(
            "daily_date", "daily_trend", "aligned"
        ),
        [(None, None, False), (day(0), 1, True), (day(3), 0, False)],
    )


def test_requested_emas_cover_half_open_range_and_are_seeded_at_range_start(spark):
    candles_df = table(
        spark, daily_candles(NORTH, [99.0, 10.0, 31.0, 99.0]), "exchange_candles"
    )
    request_params = [
        (None, 2, "2020-01-04T01:00:00+01:00"),
        ("1d", 0, "2020-01-04T00:00:00Z"),
        ("1d", 9, "soon"),
    ]
    requests_df = table(
        spark,
        [(n, "north", "AAA/USD", *params) for n, params in enumerate(request_params)],
        "fetch_requests",
    )
    result_df = compute_requested_emas(requests_df, candles_df).select(
        "request_id", "close", "ema_20"
    )
    assert_same_rows(result_df, [(0, 10.0, 10.0), (0, 31.0, 12.0)])


def test_request_validation_reports_first_failed_check(spark, markets):
    requests_by_status = {
        "unknown_exchange": ("North", None, "1m", 0, None),
        "unknown_market": ("north", "aaa/usd", "1m", 0, None),
        "bad_timeframe": ("north", "AAA/USD", "1m", 0, None),
        "bad_days": ("north", "AAA/USD", None, 0, None),
        "bad_time": ("north", "AAA/USD", None, None, "2020-01-02"),
        "ok": ("north", "AAA/USD", None, 1, "2020-01-02T00:00:00.0019Z"),
    }
    requests_df = table(
        spark,
        [(n, *fields) for n, fields in enumerate(requests_by_status.values())],
        "fetch_requests",
    )
    validated_df = validate_requests(
        requests_df, table(spark, [("north", "North", ["1d"])], "exchanges"), markets
    )
    rows = validated_df.orderBy("request_id").collect()
    assert [row.status for row in rows] == list(requests_by_status)
    assert rows[-2:] == [
        (4, "1d", 1095, "bad_time", None, None),
        (5, "1d", 1, "ok", ms(0) + 1, ms(1) + 1),
    ]


def test_preview_omits_incomplete_bars_but_includes_them_in_emas(spark):
    rows = [
        make_candle(ms(0), 10.0, volume=None),
        make_candle(ms(1), 31.0),
        make_candle(ms(2), 33.0),
        make_candle(ms(3), 1.0),
    ]
    preview_df = preview_emas(
        table(spark, rows, "exchange_candles"), day(9), count=2
    ).select("position", "close", "ema_20")
    assert_same_rows(preview_df, [(1, 31.0, 12.0), (2, 33.0, 14.0)])


def test_weekly_bars_end_on_sunday_and_use_last_non_null_price(spark):
    # The first day is a Wednesday.
    weekly_df = weekly_bars(
        bars(spark, A=[1.0, 2.0, 3.0, 4.0, 5.0, 6.0, None], NONE=[None])
    )
    assert_same_rows(
        weekly_df,
        [("A", date(2019, 12, 30), 5.0, True), ("A", date(2020, 1, 6), 6.0, True)],
    )


def test_profile_counts_duplicate_rows_and_only_finite_values(spark):
    rows = [
        make_candle(0, 1.0),
        make_candle(0, 1.0),
        make_candle(HOUR_MS, NAN),
        make_candle(1, 2.0, volume=INF),
        make_candle(2, None),
    ]
    assert_same_rows(
        profile(table(spark, rows, "exchange_candles")),
        [
            (
                "north",
                "AAA/USD",
                "1h",
                5,
                4,
                datetime(1970, 1, 1),
                datetime(1970, 1, 1, 1),
                3,
                3,
                3,
                3,
                4,
            )
        ],
    )


def test_unify_feeds_uses_common_schema_and_keeps_latest_versions(spark, markets):
    rows = [
        make_candle(ms(0), 1.0),
        make_candle(ms(0), NAN, "2020-06-02"),
        make_candle(ms(0), 3.0, series=("west", "X", "1m")),
    ]
    quotes_df = table(spark, quotes("AAA", [5.0]), "daily_quotes")
    candles_df = table(spark, rows, "exchange_candles")
    start = datetime(2020, 1, 1)
    assert_same_rows(
        unify_feeds(quotes_df, candles_df, markets).drop(
            "open", "high", "low", "volume"
        ),
        [
            ("daily", "AAA", "1d", start, "AAA", 5.0),
            ("exchange:north", "AAA/USD", "1h", start, "AAA", None),
            ("exchange:west", "X", "1m", start, None, 3.0),
        ],
    )


def test_page_health_is_aggregated_per_utc_day(spark):
    rows = [
        page(1, [(1, 1.0), (2, 1.0)]),
        page(2, []),
        page(3, "[["),
        page(4, None, "2020-06-02T23:59:59"),
    ]
    health_df = compute_page_health(
        parse_pages(table(spark, [*rows, page(5, "{}", "2020-06-03")], "candle_pages"))
    )
    expected = [
        (date(2020, 6, 2), 4, 2, 1, 2, 0.5),
        (date(2020, 6, 3), 1, 1, 0, 0, 1.0),
    ]
    assert_same_rows(health_df.drop("exchange_id"), expected)


def test_flags_duplicate_or_empty_normalized_header_names(spark):
    file_contents = ["\ufeffAdj Close,adj-close,(),Vol (24h)\r\n1,2,3,4", "", None]
    files_df = table(
        spark,
        [(n, "A", body, at("2020-01-01")) for n, body in enumerate(file_contents)],
        "quote_files",
    )
    assert_same_rows(
        normalize_header_names(files_df).drop("file_id"),
        [
            (1, "Adj Close", "ADJ_CLOSE", False),
            (2, "adj-close", "ADJ_CLOSE", False),
            (3, "()", "", False),
            (4, "Vol (24h)", "VOL_24H", True),
        ],
    )
