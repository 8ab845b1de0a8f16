"""Tests for the dashboard datasets, using hand-computed expected results."""

from datetime import date, datetime

from crosstide.analytics import dashboard
from crosstide.model import DEATH, GOLDEN
from crosstide.queries.dashboard import crosses_in_years
from crosstide.queries.exchange import exchange_interval_summary
from tests.builders import (
    ZIGZAG_PRICES,
    at,
    make_candle,
    day,
    epoch_ms,
    events,
    make_flagged_bars,
    quotes,
    table,
    write_parquet,
)
from tests.compare import assert_same_rows, collect_sorted_rows


def test_price_chart_includes_start_and_excludes_end(spark):
    timestamps = [
        "2020-01-01T23:59:59",
        "2020-01-02T00:00:00",
        "2020-01-03T23:59:59",
        "2020-01-04T00:00:00",
    ]
    rows = [
        ("north", "A", at(ts), at(ts).date(), 1.0, 2.0, 3.0, 4.0) for ts in timestamps
    ]
    numeric_fields = "close double, ema_20 double, ema_50 double, ema_200 double"
    enriched_df = table(
        spark,
        rows,
        f"exchange_id string, symbol string, ts timestamp, date date, {numeric_fields}",
    )
    assert collect_sorted_rows(dashboard.price_chart(enriched_df, day(1), day(3))) == [
        ("north", "A", datetime(2020, 1, 2), day(1), 1.0, 2.0, 3.0, 4.0),
        ("north", "A", datetime(2020, 1, 3, 23, 59, 59), day(2), 1.0, 2.0, 3.0, 4.0),
    ]


def test_signal_card_history_counts_calendar_days_and_breaks_ties_by_lowest_code(spark):
    bars_df = make_flagged_bars(
        spark,
        [
            ("A", 0, 1.0),
            ("A", 1, 1.0, 2, 3),
            ("A", 5, 1.0),
            ("A", 6, 1.0, 4),
            ("B", 6, 1.0),
        ],
    )
    assert collect_sorted_rows(dashboard.signal_card_history(bars_df)) == [
        ("A", day(0), None, None, None),
        ("A", day(1), day(1), 2, 0),
        ("A", day(5), day(1), 2, 4),
        ("A", day(6), day(6), 4, 0),
        ("B", day(6), None, None, None),
    ]


def test_year_to_date_counts_use_same_exclusive_cutoff_in_every_year(spark):
    # Days 9 and 10 are January 10 and 11, 2020; 366 is January 1, 2021; 800 is in March 2022; 1096 is January 1, 2023.
    rows = [
        ("A", 0, 1.0, 1),
        ("A", 9, 1.0, 1, 3),
        ("A", 10, 1.0, 2),
        ("A", 366, 1.0),
        ("A", 800, 1.0, 1),
    ]
    bars_df = make_flagged_bars(
        spark, [*rows, ("A", 1096, 1.0, 1), ("QUIET", 1096, 1.0)]
    )
    assert collect_sorted_rows(
        dashboard.year_to_date_counts(bars_df, date(2023, 1, 11))
    ) == [
        ("A", 1, 1, 0, 1, 2, 1.0),
        ("A", 2, 0, 0, 0, 2, 0.0),
        ("A", 3, 0, 0, 0, 2, 0.5),
        ("A", 4, 0, 0, 0, 2, 0.0),
    ]


def test_interval_table_excludes_other_categories_and_single_events(spark):
    events_df = events(
        spark, [("A", 0, 3), ("A", 5, 4), ("A", 60, 3), ("A", 61, 3), ("B", 7, 3)]
    )
    assert collect_sorted_rows(dashboard.interval_table(events_df, GOLDEN)) == [
        ("A", 1, GOLDEN.label, "2020-01-01", "2020-03-01", 60),
        ("A", 2, GOLDEN.label, "2020-03-01", "2020-03-02", 1),
    ]
    assert collect_sorted_rows(dashboard.category_counts(events_df)) == [
        ("A", 3, GOLDEN.label, 3, day(0), day(61), True),
        ("A", 4, DEATH.label, 1, day(5), day(5), False),
        ("B", 3, GOLDEN.label, 1, day(7), day(7), False),
    ]


def test_report_lines_are_ordered_by_date_descending_then_code(spark):
    events_df = events(
        spark, [("A", 0, 2, 0.999), ("A", 1, 3, 1234.5), ("A", 1, 1, 1234.5)]
    )
    assert collect_sorted_rows(
        dashboard.format_report_lines(events_df).select(
            "position", "line", "whole_dollars"
        )
    ) == [
        (1, "2020-01-02 | BULLISH CROSS (20/50) | Price: $1,234.50", "$1,234"),
        (2, "2020-01-02 | GOLDEN CROSS (50/200) | Price: $1,234.50", "$1,234"),
        (3, "2020-01-01 | BEARISH CROSS (20/50) | Price: $1.00", "$0"),
    ]


def test_year_filter_keeps_intervals_starting_in_excluded_year(spark, tmp_path):
    # The zigzag series crosses upward on December 30 and January 1, and downward on December 31 and January 2.
    write_parquet(
        tmp_path / "daily_quotes.parquet",
        quotes("Z", ZIGZAG_PRICES[:6], date(2020, 12, 28)),
        "daily_quotes",
    )
    result_df = crosses_in_years(spark, str(tmp_path), years=[2021]).select(
        "date", "category_num", "days_between"
    )
    jan_1, jan_2 = date(2021, 1, 1), date(2021, 1, 2)
    assert result_df.collect() == [
        (jan_2, 2, 2),
        (jan_2, 4, 2),
        (jan_1, 1, 2),
        (jan_1, 3, 2),
    ]


def test_interval_summary_uses_minutes_for_minute_series(spark, tmp_path):
    # Upward crosses occur at minutes 2, 5 and 13, and downward crosses at minutes 3, 8 and 21.
    minutes = [0, 1, 2, 3, 5, 8, 13, 21]
    start_ms = epoch_ms(at("2020-01-01"))
    rows = [
        make_candle(start_ms + n * 60_000, price, series=("north", "A", "1m"))
        for n, price in zip(minutes, ZIGZAG_PRICES)
    ]
    write_parquet(tmp_path / "exchange_candles.parquet", rows, "exchange_candles")
    summary_df = exchange_interval_summary(spark, str(tmp_path)).filter(
        "category LIKE '%200%'"
    )
    assert summary_df.columns[4:6] == ["avg_minutes_between", "median_minutes_between"]
    assert_same_rows(
        summary_df.drop("exchange_id", "symbol", "timeframe"),
        [
            (GOLDEN.label, 5.5, 5.5, 3, 8, 3.5, 2),
            (DEATH.label, 9.0, 9.0, 5, 13, 5.7, 2),
        ],
    )
