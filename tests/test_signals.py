"""Tests for crossovers, intervals, interval statistics and signal cards against hand-computed results."""

from datetime import date

import pytest
from pyspark.sql.functions import col

from crosstide.analytics.dashboard import latest_signal_cards, yearly_crossovers
from crosstide.functions.bins import Bins
from crosstide.functions.spreads import crosses_above, crosses_below
from crosstide.model import (
    BULLISH,
    CATEGORIES,
    DAILY,
    DEATH,
    EXCHANGE,
    GOLDEN,
    Category,
    SpanPair,
)
from crosstide.operators.candles import daily_bars
from crosstide.operators.crossovers import (
    detect_crossovers,
    filter_by_category,
    sort_newest_first,
)
from crosstide.operators.intervals import (
    compute_interval_distribution,
    summarize_intervals,
    to_intervals,
)
from crosstide.operators.selection import union_all
from tests import brute_force
from tests.builders import (
    DEFAULT_SERIES_KEY,
    TRIANGLE_WAVE_PRICES,
    ZIGZAG_PRICES,
    at,
    bars,
    day,
    make_quote,
    random_walk,
    table,
)
from tests.compare import assert_same_rows, collect_sorted_rows


def make_events_with_gaps(spark, gaps, category=BULLISH):
    """Build a DataFrame of events in one category, separated by the given gaps in days."""
    day_offsets = [sum(gaps[:i]) for i in range(len(gaps) + 1)]
    rows = [("A", day(offset), category.code, category.label) for offset in day_offsets]
    return table(
        spark, rows, "symbol string, date date, category_num int, category string"
    )


def test_zigzag_crosses_from_third_bar_and_flat_price_never_crosses(spark):
    events_df = detect_crossovers(bars(spark, Z=ZIGZAG_PRICES, FLAT=[0.1] * 300), DAILY)
    expected = [
        ("Z", day(i), code + i % 2, ZIGZAG_PRICES[i])
        for i in range(2, 8)
        for code in (1, 3)
    ]
    assert_same_rows(events_df.drop("category"), expected)


def test_crossovers_match_brute_force(spark):
    prices = {
        f"S{seed}": [
            None if i % 17 == seed else price
            for i, price in enumerate(random_walk(600, seed))
        ]
        for seed in range(5)
    }
    expected = [
        (symbol, day(i), code)
        for symbol in prices
        for i, code in brute_force.find_crossovers(prices[symbol])
    ]
    assert_same_rows(
        detect_crossovers(bars(spark, **prices), DAILY).select(
            "symbol", "date", "category_num"
        ),
        expected,
    )


def test_spread_passing_through_exact_zero_is_not_a_crossover(spark):
    spreads_df = table(
        spark,
        [(0, None, -1.0), (1, -1.0, 0.0), (2, 0.0, 1.0), (3, 1.0, -1.0)],
        "n int, a double, b double",
    )
    flags_df = spreads_df.select(
        "n",
        *(
            predicate(col("a"), col("b"))
            for predicate in (crosses_above, crosses_below)
        ),
    )
    assert collect_sorted_rows(flags_df) == [
        (0, False, False),
        (1, False, False),
        (2, False, False),
        (3, False, True),
    ]


def test_incomplete_bar_updates_emas_but_is_skipped_in_crossover_detection(spark):
    rows = [
        make_quote("Z", day(i), price, volume=None if i == 2 else 1.0)
        for i, price in enumerate(ZIGZAG_PRICES)
    ]
    events_df = detect_crossovers(daily_bars(table(spark, rows, "daily_quotes")), DAILY)
    assert_same_rows(
        events_df.select("date", "category_num"),
        [(day(i), code + i % 2) for i in range(4, 8) for code in (1, 3)],
    )


def test_supports_categories_with_custom_spans(spark):
    custom_category = Category(
        9, "quick", "QUICK CROSS (2/5)", SpanPair(2, 5), upward=True
    )
    events_df = detect_crossovers(
        bars(spark, A=[5.0, 4.0, 3.0, 9.0, 1.0]), DAILY, [custom_category]
    )
    assert collect_sorted_rows(events_df) == [
        ("A", day(3), 9, custom_category.label, 9.0)
    ]
    with pytest.raises(ValueError, match="fast < slow"):
        SpanPair(5, 5)


def test_same_day_events_sort_by_code_and_signal_card_uses_lowest(spark):
    events_df = detect_crossovers(bars(spark, Z=ZIGZAG_PRICES), DAILY)
    assert [
        (row.date, row.category_num)
        for row in sort_newest_first(events_df, DAILY).take(3)
    ] == [
        (day(7), 2),
        (day(7), 4),
        (day(6), 1),
    ]
    cards = [
        latest_signal_cards(events_df, day(n))
        .select("category_num", "days_since_last_cross")
        .first()
        for n in (6, 10)
    ]
    assert cards == [(1, 0), (2, 3)]


def test_triangle_wave_end_to_end(spark):
    events_df = detect_crossovers(bars(spark, T=TRIANGLE_WAVE_PRICES), DAILY)
    intervals_df = to_intervals(events_df, DAILY)
    assert_same_rows(
        filter_by_category(events_df, GOLDEN).select("date", "price"),
        [
            (date(2020, 10, 16), 189.0),
            (date(2021, 11, 14), 183.0),
            (date(2022, 12, 19), 183.0),
        ],
    )
    assert_same_rows(
        summarize_intervals(intervals_df).select(
            "category", "avg_days_between", "median_days_between", "std_dev_days"
        ),
        [
            ("BULLISH CROSS (20/50)", 400.0, 400.0, 0.0),
            ("BEARISH CROSS (20/50)", 400.0, 400.0, 0.0),
            ("GOLDEN CROSS (50/200)", 397.0, 397.0, 4.2),
            ("DEATH CROSS (50/200)", 400.5, 400.5, 0.7),
        ],
    )
    non_empty_bins = [
        row[2:]
        for row in collect_sorted_rows(compute_interval_distribution(intervals_df))
        if any(row[3:])
    ]
    assert non_empty_bins == [("350-399", 0, 0, 1, 0), ("400-449", 2, 2, 1, 2)]
    assert collect_sorted_rows(
        yearly_crossovers(events_df, [2020, 2022]).groupBy("year").sum("crosses")
    ) == [(2020, 2), (2022, 4)]
    assert collect_sorted_rows(latest_signal_cards(events_df, date(2023, 7, 24))) == [
        ("T", 4, DEATH.label, date(2023, 7, 7), 217.0, 17)
    ]
    assert_same_rows(
        union_all(
            to_intervals(filter_by_category(events_df, category), DAILY)
            for category in CATEGORIES
        ),
        intervals_df,
    )


@pytest.mark.parametrize(
    ("gaps", "expected"),
    [
        ([], []),
        ([30], [(30.0, 30.0, 30, 30, None, 1)]),
        ([10, 11, 12, 16], [(12.2, 11.5, 10, 16, 2.6, 4)]),
        ([12] * 13 + [13] * 7, [(12.4, 12.0, 12, 13, 0.5, 20)]),
        ([10] * 15 + [11], [(10.1, 10.0, 10, 11, 0.2, 16)]),
    ],
)
def test_summary_rounds_half_to_even_and_interpolates_median(spark, gaps, expected):
    summary_df = summarize_intervals(
        to_intervals(make_events_with_gaps(spark, gaps), DAILY)
    )
    assert collect_sorted_rows(summary_df.drop("symbol", "category")) == expected


def test_bins_are_left_closed_and_last_bin_is_unbounded(spark):
    rows = [("A", 1, days) for days in (0, 49, 50, 999, 1000, 5000)]
    intervals_df = table(
        spark, rows, "symbol string, category_num int, days_between int"
    )
    counts = dict(
        collect_sorted_rows(
            compute_interval_distribution(intervals_df).select(
                "days_between_range", "bullish_cross_20_50"
            )
        )
    )
    assert len(counts) == 21
    non_empty_bins = {label: count for label, count in counts.items() if count}
    assert non_empty_bins == {"0-49": 2, "50-99": 1, "950-999": 1, "1000+": 2}

    coarse_df = compute_interval_distribution(intervals_df, bins=Bins((0, 500))).select(
        "days_between_range", "bullish_cross_20_50"
    )
    assert collect_sorted_rows(coarse_df) == [("0-499", 3), ("500+", 3)]
    with pytest.raises(ValueError, match="ascend"):
        Bins((0, 30, 30))


def test_intraday_intervals_use_calendar_days_and_span_day_boundaries(spark):
    times = ["01T22:00", "01T22:30:59", "01T23:00", "02T01:00", "09T01:00"]
    rows = [(*DEFAULT_SERIES_KEY, at(f"2020-01-{time}"), 1) for time in times]
    events_df = table(
        spark,
        rows,
        "exchange_id string, symbol string, timeframe string, ts timestamp, category_num int",
    )
    intervals_df = to_intervals(events_df, EXCHANGE).select(
        "days_between", "minutes_between"
    )
    assert_same_rows(intervals_df, [(0, 30), (0, 29), (1, 120), (7, 7 * 1440)])
