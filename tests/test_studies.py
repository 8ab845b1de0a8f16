"""Tests for the daily signal analytics, using hand-calculated expected values."""

from pyspark.sql.functions import col, lit

from crosstide.analytics import (
    backtest,
    cycles,
    market,
    outlook,
    reliability,
    span_pairs,
)
from crosstide.model import DAILY, SpanPair
from crosstide.operators.intervals import to_intervals
from tests.builders import ZIGZAG_PRICES, bars, day, events, make_flagged_bars, table
from tests.compare import assert_same_rows

EMA_SCHEMA = "symbol string, date date, close double, ema_20 double, ema_50 double, ema_200 double"


def test_interval_stats_are_computed_per_symbol_and_category(spark):
    # Intervals of 1, 1, 1 and 5 days have a mean of 2 and a sample standard deviation of 2.
    events_df = events(
        spark, [*(("A", n, 1) for n in (0, 1, 2, 3, 8)), ("A", 0, 2), ("A", 7, 2)]
    )
    assert_same_rows(
        cycles.with_interval_stats(to_intervals(events_df, DAILY)).drop("symbol"),
        [
            *((1, day(n), 1, 2.0, 1.0, -0.5, 0.75) for n in (1, 2, 3)),
            (1, day(8), 5, 2.0, 1.0, 1.5, 1.0),
            (2, day(7), 7, 7.0, 7.0, None, 1.0),
        ],
    )


def test_signal_status_is_overdue_only_above_mean_and_record_only_above_max(spark):
    # Each numbered symbol has intervals of 2 and 6 days and is named after the age of its latest signal.
    rows = [
        (str(age), 20 - age - offset_days, 1)
        for age in (4, 5, 6, 7)
        for offset_days in (0, 6, 8)
    ] + [("lone", 0, 1)]
    ages_df = cycles.compute_signal_ages(events(spark, rows), day(20)).select(
        "age_days", "mean_days", "max_days", "status"
    )
    expected_with_history = [
        (4, 4.0, 6, "normal"),
        (5, 4.0, 6, "overdue"),
        (6, 4.0, 6, "overdue"),
        (7, 4.0, 6, "record"),
    ]
    assert_same_rows(ages_df, [*expected_with_history, (20, None, None, "no_history")])


def test_trend_phase_includes_closing_bar_and_last_phase_stays_open(spark):
    rows = [
        ("A", 0, 99.0),
        ("A", 1, 5.0, 1, 3),
        ("A", 2, 8.0),
        ("A", 4, 3.0, 2),
        ("A", 5, 4.0),
    ]
    assert_same_rows(
        cycles.build_trend_phases(make_flagged_bars(spark, rows), day(9)).drop(
            "symbol"
        ),
        [
            (day(1), 1, day(4), 3, 5.0, 3.0, 8.0, 3.0),
            (day(4), 2, None, 5, 3.0, 4.0, 4.0, 3.0),
            (day(1), 3, None, 8, 5.0, 4.0, 8.0, 3.0),
        ],
    )


def test_intervals_are_pooled_by_asset_class_and_overall(spark):
    events_df = events(
        spark, [("A", 0, 1), ("A", 2, 1), ("A", 6, 1), ("B", 0, 1), ("B", 6, 1)]
    )
    pooled_df = cycles.pooled_stats(
        to_intervals(events_df, DAILY),
        table(spark, [("A", None, "coin")], "instruments"),
    )
    assert_same_rows(
        pooled_df,
        [
            (False, "coin", 1, 1, 2, 3.0, 3.0, 2, 4, 2**0.5),
            (False, "unknown", 1, 1, 1, 6.0, 6.0, 6, 6, None),
            (True, "all", 1, 2, 3, 4.0, 4.0, 2, 6, 2.0),
        ],
    )


def test_censored_interval_stays_at_risk_through_its_observed_duration(spark):
    # Two intervals ended after 2 and 4 days. Two more are still open (right-censored) at 2 and 5 days.
    rows = [
        ("A", 0, 1.0, 1),
        ("A", 2, 1.0, 1),
        ("A", 6, 1.0, 1),
        ("A", 8, 1.0),
        ("B", 0, 1.0, 1),
        ("B", 5, 1.0),
    ]
    assert_same_rows(
        cycles.survival_curve(make_flagged_bars(spark, rows)),
        [(1, 2, 4, 1, 0.75), (1, 4, 2, 1, 0.375)],
    )


def test_long_term_crossover_confirms_signals_on_or_after_its_date(spark):
    rows = [("A", 0, 1.0, 2), ("A", 1, 1.0, 1, 3), ("A", 2, 1.0, 2)]
    assert_same_rows(
        reliability.confirm_crossovers(make_flagged_bars(spark, rows)).drop(
            "symbol", "price"
        ),
        [
            (day(0), 2, None, None, False),
            (day(1), 1, 3, day(1), True),
            (day(2), 2, 3, day(1), False),
        ],
    )


def test_forward_returns_use_bar_horizons_and_require_two_positive_prices(spark):
    rows = [
        ("A", 0, 2.0, 1),
        ("A", 9, 8.0, 1),
        ("A", 10, 8.0, 1),
        ("A", 11, 2.0, 1),
        ("A", 12, 0.0, 1),
    ]
    assert_same_rows(
        reliability.forward_returns(make_flagged_bars(spark, rows), [1]),
        [(1, 1, 3, 1.75, 1.0, 1 / 3)],
    )


def test_whipsaws_count_reversals_within_ten_days_and_exclude_recent_signals(spark):
    rows = [
        ("A", 0, 1.0, 1),
        ("A", 10, 1.0, 2),
        ("A", 21, 1.0, 1),
        ("A", 22, 1.0, 4),
        ("A", 31, 1.0),
    ]
    assert_same_rows(
        reliability.whipsaws(make_flagged_bars(spark, rows)),
        [("A", 1, 2, 1, 0.5), ("A", 2, 1, 0, 0.0)],
    )


def test_warmup_counts_non_null_prices_rather_than_days(spark):
    # The zigzag crosses upward on its third, fifth and seventh prices, and downward on the price after each.
    counts_df = reliability.count_warmup_events(
        bars(spark, Z=[None, *ZIGZAG_PRICES]), warmup_prices=5
    ).filter("category_num < 3")
    assert_same_rows(counts_df, [("Z", 1, 2, 1, day(7)), ("Z", 2, 1, 2, day(6))])


def test_short_lookback_misses_crossovers_in_its_first_two_days(spark):
    comparison_df = reliability.compare_lookbacks(
        bars(spark, Z=[*ZIGZAG_PRICES[:5], 70.0, 300.0]), day(7), 3
    )
    assert_same_rows(
        comparison_df.filter("category_num < 3").drop("symbol"),
        [(day(4), 1, True, False), (day(5), 2, True, False), (day(6), 1, True, True)],
    )


def test_sweep_counts_crossovers_per_pair_and_includes_zero_counts(spark):
    # The span-1 EMA equals the price. The span-3 EMA has a smoothing factor of 0.5: 8, 4, 8, 4, 2, 9.
    bars_df = bars(spark, A=[8.0, 0.0, 12.0, 0.0, 0.0, 16.0], FLAT=[1.0] * 3)
    assert_same_rows(
        span_pairs.sweep_span_pairs(bars_df, [SpanPair(1, 3)]),
        [("A", 1, 3, 2, 1, day(5), 3.0), ("FLAT", 1, 3, 0, 0, None, None)],
    )


def test_best_pair_is_selected_on_training_period_and_ties_prefer_smaller_spans(spark):
    # A zero spread makes no prediction. Both pairs then predict the rises on days 2 and 3 and miss the fall on day 4.
    bars_df = bars(spark, A=[1.0, 2.0, 3.0, 4.0, 3.5], NEW=[None, None, 1.0, 2.0])
    best_pairs_df = span_pairs.select_best_pairs(
        bars_df, day(3), [SpanPair(2, 3), SpanPair(1, 7)]
    )
    assert_same_rows(best_pairs_df, [("A", 1, 7, 2, 1, 2, 1)])


def test_breadth_counts_only_positive_spreads(spark):
    flagged_df = make_flagged_bars(
        spark, [("A", 0, 3.0, 1, 4), ("B", 0, 2.0), ("C", 0, 1.0, 2)]
    )
    emas_df = flagged_df.withColumns(
        {"ema_20": col("close"), "ema_50": lit(2.0), "ema_200": col("close")}
    )
    instruments_df = table(
        spark,
        [("A", None, "coin"), ("B", None, "coin"), ("C", None, None)],
        "instruments",
    )
    assert_same_rows(
        market.breadth(emas_df, instruments_df),
        [
            (day(0), "coin", 2, 1, 0, 1, 0, 0, 1),
            (day(0), "unknown", 1, 0, 1, 0, 1, 0, 0),
        ],
    )


def test_lead_lag_matches_nearest_benchmark_event_and_ties_prefer_earlier(spark):
    # Day 9 is 31 days early and unmatched, day 10 leads by 30, and day 50 is equidistant from both benchmark events.
    events_df = events(spark, [("A", 9, 1), ("A", 10, 1), ("A", 50, 1), ("A", 40, 2)])
    lags_df = market.lead_lag(events_df, events(spark, [("X", 40, 1), ("X", 60, 1)]))
    assert_same_rows(lags_df, [("A", 1, 3, 2, 1, -10.0), ("A", 2, 1, 0, 0, None)])


def test_symbols_sharing_consecutive_events_are_grouped_transitively(spark):
    event_days_by_symbol = {
        "A": [1, 2],
        "B": [1, 2, 4],
        "C": [2, 4],
        "D": [2, 3, 4],
        "E": [1],
    }
    events_df = events(
        spark,
        [(symbol, n, 1) for symbol, days in event_days_by_symbol.items() for n in days],
    )
    assert_same_rows(
        market.group_symbols_by_shared_events(events_df, run_length=2),
        [("A", "A", 3), ("B", "A", 3), ("C", "A", 3), ("D", "D", 1), ("E", "E", 1)],
    )


def test_screener_ranks_by_required_price_move_then_symbol(spark):
    # At a price of 111.85, EMAs of 100 - 5.3 and 100 - 4.3 would both move to 96.3333.
    near_crossover = (100.0, 94.7, 95.7, 95.7)
    rows = [
        ("B", day(0), *near_crossover),
        ("A", day(0), *near_crossover),
        ("FAR", day(0), 50.0, *near_crossover[1:]),
        ("OLD", day(-1), *near_crossover),
    ]
    assert_same_rows(
        outlook.rank_nearest_crossovers(table(spark, rows, EMA_SCHEMA), day(0), top=2),
        [
            ("20/50", 1, "A", 1, 100.0, 111.85, 0.1185),
            ("20/50", 2, "B", 1, 100.0, 111.85, 0.1185),
        ],
    )


def test_crossover_is_projected_from_last_non_null_price(spark):
    # The price-to-EMA gaps of 11 and 10 decay by factors of 19/21 and 49/51 per bar: to 9.95 and 9.61, then to 9.00 and 9.23.
    rows = [("A", day(0), 100.0, 89.0, 90.0, 100.0), ("A", day(1), None, 1.0, 1.0, 1.0)]
    assert_same_rows(
        outlook.bars_to_cross(table(spark, rows, EMA_SCHEMA)),
        [
            ("A", "20/50", day(0), 100.0, 2, 1),
            ("A", "50/200", day(0), 100.0, None, None),
        ],
    )


def test_backtest_accrues_next_day_returns_while_long(spark):
    # Long for 10 -> 20 -> 15, flat for 15 -> 5, then long for 5 -> 10 after a signal on a day without a valid price.
    rows = [
        ("A", 0, 8.0),
        ("A", 1, 10.0, 1),
        ("A", 2, 20.0),
        ("A", 3, 15.0, 2),
        ("A", 4, 0.0, 1),
    ]
    curves_df = backtest.equity_curves(
        make_flagged_bars(spark, [*rows, ("A", 5, 5.0), ("A", 6, 10.0)])
    )
    assert_same_rows(
        backtest.backtest_summary(curves_df),
        [
            ("A", "20/50", 2, 4, 3.0, 0.75, 1.25, 0.25),
            ("A", "50/200", 0, 0, 1.0, 1.0, 1.25, 0.25),
        ],
    )
