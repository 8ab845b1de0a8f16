"""Property-based tests for invariants that must hold for any price series."""

from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from crosstide.model import CATEGORIES, DAILY
from crosstide.operators.crossovers import detect_crossovers
from crosstide.operators.ema import with_emas
from crosstide.operators.intervals import (
    compute_interval_distribution,
    summarize_intervals,
    to_intervals,
)
from tests.builders import bars
from tests.compare import collect_sorted_rows

prices_strategy = st.lists(
    st.one_of(st.integers(-1000, 1000).map(float), st.none()), min_size=20, max_size=60
)
hypothesis_settings = settings(
    max_examples=6, deadline=None, derandomize=True, database=None
)


@hypothesis_settings
@given(prices_strategy, prices_strategy, prices_strategy)
def test_emas_are_independent_of_later_bars_and_other_series(
    spark, prices, later_prices, other_prices
):
    baseline_rows = collect_sorted_rows(with_emas(bars(spark, A=prices), DAILY))
    extended_rows = collect_sorted_rows(
        with_emas(
            bars(spark, A=prices + later_prices, B=other_prices).repartition(5), DAILY
        )
    )
    assert set(baseline_rows) <= set(extended_rows)

    non_null = [price for price in prices if price is not None]
    assert all(
        min(non_null) <= ema <= max(non_null)
        for row in baseline_rows
        for ema in row[-3:]
        if ema is not None
    )


@hypothesis_settings
@given(prices_strategy)
def test_summary_and_histogram_count_one_fewer_interval_than_events(spark, closes):
    events_df = detect_crossovers(bars(spark, A=closes), DAILY)
    intervals_df = to_intervals(events_df, DAILY)
    event_counts = Counter(row.category for row in events_df.collect())
    expected = [max(event_counts[category.label] - 1, 0) for category in CATEGORIES]

    interval_counts = dict(
        collect_sorted_rows(
            summarize_intervals(intervals_df).select("category", "interval_count")
        )
    )
    histogram = collect_sorted_rows(
        compute_interval_distribution(intervals_df).drop(
            "symbol", "bin_index", "days_between_range"
        )
    )
    assert [
        interval_counts.get(category.label, 0) for category in CATEGORIES
    ] == expected
    assert [
        sum(row[column] for row in histogram) for column in range(len(CATEGORIES))
    ] == expected
