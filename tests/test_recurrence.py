"""Tests for the EMA recurrence: results must not depend on where a series is split into chunks."""

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from crosstide.operators.recurrence import (
    SINGLE_SERIES_STARTS,
    BlockRun,
    advance_emas,
    create_initial_state,
)
from tests import brute_force
from tests.builders import random_walk

SPANS = (1, 3, 20, 200)
bar_strategy = st.tuples(
    st.one_of(st.just(np.nan), st.just(5.0), st.floats(-1e3, 1e3)), st.booleans()
)
chunks_strategy = st.lists(
    st.lists(bar_strategy, min_size=1, max_size=6), min_size=1, max_size=6
)
hypothesis_settings = settings(
    max_examples=150, deadline=None, derandomize=True, database=None
)


def arrays(*chunks):
    prices, is_complete = map(
        np.array, zip(*(bar for chunk in chunks for bar in chunk))
    )
    return prices, is_complete & ~np.isnan(prices)


def run_single_pass(*chunks):
    return advance_emas(
        *arrays(*chunks), SINGLE_SERIES_STARTS, create_initial_state(1, SPANS), SPANS
    )


def assert_close(actual, expected):
    for actual_array, expected_array in zip(actual, expected, strict=True):
        np.testing.assert_allclose(actual_array, expected_array, rtol=1e-11, atol=1e-10)


def assert_identical(actual, expected):
    for actual_array, expected_array in zip(actual, expected, strict=True):
        np.testing.assert_array_equal(actual_array, expected_array)


def run_in_chunks(chunks):
    state = create_initial_state(1, SPANS)
    outputs = []
    for chunk in chunks:
        output, state = advance_emas(*arrays(chunk), SINGLE_SERIES_STARTS, state, SPANS)
        outputs.append(output)
    return [np.concatenate(values) for values in zip(*outputs)], state


@hypothesis_settings
@given(chunks_strategy)
def test_concatenated_series_each_match_brute_force_emas(series):
    starts = np.cumsum([0, *map(len, series[:-1])])
    output, _ = advance_emas(
        *arrays(*series), starts, create_initial_state(len(series), SPANS), SPANS
    )
    expected = [
        [value for bars in series for value in brute_force.emas(arrays(bars)[0], span)]
        for span in SPANS
    ]
    assert_close(output.emas.T, np.array(expected, dtype=float))
    assert_close(
        [output.previous],
        [np.vstack([run_single_pass(bars)[0].previous for bars in series])],
    )


@hypothesis_settings
@given(chunks_strategy)
def test_resuming_from_state_matches_single_pass_exactly(chunks):
    for chunked, single_pass in zip(run_in_chunks(chunks), run_single_pass(*chunks)):
        assert_identical(chunked, single_pass)


@pytest.mark.parametrize("flat_bars", [1500, 12_000])
def test_flat_prices_processed_bar_by_bar_match_single_pass_exactly(flat_bars):
    initial_prices = random_walk(200, seed=3)
    series = [
        (price, True)
        for price in initial_prices
        + initial_prices[-1:] * flat_bars
        + random_walk(20, 4, initial_prices[-1])
    ]
    assert_identical(
        run_in_chunks([bar] for bar in series)[0], run_single_pass(series)[0]
    )


def test_split_at_gap_that_underflows_weights_matches_single_pass_exactly():
    chunks = [(1e300, True)], [(np.nan, False)] * 90_000, [(1e-300, True)]
    assert_identical(run_in_chunks(chunks)[0], run_single_pass(*chunks)[0])


@hypothesis_settings
@given(
    st.lists(bar_strategy, min_size=1, max_size=6),
    st.lists(bar_strategy, min_size=1, max_size=6),
)
def test_block_run_predicts_its_own_end_state_exactly(history, block):
    start_state = run_single_pass(history)[1]
    end_state = run_single_pass(history, block)[1]
    block_run = BlockRun(len(block), start_state, end_state)
    assert block_run.holds_for(start_state)
    assert_identical(block_run.predict(start_state), end_state)


def test_batched_emas_match_unadjusted_pandas_ewm_exactly():
    prices = random_walk(2000, seed=1)
    _, state = run_single_pass([(price, True) for price in prices[:777]])
    output, _ = advance_emas(
        *arrays([(price, True) for price in prices[777:]]),
        SINGLE_SERIES_STARTS,
        state,
        SPANS,
    )
    for column, span in enumerate(SPANS):
        assert (
            output.emas[:, column].tolist()
            == pd.Series(prices).ewm(span=span, adjust=False).mean()[777:].tolist()
        )
