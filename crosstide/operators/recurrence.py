"""The exponential moving average (EMA) recurrence, computed on the arrays of one Arrow batch.

With ``a = 2 / (span + 1)``, an EMA is seeded with the first price. A price ``x`` that follows ``g`` missing prices
updates it from ``y`` to ``(v * y + a * x) / (v + a)``, where ``v = (1 - a) ** (g + 1)``. A missing price,
represented as NaN, leaves it unchanged.

pandas computes every step, including the first after a batch or partition boundary. When the price is constant, an
EMA settles a few ULPs away from it, on the side it approached from, and that difference determines the next
crossover. Results must therefore be bitwise identical however a series is split.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd

SINGLE_SERIES_STARTS = np.zeros(1, dtype=np.int64)
# After this many spans without a price, the previous EMA's weight has underflowed and no longer changes.
_CONVERGENCE_SPANS = 400


class EmaState(NamedTuple):
    """The state needed to resume a series. Arrays have one row per series, or per bar from :func:`advance_emas`.

    Attributes:
        emas: the EMA values, one column per span.
        previous: the EMAs on the latest complete bar. In per-bar output, the latest complete bar before that bar.
        missing_run: the number of consecutive missing prices since the last valid price.
    """

    emas: np.ndarray
    previous: np.ndarray
    missing_run: np.ndarray


def create_initial_state(series_count: int, spans: Sequence[int]) -> EmaState:
    """Create the empty state for series that have no bars yet."""
    shape = (series_count, len(spans))
    return EmaState(
        np.full(shape, np.nan),
        np.full(shape, np.nan),
        np.zeros(series_count, dtype=np.int64),
    )


def advance_emas(
    prices: np.ndarray,
    is_complete: np.ndarray,
    series_starts: np.ndarray,
    state: EmaState,
    spans: Sequence[int],
) -> tuple[EmaState, EmaState]:
    """Advance the EMAs of one or more concatenated series over their bars.

    Args:
        prices: the price of each bar.
        is_complete: a mask of the bars that can be the previous bar of a crossover. Each of them must have a price.
        series_starts: the start index of each series, beginning with 0.
        state: the state of each series before these bars.

    Returns:
        The per-bar values, and the final state of the last series.
    """
    row_idx = np.arange(len(prices))
    series_idx = np.repeat(
        np.arange(len(series_starts)), np.diff(series_starts, append=len(prices))
    )
    start_idx = series_starts[series_idx]

    last_price_idx = _last_true_index(~np.isnan(prices))
    seen_price = last_price_idx >= start_idx
    leading_missing = state.missing_run[series_idx] + row_idx - start_idx
    missing_run = np.where(seen_price, row_idx - last_price_idx, leading_missing + 1)

    # pandas seeds an EMA with the first value, so to resume, prepend the saved EMAs and one NaN per missing price.
    resume_idx = np.flatnonzero(
        seen_price
        & (_shift_right(last_price_idx) < start_idx)
        & ~np.isnan(state.emas[series_idx, 0])
    )
    padding = np.zeros_like(row_idx)
    padding[resume_idx] = 1 + np.minimum(
        leading_missing[resume_idx], _CONVERGENCE_SPANS * (max(spans) + 1)
    )
    padded_idx = row_idx + np.cumsum(padding)
    values = np.full((len(spans), padded_idx[-1] + 1), np.nan)
    values[:, padded_idx] = prices
    values[:, (padded_idx - padding)[resume_idx]] = state.emas[series_idx[resume_idx]].T
    pdf = pd.DataFrame(values.T)
    by_series = (
        pdf.groupby(np.repeat(series_idx, padding + 1), sort=False)
        if len(series_starts) > 1
        else pdf
    )
    emas = np.column_stack(
        [
            by_series[i].ewm(span=span, adjust=False).mean()
            for i, span in enumerate(spans)
        ]
    )[padded_idx]
    emas[~seen_price] = state.emas[series_idx[~seen_price]]

    prev_complete_idx = _shift_right(_last_true_index(is_complete))
    previous = emas[prev_complete_idx]
    previous[prev_complete_idx < start_idx] = state.previous[
        series_idx[prev_complete_idx < start_idx]
    ]

    final_state = EmaState(
        emas[-1:], (emas if is_complete[-1] else previous)[-1:], missing_run[-1:]
    )
    return EmaState(emas, previous, missing_run), final_state


class BlockRun(NamedTuple):
    """A scan of a block of one series: its length (``bars``), start state (``given``) and end state (``reached``)."""

    bars: int
    given: EmaState
    reached: EmaState

    def holds_for(self, state: EmaState) -> bool:
        """Return whether this run started from exactly ``state``."""
        return all(
            np.array_equal(a, b, equal_nan=True) for a, b in zip(self.given, state)
        )

    def predict(self, state: EmaState) -> EmaState:
        """Estimate the end state of a run starting from ``state``. The estimate is exact if :meth:`holds_for` is true.

        An EMA that changed is assumed to reach the same value, since the influence of its start state decays within
        a few thousand bars. One that did not change is assumed to pass the new start state through.
        """

        def estimate_end(
            old_start: np.ndarray, old_end: np.ndarray, new_start: np.ndarray
        ) -> np.ndarray:
            return np.where(
                (old_start == old_end) | np.isnan(old_end), new_start, old_end
            )

        emas, previous = map(estimate_end, self.given[:2], self.reached[:2], state[:2])
        all_missing = self.reached.missing_run >= self.bars
        return EmaState(
            emas,
            previous,
            np.where(
                all_missing, state.missing_run + self.bars, self.reached.missing_run
            ),
        )


def _last_true_index(mask: np.ndarray) -> np.ndarray:
    """Return, for each position, the index of the last true value at or before it, or -1 if there is none."""
    return np.maximum.accumulate(np.where(mask, np.arange(len(mask)), -1))


def _shift_right(indexes: np.ndarray) -> np.ndarray:
    return np.concatenate(([-1], indexes[:-1]))
