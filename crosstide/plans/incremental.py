"""Detect crossovers incrementally, for feeds too large to recompute every day.

EMAs stay anchored to the start of the first run, and revisions to already processed bars are ignored. Use the
full refresh or the restatement job for those cases.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from crosstide.operators.candles import daily_bars
from crosstide.operators.ranges import filter_date_range
from crosstide.operators.signal_state import (
    EVENT_SCHEMA,
    STATE_SCHEMA,
    compute_incremental_signals,
    extract_new_events,
    extract_new_state,
    filter_event_and_state_rows,
)
from crosstide.scratch import checkpoint
from crosstide.sinks.runs import RunTable, write_run


class IncrementalSignalStore:
    """Stores crossover events and per-symbol state under ``path``. Each run is keyed by its end date."""

    def __init__(
        self, spark: SparkSession, path: str, start: date | None = None
    ) -> None:
        """``start`` is the start date of the first run; by default that run processes the full history."""
        self._start = start
        self._events = RunTable(spark, f"{path}/events", f"{EVENT_SCHEMA}, run_no int")
        self._states = RunTable(spark, f"{path}/state", STATE_SCHEMA)

    def update(self, quotes: DataFrame, end_date: date) -> None:
        """Process bars from the end of the last finished run up to ``end_date`` (exclusive).

        An interrupted run is retried first, overwriting its partial output. Passing a date that has already been
        reached is a no-op.
        """
        target_run = int(f"{end_date:%Y%m%d}")
        last_finished_run = max(self._finished_runs(), default=0)
        for run_id in sorted({*self._events.runs(), target_run}):
            if last_finished_run < run_id <= target_run:
                self._process(quotes, run_id)

    def events(self) -> DataFrame:
        """Return the events of all finished runs, with their intervals and zero-based ``run_no``."""
        return self._events.read_runs(self._finished_runs())

    def _process(self, quotes: DataFrame, run_id: int) -> None:
        finished_runs = self._finished_runs()
        start = _parse_run_end_date(finished_runs[-1]) if finished_runs else self._start
        bars = daily_bars(
            filter_date_range(quotes, "quote_date", start, _parse_run_end_date(run_id))
        )
        signals = checkpoint(
            filter_event_and_state_rows(
                compute_incremental_signals(
                    bars, self._states.read_runs(finished_runs[-1:])
                )
            )
        )
        events = extract_new_events(signals).withColumn(
            "run_no", lit(len(finished_runs))
        )
        write_run(
            run_id, {self._events: events, self._states: extract_new_state(signals)}
        )

    def _finished_runs(self) -> list[int]:
        """Return the run IDs up to the last run that wrote both events and state. Older states may have expired."""
        event_runs = self._events.runs()
        last_finished_run = max({*event_runs} & {*self._states.runs()}, default=0)
        return [run_id for run_id in event_runs if run_id <= last_finished_run]


def _parse_run_end_date(run_id: int) -> date:
    return date.fromisoformat(str(run_id))
