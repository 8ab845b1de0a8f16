"""Update the EMAs and crossovers of the daily feed incrementally as downloads arrive.

Rows arrive ordered by ``fetched_at``, then by date. Unlike the batch jobs, these jobs never revise history: a bar is
processed once, from its first final download, and only if it is later than every bar accepted for its symbol.

A download can repeat one symbol's history many times. So instead of sending all of a symbol's rows to one stateful
task, each micro-batch is aggregated to one row per bar and then processed from a state table, using the same
operators as the incremental batch job. A micro-batch only accesses state for its own symbols, and state never expires.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, min_by, when
from pyspark.sql.streaming import StreamingQuery

from crosstide.functions.times import as_date
from crosstide.operators.candles import select_quote_prices
from crosstide.operators.ema import ema_column_names
from crosstide.operators.signal_state import (
    EVENT_SCHEMA,
    STATE_SCHEMA,
    compute_incremental_signals,
    extract_new_events,
    extract_new_state,
    filter_event_and_state_rows,
)
from crosstide.operators.versions import get_latest_versions
from crosstide.scratch import cached
from crosstide.sinks.runs import RunTable, SymbolStateStore, write_run
from crosstide.streaming.triggers import start_query

_ARRIVAL_KEY = ["symbol", "date", "fetched_at"]
_ARRIVAL_SCHEMA = "symbol string, date date, fetched_at timestamp"
_EMA_SCHEMA = """
    symbol string, quote_date date, fetched_at timestamp, status string, ema_20 double, ema_50 double, ema_200 double"""


def is_final_bar() -> Column:
    """Return a condition that is true for bars fetched after their day ended."""
    return as_date("fetched_at") > col("date")


def accepted_bars(prices: DataFrame, state: DataFrame) -> DataFrame:
    """Return the final bars dated after both the symbol's state and all of its final bars that arrived earlier."""
    candidates = (
        prices.filter(is_final_bar())
        .groupBy("symbol", "date")
        .agg(
            *(
                min_by(name, "fetched_at").alias(name)
                for name in ("close", "complete", "fetched_at")
            )
        )
    )
    # The state row has a null fetched_at, so it sorts first.
    preceding_window = (
        Window.partitionBy("symbol")
        .orderBy("fetched_at", "date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        candidates.unionByName(state.select("symbol", "date"), allowMissingColumns=True)
        .withColumn("_passed", F.max("date").over(preceding_window) >= col("date"))
        .filter(col("fetched_at").isNotNull() & ~col("_passed").eqNullSafe(True))
        .drop("_passed")
    )


class EmaStream:
    """Streaming job that logs each arrival under ``path`` as ``accepted`` (with EMAs), ``unfinished`` or ``late``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._checkpoint = f"{path}/checkpoints/emas"
        self._log = RunTable(spark, f"{path}/emas", _EMA_SCHEMA)
        self._states = SymbolStateStore(spark, f"{path}/ema_state", STATE_SCHEMA)
        self._last_arrivals = SymbolStateStore(
            spark, f"{path}/last_arrivals", _ARRIVAL_SCHEMA
        )

    def start(
        self, quotes: DataFrame, every: str | None = None
    ) -> list[StreamingQuery]:
        """Start the query on a stream of daily quotes."""
        return [
            start_query(
                quotes.writeStream.foreachBatch(self._process), self._checkpoint, every
            )
        ]

    def emas(self) -> DataFrame:
        """Return the arrivals logged so far."""
        return self._log.read()

    def _process(self, batch_df: DataFrame, batch_id: int) -> None:
        prices = select_quote_prices(batch_df)
        state = self._states.before(batch_id, batch_df)
        # Duplicates arrive consecutively, so only a symbol's last arrival can be duplicated in the next batch.
        previous_arrivals = self._last_arrivals.before(batch_id, batch_df)
        arrivals = prices.select(_ARRIVAL_KEY)
        last_arrivals = get_latest_versions(
            arrivals.unionByName(previous_arrivals), ["symbol"], ["fetched_at", "date"]
        )
        status = (
            when(~is_final_bar(), "unfinished")
            .when(col("complete").isNull(), "late")
            .otherwise("accepted")
        )

        with cached(
            compute_incremental_signals(accepted_bars(prices, state), state)
        ) as signals:
            arrival_log = (
                arrivals.distinct()
                .join(previous_arrivals, _ARRIVAL_KEY, "left_anti")
                .join(
                    signals.select(*_ARRIVAL_KEY, "complete", *ema_column_names()),
                    _ARRIVAL_KEY,
                    "left",
                )
                .withColumns({"quote_date": col("date"), "status": status})
            )
            outputs = {
                self._log: arrival_log,
                self._states: extract_new_state(signals),
                self._last_arrivals: last_arrivals,
            }
            write_run(batch_id, outputs)


class SignalStream:
    """Streaming job that appends the crossovers of accepted bars and their intervals to ``events`` under ``path``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._checkpoint = f"{path}/checkpoints/events"
        self._events = RunTable(spark, f"{path}/events", EVENT_SCHEMA)
        self._states = SymbolStateStore(spark, f"{path}/signal_state", STATE_SCHEMA)

    def start(
        self, quotes: DataFrame, every: str | None = None
    ) -> list[StreamingQuery]:
        """Start the query on a stream of daily quotes."""
        return [
            start_query(
                quotes.writeStream.foreachBatch(self._process), self._checkpoint, every
            )
        ]

    def events(self) -> DataFrame:
        """Return the events emitted so far. Events are never retracted."""
        return self._events.read()

    def _process(self, batch_df: DataFrame, batch_id: int) -> None:
        state = self._states.before(batch_id, batch_df)
        with cached(
            filter_event_and_state_rows(
                compute_incremental_signals(
                    accepted_bars(select_quote_prices(batch_df), state), state
                )
            )
        ) as signals:
            write_run(
                batch_id,
                {
                    self._events: extract_new_events(signals),
                    self._states: extract_new_state(signals),
                },
            )
