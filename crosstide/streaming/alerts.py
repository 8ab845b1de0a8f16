"""EMA crossover alerts from a stream of finalized candles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import timestamp_micros, unix_micros
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from crosstide.functions.numbers import finite_or_null
from crosstide.model import DEFAULT_SPANS, HOURLY
from crosstide.operators.crossovers import to_events, with_crossover_flags
from crosstide.operators.ema import state_column_names
from crosstide.operators.recurrence import (
    SINGLE_SERIES_STARTS,
    EmaState,
    advance_emas,
    create_initial_state,
)
from crosstide.sinks.files import read_parquet_or_empty
from crosstide.streaming.triggers import start_query

ALERT_SCHEMA = (
    "symbol string, ts timestamp, category_num int, category string, price double"
)
_STATE_SCHEMA = (
    "micros bigint, emas array<double>, previous array<double>, missing_run bigint"
)
_EMA_STATE_COLUMNS = state_column_names()[:-1]
_STATEFUL_OUTPUT_SCHEMA = ", ".join(
    [
        "symbol string",
        "micros bigint",
        "close double",
        "complete boolean",
        *(f"{name} double" for name in _EMA_STATE_COLUMNS),
    ]
)


def detect_crossover_alerts(candles: DataFrame) -> DataFrame:
    """Detect EMA crossovers in a stream of hourly or daily candles.

    Per-symbol state is small and has no timeout, since expiring it would reset the EMAs. A micro-batch holds at most
    one candle per symbol and hour. A candle at or before the symbol's last processed timestamp can't be applied to
    the EMAs and is dropped.
    """
    closes_df = candles.select(
        "symbol",
        unix_micros("ts").alias("micros"),
        finite_or_null("close").alias("close"),
    )
    ema_df = closes_df.groupBy("symbol").applyInPandasWithState(
        _update_ema_state,
        _STATEFUL_OUTPUT_SCHEMA,
        _STATE_SCHEMA,
        "append",
        GroupStateTimeout.NoTimeout,
    )
    return to_events(
        with_crossover_flags(ema_df.withColumn("ts", timestamp_micros("micros"))),
        HOURLY,
    )


class AlertStream:
    """Streaming job that appends crossovers from finalized candles to the ``alerts`` table under ``path``.

    Spark doesn't support arbitrary stateful processing after a windowed aggregation in the same query, so this job
    reads from the candle table.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark, self._path = spark, path

    def start(
        self, candles: DataFrame, every: str | None = None
    ) -> list[StreamingQuery]:
        """Start the query on a streaming DataFrame with ``symbol``, ``ts`` and ``close`` columns."""
        writer = (
            detect_crossover_alerts(candles)
            .writeStream.format("parquet")
            .option("path", f"{self._path}/alerts")
        )
        return [start_query(writer, f"{self._path}/checkpoints/alerts", every)]

    def alerts(self) -> DataFrame:
        """Read the alerts emitted so far."""
        return read_parquet_or_empty(self._spark, f"{self._path}/alerts", ALERT_SCHEMA)


def _update_ema_state(
    _symbol: tuple, chunks: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    bars = pd.concat(chunks).sort_values("micros").drop_duplicates("micros")
    ema_state = create_initial_state(1, DEFAULT_SPANS)
    if state.exists:
        last_micros, emas, previous_emas, missing_run = state.get
        ema_state = EmaState(
            np.array([emas]), np.array([previous_emas]), np.array([missing_run])
        )
        bars = bars[bars["micros"] > last_micros]
    if bars.empty:
        return
    is_complete = bars["close"].notna().to_numpy()
    bar_states, ema_state = advance_emas(
        bars["close"].to_numpy(),
        is_complete,
        SINGLE_SERIES_STARTS,
        ema_state,
        DEFAULT_SPANS,
    )
    state.update(
        (int(bars["micros"].iloc[-1]), *(field[0].tolist() for field in ema_state))
    )
    yield bars.assign(
        complete=is_complete,
        **dict(zip(_EMA_STATE_COLUMNS, [*bar_states.emas.T, *bar_states.previous.T])),
    )
