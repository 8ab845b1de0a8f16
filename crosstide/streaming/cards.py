"""Maintain a summary card for each exchange series, updating it as late and revised bars arrive."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, last, max_by, trunc, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from crosstide.model import EXCHANGE
from crosstide.operators.candles import candle_partition_date, select_exchange_prices
from crosstide.operators.crossovers import has_event, lowest_code, with_crossover_flags
from crosstide.operators.ema import ema_column_names, next_state_columns, track_emas
from crosstide.operators.joins import join_lookup
from crosstide.operators.ranges import filter_date_range
from crosstide.operators.versions import get_latest_versions
from crosstide.scratch import cached, checkpoint
from crosstide.session import run_concurrently
from crosstide.sinks.stored import StoredTable
from crosstide.streaming.triggers import start_query

_SERIES_SCHEMA = "exchange_id string, symbol string, timeframe string"
_BAR_SCHEMA = f"{_SERIES_SCHEMA}, ts timestamp, close double, complete boolean, fetched_at timestamp"
_CARD_SCHEMA = f"""
    {_SERIES_SCHEMA}, last_ts timestamp, close double, ema_20 double, ema_50 double, ema_200 double, last_cross_ts timestamp,
    category_num int"""
_CLOSING_STATE_SCHEMA = f"""
    {_SERIES_SCHEMA}, bar_period date, ts timestamp, ema_20 double, ema_50 double, ema_200 double, previous_ema_20 double,
    previous_ema_50 double, previous_ema_200 double, missing_run bigint, last_ts timestamp, last_close double,
    last_cross_ts timestamp, category_num int"""


class CardStream:
    """Streaming job that maintains each series' last complete bar, its EMAs and the latest crossover.

    The results are stored in ``cards`` under ``path``. Bars may arrive in any order, and the cards always match a
    batch run over the bars from ``start`` up to ``end``. Changing a bar changes every later EMA, so the bars are
    persisted. Each series' state is also saved at the close of every period, which lets a micro-batch recompute a
    series from the first affected period instead of from the beginning.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        start: date | None = None,
        end: date | None = None,
    ) -> None:
        bar_schema, closing_schema, card_schema = map(
            StructType.fromDDL, (_BAR_SCHEMA, _CLOSING_STATE_SCHEMA, _CARD_SCHEMA)
        )
        closing_key = [*EXCHANGE.keys, "bar_period"]
        year_partition = trunc("bar_period", "year")
        self._range = (start, end)
        self._checkpoint = f"{path}/checkpoints/cards"
        self._bars = StoredTable(
            spark,
            f"{path}/bars",
            bar_schema,
            EXCHANGE.row_key,
            candle_partition_date("ts"),
            ["fetched_at"],
        )
        self._closings = StoredTable(
            spark, f"{path}/closings", closing_schema, closing_key, year_partition
        )
        self._cards = StoredTable(spark, f"{path}/cards", card_schema, EXCHANGE.keys)

    def start(
        self, candles: DataFrame, every: str | None = None
    ) -> list[StreamingQuery]:
        """Start the query on a stream of loaded exchange candles."""
        prices = select_exchange_prices(
            filter_date_range(candles, "ts_ms", *self._range)
        )
        return [
            start_query(
                prices.writeStream.foreachBatch(self._process), self._checkpoint, every
            )
        ]

    def cards(self) -> DataFrame:
        """Return the current cards. A series without a complete bar has no card."""
        return self._cards.read()

    def compact(self) -> None:
        """Compact the files that micro-batches appended to the job's tables. Call only while the job is stopped."""
        run_concurrently(
            self._cards.spark,
            (table.compact for table in (self._bars, self._closings, self._cards)),
        )

    def _process(self, batch_df: DataFrame, _batch_id: int) -> None:
        with cached(get_latest_versions(batch_df, EXCHANGE.row_key)) as incoming_bars:
            self._bars.upsert(incoming_bars)
            closing_states = checkpoint(self._recompute(incoming_bars))
        updates = [
            lambda: self._closings.upsert(closing_states),
            lambda: self._update_cards(closing_states),
        ]
        run_concurrently(batch_df.sparkSession, updates)

    def _recompute(self, incoming_bars: DataFrame) -> DataFrame:
        """Recompute the closing states of each affected series, starting at its first affected period."""
        affected_series = incoming_bars.groupBy(*EXCHANGE.keys).agg(
            F.min(candle_partition_date("ts")).alias("_from")
        )
        is_stale = candle_partition_date("ts") >= col("_from")

        def join_affected_series(df: DataFrame) -> DataFrame:
            return join_lookup(df, affected_series, EXCHANGE.keys, "inner")

        stored_states = join_affected_series(self._closings.read(join_affected_series))
        state = get_latest_versions(
            stored_states.filter(~is_stale).drop("_from", "bar_period"),
            EXCHANGE.keys,
            ["ts"],
        )

        periods = (
            stored_states.filter(is_stale)
            .select("timeframe", "ts")
            .unionByName(incoming_bars.select("timeframe", "ts"))
        )
        bars = self._bars.read_around(
            periods, lambda df: join_affected_series(df).filter(is_stale)
        )
        return _compute_closing_states(
            with_crossover_flags(
                track_emas(bars.drop("_from", "fetched_at"), EXCHANGE, state=state)
            )
        )

    def _update_cards(self, closing_states: DataFrame) -> None:
        """Upsert the cards of the recomputed series, deleting the card of any series left without a complete bar."""
        updated_cards = get_latest_versions(
            closing_states, EXCHANGE.keys, ["ts"]
        ).withColumns(
            {
                "close": col("last_close"),
                **{name: col(f"previous_{name}") for name in ema_column_names()},
            }
        )
        self._cards.upsert(updated_cards, deleted=col("last_ts").isNull())


def _compute_closing_states(flagged_bars: DataFrame) -> DataFrame:
    """Return the EMA state and card values of each series as of the close of each period."""
    ts, is_complete = col("ts"), col("complete")
    bar_ts = when(is_complete, ts).otherwise(col("last_ts"))
    cross_ts = when(has_event(), ts).otherwise(col("last_cross_ts"))
    card_aggs = {
        "last_ts": F.max(bar_ts),
        "last_close": max_by(coalesce("last_close", "close"), bar_ts),
        "last_cross_ts": F.max(cross_ts),
        "category_num": max_by(coalesce("category_num", lowest_code()), cross_ts),
    }
    periods = flagged_bars.groupBy(
        *EXCHANGE.keys, candle_partition_date("ts").alias("bar_period")
    ).agg(
        F.max(ts).alias("ts"),
        *(
            max_by(value, ts).alias(name)
            for name, value in next_state_columns().items()
        ),
        *(value.alias(name) for name, value in card_aggs.items()),
    )
    cumulative_window = Window.partitionBy(*EXCHANGE.keys).orderBy("bar_period")
    return periods.withColumns(
        {
            name: last(name, ignorenulls=True).over(cumulative_window)
            for name in card_aggs
        }
    )
