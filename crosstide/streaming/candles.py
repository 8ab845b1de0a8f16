"""Aggregate a stream of trades into candles, emitting each candle once it is final.

A bar's deadline is its end time plus a grace period. The bar is final once any priced tick is received after that
deadline. Only arrival times are used, since an exchange's clock can run ahead, and the end of a feed finalizes no bars.

Ticks are buffered in a table until their bar is final. A watermark would silently drop a tick whose file lands after
its bar has closed, whereas here every priced tick ends up exactly once in either a bar or ``late_ticks``.
"""

from __future__ import annotations

from collections.abc import Container
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, unix_micros, unix_millis, when
from pyspark.sql.streaming import StreamingQuery

from crosstide.functions.numbers import finite_or_null, floor_div, floor_to
from crosstide.functions.times import DAY_MS, MINUTE_MS, bar_length_ms
from crosstide.operators.resampling import deduplicate_trades, to_candles
from crosstide.operators.selection import create_empty_df
from crosstide.scratch import cached
from crosstide.session import run_concurrently
from crosstide.sinks import files
from crosstide.sinks.runs import RunTable
from crosstide.sources.tables import SCHEMAS
from crosstide.streaming.triggers import start_query

CANDLE_SCHEMA = """
    symbol string, ts timestamp, open double, high double, low double, close double, volume double, trades bigint"""
DEFAULT_GRACE_MS = 10 * MINUTE_MS
_MIN_TIMESTAMP_MS = -(2**62)


class CandleStream:
    """Streaming job that appends final candles to ``candles`` under ``path`` and routes late data to ``late_ticks``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        timeframe: str = "1h",
        grace_ms: int = DEFAULT_GRACE_MS,
    ) -> None:
        self._spark = spark
        self._checkpoint = f"{path}/checkpoints/candles"
        self._length_ms = bar_length_ms(timeframe)
        self._grace_ms = grace_ms
        self._candles = RunTable(spark, f"{path}/candles", CANDLE_SCHEMA)
        self._clock = RunTable(spark, f"{path}/clock", "first_open_ms bigint")
        self._accepted = _TickLog(spark, f"{path}/accepted_ticks")
        self._late = _TickLog(spark, f"{path}/late_ticks")

    def start(self, ticks: DataFrame, every: str | None = None) -> list[StreamingQuery]:
        """Start the query. If ticks arrive in ``received_at`` order, only those past their bar's deadline are late."""
        files.make_directory(self._spark, self._candles.path)
        priced_ticks = ticks.filter(finite_or_null("price").isNotNull())
        return [
            start_query(
                priced_ticks.writeStream.foreachBatch(self._process),
                self._checkpoint,
                every,
            )
        ]

    def candles(self) -> DataFrame:
        """Return the candles emitted so far."""
        return self._candles.read()

    def follow_candles(self) -> DataFrame:
        """Return the emitted candles as a stream for a downstream job. This job must have been started first."""
        return self._spark.readStream.schema(CANDLE_SCHEMA).parquet(
            self._candles.path, recursiveFileLookup=True
        )

    def late_ticks(self) -> DataFrame:
        """Return the ticks that were received after their bar's deadline or landed after it had closed."""
        return files.read_parquet_or_empty(
            self._spark, self._late.path, SCHEMAS["ticks"]
        ).drop("day", "run")

    def _process(self, batch_df: DataFrame, batch_id: int) -> None:
        (prev_first_open_ms,) = self._clock.read_previous(batch_id).first() or [
            _MIN_TIMESTAMP_MS
        ]
        deadline_offset_ms = self._length_ms + self._grace_ms
        received_us = unix_micros("received_at")
        is_overdue = received_us > (self._start_ms() + deadline_offset_ms) * 1000
        is_closed = self._start_ms() < prev_first_open_ms

        with cached(
            batch_df.withColumn("day", floor_div(self._start_ms(), DAY_MS))
        ) as ticks:
            day_aggs = (
                collect_set(when(condition, col("day")))
                for condition in (is_overdue | is_closed, is_closed & ~is_overdue)
            )
            max_received_us, late_days, replayed_days = ticks.agg(
                F.max(received_us), *day_aggs
            ).first()
            first_open_ms = prev_first_open_ms
            if max_received_us is not None:
                last_final_index = (
                    (max_received_us - 1) // 1000 - deadline_offset_ms
                ) // self._length_ms
                first_open_ms = max(
                    prev_first_open_ms, (last_final_index + 1) * self._length_ms
                )

            logged_ticks = self._late.read(late_days).unionByName(
                self._accepted.read(replayed_days)
            )
            late_ticks = ticks.filter(is_overdue | is_closed).dropDuplicates(["seq"])
            late_ticks = late_ticks.join(
                logged_ticks.filter(col("run") < batch_id), "seq", "left_anti"
            )
            clock_df = self._spark.range(
                first_open_ms, first_open_ms + 1, numPartitions=1
            ).toDF("first_open_ms")
            writes = [
                lambda: self._accepted.write(
                    batch_id, ticks.filter(~is_overdue & ~is_closed)
                ),
                lambda: self._late.write(batch_id, late_ticks),
                lambda: self._clock.write(batch_id, clock_df),
            ]
            run_concurrently(self._spark, writes)
        if first_open_ms > prev_first_open_ms:
            self._candles.write(
                batch_id, self._bars_between(prev_first_open_ms, first_open_ms)
            )

    def _bars_between(self, start_ms: int, end_ms: int) -> DataFrame:
        ticks = self._accepted.read(
            range(start_ms // DAY_MS, (end_ms - 1) // DAY_MS + 1)
        )
        ticks_in_range = ticks.filter(self._start_ms().between(start_ms, end_ms - 1))
        return to_candles(
            deduplicate_trades(ticks_in_range), f"{self._length_ms // MINUTE_MS}m"
        )

    def _start_ms(self) -> Column:
        return floor_to(unix_millis("ts"), self._length_ms)


@dataclass(frozen=True)
class _TickLog:
    """Tick table partitioned by the bar's epoch ``day`` and by batch. A retried batch overwrites its partitions."""

    spark: SparkSession
    path: str

    def write(self, batch_id: int, ticks: DataFrame) -> None:
        writer = ticks.withColumn("run", lit(batch_id)).write.option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(self.path, "overwrite", ["day", "run"])

    def read(self, days: Container[int]) -> DataFrame:
        schema = f"{SCHEMAS['ticks']}, day bigint, run bigint"
        partition_paths = [
            f"{self.path}/day={day}"
            for day in files.list_partition_values(self.spark, self.path, "day")
            if day in days
        ]
        if not partition_paths:
            return create_empty_df(self.spark, schema)
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*partition_paths)
        )
