"""Detect silences: gaps in an exchange's trade stream, which make its candles and signals stale."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_micros
from pyspark.sql.streaming import StreamingQuery

from crosstide.functions.numbers import floor_div
from crosstide.functions.times import MINUTE_MS, bar_start
from crosstide.scratch import cached
from crosstide.sinks.runs import RunTable, write_run
from crosstide.streaming.triggers import start_query

_SILENCE_SCHEMA = "exchange_id string, silent_from timestamp, silent_until timestamp, silent_seconds bigint"


def extract_heartbeats(ticks: DataFrame, threshold_ms: int) -> DataFrame:
    """Return each exchange's first and last arrival time in every time bucket of ``threshold_ms``.

    A silence is longer than a bucket, so the other arrivals can be ignored. With a 15-minute threshold, partial
    aggregation reduces each exchange to four rows per hour before the shuffle.
    """
    buckets = ticks.groupBy(
        "exchange_id", bar_start("received_at", threshold_ms).alias("_cell")
    )
    return buckets.agg(
        F.min("received_at").alias("first_seen"),
        F.max("received_at").alias("last_seen"),
    ).drop("_cell")


def find_silences(heartbeats: DataFrame, threshold_ms: int) -> DataFrame:
    """Return each exchange's gaps strictly longer than ``threshold_ms`` in the output of :func:`extract_heartbeats`."""
    preceding_window = (
        Window.partitionBy("exchange_id")
        .orderBy("first_seen")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_us = unix_micros("silent_until") - unix_micros("silent_from")
    gaps = heartbeats.select(
        "exchange_id",
        F.max("last_seen").over(preceding_window).alias("silent_from"),
        col("first_seen").alias("silent_until"),
    )
    return gaps.filter(gap_us > threshold_ms * 1000).withColumn(
        "silent_seconds", floor_div(gap_us, 1_000_000)
    )


class SilenceStream:
    """Streaming job that appends each silence to ``silences`` under ``path`` once the tick that ends it arrives."""

    def __init__(
        self, spark: SparkSession, path: str, threshold_ms: int = 15 * MINUTE_MS
    ) -> None:
        self._limit_ms = threshold_ms
        self._checkpoint = f"{path}/checkpoints/silences"
        self._silences = RunTable(spark, f"{path}/silences", _SILENCE_SCHEMA)
        self._last_seen = RunTable(
            spark, f"{path}/last_seen", "exchange_id string, last_seen timestamp"
        )

    def start(self, ticks: DataFrame, every: str | None = None) -> list[StreamingQuery]:
        """Start the query on a stream of ticks, which must arrive in ``received_at`` order."""
        arrivals = ticks.select("exchange_id", "received_at")
        return [
            start_query(
                arrivals.writeStream.foreachBatch(self._process),
                self._checkpoint,
                every,
            )
        ]

    def silences(self) -> DataFrame:
        """Return the silences that have ended so far."""
        return self._silences.read()

    def _process(self, batch_df: DataFrame, batch_id: int) -> None:
        previous_last_seen = self._last_seen.read_previous(batch_id)
        with cached(
            extract_heartbeats(batch_df, self._limit_ms).unionByName(
                previous_last_seen, allowMissingColumns=True
            )
        ) as heartbeats:
            last_seen = heartbeats.groupBy("exchange_id").agg(
                F.max("last_seen").alias("last_seen")
            )
            write_run(
                batch_id,
                {
                    self._silences: find_silences(heartbeats, self._limit_ms),
                    self._last_seen: last_seen,
                },
            )
