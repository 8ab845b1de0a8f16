"""Queries that run the streaming jobs on recorded data.

Each query replays its source table in arrival order. The job stops after each batch and resumes from its checkpoint
for the next one. The query returns the final contents of the job's output table.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from crosstide.model import LOOKBACK_DAYS
from crosstide.queries.common import AS_OF
from crosstide.scratch import new_scratch_path
from crosstide.sources.tables import read_table
from crosstide.streaming.alerts import AlertStream
from crosstide.streaming.candles import CandleStream
from crosstide.streaming.cards import CardStream
from crosstide.streaming.daily import EmaStream, SignalStream
from crosstide.streaming.pages import PageStream
from crosstide.streaming.replay import replay
from crosstide.streaming.silences import SilenceStream
from crosstide.streaming.triggers import await_queries


def stream_candles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate the trade stream into hourly candles, emitting each once it is final. Late trades are quarantined."""
    job = CandleStream(spark, new_scratch_path(spark, "live-candles"))
    for stream_df in _replay_table(spark, sf_dir, "ticks"):
        await_queries(job.start(stream_df))
    return job.candles()


def stream_ticks_to_signals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the end-to-end streaming pipeline, from trades through finalized hourly candles to crossover alerts."""
    folder = new_scratch_path(spark, "live-alerts")
    candle_job = CandleStream(spark, folder)
    alert_job = AlertStream(spark, folder)
    for stream_df in _replay_table(spark, sf_dir, "ticks"):
        await_queries(candle_job.start(stream_df))
        await_queries(alert_job.start(candle_job.follow_candles()))
    return alert_job.alerts().drop("category")


def stream_emas(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the EMAs after each incoming daily bar, flagging bars that arrive too early or too late to be applied."""
    job = EmaStream(spark, new_scratch_path(spark, "live-emas"))
    for stream_df in _replay_table(spark, sf_dir, "daily_quotes"):
        await_queries(job.start(stream_df))
    return job.emas()


def stream_signals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Emit crossovers and their intervals as the daily bars arrive."""
    job = SignalStream(spark, new_scratch_path(spark, "live-signals"))
    for stream_df in _replay_table(spark, sf_dir, "daily_quotes"):
        await_queries(job.start(stream_df))
    return job.events()


def stream_page_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert candles from the API pages as they arrive, keeping the latest row per bar."""
    job = PageStream(spark, new_scratch_path(spark, "live-pages"))
    for stream_df in _replay_table(spark, sf_dir, "candle_pages"):
        await_queries(job.start(stream_df))
    return job.candles()


def stream_signal_cards(
    spark: SparkSession, sf_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Maintain the price, EMAs and latest crossover per exchange series, correcting them for late or revised bars."""
    job = CardStream(
        spark,
        new_scratch_path(spark, "live-cards"),
        as_of - timedelta(days=LOOKBACK_DAYS),
        as_of,
    )
    for stream_df in _replay_table(spark, sf_dir, "exchange_candles"):
        await_queries(job.start(stream_df))
    return job.cards()


def stream_feed_silences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect gaps of more than 15 minutes in an exchange's trade stream."""
    job = SilenceStream(spark, new_scratch_path(spark, "live-silences"))
    for stream_df in _replay_table(spark, sf_dir, "ticks"):
        await_queries(job.start(stream_df))
    return job.silences()


def _replay_table(spark: SparkSession, folder: str, table: str) -> Iterator[DataFrame]:
    return replay(
        read_table(spark, folder, table), table, new_scratch_path(spark, "replay")
    )
