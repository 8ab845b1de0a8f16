"""Queries that load, upsert, validate and archive stored candles."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from crosstide.operators.candles import (
    LOADED_CANDLE_KEY,
    get_latest_candles,
    get_latest_quotes,
    drop_incomplete,
    exchange_bars,
)
from crosstide.operators.quality import find_gaps, profile
from crosstide.operators.resampling import resample
from crosstide.operators.selection import filter_by_values, union_all
from crosstide.plans.candle_store import (
    compact,
    load_new_candles,
    get_loaded_candle_store,
    upsert_page_candles,
    quarantine_candles,
)
from crosstide.queries.common import AS_OF, create_scratch_dataset, create_report_df
from crosstide.scratch import cached, new_scratch_path
from crosstide.session import run_concurrently
from crosstide.sinks.datasets import TableExistsError
from crosstide.sources.archives import FORMAT_OPTIONS, read_archive, write_archive
from crosstide.sources.tables import SCHEMAS, read_table


def compact_candle_store(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compact the loaded exchange candles into a table with the latest row for each bar, and return it."""
    return compact(
        read_table(spark, sf_dir, "exchange_candles"),
        create_scratch_dataset(spark).address("candles"),
    )


def incremental_candle_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append page candles past each series' high-water mark to a copy of the loaded table, and return the new rows."""
    target = create_scratch_dataset(spark)
    store = get_loaded_candle_store(spark, target.address("exchange_candles"))
    store.replace(read_table(spark, sf_dir, "exchange_candles"))
    return load_new_candles(read_table(spark, sf_dir, "candle_pages"), store, target)


def upsert_candles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the page candles into a store of the latest candles, and return every bar with its merge action."""
    target = create_scratch_dataset(spark)
    store = get_loaded_candle_store(spark, target.address("exchange_candles"))
    store.replace(get_latest_candles(read_table(spark, sf_dir, "exchange_candles")))
    return upsert_page_candles(read_table(spark, sf_dir, "candle_pages"), store, target)


def resample_candles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Resample complete candles from one-minute to hourly and from hourly to daily."""
    return resample(
        drop_incomplete(
            get_latest_candles(read_table(spark, sf_dir, "exchange_candles"))
        )
    )


def candle_quarantine(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split the latest bars into accepted and quarantined tables, and return invalid bars with the failure reason."""
    quarantined = quarantine_candles(
        read_table(spark, sf_dir, "exchange_candles"), create_scratch_dataset(spark)
    )
    return quarantined.select(*LOADED_CANDLE_KEY, "fetched_at", "reason")


def candle_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the gaps in each exchange series as time ranges to backfill."""
    return find_gaps(exchange_bars(read_table(spark, sf_dir, "exchange_candles")))


def series_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile each loaded series: row count, distinct bar count, time range and finite value count per column."""
    return profile(read_table(spark, sf_dir, "exchange_candles"))


def candle_archive_scan(
    spark: SparkSession,
    sf_dir: str,
    asset_class: str = "coin",
    start: date = date(2023, 1, 1),
    as_of: date = AS_OF,
) -> DataFrame:
    """Archive the daily feed in every file format, then read each archive filtered by asset class and date range."""
    archive_dir = new_scratch_path(spark, "archives")
    with cached(get_latest_quotes(read_table(spark, sf_dir, "daily_quotes"))) as quotes:
        run_concurrently(
            spark,
            (
                partial(write_archive, quotes, f"{archive_dir}/{fmt}", fmt)
                for fmt in FORMAT_OPTIONS
            ),
        )
    symbols = filter_by_values(
        read_table(spark, sf_dir, "instruments"), asset_class=[asset_class]
    )
    scans = {
        fmt: read_archive(spark, f"{archive_dir}/{fmt}", fmt, symbols, start, as_of)
        for fmt in FORMAT_OPTIONS
    }
    return union_all(
        df.select(lit(fmt).alias("file_format"), "*") for fmt, df in scans.items()
    )


def table_write_modes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run five writes to one table in fail, append and replace modes, and report the status and row count of each."""
    candles = read_table(spark, sf_dir, "exchange_candles")
    target = create_scratch_dataset(spark)
    is_daily = col("timeframe") == "1d"
    is_hourly = col("timeframe") == "1h"
    writes = [
        ("fail", is_daily),
        ("append", ~is_daily),
        ("fail", lit(True)),
        ("replace", is_hourly),
        ("replace", is_hourly),
    ]
    report_rows = []
    for step, (mode, predicate) in enumerate(writes, start=1):
        try:
            target.write("candles", candles.filter(predicate), if_exists=mode)
            status = "written"
        except TableExistsError:
            status = "refused"
        report_rows.append(
            (
                step,
                mode,
                status,
                target.read(spark, "candles", SCHEMAS["exchange_candles"]).count(),
            )
        )
    return create_report_df(
        spark, report_rows, "step int, mode string, status string, row_count bigint"
    )
