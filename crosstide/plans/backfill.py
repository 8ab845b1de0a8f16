"""Backfill gaps in the daily feed from landed files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, trunc, when
from pyspark.sql.types import StructType

from crosstide.model import DAILY, OHLCV
from crosstide.operators.candles import adjust_prices, get_latest_quotes, daily_bars
from crosstide.operators.versions import get_latest_versions
from crosstide.scratch import checkpoint
from crosstide.sinks.datasets import Dataset
from crosstide.sinks.stored import StoredTable
from crosstide.sources.quote_files import (
    filter_valid_lines,
    parse_quote_files,
    rejected_lines,
)

_DAILY_SCHEMA = """
    symbol string, date date, open double, high double, low double, close double, volume double, file_id bigint"""


def build_adjusted_candles(quotes: DataFrame) -> DataFrame:
    """Return one candle per symbol and ``date`` from the latest download, adjusted for splits and dividends."""
    return adjust_prices(get_latest_quotes(quotes)).select(
        "symbol", col("quote_date").alias("date"), *OHLCV
    )


def get_daily_store(spark: SparkSession, path: str) -> StoredTable:
    """Return the table of adjusted daily candles. ``file_id`` identifies the source file of backfilled rows."""
    return StoredTable(
        spark,
        path,
        StructType.fromDDL(_DAILY_SCHEMA),
        DAILY.row_key,
        trunc("date", "year"),
    )


def load_feed(quotes: DataFrame, store: StoredTable) -> None:
    """Overwrite the store with the feed's adjusted candles."""
    store.replace(
        build_adjusted_candles(quotes).withColumn("file_id", lit(None).cast("long"))
    )


def read_file_candles(files: DataFrame, reports: Dataset) -> DataFrame:
    """Parse landed files into candles. Overwrites ``rejected_lines`` in ``reports`` with invalid lines and reasons."""
    parsed = checkpoint(parse_quote_files(files))
    reports.write("rejected_lines", rejected_lines(parsed))
    return filter_valid_lines(parsed)


def find_backfill_candles(quotes: DataFrame, files: DataFrame) -> DataFrame:
    """Return the files' candles for days on which the feed is ``absent`` or has a ``missing_price``.

    Duplicates for a symbol and day are resolved by latest ``landed_at``, then highest ``file_id``, then last line.
    """
    priced = filter_valid_lines(parse_quote_files(files)).filter(
        col("close").isNotNull()
    )
    candidates = get_latest_versions(
        priced, DAILY.row_key, ["landed_at", "file_id", "line_no"]
    )
    feed = daily_bars(quotes).select(
        *DAILY.row_key, col("close").isNotNull().alias("_priced")
    )
    reason = when(col("_priced").isNull(), "absent").when(
        ~col("_priced"), "missing_price"
    )
    joined = candidates.join(feed, list(DAILY.row_key), "left").withColumn(
        "reason", reason
    )
    return joined.filter(col("reason").isNotNull()).select(
        *DAILY.row_key, "reason", "file_id", *OHLCV
    )


def backfill(quotes: DataFrame, files: DataFrame, store: StoredTable) -> DataFrame:
    """Upsert and return the result of :func:`find_backfill_candles`. Prices from the feed are never overwritten."""
    backfill_candles = checkpoint(find_backfill_candles(quotes, files))
    store.upsert(backfill_candles)
    return backfill_candles
