"""Ingestion queries that convert raw data (downloads, API pages, requests and files) into typed candles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crosstide.operators.candles import unify_feeds
from crosstide.operators.fetches import validate_requests, resolve_pagination
from crosstide.plans.backfill import (
    build_adjusted_candles,
    backfill,
    get_daily_store,
    load_feed,
    read_file_candles,
)
from crosstide.plans.exchange_emas import decode_pages
from crosstide.queries.common import create_scratch_dataset
from crosstide.sources.pages import compute_page_health, parse_pages
from crosstide.sources.quote_files import normalize_header_names
from crosstide.sources.tables import read_table


def adjusted_daily_candles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the most recently fetched candle per symbol and date, adjusted for splits and dividends."""
    return build_adjusted_candles(read_table(spark, sf_dir, "daily_quotes"))


def decode_candle_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Decode valid pages into one typed row per candle. Invalid pages are quarantined with a reason."""
    return decode_pages(
        read_table(spark, sf_dir, "candle_pages"), create_scratch_dataset(spark)
    ).drop("ts_ms", "fetched_at")


def fetch_failure_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the rate of invalid API responses per exchange and date, to help detect a failing exchange."""
    return compute_page_health(parse_pages(read_table(spark, sf_dir, "candle_pages")))


def fetch_windows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validate each fetch request against the exchange market lists and compute its bounds in epoch milliseconds."""
    return validate_requests(
        *(
            read_table(spark, sf_dir, name)
            for name in ("fetch_requests", "exchanges", "markets")
        )
    )


def replay_paging_cursor(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each fetch request's pagination status (complete, interrupted or stuck) and the cursor to resume from."""
    parsed_pages_df = parse_pages(read_table(spark, sf_dir, "candle_pages"))
    return resolve_pagination(
        parsed_pages_df, read_table(spark, sf_dir, "fetch_requests")
    )


def read_quote_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse the raw CSV files into a common schema. Malformed files and lines are quarantined with a reason."""
    return read_file_candles(
        read_table(spark, sf_dir, "quote_files"), create_scratch_dataset(spark)
    ).drop("landed_at")


def backfill_from_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store the daily feed, backfill its gaps from the raw CSV files, and return the backfilled rows."""
    quotes_df = read_table(spark, sf_dir, "daily_quotes")
    store = get_daily_store(
        spark, create_scratch_dataset(spark).address("daily_candles")
    )
    load_feed(quotes_df, store)
    return backfill(quotes_df, read_table(spark, sf_dir, "quote_files"), store)


def warehouse_column_names(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Normalize the CSV header fields to warehouse-safe column names, flagging empty and duplicate names."""
    return normalize_header_names(read_table(spark, sf_dir, "quote_files"))


def unified_candles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Union the daily feed and exchange bars into a common schema, linked by ticker."""
    return unify_feeds(
        *(
            read_table(spark, sf_dir, name)
            for name in ("daily_quotes", "exchange_candles", "markets")
        )
    )
