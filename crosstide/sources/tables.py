"""Schemas and readers for the landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "daily_quotes": """
        symbol string, quote_date date, open double, high double, low double, close double, adj_close double,
        volume double, fetched_at timestamp""",
    "exchange_candles": """
        exchange_id string, symbol string, timeframe string, ts_ms bigint, open double, high double, low double,
        close double, volume double, fetched_at timestamp""",
    "fetch_requests": """
        request_id bigint, exchange_id string, symbol string, timeframe string, since_days int, requested_at string""",
    "candle_pages": """
        page_id bigint, request_id bigint, exchange_id string, symbol string, timeframe string, page_no int,
        since_ms bigint, payload string, fetched_at timestamp""",
    "quote_files": "file_id bigint, symbol string, body string, landed_at timestamp",
    "ticks": """
        seq bigint, exchange_id string, symbol string, ts timestamp, price double, size double,
        received_at timestamp""",
    "markets": """
        market_id bigint, exchange_id string, symbol string, base_asset string, quote_asset string, ticker string,
        active boolean""",
    "instruments": "symbol string, name string, asset_class string",
    "exchanges": "exchange_id string, name string, timeframes array<string>",
}


def read_landed_table(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read the Parquet file or directory at ``path`` with the schema of the named table."""
    return spark.read.schema(SCHEMAS[table]).parquet(path)


def read_table(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    """Read the named table from ``<base_dir>/<table>.parquet``."""
    return read_landed_table(spark, f"{base_dir}/{table}.parquet", table)


def read_table_stream(
    spark: SparkSession, path: str, table: str, max_bytes_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files that land under ``path`` or its subdirectories, oldest file first."""
    reader = spark.readStream.schema(SCHEMAS[table]).option("recursiveFileLookup", True)
    if max_bytes_per_batch is not None:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_batch)
    return reader.parquet(path)
