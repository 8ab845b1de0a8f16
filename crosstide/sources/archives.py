"""Read and write daily candle archives in Parquet, CSV or JSON. All formats round-trip to the same values."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, year

from crosstide.operators.ranges import filter_date_range
from crosstide.operators.selection import filter_by_values
from crosstide.sources.tables import SCHEMAS

_TIMESTAMP_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

# By default CSV and JSON truncate timestamps to milliseconds, and CSV trims symbols and breaks on embedded newlines.
FORMAT_OPTIONS = {
    "parquet": {},
    "csv": {
        **_TIMESTAMP_OPTIONS,
        "header": "true",
        "escape": '"',
        "multiLine": "true",
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
    "json": _TIMESTAMP_OPTIONS,
}


def write_archive(quotes: DataFrame, path: str, file_format: str) -> None:
    """Overwrite the archive at ``path``, partitioned by year to allow partition pruning on read."""
    (
        quotes.withColumn("year", year("quote_date"))
        .hint("rebalance", "year")
        .sortWithinPartitions("year", "symbol", "quote_date")
        .write.partitionBy("year")
        .options(**_options(file_format))
        .save(path, format=file_format, mode="overwrite")
    )


def read_archive(
    spark: SparkSession,
    path: str,
    file_format: str = "parquet",
    symbols: Sequence[str] | DataFrame | None = None,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Read the archived candles for the given symbols, from ``start`` (inclusive) to ``end`` (exclusive).

    ``symbols`` is a list or a DataFrame with a ``symbol`` column. Omitted filters are not applied.
    A corrupt file fails the read instead of producing nulls.
    """
    reader = spark.read.schema(f"{SCHEMAS['daily_quotes']}, year int").options(
        **_options(file_format), mode="FAILFAST"
    )
    quotes = reader.load(path, format=file_format)
    if file_format == "csv":
        # The CSV reader turns empty strings into nulls. Symbols are never null, so restore the empty string.
        quotes = quotes.fillna({"symbol": ""})
    if start is not None:
        quotes = quotes.filter(col("year") >= start.year)
    if end is not None:
        quotes = quotes.filter(col("year") <= (end - timedelta(days=1)).year)
    return filter_by_values(
        filter_date_range(quotes, "quote_date", start, end), symbol=symbols
    ).drop("year")


def _options(file_format: str) -> dict[str, str]:
    if file_format not in FORMAT_OPTIONS:
        raise ValueError(
            f"the format must be one of {', '.join(FORMAT_OPTIONS)}, got {file_format!r}"
        )
    return FORMAT_OPTIONS[file_format]
