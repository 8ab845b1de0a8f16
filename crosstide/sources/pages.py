"""Parse and validate paginated candle responses from exchanges.

A valid payload is a JSON array of ``[ms, open, high, low, close, volume]`` rows, each with exactly six numbers or
nulls and an integer timestamp. One invalid row rejects the whole page, since the rest of that page can't be
trusted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    count_if,
    exists,
    forall,
    from_json,
    get,
    lit,
    posexplode,
    rint,
    size,
    when,
)

from crosstide.functions.times import as_date, from_epoch_ms
from crosstide.model import EXCHANGE, OHLCV
from crosstide.operators.candles import LOADED_CANDLE_KEY
from crosstide.operators.selection import pushdown_barrier
from crosstide.operators.versions import get_latest_versions

# Deduplication order for candles of the same bar: latest fetch, then latest page, then last position in the page.
PAGE_PRECEDENCE = ("fetched_at", "page_id", "position")

# Spark's JSON parser ignores trailing text and reads "NaN" as a number, so the payload structure is validated first.
_WHITESPACE_PATTERN = r"[ \t\r\n]*+"
_ROW_PATTERN = rf'\[[^\[\]"]*+\]{_WHITESPACE_PATTERN},?+{_WHITESPACE_PATTERN}'
_PAYLOAD_PATTERN = rf"\A{_WHITESPACE_PATTERN}\[{_WHITESPACE_PATTERN}(?:{_ROW_PATTERN})*+\]{_WHITESPACE_PATTERN}\z"
_STRICT_JSON_OPTIONS = {"allowNonNumericNumbers": "false", "allowSingleQuotes": "false"}

# Beyond this limit a double can't represent every integer exactly.
_EXACT_INTEGER_LIMIT = 2.0**53


def parse_pages(pages: DataFrame) -> DataFrame:
    """Add ``rows`` to valid pages and a rejection ``reason`` to invalid ones, which alone keep their ``payload``."""
    payload, rows = col("payload"), col("rows")
    parsed_rows = when(
        payload.rlike(_PAYLOAD_PATTERN),
        from_json(payload, "array<array<double>>", _STRICT_JSON_OPTIONS),
    )
    reason = (
        when(payload.isNull() | (payload == ""), "no_payload")
        .when(
            rows.isNull() & ~payload.rlike(rf"\A{_WHITESPACE_PATTERN}\["),
            "not_an_array",
        )
        .when(rows.isNull(), "malformed")
        .when(exists(rows, lambda row: size(row) != 1 + len(OHLCV)), "bad_row_length")
        .when(~forall(rows, lambda row: _is_valid_epoch_ms(get(row, 0))), "bad_time")
    )
    is_valid = col("reason").isNull()
    return (
        pages.withColumn("rows", parsed_rows)
        .withColumn("reason", pushdown_barrier(reason))
        .withColumns(
            {"rows": when(is_valid, rows), "payload": when(~is_valid, payload)}
        )
    )


def bad_pages(parsed_df: DataFrame) -> DataFrame:
    """Return the invalid pages to quarantine, with their payload and rejection reason."""
    return parsed_df.filter(col("reason").isNotNull()).drop("rows")


def compute_page_health(parsed_df: DataFrame) -> DataFrame:
    """Compute total, invalid and empty page counts, candle count and invalid rate per exchange and UTC fetch date."""
    bad_page_count = count("reason")
    candle_count = array_size("rows")
    return parsed_df.groupBy("exchange_id", as_date("fetched_at").alias("date")).agg(
        count("*").alias("pages"),
        bad_page_count.alias("bad_pages"),
        count_if(candle_count == 0).alias("empty_pages"),
        coalesce(F.sum(candle_count), lit(0)).alias("candles"),
        (bad_page_count / count("*")).alias("bad_share"),
    )


def page_candles(parsed_df: DataFrame) -> DataFrame:
    """Explode valid pages into one row per candle, with its ``position`` in the page. Duplicates are kept."""
    exploded_df = parsed_df.select(
        "page_id",
        *EXCHANGE.keys,
        "fetched_at",
        posexplode("rows").alias("position", "_row"),
    )
    ts_ms = get("_row", 0).cast("long")
    return exploded_df.select(
        "page_id",
        "position",
        *EXCHANGE.keys,
        ts_ms.alias("ts_ms"),
        from_epoch_ms(ts_ms).alias("ts"),
        *(get("_row", index).alias(name) for index, name in enumerate(OHLCV, start=1)),
        "fetched_at",
    )


def get_latest_page_candles(parsed_df: DataFrame) -> DataFrame:
    """Deduplicate to one candle per bar, keeping the latest by :data:`PAGE_PRECEDENCE`."""
    latest_df = get_latest_versions(
        page_candles(parsed_df).drop("ts"), LOADED_CANDLE_KEY, PAGE_PRECEDENCE
    )
    return latest_df.withColumn("ts", from_epoch_ms("ts_ms"))


def _is_valid_epoch_ms(ms: Column) -> Column:
    return ms.isNotNull() & (rint(ms) == ms) & (F.abs(ms) < _EXACT_INTEGER_LIMIT)
