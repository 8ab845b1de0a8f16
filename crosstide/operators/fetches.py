"""Validate exchange candle requests, select their candles and resolve their pagination."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_size,
    coalesce,
    col,
    explode,
    get,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    sequence,
    struct,
    try_element_at,
    when,
)

from crosstide.functions.numbers import floor_div
from crosstide.functions.times import (
    DAY_MS,
    HOUR_MS,
    MINUTE_MS,
    timeframe_ms,
    to_epoch_ms,
)
from crosstide.model import DEFAULT_FETCH_DAYS, DEFAULT_TIMEFRAME, EXCHANGE
from crosstide.operators.joins import join_lookup
from crosstide.operators.markets import MARKET_KEY
from crosstide.scratch import checkpoint
from crosstide.session import get_shuffle_partitions

# The number of candles in a full page.
PAGE_SIZE = 1000

_BARS_PER_BUCKET = 32


def with_request_bounds(requests: DataFrame) -> DataFrame:
    """Fill in the default timeframe and days, and add ``start_ms`` and ``end_ms``, null if the time is unparseable."""
    filled_df = requests.fillna(
        {"timeframe": DEFAULT_TIMEFRAME, "since_days": DEFAULT_FETCH_DAYS}
    )
    return filled_df.withColumn("end_ms", to_epoch_ms(col("requested_at"))).withColumn(
        "start_ms", col("end_ms") - col("since_days").cast("long") * DAY_MS
    )


def validate_requests(
    requests: DataFrame, exchanges: DataFrame, markets: DataFrame
) -> DataFrame:
    """Return each request's ``status``: ``ok`` with its millisecond bounds, or the first validation error."""
    timeframes_df = exchanges.select("exchange_id", "timeframes")
    listed_df = markets.select(*MARKET_KEY).distinct().withColumn("_listed", lit(True))
    joined_df = join_lookup(
        with_request_bounds(requests).join(timeframes_df, "exchange_id", "left"),
        listed_df,
        MARKET_KEY,
    )
    status = (
        when(col("timeframes").isNull(), "unknown_exchange")
        .when(col("_listed").isNull(), "unknown_market")
        .when(
            ~array_contains("timeframes", col("timeframe")).eqNullSafe(True),
            "bad_timeframe",
        )
        .when(col("since_days") < 1, "bad_days")
        .when(col("end_ms").isNull(), "bad_time")
        .otherwise("ok")
    )
    bounds = (
        when(col("status") == "ok", col(name)).alias(name)
        for name in ("start_ms", "end_ms")
    )
    return joined_df.withColumn("status", status).select(
        "request_id", "timeframe", "since_days", "status", *bounds
    )


def series_extents(candles: DataFrame) -> DataFrame:
    """Return the minimum and maximum ``ts_ms`` of each exchange series, as ``first_ms`` and ``last_ms``."""
    return candles.groupBy(*EXCHANGE.keys).agg(
        F.min("ts_ms").alias("first_ms"), F.max("ts_ms").alias("last_ms")
    )


def filter_new_candles(incoming_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Keep incoming candles strictly after their series' high-water mark, or all of them if the series is new."""
    watermarks_df = series_extents(existing_df).drop("first_ms")
    is_new = col("last_ms").isNull() | (col("ts_ms") > col("last_ms"))
    return (
        join_lookup(incoming_df, watermarks_df, EXCHANGE.keys)
        .filter(is_new)
        .select(incoming_df.columns)
    )


def resolve_request_ranges(requests: DataFrame, extents: DataFrame) -> DataFrame:
    """Clamp each request's range to its series' extent and estimate its bar ``count``, dropping empty ranges."""
    valid_df = with_request_bounds(requests).filter(col("end_ms").isNotNull())
    start = greatest("start_ms", "first_ms")
    end = least("end_ms", col("last_ms") + 1)
    bar_count = (
        (end - start) / coalesce(timeframe_ms("timeframe"), lit(MINUTE_MS))
    ).alias("count")
    matched_df = join_lookup(valid_df, extents, EXCHANGE.keys, "inner").filter(
        start < end
    )
    return matched_df.select(
        "request_id",
        *EXCHANGE.keys,
        start.alias("start_ms"),
        end.alias("end_ms"),
        bar_count,
    )


def get_requested_candles(ranges: DataFrame, candles: DataFrame) -> DataFrame:
    """Return the candles in each range from :func:`resolve_request_ranges`, tagged with its ``request_id``.

    This is a bucketed range join. Joining on the series keys alone would pair every request with every bar of its
    series. Adding a small time bucket to the join key limits each request to the buckets it overlaps, and also
    spreads a frequently requested series across many tasks.
    """
    bucket = explode(sequence(_bucket(col("start_ms")), _bucket(col("end_ms") - 1)))
    bucketed_df = ranges.repartition(
        get_shuffle_partitions(ranges.sparkSession), "request_id"
    ).withColumn("_bucket", bucket)
    ts_ms = col("ts_ms")
    return (
        candles.withColumn("_bucket", _bucket(ts_ms))
        .join(bucketed_df, [*EXCHANGE.keys, "_bucket"])
        .filter((ts_ms >= col("start_ms")) & (ts_ms < col("end_ms")))
        .select("request_id", *candles.columns)
    )


def resolve_pagination(
    parsed_pages: DataFrame, requests: DataFrame, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Follow each request's pages from its first cursor to determine its final status and resume cursor.

    A page advances the cursor to its last timestamp plus one millisecond. A fetch is ``complete`` on an empty or
    partial page or once the cursor passes the request time, ``stuck`` if the cursor doesn't advance, and
    ``interrupted`` if there is no valid page for the cursor.

    Uses pointer jumping: each page starts as a link from one cursor to the next, and joining each unresolved link to
    its successor doubles its length. A chain of n pages takes about log2(n) joins and is never collected in one task.
    """
    links = checkpoint(_build_page_links(parsed_pages, requests, page_size))
    while not links.filter(col("status").isNull()).isEmpty():
        links = checkpoint(_extend_links(links))
    outcome = min_by(struct("status", "pages", "candles", "cursor_ms"), "since_ms")
    return (
        links.groupBy("request_id")
        .agg(outcome.alias("outcome"))
        .select("request_id", "outcome.*")
    )


def _bucket(epoch_ms: Column) -> Column:
    return floor_div(
        epoch_ms, coalesce(timeframe_ms("timeframe"), lit(HOUR_MS)) * _BARS_PER_BUCKET
    )


def _build_page_links(
    parsed_pages: DataFrame, requests: DataFrame, page_size: int
) -> DataFrame:
    """Build one link per requested cursor from its latest valid page. ``status`` is null if the fetch continued."""
    valid_page_id = when(col("reason").isNull(), col("page_id"))
    last_ms = get(try_element_at("rows", lit(-1)), 0).cast("long")
    responses_df = parsed_pages.groupBy("request_id", "since_ms").agg(
        max_by(array_size("rows"), valid_page_id).alias("candles"),
        max_by(last_ms, valid_page_id).alias("last_ms"),
    )
    candle_count = col("candles")
    next_cursor = coalesce(col("last_ms") + 1, "since_ms")
    status = (
        when(candle_count.isNull(), "interrupted")
        .when((candle_count < page_size) | (next_cursor > col("end_ms")), "complete")
        .when(next_cursor <= col("since_ms"), "stuck")
    )
    return responses_df.join(
        with_request_bounds(requests).select("request_id", "end_ms"),
        "request_id",
        "left",
    ).select(
        "request_id",
        "since_ms",
        status.alias("status"),
        when(candle_count > 0, 1).otherwise(0).alias("pages"),
        coalesce(candle_count, lit(0)).cast("long").alias("candles"),
        next_cursor.alias("cursor_ms"),
    )


def _extend_links(links: DataFrame) -> DataFrame:
    """Merge each unresolved link with its successor, the link that starts at its end cursor."""
    is_unresolved = col("status").isNull()
    successor = col("_onward")
    successors_df = links.select(
        "request_id",
        col("since_ms").alias("cursor_ms"),
        struct("status", "pages", "candles", "cursor_ms").alias("_onward"),
    )
    extended_df = (
        links.filter(is_unresolved)
        .join(successors_df, ["request_id", "cursor_ms"], "left")
        .select(
            "request_id",
            "since_ms",
            when(successor.isNull(), "interrupted")
            .otherwise(successor["status"])
            .alias("status"),
            *(
                (col(name) + coalesce(successor[name], lit(0))).alias(name)
                for name in ("pages", "candles")
            ),
            coalesce(successor["cursor_ms"], "cursor_ms").alias("cursor_ms"),
        )
    )
    return links.filter(~is_unresolved).unionByName(extended_df).hint("rebalance")
