"""Exchange job: build candles with EMAs from landed pages or loaded candles."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col

from crosstide.model import (
    DEFAULT_FETCH_DAYS,
    DEFAULT_SPANS,
    EXCHANGE,
    LOOKBACK_DAYS,
    OHLCV,
    SeriesSpec,
)
from crosstide.operators.candles import (
    get_latest_candles,
    drop_incomplete,
    enrich_candles,
    exchange_bars,
)
from crosstide.operators.crossovers import detect_crossovers
from crosstide.operators.ema import ema_column_names, with_emas
from crosstide.operators.fetches import (
    resolve_request_ranges,
    get_requested_candles,
    series_extents,
)
from crosstide.operators.joins import join_lookup
from crosstide.operators.ordering import head
from crosstide.operators.ranges import filter_lookback
from crosstide.operators.selection import FilterValues, filter_by_values
from crosstide.scratch import cached, checkpoint
from crosstide.sinks.datasets import (
    Dataset,
    Outcome,
    try_write_tables,
    publish,
    raise_on_failure,
)
from crosstide.sources.pages import (
    bad_pages,
    get_latest_page_candles,
    page_candles,
    parse_pages,
)

log = logging.getLogger(__name__)

CANDLE_TABLE = "raw_ohlcv_emas"
BAD_PAGES_TABLE = "bad_pages"

_REQUEST_SERIES = SeriesSpec(("request_id",), ("ts",))


def get_candle_schema(spans: Sequence[int] = DEFAULT_SPANS) -> str:
    """Return the DDL schema of the candle table, including its EMA columns."""
    numeric_fields = ", ".join(
        f"{name} double" for name in (*OHLCV, *ema_column_names(spans))
    )
    return f"exchange_id string, symbol string, timeframe string, ts timestamp, date date, {numeric_fields}"


def compute_loaded_emas(
    loaded_candles: DataFrame, as_of: date, days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Return the deduplicated, complete candles in the lookback window, with their date and three EMAs."""
    return enrich_candles(
        get_latest_candles(filter_lookback(loaded_candles, "ts_ms", as_of, days))
    )


def preview_emas(
    loaded_candles: DataFrame, as_of: date, count: int = 5, days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Return the first ``count`` rows of :func:`compute_loaded_emas` per series, numbered by ``position``.

    An EMA never depends on later bars, so each series is only processed up to the last bar returned.
    """
    candles = get_latest_candles(filter_lookback(loaded_candles, "ts_ms", as_of, days))
    cutoffs = (
        head(drop_incomplete(candles), EXCHANGE, count)
        .groupBy(*EXCHANGE.keys)
        .agg(F.max("ts").alias("_end"))
    )
    truncated = checkpoint(
        join_lookup(candles, cutoffs, EXCHANGE.keys, "inner").filter(
            col("ts") <= col("_end")
        )
    )
    return head(enrich_candles(truncated), EXCHANGE, count)


def exchange_events(
    loaded_candles: DataFrame, as_of: date, days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Detect all crossovers in the lookback window for each loaded series, at the series' own timeframe."""
    return detect_crossovers(
        exchange_bars(filter_lookback(loaded_candles, "ts_ms", as_of, days)), EXCHANGE
    )


def compute_requested_emas(requests: DataFrame, loaded_candles: DataFrame) -> DataFrame:
    """Return the complete candles in each request's series and range, with EMAs seeded at the request's first bar."""
    ranges = checkpoint(
        resolve_request_ranges(requests, series_extents(loaded_candles))
    )
    requested_candles = get_requested_candles(
        ranges, get_latest_candles(loaded_candles)
    ).select(*_REQUEST_SERIES.row_key, *OHLCV)
    return drop_incomplete(
        with_emas(requested_candles, _REQUEST_SERIES, lengths=ranges)
    )


def quarantine_bad_pages(parsed_pages: DataFrame, target: Dataset) -> Outcome:
    """Append bad pages to the quarantine table, deduplicated by ``page_id``. Failures are returned, not raised."""

    def append_bad_pages() -> list[Outcome]:
        quarantined_count = target.add_new(
            BAD_PAGES_TABLE, bad_pages(parsed_pages), "page_id"
        ).count()
        if quarantined_count:
            log.info(
                "%d bad pages are set aside in %s",
                quarantined_count,
                target.address(BAD_PAGES_TABLE),
            )
        return [Outcome(BAD_PAGES_TABLE, "written", quarantined_count)]

    return try_write_tables([BAD_PAGES_TABLE], append_bad_pages)[0]


def decode_pages(pages: DataFrame, reports: Dataset) -> DataFrame:
    """Return all candles from valid pages, parsing each payload once. Bad pages are quarantined in ``reports``.

    Raises:
        PublishError: if the bad pages can't be quarantined.
    """
    parsed = checkpoint(parse_pages(pages))
    raise_on_failure([quarantine_bad_pages(parsed, reports)])
    return page_candles(parsed)


def publish_candles(
    pages: DataFrame,
    target: Dataset,
    as_of: date,
    days: int = DEFAULT_FETCH_DAYS,
    exchanges: FilterValues = None,
    symbols: FilterValues = None,
    timeframes: FilterValues = None,
    spans: Sequence[int] = DEFAULT_SPANS,
    skip_empty: bool = True,
) -> list[Outcome]:
    """Decode the pages of the selected series (all by default), compute EMAs and overwrite the candle table.

    Returns:
        The write result for the candle table, followed by the result for the bad pages table.
    """
    selected_pages = filter_by_values(
        pages, exchange_id=exchanges, symbol=symbols, timeframe=timeframes
    )
    with cached(parse_pages(selected_pages)) as parsed:
        candles = filter_lookback(get_latest_page_candles(parsed), "ts_ms", as_of, days)
        row_counts = parsed.select(*EXCHANGE.keys, array_size("rows").alias("count"))

        def write_candles() -> list[Outcome]:
            return publish(
                {CANDLE_TABLE: enrich_candles(candles, spans, row_counts)},
                target,
                skip_empty,
            )

        return [
            *try_write_tables([CANDLE_TABLE], write_candles),
            quarantine_bad_pages(parsed, target),
        ]
