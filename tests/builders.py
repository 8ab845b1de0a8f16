"""Builders for small input tables. All symbols, prices and payloads in the tests are synthetic."""

import json
import math
import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from crosstide.model import CATEGORIES
from crosstide.sources.tables import SCHEMAS

NAN, INF = math.nan, math.inf
START_DATE = date(2020, 1, 1)
ZIGZAG_PRICES = [100.0, 90.0, 120.0, 80.0, 130.0, 70.0, 140.0, 60.0]
TRIANGLE_WAVE_PRICES = [100.0 + abs(index % 400 - 200) for index in range(1300)]
DEFAULT_SERIES_KEY = ("north", "AAA/USD", "1h")
HOUR_MS = 3_600_000


def day(offset):
    return START_DATE + timedelta(days=offset)


def at(iso_string):
    """Parse an ISO 8601 string as a UTC datetime."""
    return datetime.fromisoformat(iso_string).replace(tzinfo=UTC)


def utc_midnight(calendar_date):
    return datetime(
        calendar_date.year, calendar_date.month, calendar_date.day, tzinfo=UTC
    )


def epoch_ms(dt):
    return round(dt.timestamp() * 1000)


def random_walk(length, seed, start=100.0, step=0.03):
    rng, prices = random.Random(seed), [start]
    while len(prices) < length:
        prices.append(round(prices[-1] * math.exp(rng.gauss(0, step)), 4))
    return prices


def make_arrow_table(rows, schema):
    """Build an Arrow table from rows. ``schema`` is a source table name or a DDL string."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def table(spark, rows, schema):
    return spark.createDataFrame(make_arrow_table(rows, schema))


def write_parquet(path, rows, schema):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, schema), path)


def bars(spark, **closes_by_symbol):
    """Build daily bars from ``START_DATE`` onward, one symbol per keyword. A bar with a finite close is complete."""
    rows = [
        (symbol, day(index), close, close is not None and math.isfinite(close))
        for symbol, prices in closes_by_symbol.items()
        for index, close in enumerate(prices)
    ]
    random.Random(0).shuffle(rows)
    return table(
        spark, rows, "symbol string, date date, close double, complete boolean"
    )


def make_flagged_bars(spark, rows):
    """Build complete daily bars with crossover flags from ``(symbol, day offset, close, *codes)`` tuples."""
    flags_ddl = ", ".join(f"{category.name} boolean" for category in CATEGORIES)
    bar_rows = [
        (symbol, day(n), close, *(category.code in codes for category in CATEGORIES))
        for symbol, n, close, *codes in rows
    ]
    return table(
        spark, bar_rows, f"symbol string, date date, close double, {flags_ddl}"
    )


def events(spark, rows):
    """Build daily crossover events from ``(symbol, day offset, code[, price])`` tuples. The price defaults to 1."""
    event_rows = [
        (symbol, day(n), code, CATEGORIES[code - 1].label, *(price or [1.0]))
        for symbol, n, code, *price in rows
    ]
    return table(
        spark,
        event_rows,
        "symbol string, date date, category_num int, category string, price double",
    )


def make_quote(symbol, quote_date, price, fetched_at=None, volume=1.0):
    """Build a daily quote row. ``fetched_at`` defaults to one hour after the day ends."""
    return (
        symbol,
        quote_date,
        *[price] * 5,
        volume,
        fetched_at or utc_midnight(quote_date) + timedelta(hours=25),
    )


def quotes(symbol, prices, start=START_DATE):
    return [
        make_quote(symbol, start + timedelta(days=index), price)
        for index, price in enumerate(prices)
    ]


def make_candle(
    ts_ms, price, fetched_at="2020-06-01", series=DEFAULT_SERIES_KEY, volume=1.0
):
    return (*series, ts_ms, *[price] * 4, volume, at(fetched_at))


def page(
    page_id,
    payload,
    fetched_at="2020-06-02",
    series=DEFAULT_SERIES_KEY,
    request_id=1,
    since_ms=0,
):
    """Build a candle page row. ``payload`` is the raw payload, or a list of ``(ts_ms, price)`` pairs to serialize."""
    if isinstance(payload, list):
        payload = json.dumps([[ts_ms, *[price] * 4, 1] for ts_ms, price in payload])
    return (page_id, request_id, *series, 0, since_ms, payload, at(fetched_at))


def tick(
    seq, ts, price, received_at=None, symbol="AAA/USD", exchange="north", size=1.0
):
    """Build a tick row. Times are given as ``hh:mm:ss`` on ``START_DATE``."""
    return (
        seq,
        exchange,
        symbol,
        at(f"{START_DATE}T{ts}"),
        price,
        size,
        at(f"{START_DATE}T{received_at or ts}"),
    )
