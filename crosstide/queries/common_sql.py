"""Common table expressions (CTEs) shared by the DuckDB reference queries.

They implement each rule as simply as SQL allows, row by row and without optimizing for scale, so they serve as an
independent check of the Spark jobs. The landing tables must be registered as views with the same names.
"""

from __future__ import annotations

from collections.abc import Sequence

AS_OF = "DATE '2025-07-01'"
SERIES_COLUMNS = "exchange_id, symbol, timeframe"
OHLCV_COLUMNS = "open, high, low, close, volume"
QUOTE_VALUE_COLUMNS = "open, high, low, close, adj_close, volume"
SPANS = (20, 50, 200)
EMA_COLUMNS = "ema_20, ema_50, ema_200"
INTERVAL_STATISTICS = """
    round_even(sum(days_between) * 10 / count(*), 0) / 10 AS avg_days_between,
    median(days_between::DOUBLE) AS median_days_between, min(days_between) AS min_days_between,
    max(days_between) AS max_days_between, round_even(round(stddev_samp(days_between) * 10, 9), 0) / 10 AS std_dev_days,
    count(*) AS interval_count"""


def select_finite(columns: str) -> str:
    """Build a select list that replaces NaN and infinite values in the columns with null."""
    return ", ".join(
        f"CASE WHEN isfinite({name}) THEN {name} END AS {name}"
        for name in columns.split(", ")
    )


def complete(columns: str) -> str:
    """Build a predicate that requires all of the columns to be non-null."""
    return (
        "(" + " AND ".join(f"{name} IS NOT NULL" for name in columns.split(", ")) + ")"
    )


def to_utc(column: str) -> str:
    """Build an expression that converts a timestamp column to a timezone-naive UTC timestamp."""
    return f"make_timestamp(epoch_us({column}))"


def ema_ctes(
    prefix: str, keys: str, order_by: str, spans: Sequence[int] = SPANS
) -> str:
    """Build the CTEs for ``<prefix>_emas``, which adds EMAs of the close price to ``<prefix>_bars``."""

    def build_ema_update(span: int) -> str:
        alpha = f"(2::DOUBLE / {span + 1})"
        decay = f"pow(1 - {alpha}, w.gap + 1)"
        return f"""CASE WHEN s.close IS NULL THEN w.ema_{span}
            WHEN w.ema_{span} IS NULL OR w.ema_{span} = s.close THEN s.close
            ELSE ({decay} * w.ema_{span} + {alpha} * s.close) / ({decay} + {alpha}) END"""

    return f"""
    {prefix}_steps AS MATERIALIZED (
        SELECT *, dense_rank() OVER (ORDER BY {keys}) AS sid,
            row_number() OVER (PARTITION BY {keys} ORDER BY {order_by}) AS step
        FROM {prefix}_bars),
    {prefix}_walk AS (
        SELECT sid, step, 0 AS gap, {", ".join(f"close AS ema_{span}" for span in spans)}
        FROM {prefix}_steps WHERE step = 1
        UNION ALL
        SELECT s.sid, s.step, CASE WHEN s.close IS NULL THEN w.gap + 1 ELSE 0 END, {", ".join(map(build_ema_update, spans))}
        FROM {prefix}_walk w JOIN {prefix}_steps s ON s.sid = w.sid AND s.step = w.step + 1),
    {prefix}_emas AS MATERIALIZED (
        SELECT * EXCLUDE (sid, step, gap) FROM {prefix}_steps JOIN {prefix}_walk USING (sid, step))"""


def crossover_ctes(
    prefix: str, keys: str, order_by: str, spans: Sequence[int] = SPANS
) -> str:
    """Build the EMA CTEs for ``<prefix>_bars``, plus ``<prefix>_flags`` (complete rows) and ``<prefix>_events``."""
    fast, mid, slow = spans
    return f"""{ema_ctes(prefix, keys, order_by, spans)},
    {prefix}_spreads AS (
        SELECT *, ema_{fast} - ema_{mid} AS spread_{fast}_{mid}, ema_{mid} - ema_{slow} AS spread_{mid}_{slow},
            lag(ema_{fast} - ema_{mid}) OVER w AS previous_{fast}_{mid}, lag(ema_{mid} - ema_{slow}) OVER w AS previous_{mid}_{slow}
        FROM {prefix}_emas WHERE complete WINDOW w AS (PARTITION BY {keys} ORDER BY {order_by})),
    {prefix}_flags AS MATERIALIZED (
        SELECT *,
            coalesce(previous_{fast}_{mid} < 0 AND spread_{fast}_{mid} > 0, false) AS bullish,
            coalesce(previous_{fast}_{mid} > 0 AND spread_{fast}_{mid} < 0, false) AS bearish,
            coalesce(previous_{mid}_{slow} < 0 AND spread_{mid}_{slow} > 0, false) AS golden,
            coalesce(previous_{mid}_{slow} > 0 AND spread_{mid}_{slow} < 0, false) AS death
        FROM {prefix}_spreads),
    {prefix}_events AS MATERIALIZED (
        SELECT {keys}, {order_by}, 1 AS category_num, 'BULLISH CROSS ({fast}/{mid})' AS category, close AS price
        FROM {prefix}_flags WHERE bullish
        UNION ALL SELECT {keys}, {order_by}, 2, 'BEARISH CROSS ({fast}/{mid})', close FROM {prefix}_flags WHERE bearish
        UNION ALL SELECT {keys}, {order_by}, 3, 'GOLDEN CROSS ({mid}/{slow})', close FROM {prefix}_flags WHERE golden
        UNION ALL SELECT {keys}, {order_by}, 4, 'DEATH CROSS ({mid}/{slow})', close FROM {prefix}_flags WHERE death)"""


def daily(
    prefix: str = "daily", as_of: str = AS_OF, days: int = 3650, seen: str = "true"
) -> str:
    """Build ``<prefix>_bars``: the latest quote matching ``seen`` per symbol and date in the lookback window."""
    return f"""
    {prefix}_latest AS (
        SELECT symbol, quote_date AS date, {select_finite(QUOTE_VALUE_COLUMNS)} FROM daily_quotes
        WHERE quote_date >= {as_of} - {days} AND quote_date < {as_of} AND {seen}
        QUALIFY row_number() OVER (PARTITION BY symbol, quote_date ORDER BY fetched_at DESC) = 1),
    {prefix}_bars AS (
        SELECT symbol, date, {complete(QUOTE_VALUE_COLUMNS)} AS complete, adj_close AS close FROM {prefix}_latest)"""


def daily_signal_ctes(
    prefix: str = "daily",
    as_of: str = AS_OF,
    days: int = 3650,
    seen: str = "true",
    spans: Sequence[int] = SPANS,
) -> str:
    """Build the daily bar, EMA, flag and event CTEs, plus ``<prefix>_linked`` and ``<prefix>_gaps`` for intervals."""
    return f"""{daily(prefix, as_of, days, seen)}, {crossover_ctes(prefix, "symbol", "date", spans)},
    {prefix}_linked AS (
        SELECT *, lag(date) OVER w AS previous_date, (date - lag(date) OVER w)::INT AS days_between
        FROM {prefix}_events WINDOW w AS (PARTITION BY symbol, category_num ORDER BY date)),
    {prefix}_gaps AS (SELECT * FROM {prefix}_linked WHERE previous_date IS NOT NULL)"""


def lookback_predicate(as_of: str = AS_OF) -> str:
    """Build a predicate that restricts ``ts`` to the ten years before ``as_of``."""
    return f"ts >= {as_of} - 3650 AND ts < {as_of}"


def exchange_signal_ctes(predicate: str = "true") -> str:
    """Build the bar, EMA, flag and event CTEs for exchange candles matching ``predicate`` in the lookback window."""
    return f"""{CANDLE_CTES},
    exchange_bars AS (SELECT *, {complete(OHLCV_COLUMNS)} AS complete FROM candles WHERE {lookback_predicate()} AND {predicate}),
    {crossover_ctes("exchange", SERIES_COLUMNS, "ts")}"""


def published(
    prefix: str, spans: Sequence[int] = SPANS, quotes: str = "true", pages: str = "true"
) -> str:
    """Build the CTEs for a refresh's output: the daily signals, ``<prefix>_medians`` and ``<prefix>_candles``.

    ``quotes`` and ``pages`` are SQL predicates that filter the input rows.
    """
    return f"""{daily_signal_ctes(prefix, seen=f"{to_utc('fetched_at')} < {AS_OF} + 1 AND {quotes}", spans=spans)},
    {prefix}_medians AS (SELECT symbol, category, median(days_between::DOUBLE) AS days FROM {prefix}_gaps GROUP BY ALL),
    {prefix}_page_bars AS (
        SELECT * FROM page_candles WHERE fetched_at < {AS_OF} + 1 AND {lookback_predicate()} AND {pages}
        QUALIFY row_number() OVER (
            PARTITION BY {SERIES_COLUMNS}, ts ORDER BY fetched_at DESC, page_id DESC, position DESC) = 1),
    {ema_ctes(f"{prefix}_page", SERIES_COLUMNS, "ts", spans)},
    {prefix}_candles AS (SELECT * FROM {prefix}_page_emas WHERE {complete(OHLCV_COLUMNS)})"""


def candles_sql(trades_table: str, unit: str) -> str:
    """Build a query that aggregates a table of deduplicated trades into hourly or daily candles."""
    return f"""
        SELECT symbol, date_trunc('{unit}', t.ts) AS ts, first(price ORDER BY t.ts, seq) AS open, max(price) AS high,
            min(price) AS low, last(price ORDER BY t.ts, seq) AS close, coalesce(sum(size), 0) AS volume,
            count(*) AS trades
        FROM {trades_table} t GROUP BY 1, 2"""


DAILY_CTES = daily_signal_ctes()

QUOTE_CTES = f"""
    quotes AS (
        SELECT symbol, quote_date, {select_finite(QUOTE_VALUE_COLUMNS)}, {to_utc("fetched_at")} AS fetched_at FROM daily_quotes d
        QUALIFY row_number() OVER (PARTITION BY symbol, quote_date ORDER BY d.fetched_at DESC) = 1)"""

CANDLE_CTES = f"""
    candles AS (
        SELECT {SERIES_COLUMNS}, ts_ms, make_timestamp(ts_ms * 1000) AS ts, {select_finite(OHLCV_COLUMNS)}, {to_utc("fetched_at")} AS fetched_at
        FROM exchange_candles c
        QUALIFY row_number() OVER (PARTITION BY {SERIES_COLUMNS}, ts_ms ORDER BY c.fetched_at DESC) = 1)"""

TRADE_CTES = f"""
    trades AS (
        SELECT DISTINCT seq, symbol, {to_utc("ts")} AS ts, price, {select_finite("size")}, {to_utc("received_at")} AS received_at
        FROM ticks WHERE isfinite(price))"""

PAGE_CTES = f"""
    arrays AS MATERIALIZED (
        SELECT * FROM candle_pages
        WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'ARRAY' ELSE false END),
    page_rows AS MATERIALIZED (
        SELECT page_id, unnest(json_extract(payload, '$[*]')) AS item,
            unnest(range(json_array_length(payload)::BIGINT))::INT AS position
        FROM arrays),
    good_pages AS MATERIALIZED (
        SELECT * FROM arrays WHERE page_id NOT IN (
            SELECT page_id FROM page_rows WHERE NOT coalesce(
                json_array_length(item) = 6
                AND list_has_all(['BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'], json_type(item, '$[*]'))
                AND TRY_CAST(item ->> 0 AS DOUBLE) % 1 = 0, false))),
    page_candles AS MATERIALIZED (
        SELECT page_id, position, {SERIES_COLUMNS}, (item ->> 0)::DOUBLE::BIGINT AS ts_ms, make_timestamp(ts_ms * 1000) AS ts,
            (item ->> 1)::DOUBLE AS open, (item ->> 2)::DOUBLE AS high, (item ->> 3)::DOUBLE AS low,
            (item ->> 4)::DOUBLE AS close, (item ->> 5)::DOUBLE AS volume, {to_utc("fetched_at")} AS fetched_at
        FROM good_pages JOIN page_rows USING (page_id)),
    winners AS MATERIALIZED (
        SELECT * FROM page_candles
        QUALIFY row_number() OVER (
            PARTITION BY {SERIES_COLUMNS}, ts_ms ORDER BY fetched_at DESC, page_id DESC, position DESC) = 1)"""

REQUEST_CTES = r"""
    requests AS (
        SELECT request_id, exchange_id, symbol, coalesce(timeframe, '1d') AS timeframe,
            coalesce(since_days, 1095) AS since_days,
            CASE WHEN regexp_full_match(requested_at, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)')
                THEN epoch_us(TRY_CAST(requested_at AS TIMESTAMPTZ)) // 1000 END AS end_ms,
            end_ms - coalesce(since_days, 1095)::BIGINT * 86400000 AS start_ms
        FROM fetch_requests)"""
