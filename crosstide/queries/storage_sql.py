"""DuckDB reference queries for :mod:`crosstide.queries.storage`."""

from crosstide.queries.common_sql import (
    AS_OF,
    CANDLE_CTES,
    OHLCV_COLUMNS,
    PAGE_CTES,
    QUOTE_CTES,
    SERIES_COLUMNS,
    complete,
)

_STEP_MS = "CASE timeframe WHEN '1m' THEN 60000 WHEN '1h' THEN 3600000 WHEN '1d' THEN 86400000 END"

COMPACT_CANDLE_STORE = f"""
WITH {CANDLE_CTES},
    counted AS (SELECT {SERIES_COLUMNS}, ts_ms, count(DISTINCT fetched_at)::INT AS versions FROM exchange_candles GROUP BY ALL)
SELECT {SERIES_COLUMNS}, ts, ts::DATE AS date, {OHLCV_COLUMNS}, fetched_at, versions FROM candles JOIN counted USING ({SERIES_COLUMNS}, ts_ms)
"""

INCREMENTAL_CANDLE_LOAD = f"""
WITH {PAGE_CTES}, cursors AS (SELECT {SERIES_COLUMNS}, max(ts_ms) AS cursor_ms FROM exchange_candles GROUP BY ALL)
SELECT {SERIES_COLUMNS}, ts_ms, {OHLCV_COLUMNS}, fetched_at FROM winners LEFT JOIN cursors USING ({SERIES_COLUMNS})
WHERE cursor_ms IS NULL OR ts_ms > cursor_ms
"""

UPSERT_CANDLES = f"""
WITH {PAGE_CTES}, {CANDLE_CTES},
    changes AS (
        SELECT w.*, CASE WHEN c.fetched_at IS NULL THEN 'inserted'
            WHEN [w.open, w.high, w.low, w.close, w.volume] IS DISTINCT FROM [c.open, c.high, c.low, c.close, c.volume]
            THEN 'updated' ELSE 'unchanged' END AS action
        FROM winners w LEFT JOIN candles c USING ({SERIES_COLUMNS}, ts_ms)
        WHERE c.fetched_at IS NULL OR w.fetched_at > c.fetched_at)
SELECT {SERIES_COLUMNS}, ts_ms, {OHLCV_COLUMNS}, fetched_at, action FROM changes
UNION ALL
SELECT {SERIES_COLUMNS}, ts_ms, {OHLCV_COLUMNS}, fetched_at, 'unchanged' FROM candles ANTI JOIN changes USING ({SERIES_COLUMNS}, ts_ms)
"""

RESAMPLE_CANDLES = f"""
WITH {CANDLE_CTES}
SELECT exchange_id, symbol, CASE c.timeframe WHEN '1m' THEN '1h' ELSE '1d' END AS timeframe,
    date_trunc(CASE c.timeframe WHEN '1m' THEN 'hour' ELSE 'day' END, c.ts) AS ts,
    arg_min(open, ts_ms) AS open, max(high) AS high, min(low) AS low, arg_max(close, ts_ms) AS close,
    sum(volume) AS volume, count(*)::INT AS bars
FROM candles c WHERE c.timeframe IN ('1m', '1h') AND {complete(OHLCV_COLUMNS)} GROUP BY 1, 2, 3, 4
"""

CANDLE_QUARANTINE = f"""
WITH {CANDLE_CTES}
SELECT {SERIES_COLUMNS}, ts_ms, fetched_at,
    CASE WHEN NOT {complete(OHLCV_COLUMNS)} THEN 'missing_value'
        WHEN open <= 0 OR high <= 0 OR low <= 0 OR close <= 0 THEN 'bad_price'
        WHEN open NOT BETWEEN low AND high OR close NOT BETWEEN low AND high THEN 'bad_range'
        WHEN volume < 0 THEN 'bad_volume'
        WHEN ts_ms % {_STEP_MS} <> 0 THEN 'off_grid' END AS reason
FROM candles WHERE reason IS NOT NULL
"""

CANDLE_GAPS = f"""
WITH {CANDLE_CTES},
    slots AS (
        SELECT DISTINCT {SERIES_COLUMNS}, {_STEP_MS} AS step_ms, floor(ts_ms / step_ms)::BIGINT AS slot
        FROM candles WHERE close IS NOT NULL AND step_ms IS NOT NULL),
    linked AS (SELECT *, lag(slot) OVER (PARTITION BY {SERIES_COLUMNS} ORDER BY slot) AS previous FROM slots)
SELECT {SERIES_COLUMNS}, make_timestamp((previous + 1) * step_ms * 1000) AS gap_start,
    make_timestamp(slot * step_ms * 1000) AS gap_end, slot - previous - 1 AS missing_bars
FROM linked WHERE slot - previous > 1
"""

SERIES_PROFILE = f"""
SELECT {SERIES_COLUMNS}, count(*) AS row_count, count(DISTINCT ts_ms) AS bar_count,
    make_timestamp(min(ts_ms) * 1000) AS first_ts, make_timestamp(max(ts_ms) * 1000) AS last_ts,
    count(*) FILTER (isfinite(open)) AS open_count, count(*) FILTER (isfinite(high)) AS high_count,
    count(*) FILTER (isfinite(low)) AS low_count, count(*) FILTER (isfinite(close)) AS close_count,
    count(*) FILTER (isfinite(volume)) AS volume_count
FROM exchange_candles GROUP BY ALL
"""

CANDLE_ARCHIVE_SCAN = f"""
WITH {QUOTE_CTES}
SELECT unnest(['parquet', 'csv', 'json']) AS file_format, * FROM quotes
WHERE quote_date >= DATE '2023-01-01' AND quote_date < {AS_OF}
    AND symbol IN (SELECT symbol FROM instruments WHERE asset_class = 'coin')
"""

TABLE_WRITE_MODES = """
WITH sizes AS (
    SELECT count(*) FILTER (timeframe = '1d') AS daily, count(*) AS total, count(*) FILTER (timeframe = '1h') AS hourly
    FROM exchange_candles)
SELECT unnest([1, 2, 3, 4, 5]) AS step, unnest(['fail', 'append', 'fail', 'replace', 'replace']) AS mode,
    unnest(['written', 'written', 'refused', 'written', 'written']) AS status,
    unnest([daily, total, total, hourly, hourly]) AS row_count
FROM sizes
"""
