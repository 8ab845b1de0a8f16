"""DuckDB reference queries for :mod:`crosstide.queries.ingest`."""

from crosstide.queries.common_sql import (
    CANDLE_CTES,
    OHLCV_COLUMNS,
    PAGE_CTES,
    QUOTE_CTES,
    REQUEST_CTES,
    SERIES_COLUMNS,
    select_finite,
    to_utc,
)

_FILE_CTES = r"""
    files AS (
        SELECT file_id, symbol, landed_at,
            regexp_split_to_array(regexp_replace(body, '^\x{FEFF}', ''), '\r?\n') AS lines
        FROM quote_files WHERE body IS NOT NULL)"""

_FILE_ROW_CTES = rf"""{_FILE_CTES},
    split_lines AS (
        SELECT file_id, symbol, landed_at,
            list_transform(string_split(lines[1], ','), lambda name: lower(trim(name, ' '))) AS names,
            unnest(range(1, len(lines) + 1))::INT AS line_no, string_split(unnest(lines), ',') AS fields
        FROM files),
    texts AS (
        SELECT file_id, line_no, symbol, landed_at, list_contains(names, 'date') AS dated,
            list_transform(
                ['date', 'timestamp', 'open', 'high', 'low', 'close', 'volume'],
                lambda name: coalesce(trim(fields[list_position(names, name)], ' '), '')) AS cells
        FROM split_lines WHERE line_no > 1 AND len(fields) = len(names) AND list_contains(names, 'close')),
    typed AS (
        SELECT file_id, line_no, symbol, landed_at,
            CASE WHEN dated AND regexp_full_match(cells[1], '\d\d\d\d-\d\d-\d\d') THEN TRY_CAST(cells[1] AS DATE)
                WHEN NOT dated AND regexp_full_match(cells[2], '[+-]?\d+')
                THEN make_timestamp(cells[2]::BIGINT * 1000)::DATE END AS date,
            TRY_CAST(cells[3] AS DOUBLE) AS open, TRY_CAST(cells[4] AS DOUBLE) AS high,
            TRY_CAST(cells[5] AS DOUBLE) AS low, TRY_CAST(cells[6] AS DOUBLE) AS close,
            TRY_CAST(cells[7] AS DOUBLE) AS volume
        FROM texts
        WHERE list_bool_and(list_transform(cells[3:], lambda cell: lower(cell) IN ('', 'null', 'nan')
            OR regexp_full_match(cell, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            AND coalesce(isfinite(TRY_CAST(cell AS DOUBLE)), false)))),
    file_rows AS (
        SELECT file_id, line_no, symbol, landed_at, date, {select_finite(OHLCV_COLUMNS)} FROM typed WHERE date IS NOT NULL)"""

ADJUSTED_DAILY_CANDLES = f"""
WITH {QUOTE_CTES},
    factors AS (
        SELECT *, CASE WHEN adj_close IS NULL THEN NULL WHEN close = 0 THEN 1 ELSE adj_close / close END AS factor
        FROM quotes)
SELECT symbol, quote_date AS date, open * factor AS open, high * factor AS high, low * factor AS low,
    adj_close AS close, volume
FROM factors
"""

DECODE_CANDLE_PAGES = f"WITH {PAGE_CTES} SELECT page_id, position, {SERIES_COLUMNS}, ts, {OHLCV_COLUMNS} FROM page_candles"

FETCH_FAILURE_RATES = f"""
WITH {PAGE_CTES}, sizes AS (SELECT page_id, json_array_length(payload) AS size FROM good_pages)
SELECT exchange_id, {to_utc("fetched_at")}::DATE AS date, count(*) AS pages, count(*) - count(size) AS bad_pages,
    count(*) FILTER (size = 0) AS empty_pages, coalesce(sum(size), 0)::BIGINT AS candles, bad_pages / pages AS bad_share
FROM candle_pages LEFT JOIN sizes USING (page_id) GROUP BY 1, 2
"""

FETCH_WINDOWS = f"""
WITH {REQUEST_CTES}
SELECT request_id, timeframe, since_days,
    CASE WHEN e.exchange_id IS NULL THEN 'unknown_exchange' WHEN market_id IS NULL THEN 'unknown_market'
        WHEN NOT list_contains(timeframes, timeframe) THEN 'bad_timeframe' WHEN since_days < 1 THEN 'bad_days'
        WHEN end_ms IS NULL THEN 'bad_time' ELSE 'ok' END AS status,
    CASE WHEN status = 'ok' THEN start_ms END AS start_ms, CASE WHEN status = 'ok' THEN end_ms END AS end_ms
FROM requests r
    LEFT JOIN exchanges e ON e.exchange_id = r.exchange_id
    LEFT JOIN markets m ON m.exchange_id = r.exchange_id AND m.symbol = r.symbol
"""

REPLAY_PAGING_CURSOR = f"""
WITH RECURSIVE {PAGE_CTES}, {REQUEST_CTES},
    answers AS MATERIALIZED (
        SELECT request_id, since_ms, json_array_length(payload)::BIGINT AS size,
            (payload ->> '$[#-1][0]')::DOUBLE::BIGINT + 1 AS next_ms, end_ms
        FROM good_pages LEFT JOIN requests USING (request_id)
        QUALIFY row_number() OVER (PARTITION BY request_id, since_ms ORDER BY page_id DESC) = 1),
    walk AS (
        SELECT request_id, NULL::VARCHAR AS status, 0 AS pages, 0::BIGINT AS candles, min(since_ms) AS cursor_ms
        FROM candle_pages GROUP BY request_id
        UNION ALL
        SELECT w.request_id,
            CASE WHEN size IS NULL THEN 'interrupted' WHEN size < 1000 OR next_ms > end_ms THEN 'complete'
                WHEN next_ms <= cursor_ms THEN 'stuck' END,
            pages + CASE WHEN size > 0 THEN 1 ELSE 0 END, candles + coalesce(size, 0), coalesce(next_ms, cursor_ms)
        FROM walk w LEFT JOIN answers a ON a.request_id = w.request_id AND a.since_ms = w.cursor_ms
        WHERE w.status IS NULL)
SELECT * FROM walk WHERE status IS NOT NULL
"""

READ_QUOTE_FILES = f"WITH {_FILE_ROW_CTES} SELECT file_id, line_no, symbol, date, {OHLCV_COLUMNS} FROM file_rows"

BACKFILL_FROM_FILES = f"""
WITH {_FILE_ROW_CTES}, {QUOTE_CTES},
    offered AS (
        SELECT * FROM file_rows WHERE close IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY landed_at DESC, file_id DESC, line_no DESC) = 1)
SELECT o.symbol, date, CASE WHEN q.symbol IS NULL THEN 'absent' ELSE 'missing_price' END AS reason, file_id,
    o.open, o.high, o.low, o.close, o.volume
FROM offered o LEFT JOIN quotes q ON q.symbol = o.symbol AND quote_date = date
WHERE adj_close IS NULL
"""

WAREHOUSE_COLUMN_NAMES = f"""
WITH {_FILE_CTES},
    headers AS (SELECT file_id, string_split(lines[1], ',') AS names FROM files WHERE lines[1] <> ''),
    fields AS (
        SELECT file_id, unnest(range(1, len(names) + 1))::INT AS position, unnest(names) AS raw_name FROM headers),
    cleaned AS (
        SELECT *, upper(trim(regexp_replace(translate(raw_name, ' /-()', '___'), '_+', '_', 'g'), '_')) AS clean_name
        FROM fields)
SELECT *, clean_name <> '' AND count(*) OVER (PARTITION BY file_id, clean_name) = 1 AS usable FROM cleaned
"""

UNIFIED_CANDLES = f"""
WITH {QUOTE_CTES}, {CANDLE_CTES}
SELECT 'daily' AS source, symbol, '1d' AS timeframe, quote_date::TIMESTAMP AS ts, symbol AS ticker, {OHLCV_COLUMNS}
FROM quotes
UNION ALL
SELECT 'exchange:' || exchange_id, symbol, timeframe, ts, ticker, {OHLCV_COLUMNS}
FROM candles LEFT JOIN markets USING (exchange_id, symbol)
"""
