"""DuckDB reference queries for :mod:`crosstide.queries.exchange`."""

from crosstide.queries.common_sql import (
    CANDLE_CTES,
    DAILY_CTES,
    EMA_COLUMNS,
    INTERVAL_STATISTICS,
    OHLCV_COLUMNS,
    PAGE_CTES,
    QUOTE_CTES,
    REQUEST_CTES,
    SERIES_COLUMNS,
    ema_ctes,
    complete,
    exchange_signal_ctes,
    lookback_predicate,
)

RAW_OHLCV_EMAS = f"""
WITH RECURSIVE {PAGE_CTES}, page_bars AS (SELECT * FROM winners WHERE {lookback_predicate()}), {ema_ctes("page", SERIES_COLUMNS, "ts")}
SELECT {SERIES_COLUMNS}, ts, ts::DATE AS date, {OHLCV_COLUMNS}, {EMA_COLUMNS} FROM page_emas WHERE {complete(OHLCV_COLUMNS)}
"""

REQUESTED_OHLCV_EMAS = f"""
WITH RECURSIVE {CANDLE_CTES}, {REQUEST_CTES},
    asked_bars AS (
        SELECT request_id, ts, {OHLCV_COLUMNS} FROM requests JOIN candles USING ({SERIES_COLUMNS})
        WHERE ts_ms >= start_ms AND ts_ms < end_ms),
    {ema_ctes("asked", "request_id", "ts")}
SELECT request_id, ts, {OHLCV_COLUMNS}, {EMA_COLUMNS} FROM asked_emas WHERE {complete(OHLCV_COLUMNS)}
"""

EXCHANGE_CROSSOVERS = f"""
WITH RECURSIVE {exchange_signal_ctes()}
SELECT {SERIES_COLUMNS}, ts, category_num, ts::DATE AS date, category, price FROM exchange_events
"""

INTRADAY_INTERVALS = f"""
WITH RECURSIVE {exchange_signal_ctes("timeframe IN ('1h', '1m')")},
    linked AS (
        SELECT *, lag(ts) OVER (PARTITION BY {SERIES_COLUMNS}, category_num ORDER BY ts) AS previous_ts FROM exchange_events)
SELECT {SERIES_COLUMNS}, category_num, ts, previous_ts, (ts::DATE - previous_ts::DATE)::INT AS days_between,
    (epoch_ms(ts) - epoch_ms(previous_ts)) // 60000 AS minutes_between
FROM linked WHERE previous_ts IS NOT NULL
"""

EXCHANGE_INTERVAL_SUMMARY = f"""
WITH RECURSIVE {exchange_signal_ctes()},
    gaps AS (
        SELECT *, (epoch_ms(ts) - lag(epoch_ms(ts)) OVER w) // 60000 AS minutes_between
        FROM exchange_events WINDOW w AS (PARTITION BY {SERIES_COLUMNS}, category ORDER BY ts))
SELECT {SERIES_COLUMNS}, category, {INTERVAL_STATISTICS.replace("days", "minutes")}
FROM gaps WHERE minutes_between IS NOT NULL GROUP BY {SERIES_COLUMNS}, category
"""

SERIES_HEAD = f"""
WITH RECURSIVE {exchange_signal_ctes()}
SELECT {SERIES_COLUMNS}, (row_number() OVER (PARTITION BY {SERIES_COLUMNS} ORDER BY ts))::INT AS position, ts, {OHLCV_COLUMNS}, {EMA_COLUMNS}
FROM exchange_emas WHERE complete QUALIFY position <= 5
"""

EVENTS_WITH_CANDLE_CONTEXT = f"""
WITH RECURSIVE {DAILY_CTES}, {exchange_signal_ctes("timeframe = '1d'")},
    chosen AS (
        SELECT * FROM markets
            SEMI JOIN (SELECT * FROM exchange_candles WHERE timeframe = '1d') USING (exchange_id, symbol)
        QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY market_id) = 1),
    context AS (
        SELECT * FROM exchange_emas WHERE complete
        QUALIFY row_number() OVER (PARTITION BY exchange_id, symbol, ts::DATE ORDER BY ts) = 1)
SELECT e.symbol, e.date, category_num, market_id, {OHLCV_COLUMNS}, {EMA_COLUMNS}
FROM daily_events e
    LEFT JOIN chosen m ON m.ticker = e.symbol
    LEFT JOIN context c ON c.exchange_id = m.exchange_id AND c.symbol = m.symbol AND c.ts::DATE = e.date
"""

FEED_SIGNAL_AGREEMENT = f"""
WITH RECURSIVE {DAILY_CTES}, {exchange_signal_ctes("timeframe = '1d'")}
SELECT x.exchange_id, x.symbol, ts, x.category_num, ticker, f.date AS feed_date, (ts::DATE - f.date)::INT AS lag_days
FROM exchange_events x
    JOIN markets m ON m.exchange_id = x.exchange_id AND m.symbol = x.symbol AND ticker IS NOT NULL
    LEFT JOIN daily_events f ON f.symbol = ticker AND f.category_num = x.category_num AND abs(ts::DATE - f.date) <= 3
QUALIFY row_number() OVER (
    PARTITION BY x.exchange_id, x.symbol, ts, x.category_num ORDER BY abs(ts::DATE - f.date), f.date) = 1
"""

FEED_CLOSE_DIVERGENCE = f"""
WITH {CANDLE_CTES}, {QUOTE_CTES},
    pairs AS (
        SELECT c.exchange_id, c.symbol, ticker, quote_date, abs(c.close - q.close) / q.close AS difference
        FROM candles c
            JOIN markets m ON m.exchange_id = c.exchange_id AND m.symbol = c.symbol
            JOIN quotes q ON q.symbol = ticker AND quote_date = ts::DATE
        WHERE timeframe = '1d' AND quote_asset = 'USD' AND c.close > 0 AND q.close > 0)
SELECT exchange_id, symbol, date_trunc('month', quote_date)::DATE AS month_start, ticker, count(*) AS compared,
    avg(difference) AS mean_difference, max(difference) AS max_difference,
    first(quote_date ORDER BY difference DESC, quote_date) AS worst_date
FROM pairs GROUP BY 1, 2, 3, 4
"""

MULTI_TIMEFRAME_ALIGNMENT = f"""
WITH RECURSIVE {DAILY_CTES}, {exchange_signal_ctes("timeframe = '1h'")},
    hourly AS (SELECT *, ts::DATE AS day FROM exchange_events LEFT JOIN markets USING (exchange_id, symbol))
SELECT exchange_id, h.symbol, ts, category_num, d.date AS daily_date, sign(spread_50_200)::INT AS daily_trend,
    coalesce(daily_trend = CASE WHEN category_num IN (1, 3) THEN 1 ELSE -1 END, false) AS aligned
FROM hourly h ASOF LEFT JOIN daily_flags d ON d.symbol = h.ticker AND h.day > d.date
"""
