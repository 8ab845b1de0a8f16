"""DuckDB batch queries for the expected final state of the tables in :mod:`crosstide.queries.live`."""

from crosstide.queries.common_sql import (
    EMA_COLUMNS,
    OHLCV_COLUMNS,
    PAGE_CTES,
    QUOTE_VALUE_COLUMNS,
    SERIES_COLUMNS,
    TRADE_CTES,
    candles_sql,
    complete,
    crossover_ctes,
    exchange_signal_ctes,
    select_finite,
    to_utc,
)

_FINAL_BAR_CTES = f"""{TRADE_CTES},
    on_time AS (SELECT * FROM trades WHERE received_at <= date_trunc('hour', ts) + INTERVAL 70 MINUTE),
    final_bars AS (
        SELECT *, true AS complete FROM ({candles_sql("on_time", "hour")})
        WHERE ts + INTERVAL 70 MINUTE < (SELECT max(received_at) FROM trades))"""

_ARRIVAL_CTES = f"""
    arrivals AS (
        SELECT DISTINCT symbol, quote_date, {to_utc("fetched_at")} AS fetched_at, {select_finite(QUOTE_VALUE_COLUMNS)}
        FROM daily_quotes),
    rated AS MATERIALIZED (
        SELECT *, CASE WHEN fetched_at < quote_date + 1 THEN 'unfinished'
            WHEN quote_date <= max(CASE WHEN fetched_at >= quote_date + 1 THEN quote_date END) OVER (
                PARTITION BY symbol ORDER BY fetched_at, quote_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
            THEN 'late' ELSE 'accepted' END AS status
        FROM arrivals),
    accepted_bars AS (
        SELECT symbol, quote_date, fetched_at, {complete(QUOTE_VALUE_COLUMNS)} AS complete, adj_close AS close
        FROM rated WHERE status = 'accepted'),
    {crossover_ctes("accepted", "symbol", "quote_date")}"""

STREAM_CANDLES = f"WITH {_FINAL_BAR_CTES} SELECT * EXCLUDE (complete) FROM final_bars"

STREAM_TICKS_TO_SIGNALS = f"""
WITH RECURSIVE {_FINAL_BAR_CTES}, {crossover_ctes("final", "symbol", "ts")}
SELECT symbol, ts, category_num, price FROM final_events
"""

STREAM_EMAS = f"""
WITH RECURSIVE {_ARRIVAL_CTES}
SELECT symbol, quote_date, fetched_at, status, {EMA_COLUMNS}
FROM rated LEFT JOIN accepted_emas USING (symbol, quote_date, fetched_at)
"""

STREAM_SIGNALS = f"""
WITH RECURSIVE {_ARRIVAL_CTES}
SELECT symbol, quote_date AS date, category_num, price, lag(quote_date) OVER w AS previous_date,
    (quote_date - lag(quote_date) OVER w)::INT AS days_between
FROM accepted_events WINDOW w AS (PARTITION BY symbol, category_num ORDER BY quote_date)
"""

STREAM_PAGE_INGEST = f"WITH {PAGE_CTES} SELECT {SERIES_COLUMNS}, ts, {OHLCV_COLUMNS}, page_id, fetched_at FROM winners"

STREAM_SIGNAL_CARDS = f"""
WITH RECURSIVE {exchange_signal_ctes()},
    last_bars AS (SELECT * FROM exchange_flags QUALIFY row_number() OVER (PARTITION BY {SERIES_COLUMNS} ORDER BY ts DESC) = 1),
    last_events AS (
        SELECT * FROM exchange_events
        QUALIFY row_number() OVER (PARTITION BY {SERIES_COLUMNS} ORDER BY ts DESC, category_num) = 1)
SELECT {SERIES_COLUMNS}, b.ts AS last_ts, close, {EMA_COLUMNS}, e.ts AS last_cross_ts, category_num
FROM last_bars b LEFT JOIN last_events e USING ({SERIES_COLUMNS})
"""

STREAM_FEED_SILENCES = f"""
WITH seen AS (SELECT DISTINCT exchange_id, {to_utc("received_at")} AS silent_until FROM ticks),
    pauses AS (
        SELECT *, lag(silent_until) OVER (PARTITION BY exchange_id ORDER BY silent_until) AS silent_from FROM seen)
SELECT exchange_id, silent_from, silent_until,
    (epoch_us(silent_until) - epoch_us(silent_from)) // 1000000 AS silent_seconds
FROM pauses WHERE silent_until > silent_from + INTERVAL 15 MINUTE
"""
