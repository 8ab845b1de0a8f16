"""DuckDB reference queries for the exact (non-approximate) results of :mod:`crosstide.queries.trades`."""

from crosstide.queries.common_sql import (
    EMA_COLUMNS,
    TRADE_CTES,
    ema_ctes,
    candles_sql,
    crossover_ctes,
)

_HOURLY_CTES = f"""{TRADE_CTES},
    hourly_bars AS (SELECT *, true AS complete FROM ({candles_sql("trades", "hour")})),
    {crossover_ctes("hourly", "symbol", "ts")}"""

TICKS_TO_CANDLES = f"""
WITH {TRADE_CTES}
SELECT symbol, '1h' AS timeframe, * EXCLUDE (symbol) FROM ({candles_sql("trades", "hour")})
UNION ALL SELECT symbol, '1d', * EXCLUDE (symbol) FROM ({candles_sql("trades", "day")})
"""

TICK_EMAS = f"""
WITH RECURSIVE {TRADE_CTES}, tick_bars AS (SELECT *, price AS close FROM trades), {ema_ctes("tick", "symbol", "ts, seq")}
SELECT seq, symbol, ts, price, {EMA_COLUMNS} FROM tick_emas
"""

TICKS_TO_SIGNALS = f"WITH RECURSIVE {_HOURLY_CTES} SELECT * FROM hourly_events"

TRADING_AROUND_SIGNALS = f"""
WITH RECURSIVE {_HOURLY_CTES},
    near AS (
        SELECT e.symbol, e.ts, category_num, t.ts >= e.ts + INTERVAL 1 HOUR AS later, t.price,
            CASE WHEN size > 0 THEN size END AS amount
        FROM hourly_events e
            JOIN trades t ON t.symbol = e.symbol AND t.ts >= e.ts - INTERVAL 5 HOUR AND t.ts < e.ts + INTERVAL 7 HOUR)
SELECT symbol, ts, category_num, count(*) FILTER (NOT later) AS trades_before, count(*) FILTER (later) AS trades_after,
    coalesce(sum(amount) FILTER (NOT later), 0) AS volume_before,
    coalesce(sum(amount) FILTER (later), 0) AS volume_after,
    sum(amount * price) FILTER (later) / sum(amount) FILTER (later) AS vwap_after
FROM near GROUP BY symbol, ts, category_num
"""
