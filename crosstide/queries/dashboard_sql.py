"""DuckDB reference queries for :mod:`crosstide.queries.dashboard`."""

from crosstide.queries.common_sql import (
    AS_OF,
    DAILY_CTES,
    EMA_COLUMNS,
    PAGE_CTES,
    exchange_signal_ctes,
    published,
)

DASHBOARD_REFRESH = f"""
WITH RECURSIVE {PAGE_CTES}, {published("shown")}
SELECT visual, symbol, count(*) AS row_count, min(date) AS first_date, max(date) AS last_date, sum(figure) AS figure_sum
FROM (
    SELECT 'chart' AS visual, symbol, ts::DATE AS date, ema_200 AS figure FROM shown_candles
    WHERE timeframe = '1d' AND ts::DATE BETWEEN DATE '2023-01-01' AND DATE '2025-06-29'
    UNION ALL SELECT ['bullish', 'bearish', 'golden', 'death'][category_num], symbol, date, days_between FROM shown_gaps
    UNION ALL SELECT 'statistics', symbol, NULL, days FROM shown_medians
    UNION ALL SELECT 'cards', symbol, max(date), {AS_OF} - max(date) FROM shown_events GROUP BY symbol
    UNION ALL SELECT 'by_year', symbol, date, price FROM shown_events WHERE year(date) IN (2023, 2025))
GROUP BY visual, symbol
"""

PRICE_AND_EMAS_CHART = f"""
WITH RECURSIVE {exchange_signal_ctes("timeframe = '1d'")}
SELECT exchange_id, symbol, ts, ts::DATE AS date, close, {EMA_COLUMNS} FROM exchange_emas
WHERE complete AND ts >= DATE '2024-07-01'
"""

SIGNAL_CARDS = f"""
WITH RECURSIVE {DAILY_CTES}
SELECT symbol, category_num, category, date AS last_cross_date, price, ({AS_OF} - date)::INT AS days_since_last_cross
FROM daily_events QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY date DESC, category_num) = 1
"""

SIGNAL_CARDS_HISTORY = f"""
WITH RECURSIVE {DAILY_CTES}, cards AS (SELECT symbol, date, min(category_num) AS category_num FROM daily_events GROUP BY ALL)
SELECT b.symbol, b.date, c.date AS last_cross_date, category_num, (b.date - c.date)::INT AS days_since_last_cross
FROM daily_flags b ASOF LEFT JOIN cards c ON c.symbol = b.symbol AND b.date >= c.date
"""

CROSSES_BY_YEAR = f"""
WITH RECURSIVE {DAILY_CTES}
SELECT symbol, year(date)::INT AS year, category_num, category, count(*) AS crosses,
    string_agg(date::VARCHAR, ',' ORDER BY date) AS cross_dates
FROM daily_events GROUP BY 1, 2, 3, 4
"""

CROSSES_IN_YEARS = f"""
WITH RECURSIVE {DAILY_CTES}
SELECT symbol, year(date)::INT AS year, date, category_num, category, price, days_between FROM daily_linked
"""

YEAR_TO_DATE_COMPARISON = f"""
WITH RECURSIVE {DAILY_CTES},
    cells AS (SELECT symbol, unnest([1, 2, 3, 4]) AS category_num FROM (SELECT DISTINCT symbol FROM daily_events)),
    counts AS (
        SELECT symbol, category_num, count(*) FILTER (year(date) = 2025) AS this_year,
            count(*) FILTER (year(date) = 2024) AS last_year, count(*) FILTER (year(date) < 2025) AS earlier
        FROM cells LEFT JOIN (SELECT * FROM daily_events WHERE month(date) <= 6) USING (symbol, category_num)
        GROUP BY ALL),
    seasons AS (
        SELECT symbol,
            (count(DISTINCT year(date)) FILTER (month(date) <= 6 AND year(date) < 2025))::INT AS earlier_years
        FROM daily_flags GROUP BY symbol)
SELECT symbol, category_num, this_year, last_year, this_year - last_year AS change, earlier_years,
    earlier / nullif(earlier_years, 0) AS earlier_avg
FROM counts JOIN seasons USING (symbol)
"""

CATEGORY_INTERVAL_TABLE = f"""
WITH RECURSIVE {DAILY_CTES}
SELECT symbol, (row_number() OVER (PARTITION BY symbol ORDER BY date))::INT AS position, category,
    previous_date::VARCHAR AS previous_date, date::VARCHAR AS cross_date, days_between
FROM daily_gaps WHERE category_num = 3
"""

EVENT_REPORT_LINES = f"""
WITH RECURSIVE {DAILY_CTES}
SELECT symbol, (row_number() OVER (PARTITION BY symbol ORDER BY date DESC, category_num))::INT AS position, category,
    date || ' | ' || category || ' | Price: $' || format('{{:,.2f}}', price) AS line,
    '$' || format('{{:,}}', trunc(price)::BIGINT) AS whole_dollars
FROM daily_events
"""

CATEGORY_INVENTORY = f"""
WITH RECURSIVE {DAILY_CTES}
SELECT symbol, category_num, category, count(*) AS event_count, min(date) AS first_date, max(date) AS last_date,
    count(*) >= 2 AS recurring
FROM daily_events GROUP BY ALL
"""
