"""DuckDB reference queries for :mod:`crosstide.queries.signals`."""

from crosstide.queries.common_sql import (
    AS_OF,
    DAILY_CTES,
    EMA_COLUMNS,
    INTERVAL_STATISTICS,
    OHLCV_COLUMNS,
    PAGE_CTES,
    complete,
    crossover_ctes,
    daily,
    daily_signal_ctes,
    lookback_predicate,
    published,
    to_utc,
)


def _row_counts_sql(prefix: str) -> str:
    return f"""
        SELECT 'crossover_summary' AS table_name, count(*) AS row_count FROM {prefix}_events
        UNION ALL SELECT 'crossover_intervals', count(*) FROM {prefix}_gaps
        UNION ALL SELECT 'crossover_interval_summary', count(DISTINCT (symbol, category_num)) FROM {prefix}_gaps
        UNION ALL SELECT 'crossover_interval_distribution', 21 * count(DISTINCT symbol) FROM {prefix}_gaps"""


def _refresh_ctes(prefix: str, as_of: str) -> str:
    return f"""{daily_signal_ctes(prefix, as_of, seen=f"{to_utc('fetched_at')} < {as_of} + 1")},
    {prefix}_candles AS (
        SELECT * FROM page_candles WHERE fetched_at < {as_of} + 1 AND {lookback_predicate(as_of)}
        QUALIFY row_number() OVER (
            PARTITION BY exchange_id, symbol, timeframe, ts ORDER BY fetched_at DESC, page_id DESC, position DESC) = 1),
    {prefix}_run AS (
        SELECT {as_of} AS as_of, * FROM (
            {_row_counts_sql(prefix)}
            UNION ALL SELECT 'raw_ohlcv_emas', count(*) FROM {prefix}_candles WHERE {complete(OHLCV_COLUMNS)}))"""


def _totals_sql(prefix: str, slowest_span: int, bin_starts: list[int]) -> str:
    return f"""
    SELECT '{prefix}' AS dataset, table_name, label, count(*) AS row_count, sum(figure) AS total FROM (
        SELECT 'raw_ohlcv_emas' AS table_name, timeframe AS label, ema_{slowest_span} AS figure FROM {prefix}_candles
        UNION ALL SELECT 'crossover_summary', category, price FROM {prefix}_events
        UNION ALL SELECT 'crossover_intervals', category, days_between FROM {prefix}_gaps
        UNION ALL SELECT 'crossover_interval_summary', category, days FROM {prefix}_medians
        UNION ALL SELECT 'crossover_interval_distribution', low || coalesce('-' || (high - 1), '+'),
            count(*) FILTER (days_between >= low AND coalesce(days_between < high, true))
        FROM (SELECT *, unnest({bin_starts}) AS low, unnest({bin_starts[1:]}) AS high FROM {prefix}_gaps)
        GROUP BY symbol, low, high)
    GROUP BY ALL"""


PUBLISH_CROSSOVER_TABLES = f"""
WITH RECURSIVE {DAILY_CTES}
SELECT table_name, CASE WHEN row_count = 0 THEN 'skipped' ELSE 'written' END AS status, row_count
FROM ({_row_counts_sql("daily")})
"""

DAILY_REFRESH = f"""
WITH RECURSIVE {PAGE_CTES}, {_refresh_ctes("earlier", f"({AS_OF} - 1)")}, {_refresh_ctes("later", AS_OF)}
SELECT * FROM earlier_run UNION ALL SELECT * FROM later_run
"""

_COIN_FILTER = "symbol IN (SELECT symbol FROM instruments WHERE asset_class = 'coin')"
_TWO_EXCHANGE_FILTER = "timeframe = '1d' AND exchange_id IN ('korvelix', 'thulmara')"

CONFIGURED_REFRESH = f"""
WITH RECURSIVE {PAGE_CTES}, {published("tuned", (10, 30, 100))}, {published("coins", quotes=_COIN_FILTER, pages=_TWO_EXCHANGE_FILTER)}
{_totals_sql("tuned", 100, [0, 30, 90, 365])} UNION ALL {_totals_sql("coins", 200, list(range(0, 1001, 50)))}
"""

DAILY_EMAS = f"WITH RECURSIVE {DAILY_CTES} SELECT symbol, date, close, {EMA_COLUMNS} FROM daily_emas"

CROSSOVER_FLAGS = f"""
WITH RECURSIVE {DAILY_CTES}
SELECT symbol, date, spread_20_50, spread_50_200, previous_20_50, previous_50_200, bullish, bearish, golden, death
FROM daily_flags
"""

CROSSOVER_SUMMARY = f"WITH RECURSIVE {DAILY_CTES} SELECT symbol, date, category_num, category, price FROM daily_events"

CROSSOVER_INTERVALS = f"""
WITH RECURSIVE {DAILY_CTES}
SELECT symbol, category_num, date AS cross_date, category, previous_date, days_between FROM daily_gaps
"""

CROSSOVER_INTERVAL_SUMMARY = f"""
WITH RECURSIVE {DAILY_CTES}
SELECT symbol, category, {INTERVAL_STATISTICS}
FROM daily_gaps GROUP BY symbol, category
"""

CROSSOVER_INTERVAL_DISTRIBUTION = f"""
WITH RECURSIVE {DAILY_CTES},
    bins AS (SELECT symbol, unnest(range(21))::INT AS bin_index FROM (SELECT DISTINCT symbol FROM daily_gaps))
SELECT b.symbol, bin_index,
    CASE WHEN bin_index = 20 THEN '1000+'
        ELSE (bin_index * 50) || '-' || (bin_index * 50 + 49) END AS days_between_range,
    count(*) FILTER (category_num = 1) AS bullish_cross_20_50,
    count(*) FILTER (category_num = 2) AS bearish_cross_20_50,
    count(*) FILTER (category_num = 3) AS golden_cross_50_200,
    count(*) FILTER (category_num = 4) AS death_cross_50_200
FROM bins b LEFT JOIN daily_gaps g ON g.symbol = b.symbol AND least(days_between // 50, 20) = bin_index
GROUP BY b.symbol, bin_index
"""

WEEKLY_CROSSOVERS = f"""
WITH RECURSIVE {daily()},
    weekly_bars AS (
        SELECT symbol, date_trunc('week', date)::DATE AS week_start, arg_max(close, date) AS close, true AS complete
        FROM daily_bars WHERE close IS NOT NULL GROUP BY 1, 2),
    {crossover_ctes("weekly", "symbol", "week_start")}
SELECT symbol, week_start, category_num, price FROM weekly_events
"""

INCREMENTAL_SIGNAL_UPDATE = f"""
WITH RECURSIVE {DAILY_CTES}
SELECT symbol, date, category_num, price, CASE WHEN year(date) < 2025 THEN 0 ELSE month(date) END::INT AS run_no,
    previous_date, days_between
FROM daily_linked
"""

SIGNAL_RESTATEMENTS = f"""
WITH RECURSIVE {DAILY_CTES}, {daily_signal_ctes("published", seen=f"{to_utc('fetched_at')} < DATE '2025-06-01'")}
SELECT symbol, date, category_num,
    CASE WHEN o.price IS NULL THEN 'added' WHEN n.price IS NULL THEN 'removed' ELSE 'repriced' END AS change_type,
    o.price AS old_price, n.price AS new_price
FROM published_events o FULL JOIN daily_events n USING (symbol, date, category_num)
WHERE o.price IS DISTINCT FROM n.price
"""
