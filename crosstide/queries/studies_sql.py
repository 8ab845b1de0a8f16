"""DuckDB reference queries for the exact (non-approximate) results of :mod:`crosstide.queries.studies`."""

from crosstide.queries.common_sql import (
    AS_OF,
    DAILY_CTES,
    ema_ctes,
    daily,
    daily_signal_ctes,
)

_SPAN_SWEEP_CTES = f"""{daily()}, {ema_ctes("daily", "symbol", "date", (5, 10, 20, 50, 100, 200))},
    by_span AS MATERIALIZED (
        SELECT symbol, date, close, unnest([5, 10, 20, 50, 100, 200]) AS span,
            unnest([ema_5, ema_10, ema_20, ema_50, ema_100, ema_200]) AS ema
        FROM daily_emas WHERE complete),
    by_pair AS (
        SELECT symbol, date, f.span AS fast_span, s.span AS slow_span, f.ema - s.ema AS spread,
            lag(f.ema - s.ema) OVER w AS previous, f.close - lag(f.close) OVER w AS move
        FROM by_span f JOIN by_span s USING (symbol, date) WHERE f.span < s.span
        WINDOW w AS (PARTITION BY symbol, f.span, s.span ORDER BY date))"""

_EMA_PAIR_CTES = """
    pairs AS (
        SELECT symbol, date, close AS price, unnest(['20/50', '50/200']) AS ema_pair, unnest([1, 3]) AS upward_num,
            unnest([ema_20, ema_50]) AS fast, unnest([ema_50, ema_200]) AS slow,
            unnest([2 / 21, 2 / 51]) AS f, unnest([2 / 51, 2 / 201]) AS s
        FROM daily_emas WHERE close IS NOT NULL)"""

INTERVALS_WITH_CATEGORY_STATS = f"""
WITH RECURSIVE {DAILY_CTES}
SELECT symbol, category_num, g.date AS cross_date, g.days_between, avg(o.days_between) AS mean_days,
    median(o.days_between::DOUBLE) AS median_days,
    (g.days_between - avg(o.days_between)) / nullif(stddev_samp(o.days_between), 0) AS z_score,
    avg((o.days_between <= g.days_between)::INT) AS share_not_longer
FROM daily_gaps g JOIN daily_gaps o USING (symbol, category_num) GROUP BY 1, 2, 3, 4
"""

OVERDUE_SIGNALS = f"""
WITH RECURSIVE {DAILY_CTES}
SELECT symbol, category_num, max(date) AS last_date, ({AS_OF} - max(date))::INT AS age_days,
    avg(days_between) AS mean_days, max(days_between) AS max_days,
    CASE WHEN max_days IS NULL THEN 'no_history' WHEN age_days > max_days THEN 'record'
        WHEN age_days > mean_days THEN 'overdue' ELSE 'normal' END AS status
FROM daily_linked GROUP BY symbol, category_num
"""

TREND_PHASES = f"""
WITH RECURSIVE {DAILY_CTES},
    phases AS (
        SELECT symbol, date AS start_date, category_num,
            lead(date) OVER (PARTITION BY symbol, category_num > 2 ORDER BY date) AS end_date
        FROM daily_events)
SELECT p.symbol, start_date, category_num, end_date, (coalesce(end_date, {AS_OF}) - start_date)::INT AS phase_days,
    arg_min(close, date) AS start_price, arg_max(close, date) AS end_price, max(close) AS high_price,
    min(close) AS low_price
FROM phases p JOIN daily_flags b ON b.symbol = p.symbol AND date BETWEEN start_date AND coalesce(end_date, {AS_OF})
GROUP BY 1, 2, 3, 4
"""

POOLED_INTERVAL_STATS = f"""
WITH RECURSIVE {DAILY_CTES},
    pooled AS (
        SELECT unnest([false, true]) AS is_total, unnest([coalesce(asset_class, 'unknown'), 'all']) AS asset_class,
            category_num, symbol, days_between
        FROM daily_gaps LEFT JOIN instruments USING (symbol))
SELECT is_total, asset_class, category_num, count(DISTINCT symbol) AS symbols, count(*) AS interval_count,
    avg(days_between) AS mean_days, median(days_between::DOUBLE) AS median_days, min(days_between) AS min_days,
    max(days_between) AS max_days, stddev_samp(days_between) AS std_dev_days
FROM pooled GROUP BY ALL
"""

INTERVAL_SURVIVAL = f"""
WITH RECURSIVE {DAILY_CTES},
    ends AS (SELECT symbol, max(date) AS last_date FROM daily_flags GROUP BY symbol),
    waits AS MATERIALIZED (
        SELECT category_num, lead(date) OVER w IS NOT NULL AS closed,
            (coalesce(lead(date) OVER w, last_date) - date)::INT AS days
        FROM daily_events JOIN ends USING (symbol) WINDOW w AS (PARTITION BY symbol, category_num ORDER BY date)),
    lengths AS (SELECT DISTINCT category_num, days AS wait_days FROM waits WHERE closed),
    steps AS (
        SELECT category_num, wait_days, count(*) AS at_risk, count(*) FILTER (closed AND days = wait_days) AS ended
        FROM lengths JOIN waits USING (category_num) WHERE days >= wait_days GROUP BY ALL)
SELECT *, product(1 - ended / at_risk) OVER (PARTITION BY category_num ORDER BY wait_days) AS survival FROM steps
"""

CONFIRMED_SIGNALS = f"""
WITH RECURSIVE {DAILY_CTES}
SELECT e.symbol, e.date, e.category_num, e.price, r.category_num AS regime_num, r.date AS regime_date,
    coalesce(r.category_num = e.category_num + 2, false) AS confirmed
FROM (SELECT * FROM daily_events WHERE category_num <= 2) e
    ASOF LEFT JOIN (SELECT * FROM daily_events WHERE category_num >= 3) r ON r.symbol = e.symbol AND e.date >= r.date
"""

RETURNS_AFTER_CROSS = f"""
WITH RECURSIVE {DAILY_CTES},
    numbered AS MATERIALIZED (
        SELECT symbol, date, close, row_number() OVER (PARTITION BY symbol ORDER BY date) AS n FROM daily_flags),
    starts AS (SELECT *, unnest([7, 30, 90]) AS horizon_bars FROM daily_events JOIN numbered USING (symbol, date)),
    ratios AS (
        SELECT category_num, horizon_bars, l.close / price AS ratio
        FROM starts s JOIN numbered l ON l.symbol = s.symbol AND l.n = s.n + horizon_bars
        WHERE price > 0 AND l.close > 0)
SELECT category_num, horizon_bars, count(*) AS event_count, avg(ratio) AS mean_ratio, median(ratio) AS median_ratio,
    avg((ratio > 1)::INT) AS share_up
FROM ratios GROUP BY ALL
"""

CROSSOVER_BACKTEST = f"""
WITH RECURSIVE {DAILY_CTES},
    turns AS (
        SELECT symbol, date, close, unnest(['20/50', '50/200']) AS pair,
            nullif(unnest([bullish::INT - bearish::INT, golden::INT - death::INT]), 0) AS turn
        FROM daily_flags),
    days AS (
        SELECT *, coalesce(last_value(turn IGNORE NULLS) OVER w = 1, false) AS long
        FROM turns WINDOW w AS (PARTITION BY symbol, pair ORDER BY date) QUALIFY close > 0),
    moves AS (
        SELECT *, lag(long, 1, false) OVER w AS was_long, close / lag(close, 1, close) OVER w AS move
        FROM days WINDOW w AS (PARTITION BY symbol, pair ORDER BY date)),
    curves AS (
        SELECT *, product(if(was_long, move, 1)) OVER w AS equity, close / first_value(close) OVER w AS held
        FROM moves WINDOW w AS (PARTITION BY symbol, pair ORDER BY date)),
    ratios AS (
        SELECT *, equity / max(equity) OVER w AS ratio, held / max(held) OVER w AS held_ratio
        FROM curves WINDOW w AS (PARTITION BY symbol, pair ORDER BY date))
SELECT symbol, pair, count(*) FILTER (long AND NOT was_long) AS entries, count(*) FILTER (long) AS long_days,
    arg_max(equity, date) AS final_equity, min(ratio) AS worst_ratio, arg_max(held, date) AS hold_final_equity,
    min(held_ratio) AS hold_worst_ratio
FROM ratios GROUP BY symbol, pair
"""

WHIPSAW_RATES = f"""
WITH RECURSIVE {DAILY_CTES},
    outcomes AS (
        SELECT symbol, category_num, EXISTS (
            SELECT 1 FROM daily_events o
            WHERE o.symbol = e.symbol AND o.category_num = [2, 1, 4, 3][e.category_num]
                AND o.date - e.date BETWEEN 1 AND 10) AS reversed
        FROM daily_events e
        WHERE date + 10 <= (SELECT max(date) FROM daily_flags b WHERE b.symbol = e.symbol))
SELECT symbol, category_num, count(*) AS judged, count(*) FILTER (reversed) AS whipsaws,
    whipsaws / judged AS whipsaw_rate
FROM outcomes GROUP BY symbol, category_num
"""

WARMUP_SIGNALS = f"""
WITH RECURSIVE {DAILY_CTES},
    numbered AS (
        SELECT symbol, date, row_number() OVER (PARTITION BY symbol ORDER BY date) AS n
        FROM daily_bars WHERE close IS NOT NULL)
SELECT symbol, category_num, count(*) FILTER (n <= 199) AS early_events, count(*) FILTER (n > 199) AS settled_events,
    min(date) FILTER (n > 199) AS first_settled_date
FROM daily_events JOIN numbered USING (symbol, date) GROUP BY ALL
"""

LOOKBACK_SENSITIVITY = f"""
WITH RECURSIVE {DAILY_CTES}, {daily_signal_ctes("recent", days=1095)}
SELECT symbol, date, category_num, l.price IS NOT NULL AS in_long, s.price IS NOT NULL AS in_short
FROM daily_events l FULL JOIN recent_events s USING (symbol, date, category_num) WHERE date >= {AS_OF} - 1095
"""

SPAN_PAIR_SWEEP = f"""
WITH RECURSIVE {_SPAN_SWEEP_CTES},
    marked AS (SELECT *, previous < 0 AND spread > 0 AS up, previous > 0 AND spread < 0 AS down FROM by_pair),
    spaced AS (
        SELECT *, date - lag(date) OVER (PARTITION BY symbol, fast_span, slow_span, up ORDER BY date) AS days
        FROM marked)
SELECT symbol, fast_span, slow_span, count(*) FILTER (up) AS up_crosses, count(*) FILTER (down) AS down_crosses,
    max(date) FILTER (up OR down) AS last_cross_date, avg(days) FILTER (up) AS avg_days_between_up
FROM spaced GROUP BY ALL
"""

BEST_SPAN_PAIR = f"""
WITH RECURSIVE {_SPAN_SWEEP_CTES},
    trials AS (
        SELECT *, date < DATE '2024-07-01' AS train, previous > 0 AND move > 0 OR previous < 0 AND move < 0 AS hit
        FROM by_pair WHERE move IS NOT NULL),
    scores AS (
        SELECT symbol, fast_span, slow_span, count(*) FILTER (train) AS train_trials,
            count(*) FILTER (train AND hit) AS train_hits, count(*) FILTER (NOT train) AS test_trials,
            count(*) FILTER (NOT train AND hit) AS test_hits
        FROM trials GROUP BY ALL)
SELECT * FROM scores WHERE train_trials > 0
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY train_hits DESC, fast_span, slow_span) = 1
"""

MARKET_BREADTH = f"""
WITH RECURSIVE {DAILY_CTES}
SELECT date, coalesce(asset_class, 'unknown') AS asset_class, count(*) AS symbols,
    count(*) FILTER (ema_20 > ema_50) AS above_20_50, count(*) FILTER (ema_50 > ema_200) AS above_50_200,
    count(*) FILTER (bullish) AS bullish, count(*) FILTER (bearish) AS bearish,
    count(*) FILTER (golden) AS golden, count(*) FILTER (death) AS death
FROM daily_flags LEFT JOIN instruments USING (symbol) GROUP BY 1, 2
"""

BENCHMARK_LEAD_LAG = f"""
WITH RECURSIVE {DAILY_CTES},
    lags AS (
        SELECT e.symbol, e.category_num, e.date - b.date AS days
        FROM daily_events e LEFT JOIN daily_events b
            ON b.symbol = 'VRYXO-USD' AND b.category_num = e.category_num AND abs(e.date - b.date) <= 30
        WHERE e.symbol <> 'VRYXO-USD'
        QUALIFY row_number() OVER (PARTITION BY e.symbol, e.date, e.category_num ORDER BY abs(days), b.date) = 1)
SELECT symbol, category_num, count(*) AS event_count, count(days) AS matched_count,
    count(*) FILTER (days < 0) AS lead_count, median(days::DOUBLE) AS median_lag_days
FROM lags GROUP BY ALL
"""

SIGNAL_TWIN_GROUPS = f"""
WITH RECURSIVE {DAILY_CTES},
    runs AS MATERIALIZED (
        SELECT symbol, list(date || '/' || category_num) OVER (
            PARTITION BY symbol ORDER BY date, category_num ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING) AS run
        FROM daily_events),
    links AS MATERIALIZED (
        SELECT DISTINCT a.symbol, b.symbol AS twin FROM runs a JOIN runs b USING (run) WHERE len(run) = 4),
    reach AS (
        SELECT DISTINCT symbol, symbol AS member FROM daily_events
        UNION SELECT r.symbol, twin FROM reach r JOIN links l ON l.symbol = r.member)
SELECT symbol, min(member) AS group_symbol, count(*) AS group_size FROM reach GROUP BY symbol
"""

NEAR_CROSS_SCREENER = f"""
WITH RECURSIVE {DAILY_CTES}, {_EMA_PAIR_CTES},
    triggers AS (
        SELECT *, ((1 - s) * slow - (1 - f) * fast) / (f - s) AS trigger_price,
            abs(trigger_price / price - 1) AS distance
        FROM pairs WHERE date = {AS_OF} - 1 AND price > 0 AND fast <> slow)
SELECT ema_pair, (row_number() OVER (PARTITION BY ema_pair ORDER BY distance, symbol))::INT AS position, symbol,
    upward_num + (fast > slow)::INT AS category_num, price, trigger_price, distance
FROM triggers QUALIFY position <= 10
"""

PROJECTED_BARS_TO_CROSS = f"""
WITH RECURSIVE {DAILY_CTES}, {_EMA_PAIR_CTES},
    latest AS MATERIALIZED (SELECT * FROM pairs QUALIFY date = max(date) OVER (PARTITION BY symbol)),
    ahead AS (
        SELECT symbol, ema_pair, price, f, s, sign(fast - slow) AS side, 0 AS bars, fast, slow FROM latest
        UNION ALL
        SELECT symbol, ema_pair, price, f, s, side, bars + 1, fast + f * (price - fast), slow + s * (price - slow)
        FROM ahead WHERE bars < 200),
    crossing AS (
        SELECT symbol, ema_pair, min(bars) AS bars_to_cross FROM ahead WHERE (fast - slow) * side < 0 GROUP BY ALL)
SELECT symbol, ema_pair, date AS last_date, price, bars_to_cross,
    CASE WHEN bars_to_cross IS NOT NULL THEN upward_num + (fast > slow)::INT END AS category_num
FROM latest LEFT JOIN crossing USING (symbol, ema_pair)
"""
