"""DuckDB reference queries for the parts of :mod:`crosstide.queries.learning` that can be expressed in SQL."""

from crosstide.queries.common_sql import DAILY_CTES

INTERVAL_WEIBULL_FIT = f"""
WITH RECURSIVE {DAILY_CTES},
    lengths AS MATERIALIZED (
        SELECT category_num, max(days_between) OVER w AS longest, days_between / longest AS d FROM daily_gaps
        WINDOW w AS (PARTITION BY category_num) QUALIFY min(days_between) OVER w < longest),
    halving AS (
        SELECT DISTINCT category_num, 0 AS pass, 1::DOUBLE AS shape FROM lengths
        UNION ALL
        SELECT category_num, pass + 1,
            shape * exp(8 / pow(2, pass) * sign(
                1 / shape + avg(ln(d)) - sum(pow(d, shape) * ln(d)) / sum(pow(d, shape))))
        FROM halving JOIN lengths USING (category_num) WHERE pass < 60 GROUP BY category_num, pass, shape)
SELECT category_num, count(*) AS interval_count, shape, longest * pow(avg(pow(d, shape)), 1 / shape) AS scale_days
FROM halving JOIN lengths USING (category_num) WHERE pass = 60 GROUP BY category_num, shape, longest
"""

NEXT_INTERVAL_FORECAST = f"""
WITH RECURSIVE {DAILY_CTES},
    pairs AS (
        SELECT category_num, days_between AS later,
            lag(days_between) OVER (PARTITION BY symbol, category_num ORDER BY date) AS earlier
        FROM daily_gaps),
    lines AS (
        SELECT category_num, regr_intercept(ln(later), ln(earlier)) AS b0, regr_slope(ln(later), ln(earlier)) AS b1
        FROM pairs GROUP BY category_num HAVING count(DISTINCT earlier) >= 2),
    latest AS (
        SELECT symbol, category_num, max(date) AS last_date, arg_max(days_between, date) AS last_gap
        FROM daily_gaps GROUP BY ALL)
SELECT symbol, category_num, last_date, last_gap, exp(b0 + b1 * ln(last_gap)) AS predicted_days
FROM latest LEFT JOIN lines USING (category_num)
"""
