"""Reference SQL (DuckDB dialect) for the daily series, trend and forecast."""

from tillroll.operators.cleaning_sql import CLEAN_LINES_CTE

_SERIES = CLEAN_LINES_CTE + """,
daily AS (SELECT CAST(invoice_ts AS DATE) AS invoice_date, SUM(total) AS revenue FROM sales GROUP BY 1),
series AS (
    SELECT invoice_date, CAST(ROW_NUMBER() OVER (ORDER BY invoice_date) - 1 AS BIGINT) AS day_index,
           CAST(revenue AS DECIMAL(32,3)) AS revenue
    FROM daily
)
"""

DAILY_REVENUE_SQL = _SERIES + "SELECT invoice_date, day_index, revenue FROM series"

TREND_LINE_SQL = _SERIES + """,
fit AS (
    SELECT REGR_SLOPE(CAST(revenue AS DOUBLE), day_index) AS slope,
           REGR_INTERCEPT(CAST(revenue AS DOUBLE), day_index) AS intercept,
           MIN(day_index) AS lo, MAX(day_index) AS hi, COUNT(*) AS n
    FROM series
)
SELECT CAST(lo AS BIGINT) AS day_index, intercept + slope * lo AS predicted FROM fit WHERE n >= 2
UNION ALL
SELECT CAST(hi AS BIGINT), intercept + slope * hi FROM fit WHERE n >= 2
"""

_SPLIT = _SERIES + """,
sized AS (SELECT COUNT(*) AS n, CAST(CEIL(0.2 * COUNT(*)) AS BIGINT) AS n_test FROM series),
flagged AS (SELECT s.*, s.day_index >= z.n - z.n_test AS is_test FROM series s, sized z),
fit AS (
    SELECT REGR_SLOPE(CAST(revenue AS DOUBLE), day_index) AS slope,
           REGR_INTERCEPT(CAST(revenue AS DOUBLE), day_index) AS intercept,
           COUNT(*) AS n_train
    FROM flagged WHERE NOT is_test
),
predictions AS (
    SELECT f.invoice_date, f.day_index, f.revenue, t.intercept + t.slope * f.day_index AS predicted,
           CAST(f.revenue AS DOUBLE) - (t.intercept + t.slope * f.day_index) AS error
    FROM flagged f, fit t WHERE f.is_test AND t.n_train >= 2
)
"""

TREND_FORECAST_SQL = _SPLIT + "SELECT invoice_date, day_index, revenue, predicted, error FROM predictions"

TREND_FORECAST_REPORT_SQL = _SPLIT + """
SELECT CAST(z.n - z.n_test AS BIGINT) AS n_train, z.n_test,
       CASE WHEN t.n_train >= 2 THEN t.slope END AS slope,
       CASE WHEN t.n_train >= 2 THEN t.intercept END AS intercept,
       (SELECT AVG(ABS(error)) FROM predictions) AS mae,
       (SELECT AVG(ABS(error)) FROM predictions) / (SELECT AVG(CAST(revenue AS DOUBLE)) FROM series) AS relative_mae,
       (SELECT AVG(error * error) FROM predictions) AS mse,
       SQRT((SELECT AVG(error * error) FROM predictions)) AS rmse
FROM sized z, fit t
"""

FORECAST_CHART_SQL = _SPLIT + """
SELECT f.invoice_date, f.day_index, f.revenue, f.is_test,
       CASE WHEN t.n_train >= 2 THEN t.intercept + t.slope * f.day_index END AS trend
FROM flagged f, fit t
"""
