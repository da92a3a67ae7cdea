"""Reference SQL (DuckDB dialect) for the chart tables."""

from tillroll.operators.cleaning_sql import CLEAN_LINES_CTE

_INVOICES = CLEAN_LINES_CTE + """,
invoices AS (
    SELECT invoice_no, customer_id, invoice_ts, SUM(total) AS total
    FROM clean_lines GROUP BY invoice_no, customer_id, invoice_ts
)
"""

SALES_TIMELINE_SQL = _INVOICES + """,
per AS (
    SELECT invoice_ts, COUNT(*) AS n, AVG(CAST(total AS DOUBLE)) AS m, STDDEV_SAMP(CAST(total AS DOUBLE)) AS s
    FROM invoices WHERE total >= 0 GROUP BY invoice_ts
)
SELECT invoice_ts, CAST(n AS BIGINT) AS n_invoices, m AS mean_total,
       CASE WHEN n >= 2 THEN s END AS std_total,
       CASE WHEN n >= 2 THEN m - 1.96 * s / SQRT(n) END AS lower,
       CASE WHEN n >= 2 THEN m + 1.96 * s / SQRT(n) END AS upper
FROM per
"""

INVOICE_HISTOGRAM_SQL = _INVOICES + """,
kept_totals AS (SELECT CAST(total AS DOUBLE) AS v FROM invoices WHERE total >= 0 AND total < 1209.334),
edges AS (
    SELECT CASE WHEN MIN(v) = MAX(v) THEN MIN(v) - 0.5 ELSE MIN(v) END AS lo,
           CASE WHEN MIN(v) = MAX(v) THEN MAX(v) + 0.5 ELSE MAX(v) END AS hi
    FROM kept_totals HAVING COUNT(*) > 0
),
params AS (SELECT lo, (hi - lo) / 180 AS w FROM edges),
guessed AS (SELECT v, CAST(FLOOR((v - lo) / w) AS INTEGER) AS g, lo, w FROM kept_totals, params),
binned AS (
    SELECT GREATEST(0, LEAST(179,
        CASE WHEN v < lo + g * w THEN g - 1 WHEN v >= lo + (g + 1) * w THEN g + 1 ELSE g END)) AS bin
    FROM guessed
),
counts AS (SELECT bin, COUNT(*) AS n FROM binned GROUP BY bin),
grid AS (SELECT CAST(range AS INTEGER) AS bin FROM range(180))
SELECT g.bin, p.lo + g.bin * p.w AS lower, p.lo + (g.bin + 1) * p.w AS upper,
       CAST(COALESCE(c.n, 0) AS BIGINT) AS n_invoices
FROM grid g CROSS JOIN params p LEFT JOIN counts c ON g.bin = c.bin
"""

WEEKDAY_TIME_CROSSTAB_SQL = CLEAN_LINES_CTE + """
SELECT day_name, time_of_day, CAST(COUNT(DISTINCT invoice_no) AS BIGINT) AS n_invoices
FROM clean_lines GROUP BY day_name, time_of_day
"""

SPECIAL_DATE_YEARLY_MEAN_SQL = CLEAN_LINES_CTE + """,
yearly AS (SELECT year, special_date, COUNT(DISTINCT invoice_no) AS n FROM clean_lines GROUP BY year, special_date)
SELECT special_date, CAST(COUNT(*) AS BIGINT) AS n_years, AVG(n) AS avg_invoices FROM yearly GROUP BY special_date
"""
