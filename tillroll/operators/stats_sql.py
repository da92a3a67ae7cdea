"""Reference SQL (DuckDB dialect) for the correlation matrices."""

from tillroll.operators.cleaning_sql import CLEAN_LINES_CTE

_PAIRS = """,
long_values AS (
    UNPIVOT (SELECT ROW_NUMBER() OVER () AS rid, * FROM wide) ON COLUMNS(* EXCLUDE (rid)) INTO NAME var VALUE val
),
pairs AS (
    SELECT a.var AS var_a, b.var AS var_b, a.val AS x, b.val AS y
    FROM long_values a JOIN long_values b ON a.rid = b.rid
)
SELECT var_a, var_b,
       CASE WHEN STDDEV_SAMP(x) > 0 AND STDDEV_SAMP(y) > 0
            THEN CASE WHEN var_a = var_b THEN 1.0 ELSE COVAR_SAMP(x, y) / (STDDEV_SAMP(x) * STDDEV_SAMP(y)) END
       END AS r
FROM pairs GROUP BY var_a, var_b
"""

LINE_CORRELATION_SQL = CLEAN_LINES_CTE + """,
wide AS (
    SELECT CAST(quantity AS DOUBLE) AS quantity, CAST(unit_price AS DOUBLE) AS unit_price,
           CAST(total AS DOUBLE) AS total, CAST(year AS DOUBLE) AS year,
           CAST(day(invoice_ts) AS DOUBLE) AS day_of_month, CAST(month(invoice_ts) AS DOUBLE) AS month
    FROM sales
)""" + _PAIRS

CUSTOMER_FEATURES_SQL = CLEAN_LINES_CTE + """
SELECT customer_id, CAST(SUM(total) AS DOUBLE) AS total_spend, AVG(CAST(total AS DOUBLE)) AS avg_line,
       CAST(COUNT(DISTINCT invoice_no) AS BIGINT) AS n_invoices
FROM sales GROUP BY customer_id
"""

CUSTOMER_CORRELATION_SQL = CLEAN_LINES_CTE + """,
wide AS (
    SELECT CAST(SUM(total) AS DOUBLE) AS total_spend, AVG(CAST(total AS DOUBLE)) AS avg_line,
           CAST(COUNT(DISTINCT invoice_no) AS DOUBLE) AS n_invoices
    FROM sales GROUP BY customer_id
)""" + _PAIRS
