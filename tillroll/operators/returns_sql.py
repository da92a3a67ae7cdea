"""Reference SQL (DuckDB dialect) for the returns analysis."""

from tillroll.operators.cleaning_sql import CLEAN_LINES_CTE

_GROUPS = CLEAN_LINES_CTE + """,
groups AS (
    SELECT customer_id, country, total, COUNT(DISTINCT invoice_no) AS n_invoices
    FROM return_lines GROUP BY customer_id, country, total
)
"""

RETURN_GROUPS_SQL = _GROUPS + """
SELECT customer_id, country, total, CAST(n_invoices AS BIGINT) AS n_invoices FROM groups
"""

RETURN_SUMMARY_SQL = _GROUPS + """
SELECT CAST(COUNT(*) AS BIGINT) AS n_groups, CAST(SUM(total) AS DECIMAL(32,3)) AS sum_amount,
       AVG(CAST(total AS DOUBLE)) AS mean, CAST(MIN(total) AS DOUBLE) AS min, CAST(MAX(total) AS DOUBLE) AS max,
       QUANTILE_CONT(CAST(total AS DOUBLE), 0.25) AS p25, QUANTILE_CONT(CAST(total AS DOUBLE), 0.75) AS p75
FROM groups
"""

RETURN_SUMMARY_LINE_GRAIN_SQL = CLEAN_LINES_CTE + """
SELECT CAST(COUNT(*) AS BIGINT) AS n_lines, CAST(COUNT(DISTINCT invoice_no) AS BIGINT) AS n_invoices,
       CAST(SUM(total) AS DECIMAL(32,3)) AS sum_amount,
       AVG(CAST(total AS DOUBLE)) AS mean, CAST(MIN(total) AS DOUBLE) AS min, CAST(MAX(total) AS DOUBLE) AS max,
       QUANTILE_CONT(CAST(total AS DOUBLE), 0.25) AS p25, QUANTILE_CONT(CAST(total AS DOUBLE), 0.75) AS p75
FROM return_lines
"""

RETURN_RATIO_SQL = _GROUPS + """
SELECT CAST((SELECT COUNT(*) FROM groups) AS BIGINT) AS n_groups,
       CAST((SELECT COUNT(DISTINCT invoice_no) FROM clean_lines) AS BIGINT) AS n_invoices,
       (SELECT COUNT(*) FROM groups) / NULLIF((SELECT COUNT(DISTINCT invoice_no) FROM clean_lines), 0) AS ratio
"""

TOP_RETURN_CUSTOMERS_BY_AMOUNT_SQL = _GROUPS + """,
per AS (SELECT customer_id, SUM(total) AS a FROM groups GROUP BY customer_id)
SELECT CAST(rk AS INTEGER) AS rank, customer_id, CAST(a AS DECIMAL(32,3)) AS return_amount
FROM (SELECT *, ROW_NUMBER() OVER (ORDER BY a, customer_id) AS rk FROM per) WHERE rk <= 10
"""

TOP_RETURN_CUSTOMERS_BY_COUNT_SQL = _GROUPS + """,
per AS (SELECT customer_id, COUNT(*) AS n FROM groups GROUP BY customer_id)
SELECT CAST(rk AS INTEGER) AS rank, customer_id, CAST(n AS BIGINT) AS n_groups
FROM (SELECT *, ROW_NUMBER() OVER (ORDER BY n DESC, customer_id) AS rk FROM per) WHERE rk <= 10
"""

TOP_RETURN_COUNTRIES_BY_AMOUNT_SQL = _GROUPS + """,
per AS (SELECT country, SUM(total) AS a FROM groups GROUP BY country)
SELECT CAST(rk AS INTEGER) AS rank, country, CAST(a AS DECIMAL(32,3)) AS return_amount
FROM (SELECT *, ROW_NUMBER() OVER (ORDER BY a, country) AS rk FROM per) WHERE rk <= 10
"""

TOP_RETURN_COUNTRIES_BY_COUNT_SQL = _GROUPS + """,
per AS (SELECT country, COUNT(*) AS n FROM groups GROUP BY country)
SELECT CAST(rk AS INTEGER) AS rank, country, CAST(n AS BIGINT) AS n_groups
FROM (SELECT *, ROW_NUMBER() OVER (ORDER BY n DESC, country) AS rk FROM per) WHERE rk <= 10
"""
