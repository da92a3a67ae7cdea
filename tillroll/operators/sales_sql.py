"""Reference SQL (DuckDB dialect) for the profile, customer, country and
calendar aggregates.  See ``cleaning_sql`` for the shared prefix."""

from tillroll.operators.cleaning_sql import CLEAN_LINES_CTE

NUMERIC_SUMMARY_SQL = CLEAN_LINES_CTE + """,
vals AS (
    SELECT 'quantity' AS column_name, CAST(quantity AS DOUBLE) AS v FROM clean_lines
    UNION ALL SELECT 'unit_price', CAST(unit_price AS DOUBLE) FROM clean_lines
    UNION ALL SELECT 'total', CAST(total AS DOUBLE) FROM clean_lines
)
SELECT column_name, CAST(COUNT(v) AS BIGINT) AS n, AVG(v) AS mean, STDDEV_SAMP(v) AS std, MIN(v) AS min,
       QUANTILE_CONT(v, 0.25) AS p25, QUANTILE_CONT(v, 0.5) AS median, QUANTILE_CONT(v, 0.75) AS p75, MAX(v) AS max
FROM vals GROUP BY column_name
"""

CUSTOMERS_BY_COUNTRY_SQL = CLEAN_LINES_CTE + """
SELECT country, CAST(COUNT(DISTINCT customer_id) AS BIGINT) AS n_customers FROM clean_lines GROUP BY country
"""

TOP_COUNTRIES_BY_CUSTOMERS_SQL = CLEAN_LINES_CTE + """,
per AS (SELECT country, COUNT(DISTINCT customer_id) AS n FROM clean_lines GROUP BY country),
ranked_countries AS (SELECT country, n, ROW_NUMBER() OVER (ORDER BY n DESC, country) AS rk FROM per)
SELECT CAST(rk AS INTEGER) AS rank, country, CAST(n AS BIGINT) AS n_customers FROM ranked_countries WHERE rk <= 5
UNION ALL
SELECT 6, 'Others', CAST(COALESCE(SUM(n), 0) AS BIGINT) FROM ranked_countries WHERE rk > 5
"""

COUNTRY_SHARE_SQL = """
WITH top AS (""" + TOP_COUNTRIES_BY_CUSTOMERS_SQL + """)
SELECT rank, country, n_customers, 100.0 * n_customers / NULLIF(SUM(n_customers) OVER (), 0) AS share_pct FROM top
"""

INVOICE_TOTALS_SQL = CLEAN_LINES_CTE + """
SELECT invoice_no, customer_id, invoice_ts, year, month_name, day_name, time_of_day, special_date,
       CAST(SUM(total) AS DECIMAL(32,3)) AS total
FROM clean_lines
GROUP BY invoice_no, customer_id, invoice_ts, year, month_name, day_name, time_of_day, special_date
"""

TOP_CUSTOMERS_SQL = CLEAN_LINES_CTE + """,
per AS (SELECT customer_id, SUM(total) AS s FROM sales GROUP BY customer_id)
SELECT CAST(rk AS INTEGER) AS rank, customer_id, CAST(s AS DECIMAL(32,3)) AS total_sales
FROM (SELECT *, ROW_NUMBER() OVER (ORDER BY s DESC, customer_id) AS rk FROM per) WHERE rk <= 10
"""

CUSTOMER_SPEND_SUMMARY_SQL = CLEAN_LINES_CTE + """,
per AS (SELECT customer_id, CAST(SUM(total) AS DOUBLE) AS s FROM sales GROUP BY customer_id)
SELECT CAST(COUNT(*) AS BIGINT) AS n_customers, AVG(s) AS mean, QUANTILE_CONT(s, 0.25) AS p25,
       QUANTILE_CONT(s, 0.75) AS p75
FROM per
"""

_COUNTRY_STATS = CLEAN_LINES_CTE + """,
per AS (
    SELECT country, COUNT(DISTINCT invoice_no) AS n_invoices, SUM(total) AS revenue,
           AVG(CAST(total AS DOUBLE)) AS avg_line_total
    FROM sales WHERE country <> 'United Kingdom' GROUP BY country
)
"""

TOP_COUNTRIES_BY_INVOICES_SQL = _COUNTRY_STATS + """
SELECT CAST(rk AS INTEGER) AS rank, country, CAST(n_invoices AS BIGINT) AS n_invoices
FROM (SELECT *, ROW_NUMBER() OVER (ORDER BY n_invoices DESC, country) AS rk FROM per) WHERE rk <= 10
"""

TOP_COUNTRIES_BY_REVENUE_SQL = _COUNTRY_STATS + """
SELECT CAST(rk AS INTEGER) AS rank, country, CAST(revenue AS DECIMAL(32,3)) AS revenue
FROM (SELECT *, ROW_NUMBER() OVER (ORDER BY revenue DESC, country) AS rk FROM per) WHERE rk <= 10
"""

TOP_COUNTRIES_BY_AVG_LINE_SQL = _COUNTRY_STATS + """
SELECT CAST(rk AS INTEGER) AS rank, country, avg_line_total
FROM (SELECT *, ROW_NUMBER() OVER (ORDER BY avg_line_total DESC, country) AS rk FROM per) WHERE rk <= 10
"""

AVG_LINE_BY_WEEKDAY_SQL = CLEAN_LINES_CTE + """
SELECT day_name, CAST(COUNT(*) AS BIGINT) AS n_lines, AVG(CAST(total AS DOUBLE)) AS avg_line_total
FROM sales GROUP BY day_name
"""

DAILY_INVOICE_COUNTS_SQL = CLEAN_LINES_CTE + """
SELECT CAST(invoice_ts AS DATE) AS invoice_date, CAST(COUNT(DISTINCT invoice_no) AS BIGINT) AS n_invoices
FROM sales GROUP BY 1
"""

_DAILY = CLEAN_LINES_CTE + """,
daily AS (
    SELECT CAST(invoice_ts AS DATE) AS invoice_date, COUNT(DISTINCT invoice_no) AS n_invoices FROM sales GROUP BY 1
)
"""

DAILY_INVOICE_SUMMARY_SQL = _DAILY + """
SELECT CAST(COUNT(*) AS BIGINT) AS n_days, AVG(n_invoices) AS mean_invoices,
       CAST(MIN(n_invoices) AS BIGINT) AS min_invoices, CAST(MAX(n_invoices) AS BIGINT) AS max_invoices
FROM daily
"""

AVG_DAILY_INVOICES_BY_WEEKDAY_SQL = _DAILY + """
SELECT dayname(invoice_date) AS day_name, CAST(COUNT(*) AS BIGINT) AS n_days, AVG(n_invoices) AS avg_invoices
FROM daily GROUP BY 1
"""

AVG_DAILY_INVOICES_BY_MONTH_SQL = _DAILY + """
SELECT monthname(invoice_date) AS month_name, CAST(COUNT(*) AS BIGINT) AS n_days, AVG(n_invoices) AS avg_invoices
FROM daily GROUP BY 1
"""

SPECIAL_DATE_INVOICES_SQL = CLEAN_LINES_CTE + """
SELECT special_date, year, CAST(COUNT(DISTINCT invoice_no) AS BIGINT) AS n_invoices
FROM sales WHERE year <> 2010 GROUP BY special_date, year
"""

SPECIAL_DATE_INVOICES_WHOLE_DAY_SQL = CLEAN_LINES_CTE + """,
relabelled AS (
    SELECT s.invoice_no, s.year,
           COALESCE((SELECT c.label FROM promo_calendar c
                     WHERE c.calendar = 'whole_day' AND c.start_ts <= s.invoice_ts AND s.invoice_ts < c.end_ts
                     ORDER BY c.priority LIMIT 1), 'NoSpecial') AS special_date
    FROM sales s WHERE s.year <> 2010
)
SELECT special_date, year, CAST(COUNT(DISTINCT invoice_no) AS BIGINT) AS n_invoices
FROM relabelled GROUP BY special_date, year
"""

DATASET_PROFILE_SQL = CLEAN_LINES_CTE + """,
cols AS (
    SELECT * FROM (VALUES
        (1, 'row_id', 'bigint'), (2, 'invoice_no', 'string'), (3, 'stock_code', 'string'),
        (4, 'quantity', 'bigint'), (5, 'invoice_ts', 'timestamp_ntz'), (6, 'unit_price', 'decimal(12,3)'),
        (7, 'customer_id', 'bigint'), (8, 'country', 'string'), (9, 'total', 'decimal(22,3)'),
        (10, 'time_of_day', 'string'), (11, 'day_name', 'string'), (12, 'month_name', 'string'),
        (13, 'year', 'int'), (14, 'special_date', 'string')) v(position, column_name, data_type)
)
SELECT CAST(position AS INTEGER) AS position, column_name, data_type,
       (SELECT CAST(COUNT(*) AS BIGINT) FROM clean_lines) AS n_rows, CAST(14 AS INTEGER) AS n_columns
FROM cols
"""

MONTHLY_SALES_BY_COUNTRY_SQL = CLEAN_LINES_CTE + """
SELECT year, CAST(month(invoice_ts) AS INTEGER) AS month, country, CAST(COUNT(*) AS BIGINT) AS n_lines,
       CAST(COUNT(DISTINCT invoice_no) AS BIGINT) AS n_invoices, CAST(SUM(total) AS DECIMAL(32,3)) AS revenue
FROM sales GROUP BY year, month(invoice_ts), country
"""

RETURN_RATE_BY_COUNTRY_SQL = CLEAN_LINES_CTE + """,
per AS (
    SELECT country,
           CAST(SUM(CASE WHEN total >= 0 THEN 1 ELSE 0 END) AS BIGINT) AS n_sales_lines,
           CAST(SUM(CASE WHEN total < 0 THEN 1 ELSE 0 END) AS BIGINT) AS n_return_lines,
           CAST(COALESCE(SUM(CASE WHEN total >= 0 THEN total END), 0) AS DECIMAL(32,3)) AS sales_amount,
           CAST(COALESCE(SUM(CASE WHEN total < 0 THEN total END), 0) AS DECIMAL(32,3)) AS return_amount
    FROM clean_lines GROUP BY country
)
SELECT *, CASE WHEN sales_amount > 0 THEN -CAST(return_amount AS DOUBLE) / CAST(sales_amount AS DOUBLE) END AS return_share
FROM per
"""

SALES_SUBTOTALS_SQL = CLEAN_LINES_CTE + """,
cells AS (SELECT country, CAST(date_trunc('month', invoice_ts) AS DATE) AS month, day_name, invoice_no, customer_id, total FROM sales)
SELECT CASE WHEN GROUPING(country) + GROUPING(month) + GROUPING(day_name) = 3 THEN 'all' ELSE concat_ws('+',
           CASE WHEN GROUPING(country) = 0 THEN 'country' END,
           CASE WHEN GROUPING(month) = 0 THEN 'month' END,
           CASE WHEN GROUPING(day_name) = 0 THEN 'day_name' END) END AS level,
       country, month, day_name, COUNT(DISTINCT invoice_no) AS n_invoices, COUNT(DISTINCT customer_id) AS n_customers,
       CAST(SUM(total) AS DECIMAL(32,3)) AS revenue
FROM cells GROUP BY CUBE (country, month, day_name) HAVING COUNT(*) > 0
"""
