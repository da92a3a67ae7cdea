"""Reference SQL (DuckDB dialect) for the cleaning operators.

Each constant is a complete query over the tables registered as views under
their own names; the tests run it in DuckDB and compare it with the Spark
result.  ``CLEAN_LINES_CTE`` is the shared prefix that defines ``clean_lines``.
"""

CLEAN_LINES_CTE = """
WITH recoded AS (
    SELECT l.row_id, l.invoice_no, l.stock_code, l.quantity, l.invoice_ts, l.unit_price, l.customer_id,
           COALESCE(a.country, l.country) AS country
    FROM invoice_lines l
    LEFT JOIN country_aliases a ON l.country = a.alias
    WHERE l.customer_id IS NOT NULL
),
ranked AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY invoice_no, stock_code, quantity, invoice_ts ORDER BY row_id) AS rn
    FROM recoded
),
kept AS (
    SELECT * EXCLUDE (rn) FROM ranked
    WHERE rn = 1 AND stock_code NOT IN (SELECT stock_code FROM excluded_codes)
),
clean_lines AS (
    SELECT k.row_id, k.invoice_no, k.stock_code, k.quantity, k.invoice_ts, k.unit_price, k.customer_id, k.country,
           CAST(k.unit_price * k.quantity AS DECIMAL(22,3)) AS total,
           CASE WHEN hour(k.invoice_ts) < 6 THEN 'EarlyMorn'
                WHEN hour(k.invoice_ts) < 12 THEN 'Morning'
                WHEN hour(k.invoice_ts) < 18 THEN 'Afternoon'
                ELSE 'Evening' END AS time_of_day,
           dayname(k.invoice_ts) AS day_name,
           monthname(k.invoice_ts) AS month_name,
           CAST(year(k.invoice_ts) AS INTEGER) AS year,
           COALESCE((SELECT c.label FROM promo_calendar c
                     WHERE c.calendar = 'reference' AND c.start_ts <= k.invoice_ts AND k.invoice_ts < c.end_ts
                     ORDER BY c.priority LIMIT 1), 'NoSpecial') AS special_date
    FROM kept k
),
sales AS (SELECT * FROM clean_lines WHERE total >= 0),
return_lines AS (SELECT * FROM clean_lines WHERE total < 0)
"""

CLEAN_LINES_SQL = CLEAN_LINES_CTE + "SELECT * FROM clean_lines"

READ_TRANSACTIONS_SQL = "SELECT * FROM invoice_lines"

DEDUP_FIRST_LINES_SQL = """
SELECT row_id, invoice_no, stock_code, description, quantity, invoice_ts, unit_price, customer_id, country
FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY invoice_no, stock_code, quantity, invoice_ts ORDER BY row_id) AS rn
    FROM invoice_lines
) WHERE rn = 1
"""

EXCLUDE_NON_PRODUCT_CODES_SQL = """
SELECT * FROM invoice_lines
WHERE stock_code IS NULL OR stock_code NOT IN (SELECT stock_code FROM excluded_codes)
"""

CLEANING_AUDIT_COUNTS_SQL = """
WITH recoded AS (
    SELECT *, ROW_NUMBER() OVER (
        PARTITION BY invoice_no, stock_code, quantity, invoice_ts, customer_id IS NOT NULL ORDER BY row_id) AS rn
    FROM invoice_lines
),
reasons AS (
    SELECT CASE WHEN customer_id IS NULL THEN 'null_customer'
                WHEN rn > 1 THEN 'duplicate'
                WHEN stock_code IN (SELECT stock_code FROM excluded_codes) THEN 'excluded_code'
                ELSE 'kept' END AS reason
    FROM recoded
),
all_reasons AS (
    SELECT * FROM (VALUES ('null_customer'), ('duplicate'), ('excluded_code'), ('kept')) v(reason)
)
SELECT a.reason, CAST(COUNT(r.reason) AS BIGINT) AS n_rows
FROM all_reasons a LEFT JOIN reasons r ON a.reason = r.reason
GROUP BY a.reason
"""

TAG_SPECIAL_DATES_SQL = """
WITH stamps AS (SELECT DISTINCT invoice_ts FROM invoice_lines WHERE invoice_ts IS NOT NULL),
calendars AS (SELECT DISTINCT calendar FROM promo_calendar)
SELECT k.calendar, s.invoice_ts,
       COALESCE((SELECT c.label FROM promo_calendar c
                 WHERE c.calendar = k.calendar AND c.start_ts <= s.invoice_ts AND s.invoice_ts < c.end_ts
                 ORDER BY c.priority LIMIT 1), 'NoSpecial') AS special_date
FROM stamps s, calendars k
"""
