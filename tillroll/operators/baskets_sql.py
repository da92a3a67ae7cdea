"""Reference SQL (DuckDB dialect) for baskets, products, cohorts and matched returns."""

from tillroll.operators.cleaning_sql import CLEAN_LINES_CTE

ASSOCIATION_RULES_SQL = CLEAN_LINES_CTE + """
, items AS (SELECT DISTINCT invoice_no, stock_code FROM sales),
invoices AS (SELECT COUNT(DISTINCT invoice_no) AS n FROM items),
products AS (SELECT stock_code, COUNT(*) AS n FROM items GROUP BY ALL)
SELECT a.stock_code AS if_code, b.stock_code AS then_code, COUNT(*) AS n_invoices,
       COUNT(*) / (SELECT n FROM invoices) AS support,
       COUNT(*) / ANY_VALUE(p.n) AS confidence,
       COUNT(*) / ANY_VALUE(p.n) / (ANY_VALUE(q.n) / (SELECT n FROM invoices)) AS lift
FROM items a JOIN items b ON a.invoice_no = b.invoice_no AND a.stock_code <> b.stock_code
JOIN products p ON p.stock_code = a.stock_code JOIN products q ON q.stock_code = b.stock_code
GROUP BY a.stock_code, b.stock_code
HAVING COUNT(*) * 100 >= (SELECT n FROM invoices)
"""

PRODUCT_SALES_SQL = CLEAN_LINES_CTE + """
, described AS (
    SELECT c.*, r.description FROM clean_lines c
    JOIN (SELECT DISTINCT row_id, description FROM invoice_lines) r ON r.row_id = c.row_id
),
names AS (
    SELECT stock_code, description, ROW_NUMBER() OVER (PARTITION BY stock_code ORDER BY COUNT(*) DESC, description) AS place
    FROM described WHERE description IS NOT NULL GROUP BY stock_code, description
)
SELECT d.stock_code, ANY_VALUE(n.description) AS description,
       COUNT(DISTINCT invoice_no) FILTER (total >= 0) AS n_invoices,
       COALESCE(SUM(quantity) FILTER (total >= 0), 0) AS units_sold,
       COALESCE(SUM(total) FILTER (total >= 0), 0) AS revenue,
       COALESCE(-SUM(quantity) FILTER (total < 0), 0) AS units_returned,
       COALESCE(SUM(total) FILTER (total < 0), 0) AS return_amount
FROM described d LEFT JOIN names n ON n.stock_code = d.stock_code AND n.place = 1
GROUP BY d.stock_code
"""

COHORT_RETENTION_SQL = CLEAN_LINES_CTE + """
, active AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', invoice_ts) AS DATE) AS month FROM sales),
cohorts AS (SELECT customer_id, MIN(month) AS cohort_month FROM active GROUP BY customer_id),
sizes AS (SELECT cohort_month, COUNT(*) AS cohort_size FROM cohorts GROUP BY cohort_month),
grid AS (
    SELECT cohort_month, cohort_size,
           CAST(UNNEST(generate_series(cohort_month, (SELECT MAX(month) FROM active), INTERVAL 1 MONTH)) AS DATE) AS month
    FROM sizes
)
SELECT g.cohort_month, CAST(date_diff('month', g.cohort_month, g.month) AS INTEGER) AS months_since, g.cohort_size,
       COUNT(a.customer_id) AS n_active, COUNT(a.customer_id) / g.cohort_size AS retention
FROM grid g LEFT JOIN (SELECT * FROM active JOIN cohorts USING (customer_id)) a
  ON a.cohort_month = g.cohort_month AND a.month = g.month
GROUP BY g.cohort_month, g.month, g.cohort_size
"""

MATCHED_RETURNS_SQL = CLEAN_LINES_CTE + """
, matched AS (
    SELECT r.row_id, r.customer_id, r.stock_code, r.total, r.invoice_ts, s.row_id AS sale_row_id, s.invoice_ts AS sale_ts,
           ROW_NUMBER() OVER (PARTITION BY r.row_id ORDER BY s.invoice_ts DESC NULLS LAST, s.row_id DESC) AS place
    FROM return_lines r LEFT JOIN sales s
      ON s.customer_id = r.customer_id AND s.stock_code = r.stock_code AND s.quantity > 0 AND s.invoice_ts <= r.invoice_ts
)
SELECT row_id, customer_id, stock_code, total AS return_amount, sale_row_id,
       CAST(date_diff('day', CAST(sale_ts AS DATE), CAST(invoice_ts AS DATE)) AS INTEGER) AS days_to_return
FROM matched WHERE place = 1
"""
