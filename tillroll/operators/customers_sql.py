"""Reference SQL (DuckDB dialect) for the results of ``customers``."""

from tillroll.operators.cleaning_sql import CLEAN_LINES_CTE

RFM_SCORES_SQL = CLEAN_LINES_CTE + """,
customers AS (
    SELECT customer_id, MAX(CAST(invoice_ts AS DATE)) AS last_day, COUNT(DISTINCT invoice_no) AS n_invoices,
           CAST(SUM(total) AS DECIMAL(32,3)) AS total_spend
    FROM sales GROUP BY customer_id
)
SELECT customer_id, CAST((SELECT MAX(last_day) FROM customers) - last_day AS INTEGER) AS recency_days, n_invoices, total_spend,
       CAST(1 + 5 * (RANK() OVER (ORDER BY last_day) - 1) // COUNT(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + 5 * (RANK() OVER (ORDER BY n_invoices) - 1) // COUNT(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (RANK() OVER (ORDER BY total_spend) - 1) // COUNT(*) OVER () AS INTEGER) AS spend_score
FROM customers
"""

#: Exact counts, which the sketches estimate.
CUSTOMERS_SHARED_BETWEEN_MONTHS_SQL = CLEAN_LINES_CTE + """,
buyers AS (SELECT DISTINCT country, CAST(date_trunc('month', invoice_ts) AS DATE) AS month, customer_id FROM sales),
sizes AS (SELECT country, month, COUNT(*) AS n FROM buyers GROUP BY country, month),
shared AS (
    SELECT a.country, a.month AS month_a, b.month AS month_b, COUNT(*) AS n_both
    FROM buyers a JOIN buyers b ON a.country = b.country AND a.customer_id = b.customer_id AND a.month < b.month
    GROUP BY a.country, a.month, b.month
)
SELECT a.country, a.month AS month_a, b.month AS month_b, COALESCE(s.n_both, 0) AS n_both, a.n + b.n - COALESCE(s.n_both, 0) AS n_either
FROM sizes a JOIN sizes b ON a.country = b.country AND a.month < b.month
LEFT JOIN shared s ON s.country = a.country AND s.month_a = a.month AND s.month_b = b.month
"""
