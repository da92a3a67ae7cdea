"""Reference SQL (DuckDB dialect) for the streaming outputs: once the whole
input has been read, each equals its batch counterpart."""

from tillroll.operators.cleaning_sql import CLEAN_LINES_CTE, CLEAN_LINES_SQL
from tillroll.operators.returns_sql import RETURN_GROUPS_SQL
from tillroll.operators.sales_sql import TOP_CUSTOMERS_SQL

STREAMING_CLEAN_LINES_SQL = CLEAN_LINES_SQL

STREAMING_DAILY_REVENUE_SQL = CLEAN_LINES_CTE + """
SELECT CAST(invoice_ts AS DATE) AS invoice_date, CAST(SUM(total) AS DECIMAL(32,3)) AS revenue,
       CAST(COUNT(DISTINCT invoice_no) AS BIGINT) AS n_invoices
FROM sales GROUP BY 1
"""

STREAMING_COUNTRY_SALES_SQL = CLEAN_LINES_CTE + """
SELECT country, CAST(COUNT(DISTINCT invoice_no) AS BIGINT) AS n_invoices, CAST(SUM(total) AS DECIMAL(32,3)) AS revenue
FROM sales GROUP BY country
"""

STREAMING_RETURN_GROUPS_SQL = RETURN_GROUPS_SQL

STREAMING_HOURLY_SALES_SQL = CLEAN_LINES_CTE + """
SELECT date_trunc('hour', invoice_ts) AS window_start, CAST(COUNT(*) AS BIGINT) AS n_lines,
       CAST(COUNT(DISTINCT invoice_no) AS BIGINT) AS n_invoices, CAST(SUM(total) AS DECIMAL(32,3)) AS revenue
FROM sales GROUP BY 1
"""

STREAMING_TOP_CUSTOMERS_SQL = TOP_CUSTOMERS_SQL
