"""Reference SQL (DuckDB dialect) for the classifier's split."""

from tillroll.operators.cleaning_sql import CLEAN_LINES_CTE

KNN_SPLIT_SQL = CLEAN_LINES_CTE + """
SELECT row_id,
       CAST(('0x' || substr(md5('42:' || CAST(row_id AS VARCHAR)), 1, 8)) AS BIGINT) < 0.2 * 4294967296 AS is_test
FROM sales
"""
