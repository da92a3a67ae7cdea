"""Reference SQL (DuckDB dialect) for the term counts."""

_TERMS = """
WITH raw_tokens AS (
    SELECT unnest(regexp_extract_all({text_col}, '[\\p{{L}}\\p{{N}}_][\\p{{L}}\\p{{N}}_'']*')) AS t
    FROM {table} WHERE {text_col} IS NOT NULL
),
stripped AS (SELECT regexp_replace(t, '''[sS]$', '') AS token FROM raw_tokens),
kept AS (
    SELECT token FROM stripped
    WHERE length(token) > 0 AND NOT regexp_matches(token, '^\\p{{Nd}}+$')
      AND lower(token) NOT IN ('set', 'box', 'pack', 'large', 'small', 'of')
),
spellings AS (SELECT token, lower(token) AS key, COUNT(*) AS n FROM kept GROUP BY token),
shown AS (
    SELECT key, token AS term FROM (
        SELECT key, token, ROW_NUMBER() OVER (PARTITION BY key ORDER BY n DESC, token) AS rk FROM spellings)
    WHERE rk = 1
),
terms AS (SELECT s.key, s.term, t.n FROM shown s JOIN (SELECT key, SUM(n) AS n FROM spellings GROUP BY key) t USING (key)),
folds AS (
    SELECT p.key AS plural_key, substr(p.key, 1, length(p.key) - 1) AS target, p.n
    FROM terms p
    WHERE p.key LIKE '%s' AND p.key NOT LIKE '%ss'
      AND substr(p.key, 1, length(p.key) - 1) IN (SELECT key FROM terms)
),
term_counts AS (
    SELECT t.term, CAST(t.n + COALESCE((SELECT SUM(f.n) FROM folds f WHERE f.target = t.key), 0) AS BIGINT) AS count
    FROM terms t WHERE t.key NOT IN (SELECT plural_key FROM folds)
)
"""

TERM_FREQUENCIES_SQL = _TERMS.format(text_col="description", table="invoice_lines") + "SELECT term, count FROM term_counts"

DOCUMENT_TERM_FREQUENCIES_SQL = _TERMS.format(text_col="text", table="documents") + "SELECT term, count FROM term_counts"

DESCRIPTION_TERM_CLOUD_SQL = _TERMS.format(text_col="description", table="invoice_lines") + """
SELECT CAST(rk AS INTEGER) AS rank, term, count, count / MAX(count) OVER () AS weight
FROM (SELECT term, count, ROW_NUMBER() OVER (ORDER BY count DESC, term) AS rk FROM term_counts)
WHERE rk <= 200
"""
